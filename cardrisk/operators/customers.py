"""Customer analytics: spend spikes, spend-to-income ratio, channel risk and cross-state fraud."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
)

from cardrisk.functions.clock import month_start
from cardrisk.functions.exact import mean_amount, percent, ratio_sort_key, rounded_ratio
from cardrisk.operators.joins import lookup, join_and_sum
from cardrisk.operators.measures import (
    amount_if,
    amount_if_fraud,
    is_purchase,
    one_if_fraud,
)
from cardrisk.operators.ordering import add_global_row_number
from cardrisk.schema import TOTAL_TYPE


def spend_spikes(
    transactions: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    factor: int | Decimal = 2,
) -> DataFrame:
    """Return the months in which a customer's spend exceeds ``factor`` times their monthly mean.

    The mean covers the months with at least one purchase, including the spike month.
    """
    purchases = transactions.filter(is_purchase()).withColumn(
        "month", month_start("txn_timestamp")
    )
    monthly_spend = join_and_sum(
        purchases, {"card_id": cards}, ["customer_id", "month"], spend=col("amount")
    )
    # Each window partition has one row per month, regardless of the customer's purchase count.
    customer_window = Window.partitionBy("customer_id")
    spend = col("spend").cast(TOTAL_TYPE)
    return (
        monthly_spend.withColumns(
            {
                "total": F.sum(spend).over(customer_window),
                "months": count("*").over(customer_window),
            }
        )
        .filter(spend * col("months") > col("total") * lit(factor))
        .join(cardholders, "customer_id")
        .select(
            "customer_id",
            "city",
            "state",
            "month",
            spend.alias("monthly_spend"),
            (col("total").cast("double") / col("months")).alias("avg_monthly_spend"),
        )
        .orderBy("month", desc("monthly_spend"), "customer_id")
    )


def spend_income_top_decile(
    transactions: DataFrame, cards: DataFrame, cardholders: DataFrame
) -> DataFrame:
    """Return the top decile of active customers by ratio of all-time purchases to yearly income.

    Customers with null income are excluded. Those with zero income or only refunds have a null
    ratio and sort first, since they are the highest priority for review.
    """
    customer_spend = join_and_sum(
        transactions,
        {"card_id": cards},
        ["customer_id"],
        spend=amount_if(is_purchase()),
    )
    total_spend = col("total_spend")
    income = col("yearly_income")
    customers = (
        cardholders.filter(income.isNotNull())
        .join(
            customer_spend.withColumn("total_spend", col("spend").cast(TOTAL_TYPE)),
            "customer_id",
        )
        .select("customer_id", "city", "state", "yearly_income", "total_spend")
    )
    ranked = add_global_row_number(
        customers.withColumn("ratio", ratio_sort_key(total_spend, income)),
        [desc_nulls_first("ratio"), asc("customer_id")],
        "place",
        start=0,
    )
    ratio = rounded_ratio(total_spend, income, 4).cast("decimal(26,4)")
    return (
        ranked.filter(col("place") * 10 < ranked.agg(count("*")).scalar())
        .orderBy("place")
        .select(
            *customers.columns,
            ratio.alias("spend_income_ratio"),
            lit(1).alias("decile"),
        )
    )


def card_channel_risk(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute fraud rate and mean amounts by card type and entry method, highest rate first."""
    totals = join_and_sum(
        transactions,
        {"card_id": cards},
        ["card_type", "use_chip"],
        total_txns=lit(1),
        fraud_txns=one_if_fraud(),
        volume=col("amount"),
        fraud_volume=amount_if_fraud(),
    )
    total_txns = col("total_txns")
    fraud_txns = col("fraud_txns")
    return totals.select(
        "card_type",
        "use_chip",
        total_txns,
        fraud_txns,
        percent(fraud_txns, total_txns).alias("fraud_rate_pct"),
        mean_amount(col("volume"), total_txns).alias("avg_txn_amount"),
        mean_amount(col("fraud_volume"), fraud_txns).alias("avg_fraud_amount"),
    ).orderBy(desc("fraud_rate_pct"), "card_type", asc_nulls_last("use_chip"))


def cross_state_fraud(
    transactions: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    merchants: DataFrame,
    min_txns: int = 3,
) -> DataFrame:
    """Compute the out-of-state fraud rate by home state and merchant state.

    State pairs with fewer than ``min_txns`` transactions are excluded.
    """
    home_state = col("customer_home_state")
    merchant_state = col("merchant_state")
    merchant_states = merchants.select("merchant_id", "merchant_state").filter(
        merchant_state.isNotNull()
    )
    customer_states = cardholders.withColumnRenamed(
        "state", "customer_home_state"
    ).filter(home_state.isNotNull())
    totals = join_and_sum(
        lookup(transactions, merchant_states, "merchant_id"),
        {"card_id": cards, "customer_id": customer_states},
        ["customer_home_state", "merchant_state"],
        total_txns=lit(1),
        fraud_txns=one_if_fraud(),
        volume=col("amount"),
    )
    total_txns = col("total_txns")
    fraud_txns = col("fraud_txns")
    return (
        totals.filter((home_state != merchant_state) & (total_txns >= min_txns))
        .select(
            home_state,
            merchant_state,
            total_txns,
            fraud_txns,
            percent(fraud_txns, total_txns).alias("fraud_rate_pct"),
            mean_amount(col("volume"), total_txns).alias("avg_amount"),
        )
        .orderBy(desc("fraud_rate_pct"), desc("total_txns"), home_state, merchant_state)
    )
