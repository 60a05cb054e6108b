"""Fraud and refund reports by merchant, merchant category and merchant state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
)

from cardrisk.functions.clock import month_start
from cardrisk.functions.exact import sum_amounts_or_zero, coalesce_zero, percent
from cardrisk.operators.alerts import confirmed_transaction_ids
from cardrisk.operators.joins import (
    lookup,
    flag_existing_keys,
    materialize_if_large,
    join_and_sum,
)
from cardrisk.operators.measures import (
    amount_if,
    amount_if_fraud,
    is_purchase,
    is_refund,
    one_if,
    one_if_fraud,
)
from cardrisk.operators.ordering import rank_top_n
from cardrisk.schema import TOTAL_TYPE


def top_fraud_merchants(
    transactions: DataFrame, merchants: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` merchants by net fraud amount for each month.

    Spark applies the limit in each task before the shuffle, which avoids sorting a whole month.
    """
    with_month = transactions.withColumn("month", month_start("txn_timestamp"))
    rank = row_number().over(
        Window.partitionBy("month").orderBy(*_fraud_amount_order())
    )
    return (
        _aggregate_fraud_by_merchant(with_month, merchants, "month")
        .withColumn("fraud_rank", rank)
        .filter(col("fraud_rank") <= k)
        .drop("merchant_id")
        .orderBy("month", "fraud_rank")
    )


def global_top_merchants(
    transactions: DataFrame, merchants: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top ``k`` merchants by all-time net fraud amount."""
    totals = _aggregate_fraud_by_merchant(transactions, merchants)
    return rank_top_n(totals, _fraud_amount_order(), k, "fraud_rank").select(
        "fraud_rank", *totals.columns
    )


def fraud_by_state(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return all-time transaction count and fraud count, net amount and rate per merchant state."""
    return _aggregate_fraud_totals(
        transactions, {"merchant_id": merchants}, ["merchant_state"]
    )


def fraud_by_category(
    transactions: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return fraud totals per category code. Codes that share a description are not merged."""
    totals = _aggregate_fraud_totals(transactions, {"merchant_id": merchants}, ["mcc"])
    return categories.join(totals, "mcc")


def refunds_by_category(
    transactions: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return refund and purchase totals for each category description with at least one refund."""
    totals = join_and_sum(
        transactions,
        {"merchant_id": merchants, "mcc": categories},
        ["category_description"],
        txn_count=lit(1),
        return_count=one_if(is_refund()),
        purchase_count=one_if(is_purchase()),
        refunded=amount_if(is_refund()),
        purchased=amount_if(is_purchase()),
    )
    return (
        totals.filter(col("return_count") > 0)
        .select(
            "category_description",
            "return_count",
            "purchase_count",
            col("refunded").cast(TOTAL_TYPE).alias("total_refund_amount"),
            col("purchased").cast(TOTAL_TYPE).alias("total_purchase_amount"),
            percent(col("return_count"), col("txn_count")).alias("return_rate_pct"),
        )
        .orderBy(desc("return_count"), "category_description")
    )


def merchant_risk_scorecard(
    transactions: DataFrame, merchants: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return card, refund and fraud counts and confirmed losses for each active merchant.

    ``category_lift`` is the merchant's fraud rate divided by its category's fraud rate, or null if
    the category has no fraud.
    """
    merchant_mccs = merchants.select("merchant_id", "mcc")
    confirmed_ids = materialize_if_large(confirmed_transaction_ids(alerts))
    merchant_stats = (
        flag_existing_keys(
            transactions, confirmed_ids, "transaction_id", "is_confirmed"
        )
        .groupBy("merchant_id")
        .agg(
            count("*").alias("txn_count"),
            count_distinct("card_id").alias("card_count"),
            count_if(is_refund()).alias("refund_count"),
            count_if("is_fraud").alias("fraud_count"),
            sum_amounts_or_zero(amount_if(col("is_confirmed"))).alias(
                "confirmed_amount"
            ),
        )
    )
    category_rates = join_and_sum(
        transactions,
        {"merchant_id": merchant_mccs},
        ["mcc"],
        txns=lit(1),
        fraud=one_if_fraud(),
    ).select("mcc", (col("fraud") / col("txns")).alias("category_rate"))
    scorecard = merchant_mccs.join(merchant_stats, "merchant_id")
    fraud_count = col("fraud_count")
    txn_count = col("txn_count")
    return lookup(
        scorecard, materialize_if_large(category_rates), "mcc", row_id="merchant_id"
    ).select(
        *scorecard.columns,
        percent(fraud_count, txn_count).alias("fraud_pct"),
        try_divide(fraud_count / txn_count, "category_rate").alias("category_lift"),
    )


def _fraud_amount_order() -> list[Column]:
    return [desc("fraud_dollar_amount"), asc("merchant_id")]


def _aggregate_fraud_by_merchant(
    transactions: DataFrame, merchants: DataFrame, *group_by: str
) -> DataFrame:
    return (
        transactions.filter("is_fraud")
        .groupBy(*group_by, "merchant_id")
        .agg(
            count("*").alias("fraud_txn_count"),
            F.sum("amount").alias("fraud_dollar_amount"),
        )
        .join(merchants, "merchant_id")
        .select(
            *group_by,
            "merchant_id",
            "merchant_name",
            "merchant_state",
            "fraud_txn_count",
            "fraud_dollar_amount",
        )
    )


def _aggregate_fraud_totals(
    transactions: DataFrame, tables: dict[str, DataFrame], group_by: list[str]
) -> DataFrame:
    totals = join_and_sum(
        transactions,
        tables,
        group_by,
        txn_count=lit(1),
        fraud_count=one_if_fraud(),
        fraud_amount=amount_if_fraud(),
    )
    return totals.withColumns(
        {
            "fraud_amount": coalesce_zero("fraud_amount").cast(TOTAL_TYPE),
            "fraud_pct": percent(col("fraud_count"), col("txn_count")),
        }
    )
