"""Issuer loss exposure: fraud after an alert, over-limit spend and use of expired cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    last_day,
    lit,
    make_date,
    substring,
    to_date,
    when,
)

from cardrisk.functions.clock import month_start
from cardrisk.functions.exact import sum_amounts_or_zero, percent, rounded_ratio
from cardrisk.operators.joins import lookup, materialize_if_large
from cardrisk.operators.measures import amount_if, is_purchase
from cardrisk.schema import CONFIRMED

_EXPIRY_PATTERN = r"^(0[1-9]|1[0-2])/[1-9][0-9]{3}\z"


def fraud_after_warning(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Aggregate fraudulent purchases by month, broken down by the card's alert status at the time.

    A purchase is ``alerted`` if it comes after its card's first alert, and ``confirmed`` if it also
    comes after an analyst first confirmed one. These are the losses that blocking the card at
    either moment would have prevented.
    """
    txn_ts = col("txn_timestamp")
    confirmed_ts = when(col("alert_status") == CONFIRMED, col("reviewed_at"))
    card_alert_times = (
        lookup(alerts, transactions, "transaction_id", row_id="alert_id")
        .groupBy("card_id")
        .agg(
            F.min("created_at").alias("alerted_at"),
            F.min(confirmed_ts).alias("confirmed_at"),
        )
    )
    is_alerted = txn_ts > col("alerted_at")
    is_confirmed = is_alerted & (txn_ts > col("confirmed_at"))
    fraud_purchases = transactions.filter(col("is_fraud") & is_purchase())
    return (
        lookup(
            fraud_purchases, materialize_if_large(card_alert_times), "card_id", "left"
        )
        .groupBy(month_start(txn_ts).alias("month"))
        .agg(
            count("*").alias("fraud_count"),
            sum_amounts_or_zero("amount").alias("fraud_amount"),
            count_if(is_alerted).alias("alerted_count"),
            sum_amounts_or_zero(amount_if(is_alerted)).alias("alerted_amount"),
            count_if(is_confirmed).alias("confirmed_count"),
            sum_amounts_or_zero(amount_if(is_confirmed)).alias("confirmed_amount"),
        )
        .withColumn("alerted_pct", percent(col("alerted_amount"), col("fraud_amount")))
    )


def over_limit_months(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the months in which a credit card's net spend for that month exceeds its limit."""
    net_spend = col("net_spend")
    credit_limit = col("credit_limit")
    return (
        transactions.groupBy("card_id", month_start("txn_timestamp").alias("month"))
        .agg(
            sum_amounts_or_zero("amount").alias("net_spend"),
            count_if("is_fraud").alias("fraud_count"),
        )
        .join(
            cards.filter((col("card_type") == "Credit") & (credit_limit > 0)), "card_id"
        )
        .filter(net_spend > credit_limit)
        .select(
            *(
                "card_id",
                "customer_id",
                "month",
                "credit_limit",
                "net_spend",
                "fraud_count",
            ),
            rounded_ratio(net_spend, credit_limit, 2)
            .cast("decimal(24,2)")
            .alias("times_limit"),
        )
    )


def expired_card_use(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate each card's purchases after its expiry month, skipping expiries not in MM/YYYY."""
    expires = col("expires")
    expiry_month = make_date(substring(expires, 4, 4), substring(expires, 1, 2), lit(1))
    valid_through = when(expires.rlike(_EXPIRY_PATTERN), last_day(expiry_month))
    card_expiries = cards.select(
        "card_id", "customer_id", valid_through.alias("valid_through")
    )
    return (
        lookup(transactions.filter(is_purchase()), card_expiries, "card_id")
        .filter(to_date("txn_timestamp") > col("valid_through"))
        .groupBy(*card_expiries.columns)
        .agg(
            count("*").alias("purchases"),
            sum_amounts_or_zero("amount").alias("total_amount"),
            count_if("is_fraud").alias("fraud_count"),
            F.max("txn_timestamp").alias("last_use"),
        )
    )
