"""Fraud investigation queries: transaction histories, case reports and enriched transactions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    struct,
)

from cardrisk.functions.clock import micros_between, timestamp_ntz_literal
from cardrisk.operators.alerts import get_first_alerts, with_first_alerts
from cardrisk.operators.joins import (
    fits_broadcast,
    lookup,
    lookup_with_parent,
    semi_join,
    materialize_if_large,
    prefilter_lookup_table,
    top_n_with_matches,
)
from cardrisk.operators.ordering import (
    add_global_row_number,
    add_group_row_number,
    rank_top_n,
)
from cardrisk.schema import TRANSACTIONS

RECENT_WINDOW = timedelta(days=90)

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def busiest(transactions: DataFrame, key: str) -> int | None:
    """Return the most frequent value of ``key`` (the lowest on a tie), or None for empty input."""
    top_row = _most_frequent_key(transactions, key).first()
    return top_row and top_row.id


def recent_start(
    df: DataFrame, time_col: str = "txn_timestamp", lookback: timedelta = RECENT_WINDOW
) -> datetime:
    """Return the latest timestamp in ``df`` minus ``lookback``, regardless of the current date.

    For empty input the cutoff is irrelevant, so ``datetime.min`` is returned.
    """
    max_ts = df.agg(F.max(time_col)).first()[0] or datetime.min
    return max(max_ts, datetime.min + lookback) - lookback


def investigation_parameters(
    transactions: DataFrame, lookback: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Return one row with the busiest card and merchant, time range and recent window start."""
    top_card, top_merchant = (
        _most_frequent_key(transactions, key).select(struct("id", "txns")).scalar()
        for key in ("card_id", "merchant_id")
    )
    time_range = transactions.agg(
        F.min("txn_timestamp").alias("min_ts"), F.max("txn_timestamp").alias("max_ts")
    )
    return time_range.withColumns({"card": top_card, "merchant": top_merchant}).select(
        col("card.id").alias("card_id"),
        col("card.txns").alias("card_txns"),
        col("merchant.id").alias("merchant_id"),
        col("merchant.txns").alias("merchant_txns"),
        "min_ts",
        "max_ts",
        greatest("min_ts", col("max_ts") - lit(lookback)).alias("recent_start"),
    )


def card_history(
    transactions: DataFrame, merchants: DataFrame, card_id: int, n: int = 100
) -> DataFrame:
    """Return a card's latest ``n`` transactions that have a match in ``merchants``."""
    card_txns = transactions.filter(col("card_id") == card_id)
    return top_n_with_matches(
        card_txns,
        {"merchant_id": _select_merchant_details(merchants)},
        _latest_first(),
        n,
    ).select(
        "transaction_id",
        "txn_timestamp",
        "amount",
        "is_fraud",
        "merchant_name",
        "merchant_state",
    )


def merchant_history(
    transactions: DataFrame, merchant_id: int, n: int = 100
) -> DataFrame:
    """Return a merchant's latest ``n`` transactions."""
    return (
        transactions.filter(col("merchant_id") == merchant_id)
        .select("transaction_id", "txn_timestamp", "amount", "is_fraud", "card_id")
        .orderBy(*_latest_first())
        .limit(n)
    )


def recent_fraud(
    transactions: DataFrame,
    cards: DataFrame,
    merchants: DataFrame,
    since: datetime,
    n: int = 100,
) -> DataFrame:
    """Return the latest ``n`` fraud rows at or after ``since``, with customer and merchant."""
    fraud_txns = transactions.filter(
        col("is_fraud") & (col("txn_timestamp") >= timestamp_ntz_literal(since))
    )
    lookup_tables = {
        "card_id": cards.select("card_id", "customer_id"),
        "merchant_id": _select_merchant_details(merchants),
    }
    return top_n_with_matches(fraud_txns, lookup_tables, _latest_first(), n).select(
        "transaction_id",
        "txn_timestamp",
        "amount",
        "customer_id",
        "merchant_name",
        "merchant_state",
    )


def customer_history(
    transactions: DataFrame,
    cards: DataFrame,
    customer_id: int | None = None,
    n: int = 100,
) -> DataFrame:
    """Return the latest ``n`` transactions across all cards, for one customer or each customer.

    Spark applies the limit in each task before the shuffle, so high-volume customers don't cause
    skew.
    """
    card_owners = cards.select("card_id", "customer_id")
    if customer_id is not None:
        card_owners = materialize_if_large(
            card_owners.filter(col("customer_id") == customer_id)
        )
    if not fits_broadcast(card_owners):
        # A customer's top n is a subset of their cards' top n, and the join reuses this shuffle.
        transactions = _latest_n_per_key(transactions, "card_id", n)
    return _latest_n_per_key(
        transactions.join(card_owners, "card_id"), "customer_id", n
    ).select(
        "customer_id",
        "recency_rank",
        "transaction_id",
        "card_id",
        "merchant_id",
        "txn_timestamp",
        "amount",
        "is_fraud",
    )


def card_investigation(
    transactions: DataFrame,
    alerts: DataFrame,
    merchants: DataFrame,
    card_id: int | None = None,
) -> DataFrame:
    """Return numbered fraud transactions with merchant and first alert, for one or all cards."""
    fraud_txns = transactions.filter("is_fraud").drop(
        "use_chip", "is_fraud", "error_flag"
    )
    if card_id is not None:
        fraud_txns = materialize_if_large(fraud_txns.filter(col("card_id") == card_id))
        alerts = semi_join(alerts, fraud_txns, "transaction_id")
    with_merchants = lookup(
        fraud_txns, _select_merchant_details(merchants), "merchant_id", "left"
    )
    return (
        add_group_row_number(
            with_merchants, ["card_id"], ["txn_timestamp", "transaction_id"], "fraud_no"
        )
        .join(
            get_first_alerts(alerts, "alert_status", "reviewed_by"),
            "transaction_id",
            "left",
        )
        .select(
            "card_id",
            "fraud_no",
            "transaction_id",
            "txn_timestamp",
            "amount",
            "merchant_name",
            "merchant_state",
            "alert_id",
            "alert_status",
            "reviewed_by",
        )
    )


def card_dossier(
    transactions: DataFrame,
    cards: DataFrame,
    alerts: DataFrame,
    merchants: DataFrame,
    n: int | None = None,
) -> DataFrame:
    """Return one card's transactions with recency rank, customer, merchant and first alert.

    If ``n`` is given, only the latest ``n`` are returned. ``transactions``, ``cards`` and
    ``alerts`` must already be filtered to that card. Unmatched lookups yield nulls.
    """
    if n is None:
        ranked = add_global_row_number(transactions, _latest_first(), "recency_rank")
    else:
        ranked = rank_top_n(transactions, _latest_first(), n, "recency_rank")
    merchant_details = prefilter_lookup_table(
        _select_merchant_details(merchants), ranked, "merchant_id"
    )
    return (
        lookup(ranked, merchant_details, "merchant_id", "left")
        .join(get_first_alerts(alerts, "alert_status"), "transaction_id", "left")
        .select(
            col("recency_rank").cast("bigint"),
            *("transaction_id", "card_id", "txn_timestamp", "amount", "is_fraud"),
            cards.agg(F.min("customer_id")).scalar().alias("customer_id"),
            *("merchant_name", "merchant_state", "alert_id", "alert_status"),
        )
    )


def enriched_transactions(
    transactions: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    merchants: DataFrame,
    categories: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Return one row per transaction, with card, customer, merchant, category and first alert."""
    card_details = cards.select("card_id", "customer_id", "card_brand", "card_type")
    customer_details = cardholders.select(
        "customer_id", col("state").alias("customer_state"), "fico_score"
    )
    with_alerts = with_first_alerts(transactions, alerts, "alert_status")
    with_customers = lookup_with_parent(
        with_alerts, card_details, "card_id", customer_details, "customer_id"
    )
    merchant_details = merchants.select(
        "merchant_id", "merchant_name", "merchant_state", "mcc"
    )
    return lookup_with_parent(
        with_customers, merchant_details, "merchant_id", categories, "mcc"
    ).select(
        *TRANSACTIONS.columns,
        *("customer_id", "card_brand", "card_type", "customer_state", "fico_score"),
        *("merchant_name", "merchant_state", "mcc", "category_description"),
        *("alert_id", "alert_status"),
    )


def _most_frequent_key(transactions: DataFrame, key: str) -> DataFrame:
    counts = transactions.groupBy(col(key).alias("id")).agg(count("*").alias("txns"))
    return counts.orderBy(desc("txns"), "id").limit(1)


def _latest_first() -> list[Column]:
    return [desc("txn_timestamp"), asc("transaction_id")]


def _latest_n_per_key(transactions: DataFrame, key: str, n: int) -> DataFrame:
    """Return the latest ``n`` transactions per ``key``, with their ``recency_rank``.

    Spark only pushes the limit below the shuffle when ``n`` is within its window group limit
    threshold. For a larger ``n``, hot keys are split across partitions instead.
    """
    if n <= int(transactions.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = row_number().over(Window.partitionBy(key).orderBy(*_latest_first()))
        return transactions.withColumn("recency_rank", rank).filter(
            col("recency_rank") <= n
        )
    age = micros_between(col("txn_timestamp"), timestamp_ntz_literal(datetime.min))
    with_age = transactions.drop("recency_rank").withColumn("age", age)
    ranked = add_group_row_number(
        with_age, [key], ["age", "transaction_id"], "recency_rank"
    )
    latest_txns = ranked.filter(col("recency_rank") <= n)
    return latest_txns.withColumn("recency_rank", col("recency_rank").cast("int")).drop(
        "age"
    )


def _select_merchant_details(merchants: DataFrame) -> DataFrame:
    return merchants.select("merchant_id", "merchant_name", "merchant_state")
