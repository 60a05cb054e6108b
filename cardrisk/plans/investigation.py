"""Transaction history and case detail queries for fraud investigations."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs.months import read_from_latest_months, read_recent_period
from cardrisk.operators import investigation
from cardrisk.sources.store import Snapshot


def investigation_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active card, the most active merchant and the recent time window."""
    return investigation.investigation_parameters(
        Snapshot.open(spark, data_dir).transactions
    )


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 transactions for the most active card."""
    snapshot = Snapshot.open(spark, data_dir)
    card_id = investigation.busiest(snapshot.transactions, "card_id")
    history_query = partial(
        investigation.card_history, merchants=snapshot.merchants, card_id=card_id
    )
    return read_from_latest_months(snapshot, history_query)


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 transactions for the most active merchant."""
    snapshot = Snapshot.open(spark, data_dir)
    merchant_id = investigation.busiest(snapshot.transactions, "merchant_id")
    return read_from_latest_months(
        snapshot, partial(investigation.merchant_history, merchant_id=merchant_id)
    )


def recent_fraud(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Return the latest 100 fraud transactions from ``since`` onward (default: last 90 days)."""
    snapshot = Snapshot.open(spark, data_dir)
    since, recent_df = read_recent_period(snapshot, since)
    return investigation.recent_fraud(
        recent_df, snapshot.cards, snapshot.merchants, since
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest 100 transactions across all their cards."""
    snapshot = Snapshot.open(spark, data_dir)
    return investigation.customer_history(snapshot.transactions, snapshot.cards)


def card_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each affected card's fraud transactions with merchant and alert details."""
    snapshot = Snapshot.open(spark, data_dir)
    return investigation.card_investigation(
        snapshot.transactions, snapshot.alerts, snapshot.merchants
    )


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every transaction, and register the result and the six tables as SQL views."""
    snapshot = Snapshot.open(spark, data_dir)
    snapshot.create_views()
    enriched_df = investigation.enriched_transactions(
        snapshot.transactions,
        snapshot.cards,
        snapshot.cardholders,
        snapshot.merchants,
        snapshot.categories,
        snapshot.alerts,
    )
    enriched_df.createOrReplaceTempView("enriched_transactions")
    return enriched_df
