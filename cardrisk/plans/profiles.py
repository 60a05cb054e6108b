"""Profiles of the transaction table for capacity planning and exploratory analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import profiles
from cardrisk.sources.store import Snapshot


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction skew for each candidate shard key."""
    snapshot = Snapshot.open(spark, data_dir)
    return profiles.key_skew_profile(
        snapshot.transactions, snapshot.cards, snapshot.merchants
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per month and merchant state, with subtotals."""
    snapshot = Snapshot.open(spark, data_dir)
    return profiles.approx_active_cards(snapshot.transactions, snapshot.merchants)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount percentiles by category and fraud label."""
    snapshot = Snapshot.open(spark, data_dir)
    return profiles.approx_amount_percentiles(snapshot.transactions, snapshot.merchants)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: cards and merchants with enough transactions to overload a shard."""
    return profiles.approx_hot_keys(Snapshot.open(spark, data_dir).transactions)
