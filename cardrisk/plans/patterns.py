"""Detect suspicious patterns in per-card transaction sequences and the card-merchant graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import network, patterns, velocity
from cardrisk.sources.store import Snapshot


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's activity over the preceding 1 and 24 hours."""
    return velocity.card_velocity(Snapshot.open(spark, data_dir).transactions)


def rapid_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card-present purchases in two states within an hour, a sign of a cloned card."""
    snapshot = Snapshot.open(spark, data_dir)
    return patterns.rapid_state_changes(snapshot.transactions, snapshot.merchants)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases stored twice under different ids."""
    return patterns.double_charges(Snapshot.open(spark, data_dir).transactions)


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large purchases made within an hour after a small, possible card-testing charge."""
    return patterns.card_testing(Snapshot.open(spark, data_dir).transactions)


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase, if any."""
    return patterns.match_refunds(Snapshot.open(spark, data_dir).transactions)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where multiple cards were used in the 30 days before their first fraud."""
    return patterns.common_purchase_points(Snapshot.open(spark, data_dir).transactions)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into connected components, linked by fraud at shared merchants."""
    return network.fraud_rings(Snapshot.open(spark, data_dir).transactions)


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card and merchant by propagating risk from cards with confirmed fraud."""
    snapshot = Snapshot.open(spark, data_dir)
    return network.fraud_risk_propagation(snapshot.transactions, snapshot.alerts)
