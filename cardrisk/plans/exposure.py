"""Plans that report the card issuer's loss exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import exposure
from cardrisk.sources.store import Snapshot


def fraud_after_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly fraud losses on cards with a prior alert and with a prior confirmed alert."""
    snapshot = Snapshot.open(spark, data_dir)
    return exposure.fraud_after_warning(snapshot.transactions, snapshot.alerts)


def over_limit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a credit card's net spend exceeded its limit."""
    snapshot = Snapshot.open(spark, data_dir)
    return exposure.over_limit_months(snapshot.transactions, snapshot.cards)


def expired_card_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards with purchases after their expiration date."""
    snapshot = Snapshot.open(spark, data_dir)
    return exposure.expired_card_use(snapshot.transactions, snapshot.cards)
