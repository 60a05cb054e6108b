"""Data quality checks and repair for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs import audit
from cardrisk.jobs.live_views import get_monthly_summary
from cardrisk.operators import quality, reconcile
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import FEED, STORED_TABLES, TRANSACTIONS
from cardrisk.sources.store import Snapshot
from cardrisk.sources.tables import read_table


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that violate a range, allowed-value, length or review constraint."""
    return quality.check_rows(_read_stored_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored tables and conflicting IDs in the pending feed."""
    tables = _read_stored_tables(spark, data_dir)
    conflicts_df = quality.check_pending_ids(
        read_table(spark, data_dir, FEED), tables[TRANSACTIONS]
    )
    return quality.check_unique(tables).unionByName(conflicts_df)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows for all five foreign keys."""
    return quality.check_references(_read_stored_tables(spark, data_dir))


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fraud transaction has exactly one alert and other transactions have none."""
    snapshot = Snapshot.open(spark, data_dir)
    return reconcile.reconcile_alerts(snapshot.transactions, snapshot.alerts)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month of the fraud summary against the transaction table."""
    snapshot = Snapshot.open(spark, data_dir)
    return reconcile.reconcile_summary(
        snapshot.transactions, get_monthly_summary(snapshot)
    )


def validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation suite and return the result of each check."""
    return audit.validate_store(Snapshot.open(spark, data_dir))


def quarantine_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a store seeded from the input tables, listing quarantined rows and new alerts."""
    with create_scratch_store(spark, data_dir).commit() as draft:
        return audit.quarantine_and_repair(draft)


def _read_stored_tables(spark: SparkSession, data_dir: str) -> quality.Tables:
    snapshot = Snapshot.open(spark, data_dir)
    return {table: snapshot.read(table) for table in STORED_TABLES}
