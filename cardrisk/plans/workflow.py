"""Batch workflow: append the transaction feed, open alerts and apply analyst reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardrisk.jobs import append, live_views
from cardrisk.jobs.alerts import apply_reviews
from cardrisk.jobs.compact import compact
from cardrisk.jobs.lifecycle import run_alert_lifecycle
from cardrisk.operators import alerts
from cardrisk.operators.joins import union_all
from cardrisk.operators.summary import MONTHLY_SUMMARY
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import ALERTS, COMMANDS, FEED, TRANSACTIONS
from cardrisk.sources.scratch import scratch_scope
from cardrisk.sources.store import Snapshot
from cardrisk.sources.tables import read_table
from cardrisk.streaming.inbox import split_into_batches


def append_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each insert in the feed: accepted, or the rejection reason."""
    outcomes_df = append.judge_inserts(
        Snapshot.open(spark, data_dir), read_table(spark, data_dir, FEED)
    )
    return outcomes_df.select("arrival_no", "transaction_id", "outcome")


def append_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed and return the full transaction table with new rows flagged."""
    before, after = _append_feed(spark, data_dir)
    existing_df = before.transactions.withColumn("is_new", lit(False))
    return existing_df.union(
        after.since(before).transactions.withColumn("is_new", lit(True))
    )


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed and return the newly opened alerts."""
    before, after = _append_feed(spark, data_dir)
    return after.since(before).alerts


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each review command: applied, or the rejection reason.

    Reports outcomes for both direct submission and submission through the review form.
    """
    commands_df = read_table(spark, data_dir, COMMANDS)
    return alerts.review_outcomes(Snapshot.open(spark, data_dir).alerts, commands_df)


def review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the review commands and return the full alert table."""
    store = create_scratch_store(spark, data_dir)
    with store.commit() as staged:
        apply_reviews(staged, read_table(spark, data_dir, COMMANDS))
    return store.snapshot().alerts


def alert_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed, apply the form reviews, and return all alerts with transaction details."""
    input_dfs = (read_table(spark, data_dir, table) for table in (FEED, COMMANDS))
    return run_alert_lifecycle(create_scratch_store(spark, data_dir), *input_dfs)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the feed and reviews in batches, compact, and return all transactions and alerts."""
    store = create_scratch_store(spark, data_dir)
    for table, order_column, num_batches, job in (
        (FEED, "arrival_no", 8, append.append_transactions),
        (COMMANDS, "command_ts", 4, apply_reviews),
    ):
        for batch_df in split_into_batches(
            read_table(spark, data_dir, table), order_column, num_batches
        ):
            with scratch_scope(spark), store.commit() as staged:
                job(staged, batch_df)
    with store.commit() as staged:
        compact(staged)
    compacted = store.snapshot()
    return union_all(
        compacted.read(table).select(
            lit(table.name).alias("table_name"), col(table.key).alias("row_id"), "*"
        )
        for table in (TRANSACTIONS, ALERTS)
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly summary, merge in the feed, and flag the refreshed months."""
    store = create_scratch_store(spark, data_dir)
    with store.commit() as staged:
        live_views.refresh_summary(staged)
    with store.commit() as staged:
        append.append_transactions(staged, read_table(spark, data_dir, FEED))
        refreshed_months = live_views.refresh_summary(staged)
    is_refreshed = col("month").cast("string").isin(refreshed_months)
    return store.snapshot().read(MONTHLY_SUMMARY).withColumn("refreshed", is_refreshed)


def _append_feed(spark: SparkSession, data_dir: str) -> tuple[Snapshot, Snapshot]:
    store = create_scratch_store(spark, data_dir)
    before = store.snapshot()
    with store.commit() as staged:
        append.append_transactions(staged, read_table(spark, data_dir, FEED))
    return before, store.snapshot()
