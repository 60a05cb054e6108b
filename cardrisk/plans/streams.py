"""Run the streaming jobs on a replay of the recorded inputs, restarting after each micro-batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cardrisk.jobs import live_views, runs
from cardrisk.models import fraud_score
from cardrisk.operators.summary import MONTHLY_SUMMARY
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import (
    TRANSACTIONS_WITH_ARRIVAL_NO,
    COMMANDS,
    FEED,
    REVIEWS,
    TRANSACTIONS,
)
from cardrisk.sources.store import Snapshot, Store
from cardrisk.sources.tables import read_table
from cardrisk.streaming import feeds
from cardrisk.streaming.inbox import replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a store and return the appended transactions."""
    store = create_scratch_store(spark, data_dir)
    before = store.snapshot()
    _stream_feed(store, data_dir)
    return store.snapshot().since(before).read(TRANSACTIONS_WITH_ARRIVAL_NO)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the new alerts, enriched with merchant and customer details."""
    store = create_scratch_store(spark, data_dir)
    before = store.snapshot()
    _stream_feed(store, data_dir, live_views.refresh_alert_details)
    changes = store.snapshot().since(before)
    return changes.alerts.join(
        changes.read(live_views.ALERT_DETAILS), "alert_id"
    ).select(
        *("alert_id", "transaction_id", "alert_status", "created_at"),
        *("amount", "merchant_name", "merchant_state", "customer_id"),
    )


def stream_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review commands and return the review that closed each alert."""
    store = create_scratch_store(spark, data_dir)
    _stream_commands(store, data_dir)
    return store.snapshot().read(REVIEWS)


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly summary while streaming the feed and return its final version."""
    store = create_scratch_store(spark, data_dir)
    _stream_feed(store, data_dir, live_views.refresh_latest_summary)
    return _get_refreshed_snapshot(store, live_views.refresh_latest_summary).read(
        MONTHLY_SUMMARY
    )


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from both streams and return the final alert queue with its KPIs."""
    store = create_scratch_store(spark, data_dir)
    _stream_feed(store, data_dir, live_views.refresh_dashboard)
    _stream_commands(store, data_dir, live_views.refresh_dashboard)
    snapshot = _get_refreshed_snapshot(store, live_views.refresh_dashboard)
    kpis = snapshot.read(live_views.KPIS).select(struct("*")).scalar()
    return (
        snapshot.read(live_views.ALERT_QUEUE)
        .withColumn("figures", kpis)
        .select(
            col("line_no").alias("queue_no"),
            *("alert_id", "alert_status", "txn_timestamp", "amount", "merchant_name"),
            *("customer_id", "figures.*"),
        )
    )


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions in ID order and return the transaction bursts detected per card."""
    store = create_scratch_store(spark)
    transactions_df = Snapshot.open(spark, data_dir).transactions
    replay(
        transactions_df,
        TRANSACTIONS,
        "transaction_id",
        partial(feeds.watch_bursts, store=store),
    )
    return runs.get_current_bursts(store.snapshot())


def stream_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud model on stored transactions, then stream the feed and score new ones."""
    store = create_scratch_store(spark, data_dir)
    with store.commit() as staged:
        fraud_score.train(staged, staged.transactions)
    job = partial(feeds.score_transactions, store=store)
    replay(read_table(spark, data_dir, FEED), FEED, "arrival_no", job)
    return store.snapshot().read(fraud_score.FRAUD_SCORES)


def _get_refreshed_snapshot(store: Store, refresh: feeds.RefreshCallback) -> Snapshot:
    """Return the latest snapshot, first running ``refresh`` once if no micro-batch arrived."""
    if store.version() == 1:
        with store.commit() as staged:
            refresh(staged)
    return store.snapshot()


def _stream_feed(store: Store, data_dir: str, *refresh: feeds.RefreshCallback) -> None:
    job = partial(feeds.ingest_transactions, store=store, refresh=refresh)
    replay(read_table(store.spark, data_dir, FEED), FEED, "arrival_no", job)


def _stream_commands(
    store: Store, data_dir: str, *refresh: feeds.RefreshCallback
) -> None:
    job = partial(feeds.ingest_reviews, store=store, refresh=refresh)
    replay(read_table(store.spark, data_dir, COMMANDS), COMMANDS, "command_ts", job)
