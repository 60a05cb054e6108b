"""Storage layouts: monthly partitioning, sharding by card or customer, retention and scale-up."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from cardrisk.functions.clock import month_start
from cardrisk.functions.exact import sum_amounts_or_zero, coalesce_zero
from cardrisk.jobs import append, months, sharding
from cardrisk.operators.alerts import is_open
from cardrisk.operators.dashboard import open_alert_queue
from cardrisk.operators.investigation import busiest
from cardrisk.operators.joins import union_all
from cardrisk.plans.trial import create_scratch_store
from cardrisk.schema import ALERTS, CARDHOLDERS, CARDS, TRANSACTIONS
from cardrisk.sources.scratch import new_scratch_path
from cardrisk.sources.store import Snapshot


def partition_by_month(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 7, 1),
    end: datetime = datetime(2025, 8, 1),
) -> DataFrame:
    """Partition transactions by month and summarize each month, overall and within a time range."""
    store = create_scratch_store(spark, data_dir)
    with store.commit() as draft:
        months.repartition_by_month(draft)
    snapshot = store.snapshot()
    monthly_totals = snapshot.transactions.groupBy(_month()).agg(
        *_count_and_amount_aggregates(),
        F.min("txn_timestamp").alias("first_ts"),
        F.max("txn_timestamp").alias("last_ts"),
    )
    range_totals = (
        months.transactions_between(snapshot, start, end)
        .groupBy(_month())
        .agg(*_count_and_amount_aggregates("range_txns", "range_amount"))
    )
    return monthly_totals.join(range_totals, "month", "left").fillna(0)


def retire_old_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the last 12 months, and return monthly totals for both stores."""
    live_store = create_scratch_store(spark, data_dir)
    archive_store = create_scratch_store(spark)
    months.archive_old_months(live_store, archive_store)
    return _summarize_months(live_store.snapshot(), "live").union(
        _summarize_months(archive_store.snapshot(), "archive")
    )


def colocate_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard cards, transactions and alerts by card, and aggregate per card within each shard."""
    shards = _build_shards(spark, data_dir, sharding.colocate_by_card)
    txn_totals = shards.totals(TRANSACTIONS, *_count_and_amount_aggregates())
    alert_aggregates = F.count("*").alias("alert_count"), count_if(is_open()).alias(
        "open_alerts"
    )
    alert_counts = shards.totals(ALERTS, *alert_aggregates)
    activity = txn_totals.join(alert_counts, "card_id", "left")
    return (
        shards.read(CARDS)
        .join(activity, "card_id", "full")
        .select(
            "card_id",
            shards.shard_no().alias("shard"),
            "customer_id",
            *activity.columns[1:],
        )
        .fillna(0, activity.columns)
    )


def colocate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard four tables by customer, and aggregate per customer within each shard."""
    shards = _build_shards(spark, data_dir, sharding.colocate_by_customer)
    shard_key = shards.key
    card_counts = shards.totals(CARDS, F.count("*").alias("card_count"))
    txn_totals = shards.totals(TRANSACTIONS, *_count_and_amount_aggregates())
    alert_counts = shards.totals(ALERTS, F.count("*").alias("alert_count"))
    activity = card_counts.join(txn_totals, shard_key, "left").join(
        alert_counts, shard_key, "left"
    )
    return (
        shards.read(CARDHOLDERS)
        .join(activity, shard_key, "full")
        .select(
            shard_key, shards.shard_no().alias("shard"), "state", *activity.columns[1:]
        )
        .fillna(0, activity.columns)
    )


def sharded_card_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard by card, reopen, and look up the most active card and the latest open alert's card."""
    snapshot = Snapshot.open(spark, data_dir)
    shards_path = new_scratch_path(spark, "shards")
    sharding.colocate_by_card(snapshot, shards_path)
    latest_alert = open_alert_queue(
        snapshot.alerts, snapshot.transactions, snapshot.merchants, snapshot.cards, n=1
    ).first()
    alert_txn_df = snapshot.transactions.filter(
        col("transaction_id") == (latest_alert and latest_alert.transaction_id)
    )
    card_ids = {
        "busiest": busiest(snapshot.transactions, "card_id"),
        "queue_head": busiest(alert_txn_df, "card_id"),
    }
    shards = sharding.ShardedTables(spark, shards_path)
    return union_all(
        shards.card_dossier(card_id).select(lit(name).alias("lookup"), "*")
        for name, card_id in card_ids.items()
    )


def expand_transactions(
    spark: SparkSession, data_dir: str, factor: float = 2.5
) -> DataFrame:
    """Scale the transaction table to ``factor`` times its size by appending time-shifted copies."""
    store = create_scratch_store(spark, data_dir)
    with store.commit() as draft:
        append.expand_transactions(draft, int(factor * draft.transactions.count()))
    return store.snapshot().transactions


def _month() -> Column:
    return month_start("txn_timestamp").alias("month")


def _count_and_amount_aggregates(
    count: str = "txn_count", amount: str = "total_amount"
) -> list[Column]:
    return [F.count("*").alias(count), sum_amounts_or_zero("amount").alias(amount)]


def _summarize_months(snapshot: Snapshot, place: str) -> DataFrame:
    alert_counts = snapshot.alerts.groupBy("transaction_id").count()
    return (
        snapshot.transactions.join(alert_counts, "transaction_id", "left")
        .groupBy(_month(), lit(place).alias("place"))
        .agg(
            *_count_and_amount_aggregates(),
            coalesce_zero(F.sum("count")).alias("alert_count"),
        )
    )


def _build_shards(
    spark: SparkSession, data_dir: str, job: Callable[..., sharding.ShardedTables]
) -> sharding.ShardedTables:
    return job(Snapshot.open(spark, data_dir), new_scratch_path(spark, "shards"))
