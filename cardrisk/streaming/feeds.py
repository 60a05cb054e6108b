"""Streaming ingestion of transactions and analyst reviews into a store.

Each micro-batch runs the same job as a batch run and produces one commit. There is no watermark,
because the store accepts arbitrarily late data and holds all the state itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardrisk.jobs.alerts import apply_reviews
from cardrisk.jobs.append import append_transactions
from cardrisk.jobs.compact import merge_small_folders
from cardrisk.jobs.runs import update_runs
from cardrisk.models import fraud_score
from cardrisk.operators.alerts import fill_default_reviewer
from cardrisk.schema import TRANSACTIONS_WITH_ARRIVAL_NO
from cardrisk.sources.scratch import scratch_scope
from cardrisk.sources.store import Draft, Store

# A callback from ``jobs.live_views`` that runs after each batch, in the same commit.
RefreshCallback = Callable[[Draft], object]


def ingest_transactions(
    feed: DataFrame,
    store: Store,
    refresh: Sequence[RefreshCallback] = (),
    name: str = "transactions",
) -> DataStreamWriter:
    """Validate streamed inserts, append valid rows, open their alerts and quarantine the rest."""
    return commit_batches(
        feed, store, name, partial(append_transactions, frequent=True), refresh
    )


def score_transactions(
    feed: DataFrame,
    store: Store,
    refresh: Sequence[RefreshCallback] = (),
    name: str = "transactions",
) -> DataStreamWriter:
    """Like ``ingest_transactions``, but also store the saved model's score for each valid row."""

    def append_and_score(draft: Draft, batch_df: DataFrame) -> None:
        before = draft.copy()
        append_transactions(draft, batch_df, frequent=True)
        added = draft.since(before)
        if added.folders(TRANSACTIONS_WITH_ARRIVAL_NO):
            scored = fraud_score.score(draft, added.read(TRANSACTIONS_WITH_ARRIVAL_NO))
            draft.append(fraud_score.FRAUD_SCORES, scored)

    return commit_batches(feed, store, name, append_and_score, refresh)


def ingest_reviews(
    commands: DataFrame,
    store: Store,
    refresh: Sequence[RefreshCallback] = (),
    name: str = "reviews",
) -> DataStreamWriter:
    """Apply a stream of review form decisions. Across batches, an alert's first review wins."""
    return commit_batches(
        fill_default_reviewer(commands), store, name, apply_reviews, refresh
    )


def watch_bursts(
    transactions: DataFrame, store: Store, name: str = "bursts"
) -> DataStreamWriter:
    """Merge streamed transactions into the store's runs. Read them with ``get_current_bursts``."""
    return commit_batches(transactions, store, name, update_runs)


def commit_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    refresh: Sequence[RefreshCallback] = (),
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch to the store exactly once.

    The caller sets a trigger and starts it. The batch ID is committed with the batch's changes, so
    a batch replayed after a failure is detected and skipped. The checkpoint is kept in the store
    under ``name``, which must therefore be unique per stream. Each commit also compacts small
    folders so that they don't accumulate.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Key progress by query ID: a new checkpoint restarts batch IDs and gets a new query ID.
        progress_key = f"last_batch_of_{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        target_store = Store(spark, store.root)
        if batch_id <= target_store.snapshot().notes.get(progress_key, -1):
            return
        with scratch_scope(spark), target_store.commit() as draft:
            process_batch(draft, batch_df)
            for callback in refresh:
                callback(draft)
            merge_small_folders(draft)
            draft.notes[progress_key] = batch_id

    checkpoint = f"{store.root}/_streams/{name}"
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        commit_batch
    )
