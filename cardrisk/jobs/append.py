"""Insert new transactions into a store, enforcing its constraints and opening their alerts."""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from cardrisk.functions.clock import month_start
from cardrisk.jobs.alerts import last_alert_id, open_alerts
from cardrisk.jobs.derived import begin_incremental_refresh
from cardrisk.jobs.months import MONTH_PARTITION, RETIRED_IDS
from cardrisk.jobs.reruns import is_all_new, filter_unlogged
from cardrisk.operators.admission import ACCEPTED, check_feed, classify_feed_rows
from cardrisk.operators.expansion import generate_shifted_copies
from cardrisk.operators.id_blocks import BLOCK_COLUMNS, to_id_blocks, pack
from cardrisk.operators.joins import key_range_filter
from cardrisk.operators.quality import conform_to_schema
from cardrisk.schema import FEED, TRANSACTIONS, TableSchema
from cardrisk.session import run_concurrently
from cardrisk.sources.store import Draft, Snapshot

REJECTED_TRANSACTIONS = TableSchema(
    "refused_transactions", {**FEED.columns, "outcome": "string"}
)
# Distinguishes redeliveries of accepted rows from rejections. Initially shares those rows' files.
INSERT_RECEIPTS = TableSchema(
    "insert_receipts", {"transaction_id": "bigint", "receipt": "bigint"}
)
USED_TRANSACTION_IDS = TableSchema("taken_transaction_ids", BLOCK_COLUMNS)

# Default arrival_no for batches without that column.
UNORDERED = -1

_REJECTED_PARTITION = "refused"


def append_transactions(
    draft: Draft, batch: DataFrame, frequent: bool = False
) -> DataFrame:
    """Append valid rows to their month partitions, open alerts, and log and return rejected rows.

    Feed rows are inserted in ``arrival_no`` order. A batch without that column is unordered, so
    distinct valid rows that share an ID are all rejected. Replaying rows changes no table or log.
    With ``frequent``, the job maintains a packed index of used IDs to avoid scanning the history.
    """
    if "arrival_no" not in batch.columns:
        batch = batch.withColumn("arrival_no", lit(UNORDERED))
    feed = conform_to_schema(batch, TRANSACTIONS, carry=["arrival_no"], lenient=True)
    feed = feed.withColumn("arrival_no", col("arrival_no").try_cast("bigint"))
    used_ids_df = _load_used_ids(draft) if frequent else None
    classified_df, all_new, _ = run_concurrently(
        draft.spark,
        partial(judge_inserts, draft, feed, used_ids_df),
        partial(is_all_new, draft, feed, "arrival_no"),
        partial(last_alert_id, draft),
    )
    month = when(
        col("outcome") == ACCEPTED, month_start("txn_timestamp").cast("string")
    )
    output_df = classified_df.withColumns(
        {
            "receipt": _receipt_hash(),
            MONTH_PARTITION: month.otherwise(_REJECTED_PARTITION),
        }
    )
    folders_by_partition = draft.write_partitions(
        TRANSACTIONS, output_df, MONTH_PARTITION
    )
    rejected_folders = folders_by_partition.pop(_REJECTED_PARTITION, [])
    accepted_folders = list(chain.from_iterable(folders_by_partition.values()))

    tasks = []
    if all_new:
        draft.add_folders(REJECTED_TRANSACTIONS, rejected_folders)
    elif rejected_folders:
        tasks.append(partial(_log_new_rejections, draft, rejected_folders))
    if accepted_folders:
        draft.add_folders(TRANSACTIONS, accepted_folders)
        draft.add_folders(INSERT_RECEIPTS, accepted_folders)
        tasks.append(
            partial(
                open_alerts,
                draft,
                draft.read_folders(FEED, accepted_folders),
                "arrival_no",
            )
        )
        if frequent:
            tasks.append(partial(_load_used_ids, draft))
    run_concurrently(draft.spark, *tasks)
    return draft.read_folders(REJECTED_TRANSACTIONS, rejected_folders)


def judge_inserts(
    store: Snapshot, feed: DataFrame, listed: DataFrame | None = None
) -> DataFrame:
    """Assign each insert an ``outcome``. Archived IDs and stored (or ``listed``) IDs count as used."""

    def get_used_ids() -> DataFrame:
        ids_df = listed
        if ids_df is None:
            ids_df = to_id_blocks(
                store.transactions.filter(key_range_filter(feed, "transaction_id"))
            )
        return (
            ids_df.union(store.read(RETIRED_IDS))
            if store.folders(RETIRED_IDS)
            else ids_df
        )

    validate_feed = partial(check_feed, feed, store.cards, store.merchants)
    return classify_feed_rows(
        *run_concurrently(store.spark, validate_feed, get_used_ids)
    )


def expand_transactions(draft: Draft, target: int) -> None:
    """Scale the transaction table to ``target`` rows with copies, opening alerts for fraud copies."""
    copies_df = generate_shifted_copies(draft.transactions, target)
    if not copies_df.isEmpty():
        open_alerts(draft, draft.append(TRANSACTIONS, copies_df))


def _receipt_hash() -> Column:
    """Hash all feed columns, including their null flags because ``xxhash64`` skips nulls."""
    return xxhash64(*FEED.columns, *map(isnull, FEED.columns))


def _log_new_rejections(draft: Draft, folders: list[str]) -> None:
    rejected_df = draft.read_folders(REJECTED_TRANSACTIONS, folders).withColumn(
        "receipt", _receipt_hash()
    )
    for log_table, columns in (
        (INSERT_RECEIPTS, INSERT_RECEIPTS.columns),
        (REJECTED_TRANSACTIONS, FEED.columns),
    ):
        rejected_df = filter_unlogged(
            rejected_df, draft.read(log_table), log_table.key, list(columns)
        )
    if not rejected_df.isEmpty():
        draft.append(REJECTED_TRANSACTIONS, rejected_df)


def _load_used_ids(draft: Draft) -> DataFrame:
    increment = begin_incremental_refresh(
        draft, USED_TRANSACTION_IDS, growing=[TRANSACTIONS]
    )
    if increment.folders(TRANSACTIONS):
        draft.append(USED_TRANSACTION_IDS, pack(to_id_blocks(increment.transactions)))
    return draft.read(USED_TRANSACTION_IDS)
