"""Compact the small folders created by frequent commits, without changing the data."""

from __future__ import annotations

import logging
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from cardrisk.errors import InputRejectedError
from cardrisk.jobs.alerts import COMMAND_LOG
from cardrisk.jobs.append import (
    INSERT_RECEIPTS,
    REJECTED_TRANSACTIONS,
    USED_TRANSACTION_IDS,
)
from cardrisk.jobs.derived import commit_merged_reviews, swap_folders
from cardrisk.jobs.live_views import ALERT_DETAILS
from cardrisk.jobs.months import MONTH_PARTITION, rearrange
from cardrisk.jobs.runs import RUN_CHANGES, net_changes
from cardrisk.models.fraud_score import FRAUD_SCORES
from cardrisk.operators.id_blocks import pack
from cardrisk.schema import (
    ALERTS,
    TRANSACTIONS_WITH_ARRIVAL_NO,
    REVIEWS,
    TRANSACTIONS,
    TableSchema,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.files import HadoopFileSystem
from cardrisk.sources.store import Draft, Snapshot, partitions

log = logging.getLogger(__name__)

# A stream merges a table's latest folders once there are this many, each below this size.
MAX_SMALL_FOLDERS = 16
_SMALL_FOLDER_BYTES = 128 << 20

# Functions that reduce a table to an equivalent, smaller representation.
_COMPACTORS = {USED_TRANSACTION_IDS: pack, RUN_CHANGES: net_changes}
_LOG_TABLES = (
    ALERT_DETAILS,
    COMMAND_LOG,
    FRAUD_SCORES,
    INSERT_RECEIPTS,
    REJECTED_TRANSACTIONS,
    *_COMPACTORS,
)


class CompactionResult(NamedTuple):
    """Row and file counts for one table before and after compaction."""

    table_name: str
    rows_before: int
    rows_after: int
    files_before: int
    files_after: int


def compact(draft: Draft) -> list[CompactionResult]:
    """Compact each log and month partition into one folder, and merge reviews into the alerts.

    All rewritten rows are compared before and after by count and checksum. On a mismatch, the job
    raises so that nothing is committed.
    """
    before = draft.copy()
    folders_by_month = partitions(draft.folders(TRANSACTIONS), MONTH_PARTITION)
    fragmented = [
        f
        for month, folders in folders_by_month.items()
        if month is None or len(folders) > 1
        for f in folders
    ]
    log_tables = (table for table in _LOG_TABLES if len(draft.folders(table)) > 1)
    tasks = {
        table: partial(_merge_folders, draft, table, draft.folders(table))
        for table in log_tables
    }
    if fragmented:
        tasks[TRANSACTIONS_WITH_ARRIVAL_NO] = partial(rearrange, draft, fragmented)
    run_concurrently(draft.spark, *tasks.values())
    rewritten = list(tasks)
    if len(draft.folders(ALERTS)) > 1 or draft.folders(REVIEWS):
        commit_merged_reviews(
            draft, [draft.write(ALERTS, draft.alerts.orderBy("alert_id"))]
        )
        rewritten.append(ALERTS)
    return run_concurrently(
        draft.spark,
        *(partial(_summarize_compaction, before, draft, t) for t in rewritten),
    )


def merge_small_folders(draft: Draft, most: int = MAX_SMALL_FOLDERS) -> None:
    """Merge the latest folders of each log or month partition once ``most`` small ones accumulate.

    The cost is bounded regardless of store size, so a stream can run this after every micro-batch.
    """

    def get_small_tail(folders: list[str]) -> list[str]:
        tail = folders[-most:]
        sizes = (HadoopFileSystem(draft.spark, folder).size(folder) for folder in tail)
        return tail if len(tail) == most and max(sizes) < _SMALL_FOLDER_BYTES else []

    tails = {
        table: get_small_tail(draft.folders(table))
        for table in (ALERTS, REVIEWS, *_LOG_TABLES)
    }
    tasks = [
        partial(_merge_folders, draft, table, tail)
        for table, tail in tails.items()
        if tail
    ]
    folders_by_month = partitions(draft.folders(TRANSACTIONS), MONTH_PARTITION)
    if folders_to_merge := list(
        chain.from_iterable(map(get_small_tail, folders_by_month.values()))
    ):
        tasks.append(partial(rearrange, draft, folders_to_merge))
    run_concurrently(draft.spark, *tasks)


def _merge_folders(draft: Draft, table: TableSchema, folders: list[str]) -> None:
    """Merge folders into one, sorted by lookup key so that lookups of recent rows skip old files."""
    merged_df = _compact_rows(table, draft.read_folders(table, folders))
    sort_column = "last_day" if table is RUN_CHANGES else table.key
    swap_folders(
        draft, table, folders, [draft.write(table, merged_df.orderBy(sort_column))]
    )


def _compact_rows(table: TableSchema, df: DataFrame) -> DataFrame:
    return _COMPACTORS[table](df) if table in _COMPACTORS else df


def _summarize_compaction(
    before: Snapshot, after: Snapshot, table: TableSchema
) -> CompactionResult:
    def compute_checksum(snapshot: Snapshot) -> tuple:
        row_hash = xxhash64(*table.columns, *map(isnull, table.columns))
        df = _compact_rows(table, snapshot.read(table))
        return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first())

    if compute_checksum(before.since(after)) != compute_checksum(after.since(before)):
        raise InputRejectedError(f"compaction would change rows of {table.name}")
    before_df = before.read(table)
    after_df = after.read(table)
    file_counts = len(before_df.inputFiles()), len(after_df.inputFiles())
    result = CompactionResult(
        table.name, before_df.count(), after_df.count(), *file_counts
    )
    log.info(
        "%s: %d rows before and %d after, in %d files before and %d after", *result
    )
    return result
