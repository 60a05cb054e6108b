"""Partition transactions by month, read them by time range, and archive old partitions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardrisk.functions.clock import timestamp_ntz_literal, month_start
from cardrisk.jobs.alerts import last_alert_id
from cardrisk.jobs.derived import swap_folders
from cardrisk.operators.id_blocks import BLOCK_COLUMNS, to_id_blocks, pack
from cardrisk.operators.investigation import recent_start
from cardrisk.operators.joins import flag_existing_keys, prefilter_lookup_table
from cardrisk.schema import (
    ALERTS,
    TRANSACTIONS_WITH_ARRIVAL_NO,
    REVIEWS,
    TRANSACTIONS,
    TableSchema,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import materialize
from cardrisk.sources.store import Draft, Snapshot, Store, partitions

MONTH_PARTITION = "txn_month"

# Ids of archived transactions, which inserts must not reuse.
RETIRED_IDS = TableSchema("retired_transaction_ids", BLOCK_COLUMNS)


def get_folders_by_month(snapshot: Snapshot) -> dict[date, list[str]]:
    """Return the transaction folders for each month, excluding unpartitioned folders."""
    folders_by_month = partitions(snapshot.folders(TRANSACTIONS), MONTH_PARTITION)
    return {
        date.fromisoformat(month): folders
        for month, folders in folders_by_month.items()
        if month
    }


def append_by_month(draft: Draft, transactions: DataFrame) -> DataFrame:
    """Append transactions to their monthly partitions and return them as read back from storage."""
    folders = _write_month_partitions(draft, _arranged(transactions))
    draft.add_folders(TRANSACTIONS, folders)
    return draft.read_folders(TRANSACTIONS, folders)


def repartition_by_month(draft: Draft) -> None:
    """Move all unpartitioned transactions into monthly partitions."""
    if unpartitioned := _unpartitioned_folders(draft):
        rearrange(draft, unpartitioned)


def rearrange(draft: Draft, folders: list[str]) -> None:
    """Rewrite the given transaction folders as one folder per month."""
    clustered = _arranged(draft.read_folders(TRANSACTIONS_WITH_ARRIVAL_NO, folders))
    swap_folders(
        draft, TRANSACTIONS, folders, _write_month_partitions(draft, clustered)
    )


def transactions_between(
    snapshot: Snapshot, start: datetime, end: datetime
) -> DataFrame:
    """Return transactions in ``[start, end)``. Other months are pruned before file listing."""
    first_month = start.date().replace(day=1)
    last_day = (end - timedelta.resolution).date()
    by_month = get_folders_by_month(snapshot)
    folders = [
        folder
        for month in by_month
        if first_month <= month <= last_day
        for folder in by_month[month]
    ]
    df = snapshot.read_folders(TRANSACTIONS, folders + _unpartitioned_folders(snapshot))
    txn_time = col("txn_timestamp")
    return df.filter(
        (txn_time >= timestamp_ntz_literal(start))
        & (txn_time < timestamp_ntz_literal(end))
    )


def read_recent_period(
    snapshot: Snapshot, since: datetime | None = None
) -> tuple[datetime, DataFrame]:
    """Return the period's start time and the transactions from ``since`` onwards.

    Defaults to the last 90 days of data. Older partitions are not read.
    """
    if since is None:
        by_month = get_folders_by_month(snapshot)
        latest_folders = _unpartitioned_folders(snapshot) + (
            by_month[max(by_month)] if by_month else []
        )
        since = recent_start(snapshot.read_folders(TRANSACTIONS, latest_folders))
    return since, transactions_between(snapshot, since, datetime.max)


def read_from_latest_months(
    snapshot: Snapshot, query: Callable[[DataFrame], DataFrame], n: int = 100
) -> DataFrame:
    """Run a ``query`` for the latest ``n`` matching rows, reading only as many months as needed.

    The lookback starts at the latest month and quadruples until the query returns enough rows.
    """
    month_starts = sorted(get_folders_by_month(snapshot), reverse=True)
    lookback_months = 1
    while lookback_months < len(month_starts):
        since = datetime.combine(month_starts[lookback_months - 1], datetime.min.time())
        result = query(transactions_between(snapshot, since, datetime.max))
        if result.count() >= n:
            return result
        lookback_months *= 4
    return query(snapshot.transactions)


def archive_old_months(live: Store, archive: Store, keep: int = 12) -> list[date]:
    """Move all but the last ``keep`` calendar months, with their alerts, to an archive store.

    The archive is committed first and its writes are idempotent, so a run interrupted between the
    two commits loses no data and can be retried. Returns the months that were moved.
    """
    if keep < 1:
        raise ValueError("at least the latest month stays live")
    with live.commit() as draft:
        repartition_by_month(draft)
        by_month = get_folders_by_month(draft)
        latest_month_no = max(map(_month_number, by_month), default=0)
        expired_months = sorted(
            month
            for month in by_month
            if _month_number(month) <= latest_month_no - keep
        )
        if expired_months:
            _move_months(draft, archive, expired_months)
    return expired_months


def _move_months(draft: Draft, archive: Store, expired_months: list[date]) -> None:
    by_month = get_folders_by_month(draft)
    expired_folders = [folder for month in expired_months for folder in by_month[month]]
    transactions = draft.read_folders(TRANSACTIONS_WITH_ARRIVAL_NO, expired_folders)
    alerted_ids = prefilter_lookup_table(
        transactions.select("transaction_id"), draft.alerts, "transaction_id"
    )
    alerts = materialize(
        flag_existing_keys(
            draft.alerts, alerted_ids, "transaction_id", "is_old", "alert_id"
        )
    )
    # Record the highest alert id before removing alerts, so that their ids are not reused.
    last_alert_id(draft)
    with archive.commit(reset=not archive.exists()) as archive_draft:
        run_concurrently(
            draft.spark,
            partial(_archive_transactions, archive_draft, transactions, expired_months),
            partial(_archive_alerts, archive_draft, alerts.filter("is_old")),
            partial(draft.replace, ALERTS, alerts.filter("NOT is_old")),
            partial(draft.append, RETIRED_IDS, pack(to_id_blocks(transactions))),
        )
    draft.set_folders(
        TRANSACTIONS,
        (f for f in draft.folders(TRANSACTIONS) if f not in expired_folders),
    )
    draft.set_folders(REVIEWS, [])


def _archive_transactions(
    shelf: Draft, transactions: DataFrame, months: list[date]
) -> None:
    archived_by_month = get_folders_by_month(shelf)
    archived_folders = [
        folder for month in months for folder in archived_by_month.get(month, ())
    ]
    if archived_folders:
        archived = shelf.read_folders(TRANSACTIONS, archived_folders)
        transactions = transactions.join(archived, "transaction_id", "left_anti")
    with_month = transactions.withColumn(MONTH_PARTITION, month_start("txn_timestamp"))
    shelf.add_folders(TRANSACTIONS, _write_month_partitions(shelf, with_month))


def _archive_alerts(shelf: Draft, alerts: DataFrame) -> None:
    """Upsert alerts, since those archived by an interrupted run may have been reviewed since."""
    if shelf.alerts.join(alerts, "alert_id", "left_semi").isEmpty():
        shelf.append(ALERTS, alerts)
    else:
        unchanged = shelf.alerts.join(alerts, "alert_id", "anti")
        shelf.replace(ALERTS, unchanged.unionByName(alerts.select(*unchanged.columns)))


def _arranged(transactions: DataFrame) -> DataFrame:
    """Rebalance by month to split large months across files; sort by card for data skipping."""
    return (
        transactions.withColumn(MONTH_PARTITION, month_start("txn_timestamp"))
        .hint("rebalance", MONTH_PARTITION)
        .sortWithinPartitions(MONTH_PARTITION, "card_id")
    )


def _write_month_partitions(draft: Draft, df: DataFrame) -> list[str]:
    folders_by_month = draft.write_partitions(TRANSACTIONS, df, MONTH_PARTITION)
    return list(chain.from_iterable(folders_by_month.values()))


def _unpartitioned_folders(snapshot: Snapshot) -> list[str]:
    return partitions(snapshot.folders(TRANSACTIONS), MONTH_PARTITION)[None]


def _month_number(month: date) -> int:
    return month.year * 12 + month.month
