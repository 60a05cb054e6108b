"""Incrementally maintain each card's sessions (runs) as transactions arrive out of order.

A late row may extend a session or merge two, so sessions are stored as a changelog. Each batch
retracts only the sessions within the session gap of its rows and adds the merged result. Readers
sum the changes to get the current state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date, unix_date

from cardrisk.operators import bursts
from cardrisk.operators.joins import compute_key_ranges
from cardrisk.schema import TableSchema
from cardrisk.sources.scratch import materialize
from cardrisk.sources.store import Draft, Snapshot

ADDED = 1
RETRACTED = -1

# Spark can skip Parquet row groups on a date column, but not on a timestamp_ntz column.
RUN_CHANGES = TableSchema(
    "card_run_changes",
    {
        **bursts.SESSION_COLUMNS,
        "first_day": "date",
        "last_day": "date",
        "change": "int",
    },
)


def update_runs(draft: Draft, transactions: DataFrame) -> None:
    """Merge a batch of transactions into the stored sessions."""
    sessions = bursts.merge_sessions(bursts.build_initial_sessions(transactions))
    if draft.folders(RUN_CHANGES):
        sessions = materialize(sessions)
        adjacent = bursts.find_adjacent_sessions(
            draft.read(RUN_CHANGES).filter(_date_overlap_filter(sessions)), sessions
        )
        retracted = draft.append(
            RUN_CHANGES, _to_change_rows(_active_runs(adjacent), lit(RETRACTED))
        )
        sessions = bursts.merge_sessions(
            sessions.unionByName(retracted.select(*bursts.SESSION_COLUMNS))
        )
    draft.append(RUN_CHANGES, _to_change_rows(sessions, lit(ADDED)))


def get_current_bursts(snapshot: Snapshot) -> DataFrame:
    """Return the bursts as of a snapshot. Shorter sessions are filtered out in the scan."""
    return _active_runs(snapshot.read(RUN_CHANGES).filter(bursts.is_burst()))


def net_changes(changes: DataFrame) -> DataFrame:
    """Compact a changelog segment, dropping sessions whose additions and retractions cancel out."""
    net_counts = _sum_changes(changes).filter("balance <> 0")
    return _to_change_rows(net_counts, col("balance").cast("int")).drop("balance")


def _date_overlap_filter(sessions: DataFrame) -> Column:
    """Build a predicate for stored sessions on days that ``sessions`` could extend into.

    A late row adds only its own days to the scan.
    """
    days = bursts.explode_session_days(sessions).select(unix_date("day").alias("day"))
    predicates = (
        f"last_day >= date_from_unix_date({first}) AND first_day <= date_from_unix_date({last})"
        for first, last in compute_key_ranges(days, "day", cell_bits=0)
    )
    return expr(" OR ".join(predicates) or "false")


def _to_change_rows(sessions: DataFrame, change: Column) -> DataFrame:
    date_columns = {
        "first_day": to_date("burst_start"),
        "last_day": to_date("burst_end"),
    }
    return sessions.withColumns({**date_columns, "change": change})


def _sum_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*bursts.SESSION_COLUMNS).agg(
        F.sum("change").alias("balance")
    )


def _active_runs(changes: DataFrame) -> DataFrame:
    return _sum_changes(changes).filter("balance > 0").drop("balance")
