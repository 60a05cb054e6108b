"""Validate a store and repair its data quality violations."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cardrisk.errors import MissingInputError
from cardrisk.jobs.alerts import last_alert_id, open_alerts
from cardrisk.jobs.derived import mark_for_rebuild
from cardrisk.jobs.live_views import ALERT_DETAILS, get_monthly_summary
from cardrisk.jobs.months import repartition_by_month, get_folders_by_month
from cardrisk.operators import reconcile
from cardrisk.operators.joins import fits_broadcast, union_all
from cardrisk.operators.quality import with_quarantine_reason
from cardrisk.schema import (
    ALERTS,
    CARDS,
    MERCHANTS,
    REVIEWS,
    STORED_TABLES,
    TRANSACTIONS,
    TableSchema,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.store import UNCHECKED, Draft, Snapshot
from cardrisk.sources.tables import require_columns


def require_tables(snapshot: Snapshot, *tables: TableSchema) -> None:
    """Raise unless the tables' files exist and contain all declared columns.

    When read with the declared schema, a missing column would look like an all-null column.
    """

    def check_table(table: TableSchema) -> None:
        try:
            stored_df = snapshot.spark.read.parquet(*snapshot.folders(table))
        except AnalysisException as error:
            raise MissingInputError(f"table {table.name} cannot be read") from error
        require_columns(stored_df, table.columns, f"table {table.name}")

    run_concurrently(
        snapshot.spark,
        *(partial(check_table, t) for t in tables if snapshot.folders(t)),
    )


def validate_store(snapshot: Snapshot) -> DataFrame:
    """Return the result of each validation check without modifying the store."""
    require_tables(snapshot, TRANSACTIONS, ALERTS, CARDS, MERCHANTS)
    tables = snapshot.transactions, snapshot.alerts, snapshot.cards, snapshot.merchants
    return reconcile.validate(*tables, get_monthly_summary(snapshot))


def get_quarantine_table(table: TableSchema) -> TableSchema:
    """Return the schema for a table's quarantined rows, which adds a ``reason`` column."""
    return TableSchema(
        f"quarantined_{table.name}", {**table.columns, "reason": "string"}
    )


def quarantine_and_repair(draft: Draft) -> DataFrame:
    """Quarantine invalid rows and their dependent rows, then open any missing alerts.

    Returns the actions taken as ``table_name, row_id, action``. Valid tables keep their files.
    """
    before = draft.copy()
    # Record the last alert ID before quarantining alerts, so that their IDs aren't reused.
    last_alert_id(draft)
    pending = list(STORED_TABLES)
    while pending:
        ready = [table for table in pending if not set(table.parents) & set(pending)]
        run_concurrently(
            draft.spark,
            *(partial(_quarantine_invalid_rows, draft, table) for table in ready),
        )
        pending = [table for table in pending if table not in ready]
    draft.notes.pop(UNCHECKED, None)
    if get_folders_by_month(before) and not get_folders_by_month(draft):
        repartition_by_month(draft)

    cleaned = draft.copy()
    open_alerts(draft, draft.transactions)
    quarantine_changes = cleaned.since(before)
    alert_changes = draft.since(cleaned)
    if alert_changes.folders(ALERTS):
        # These alerts are added after their transactions, so an incremental refresh would miss them.
        mark_for_rebuild(draft, ALERT_DETAILS)
    action_dfs = [
        _build_action_rows(
            table, quarantine_changes.read(get_quarantine_table(table)), col("reason")
        )
        for table in STORED_TABLES
    ]
    return union_all(
        [
            *action_dfs,
            _build_action_rows(TRANSACTIONS, alert_changes.alerts, lit("alert_opened")),
        ]
    )


def _build_action_rows(table: TableSchema, df: DataFrame, action: Column) -> DataFrame:
    return df.select(lit(table.name), table.key, action).toDF(
        "table_name", "row_id", "action"
    )


def _quarantine_invalid_rows(draft: Draft, table: TableSchema) -> None:
    valid_parents = {parent: draft.read(parent) for parent in table.parents}
    df = draft.read(table)
    validated_df = with_quarantine_reason(table, df, valid_parents)
    is_valid = col("reason").isNull()
    valid_folders, invalid_folders = draft.write_split(
        table, validated_df, is_valid, is_large=not fits_broadcast(df)
    )
    if invalid_folders:
        draft.set_folders(table, valid_folders)
        draft.add_folders(get_quarantine_table(table), invalid_folders)
        if table is ALERTS:
            draft.set_folders(REVIEWS, [])
