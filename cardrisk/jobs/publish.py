"""Publish reports and exports for downstream systems.

The target is a separate store. A rerun writes new folders and then atomically swaps the manifest,
so readers see either the previous version or the new one in full, never a mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardrisk.jobs.audit import require_tables
from cardrisk.jobs.live_views import get_monthly_summary
from cardrisk.operators import customers, merchants, summary, workload
from cardrisk.operators.joins import union_all
from cardrisk.schema import STORED_TABLES, TableSchema
from cardrisk.sources.positions import assign_row_numbers, with_origin
from cardrisk.sources.store import Draft, Snapshot, Store

REPORTS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "fraud_rate_change": lambda s: summary.fraud_rate_change(get_monthly_summary(s)),
    "top_fraud_merchants": lambda s: merchants.top_fraud_merchants(
        s.transactions, s.merchants
    ),
    "spend_spikes": lambda s: customers.spend_spikes(
        s.transactions, s.cards, s.cardholders
    ),
    "refunds_by_category": lambda s: merchants.refunds_by_category(
        s.transactions, s.merchants, s.categories
    ),
    "alert_workflow_report": lambda s: workload.alert_workflow_report(
        s.alerts, s.transactions
    ),
    "card_channel_risk": lambda s: customers.card_channel_risk(s.transactions, s.cards),
    "spend_income_top_decile": lambda s: customers.spend_income_top_decile(
        s.transactions, s.cards, s.cardholders
    ),
    "cross_state_fraud": lambda s: customers.cross_state_fraud(
        s.transactions, s.cards, s.cardholders, s.merchants
    ),
}

# The column summed for each report's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "fraud_rate_change": "txn_count",
    "top_fraud_merchants": "fraud_dollar_amount",
    "spend_spikes": "monthly_spend",
    "refunds_by_category": "total_refund_amount",
    "alert_workflow_report": "alert_count",
    "card_channel_risk": "total_txns",
    "spend_income_top_decile": "total_spend",
    "cross_state_fraud": "total_txns",
}

SUMMARY_EXPORT = TableSchema(
    "monthly_fraud_summary_json", summary.MONTHLY_SUMMARY.columns
)


def publish_report_pack(source: Snapshot, target: Store) -> DataFrame:
    """Write each report to its own folder; return row counts and control totals of the output.

    Reports run sequentially to limit driver memory. Each may broadcast up to three tables, which
    take many times their on-disk size on the driver, and a concurrent run would hold the
    broadcasts of all eight reports at once.
    """
    require_tables(source, *STORED_TABLES)
    with target.commit(reset=not target.exists()) as draft:
        return union_all(_publish_report(source, draft, name) for name in REPORTS)


def read_report(target: Store, name: str) -> DataFrame:
    """Read the latest version of a published report."""
    return target.spark.read.parquet(*target.snapshot().tables[name])


def export_summary_json(source: Snapshot, target: Store) -> str:
    """Export the monthly summary as JSON Lines, sorted by month and state, and return the folder.

    Amounts are written as exact decimal numbers, and a null state as an explicit null.
    """
    with target.commit(reset=not target.exists()) as draft:
        folder = draft.new_folder(SUMMARY_EXPORT)
        summary.sort_by_month_and_state(get_monthly_summary(source)).write.json(
            folder, ignoreNullFields=False
        )
        draft.set_folders(SUMMARY_EXPORT, [folder])
    return folder


def read_summary_json(target: Store) -> DataFrame:
    """Read the latest JSON export, adding each record's position as ``line_no``."""
    folders = target.snapshot().folders(SUMMARY_EXPORT)
    records = target.spark.read.json(
        folders, schema=SUMMARY_EXPORT.ddl, mode="FAILFAST"
    )
    return assign_row_numbers(with_origin(records), "line_no", start=1)


def _publish_report(source: Snapshot, draft: Draft, name: str) -> DataFrame:
    report = REPORTS[name](source)
    table = TableSchema(name, dict(report.dtypes))
    draft.replace(table, report)
    return draft.read(table).selectExpr(
        f"'{name}' AS report",
        "count(*) AS row_count",
        f"CAST(coalesce(sum({CONTROL_COLUMNS[name]}), 0) AS decimal(32,2)) AS control_total",
    )
