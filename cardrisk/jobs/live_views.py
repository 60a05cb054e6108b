"""Materialized views that refresh incrementally, without rescanning the store's history.

Each refresh merges in only the rows its view has not processed yet. It does so in the same draft
that publishes the view, so a restarted job never double-counts.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cardrisk.jobs.derived import begin_incremental_refresh, is_up_to_date
from cardrisk.jobs.months import MONTH_PARTITION
from cardrisk.operators import dashboard, summary
from cardrisk.operators.joins import prefilter_lookup_table
from cardrisk.operators.summary import MONTHLY_SUMMARY
from cardrisk.schema import (
    ALERTS,
    AMOUNT_TYPE,
    CARDHOLDERS,
    CARDS,
    MERCHANTS,
    REVIEWS,
    TOTAL_TYPE,
    TRANSACTIONS,
    TableSchema,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.store import Draft, Snapshot, partitions, apply_alert_reviews

_HEAD_HAS_ALL_ALERTS_KEY = "queue_head_holds_all_alerts"
_ALERT_DETAIL_COLUMNS = {
    "txn_timestamp": "timestamp_ntz",
    "amount": AMOUNT_TYPE,
    "merchant_name": "string",
    "merchant_state": "string",
    "customer_id": "bigint",
}

LATEST_SUMMARY = TableSchema(
    "latest_monthly_summary", {**MONTHLY_SUMMARY.columns, "line_no": "int"}
)
ALERT_DETAILS = TableSchema(
    "alert_details", {"alert_id": "bigint", **_ALERT_DETAIL_COLUMNS}
)
ALERT_QUEUE = TableSchema(
    "alert_queue",
    {
        "alert_id": "bigint",
        "alert_status": "string",
        **_ALERT_DETAIL_COLUMNS,
        "line_no": "int",
    },
)
QUEUE_HEAD = TableSchema(
    "alert_queue_head", {**ALERT_QUEUE.columns, "created_at": "timestamp_ntz"}
)
KPIS = TableSchema(
    "portfolio_kpis",
    {
        "txns": "bigint",
        "fraud": "bigint",
        "fraud_pct": "decimal(4,1)",
        "volume": TOTAL_TYPE,
        "open_alerts": "bigint",
    },
)


def get_monthly_summary(snapshot: Snapshot) -> DataFrame:
    """Return the stored monthly summary, or compute it from the transactions if it is stale."""
    if is_up_to_date(snapshot, MONTHLY_SUMMARY):
        return snapshot.read(MONTHLY_SUMMARY)
    return summary.monthly_fraud_summary(snapshot.transactions, snapshot.merchants)


def refresh_summary(draft: Draft) -> list[str]:
    """Incrementally refresh the monthly summary and return the months that were rewritten."""
    delta = begin_incremental_refresh(
        draft, MONTHLY_SUMMARY, growing=[TRANSACTIONS], parents=[MERCHANTS]
    )
    if not delta.folders(TRANSACTIONS):
        return []
    existing = partitions(draft.folders(MONTHLY_SUMMARY), MONTH_PARTITION)
    delta_summary = summary.monthly_fraud_summary(delta.transactions, draft.merchants)
    merged = summary.merge_into_summary(draft.read(MONTHLY_SUMMARY), delta_summary)
    with_month = merged.withColumn(MONTH_PARTITION, col("month"))
    rewritten = draft.write_partitions(MONTHLY_SUMMARY, with_month, MONTH_PARTITION)
    draft.set_folders(
        MONTHLY_SUMMARY, chain.from_iterable((existing | rewritten).values())
    )
    return list(rewritten)


def refresh_latest_summary(draft: Draft) -> None:
    """Refresh the monthly summary, then rebuild the table of its latest rows."""
    refresh_summary(draft)
    draft.replace(
        LATEST_SUMMARY, summary.get_latest_summary(draft.read(MONTHLY_SUMMARY))
    )


def refresh_alert_details(draft: Draft) -> None:
    """Append the analyst-facing details for alerts on new transactions.

    An alert is committed with or before its transaction, so older transactions need not be read.
    """
    delta = begin_incremental_refresh(
        draft, ALERT_DETAILS, [ALERTS, TRANSACTIONS], parents=[MERCHANTS, CARDS]
    )
    if delta.folders(TRANSACTIONS):
        alert_keys = draft.alerts_as_opened.select("alert_id", "transaction_id")
        alerts = prefilter_lookup_table(
            alert_keys, delta.transactions, "transaction_id"
        )
        details = dashboard.alert_details(
            alerts, delta.transactions, draft.merchants, draft.cards
        )
        draft.append(ALERT_DETAILS, details)


def refresh_dashboard(draft: Draft, length: int = 100, reserve: int = 2000) -> None:
    """Refresh the KPIs and the queue of the top ``length`` alerts.

    Another ``reserve`` alerts are buffered to refill the queue as its alerts are closed.
    """
    steps = partial(_refresh_kpis, draft), partial(
        _refresh_queue, draft, length, reserve
    )
    run_concurrently(draft.spark, *steps)


def refresh_all(draft: Draft) -> None:
    """Refresh every materialized view in this module."""
    steps = (refresh_latest_summary, refresh_dashboard)
    run_concurrently(draft.spark, *(partial(step, draft) for step in steps))


def _refresh_kpis(draft: Draft) -> None:
    delta = begin_incremental_refresh(
        draft, KPIS, growing=[TRANSACTIONS, ALERTS, REVIEWS]
    )
    changes = delta.transactions, delta.alerts_as_opened, delta.read(REVIEWS)
    draft.replace(KPIS, dashboard.update_kpis(draft.read(KPIS), *changes))


def _refresh_queue(draft: Draft, length: int, reserve: int) -> None:
    """Refresh the queue from a longer stored head, scanning all alerts only to refill the head.

    An alert's priority can only drop. So the existing and new alerts that rank ahead of the head's
    previous last alert still form a correct prefix of the full queue.
    """
    refresh_alert_details(draft)
    delta = begin_incremental_refresh(
        draft, QUEUE_HEAD, [ALERTS, ALERT_DETAILS, REVIEWS], parents=[CARDHOLDERS]
    )
    capacity = length + reserve
    has_all_alerts = False
    head_count = 0
    if draft.folders(QUEUE_HEAD):
        head = draft.read(QUEUE_HEAD)
        has_all_alerts = draft.notes[_HEAD_HAS_ALL_ALERTS_KEY]
        queue = apply_alert_reviews(head, delta.read(REVIEWS))
        if delta.folders(ALERT_DETAILS):
            details = delta.read(ALERT_DETAILS)
            alerts = prefilter_lookup_table(draft.alerts, details, "alert_id")
            new_entries = dashboard.build_queue_from_details(
                alerts, details, draft.cardholders, capacity
            )
            queue = queue.unionByName(new_entries)
        if not has_all_alerts:
            queue = dashboard.filter_queue_up_to(
                queue, head.orderBy(desc("line_no")).first()
            )
        draft.replace(QUEUE_HEAD, dashboard.rank_queue(queue, capacity))
        head_count = draft.read(QUEUE_HEAD).count()
    if head_count < length and not has_all_alerts:
        sources = draft.alerts, draft.read(ALERT_DETAILS), draft.cardholders
        draft.replace(
            QUEUE_HEAD, dashboard.build_queue_from_details(*sources, capacity)
        )
        has_all_alerts = True
        head_count = draft.read(QUEUE_HEAD).count()
    draft.notes[_HEAD_HAS_ALL_ALERTS_KEY] = has_all_alerts and head_count < capacity
    draft.replace(ALERT_QUEUE, draft.read(QUEUE_HEAD).filter(col("line_no") <= length))
