"""Monitoring dashboard: KPIs, the latest monthly summaries and the alert queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_if, desc, lit

from cardrisk.functions.clock import timestamp_ntz_literal
from cardrisk.functions.exact import (
    sum_totals,
    sum_amounts_or_zero,
    coalesce_zero,
    percent,
)
from cardrisk.operators.alerts import is_open
from cardrisk.operators.joins import lookup, top_n_with_matches, union_all
from cardrisk.operators.ordering import rank_top_n
from cardrisk.operators.summary import get_latest_summary, monthly_fraud_summary
from cardrisk.schema import OPEN

QUEUE_COLUMNS = (
    "alert_id",
    "alert_status",
    "txn_timestamp",
    "amount",
    "merchant_name",
    "merchant_state",
    "customer_id",
)


def portfolio_kpis(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row with transaction, fraud and open alert counts, fraud rate and net volume.

    All values are zero for empty input.
    """
    totals = transactions.agg(
        count("*").alias("txns"),
        count_if("is_fraud").alias("fraud"),
        sum_amounts_or_zero("amount").alias("volume"),
    )
    return _select_kpis(totals, alerts.filter(is_open()).agg(count("*")).scalar())


def update_kpis(
    previous_kpis: DataFrame,
    transactions: DataFrame,
    alerts: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Add new transactions and alerts to ``previous_kpis``; each review closes one open alert."""
    totals = union_all([portfolio_kpis(transactions, alerts), previous_kpis]).agg(
        *(F.sum(name).alias(name) for name in ("txns", "fraud", "open_alerts")),
        sum_totals("volume").alias("volume"),
    )
    return _select_kpis(totals, col("open_alerts") - reviews.agg(count("*")).scalar())


def alert_queue(
    alerts: DataFrame,
    transactions: DataFrame,
    merchants: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
    n: int = 100,
) -> DataFrame:
    """Return the top ``n`` alerts, open first and then newest first, ranked in ``line_no``.

    Alerts with no matching transaction, merchant, card or customer are excluded before ranking.
    """
    queue = _build_queue(
        alerts, _build_lookup_tables(transactions, merchants, cards), cardholders, n
    )
    return queue.drop("created_at")


def alert_details(
    alerts: DataFrame, transactions: DataFrame, merchants: DataFrame, cards: DataFrame
) -> DataFrame:
    """Look up each alert's display details. Reviews never change them, so they can be stored."""
    details = alerts.select("alert_id", "transaction_id")
    for join_key, table in _build_lookup_tables(transactions, merchants, cards).items():
        details = lookup(details, table, join_key, row_id="alert_id")
    return details


def build_queue_from_details(
    alerts: DataFrame, details: DataFrame, cardholders: DataFrame, n: int = 100
) -> DataFrame:
    """Build ``alert_queue`` from stored ``alert_details``, keeping ``created_at``."""
    return _build_queue(alerts, {"alert_id": details}, cardholders, n)


def filter_queue_up_to(queue: DataFrame, cutoff_row: Row) -> DataFrame:
    """Keep the alerts that sort at or before ``cutoff_row`` in queue order."""
    created_at = col("created_at")
    cutoff_ts = timestamp_ntz_literal(cutoff_row.created_at)
    is_within_cutoff = (created_at > cutoff_ts) | (created_at == cutoff_ts) & (
        col("alert_id") <= cutoff_row.alert_id
    )
    return queue.filter(
        is_open() & is_within_cutoff
        if cutoff_row.alert_status == OPEN
        else is_open() | is_within_cutoff
    )


def rank_queue(queue: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` alerts in queue order, ranked in ``line_no``."""
    return rank_top_n(queue, _queue_order(), n, "line_no")


def open_alert_queue(
    alerts: DataFrame,
    transactions: DataFrame,
    merchants: DataFrame,
    cards: DataFrame,
    n: int = 100,
) -> DataFrame:
    """Return the ``n`` newest open alerts."""
    order_by = [desc("created_at"), asc("alert_id")]
    lookup_tables = _build_lookup_tables(transactions, merchants, cards)
    return top_n_with_matches(
        alerts.filter(is_open()), lookup_tables, order_by, n, "alert_id"
    ).select(
        "alert_id",
        "created_at",
        "transaction_id",
        "amount",
        "merchant_name",
        "customer_id",
    )


def dashboard_snapshot(
    transactions: DataFrame,
    alerts: DataFrame,
    merchants: DataFrame,
    cards: DataFrame,
    cardholders: DataFrame,
) -> DataFrame:
    """Union the kpis, monthly and alerts panels, with nulls for the columns a panel lacks."""
    kpis = portfolio_kpis(transactions, alerts).withColumn("line_no", lit(1))
    monthly = get_latest_summary(monthly_fraud_summary(transactions, merchants))
    panels = {
        "kpis": kpis.withColumnsRenamed(
            {"txns": "txn_count", "fraud": "fraud_count", "volume": "amount"}
        ),
        "monthly": monthly.withColumnRenamed("total_amount", "amount"),
        "alerts": alert_queue(alerts, transactions, merchants, cards, cardholders),
    }
    snapshot = union_all(
        df.withColumn("panel", lit(name)) for name, df in panels.items()
    )
    return snapshot.select(
        "panel",
        "line_no",
        "month",
        "merchant_state",
        "txn_count",
        "fraud_count",
        "fraud_pct",
        "amount",
        "open_alerts",
        "alert_id",
        "alert_status",
        "txn_timestamp",
        "merchant_name",
        "customer_id",
    )


def _build_lookup_tables(
    transactions: DataFrame, merchants: DataFrame, cards: DataFrame
) -> dict[str, DataFrame]:
    return {
        "transaction_id": transactions.select(
            "transaction_id", "card_id", "merchant_id", "txn_timestamp", "amount"
        ),
        "merchant_id": merchants.select(
            "merchant_id", "merchant_name", "merchant_state"
        ),
        "card_id": cards.select("card_id", "customer_id"),
    }


def _build_queue(
    alerts: DataFrame,
    lookup_tables: dict[str, DataFrame],
    cardholders: DataFrame,
    n: int,
) -> DataFrame:
    join_tables = {**lookup_tables, "customer_id": cardholders.select("customer_id")}
    top_alerts = top_n_with_matches(alerts, join_tables, _queue_order(), n, "alert_id")
    return rank_queue(top_alerts, n).select(*QUEUE_COLUMNS, "line_no", "created_at")


def _queue_order() -> list[Column]:
    return [is_open().desc(), desc("created_at"), asc("alert_id")]


def _select_kpis(totals: DataFrame, open_alert_count: Column) -> DataFrame:
    fraud_rate = coalesce_zero(percent(col("fraud"), col("txns"), places=1)).cast(
        "decimal(4,1)"
    )
    return totals.select(
        "txns",
        "fraud",
        fraud_rate.alias("fraud_pct"),
        "volume",
        open_alert_count.alias("open_alerts"),
    )
