"""Plans for the monitoring dashboard and its individual panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs.live_views import get_monthly_summary
from cardrisk.operators import dashboard, summary
from cardrisk.sources.store import Snapshot


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio KPIs: transactions, fraud, net volume and open alerts."""
    snapshot = Snapshot.open(spark, data_dir)
    return dashboard.portfolio_kpis(snapshot.transactions, snapshot.alerts)


def latest_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 month and state groups by latest month, then transaction count."""
    return summary.get_latest_summary(
        get_monthly_summary(Snapshot.open(spark, data_dir))
    ).drop("line_no")


def alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 alerts, open ones first, with transaction, merchant and customer details."""
    snapshot = Snapshot.open(spark, data_dir)
    return dashboard.alert_queue(
        snapshot.alerts,
        snapshot.transactions,
        snapshot.merchants,
        snapshot.cards,
        snapshot.cardholders,
    ).drop("line_no")


def open_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent alerts awaiting analyst review."""
    snapshot = Snapshot.open(spark, data_dir)
    return dashboard.open_alert_queue(
        snapshot.alerts, snapshot.transactions, snapshot.merchants, snapshot.cards
    )


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three panels in one run, with one row per displayed line."""
    snapshot = Snapshot.open(spark, data_dir)
    return dashboard.dashboard_snapshot(
        snapshot.transactions,
        snapshot.alerts,
        snapshot.merchants,
        snapshot.cards,
        snapshot.cardholders,
    )
