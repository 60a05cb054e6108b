"""Analytical reports and the jobs that publish them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardrisk.jobs import publish
from cardrisk.jobs.live_views import get_monthly_summary
from cardrisk.jobs.months import read_recent_period
from cardrisk.operators import customers, merchants, summary, workload
from cardrisk.plans.trial import create_scratch_store
from cardrisk.sources.store import Snapshot


def monthly_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and fraud rate by month and merchant state.

    Also registers the result as a temp view with the same name as this function.
    """
    summary_df = _load_summary(spark, data_dir)
    summary_df.createOrReplaceTempView(summary.MONTHLY_SUMMARY.name)
    return summary_df


def fraud_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in fraud rate for each merchant state."""
    return summary.fraud_rate_change(_load_summary(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and fraud rate across all states."""
    return summary.monthly_trend(_load_summary(spark, data_dir))


def monthly_state_report(
    spark: SparkSession, data_dir: str, since: datetime | None = None
) -> DataFrame:
    """Return volume and fraud by month and state from ``since`` (default: the last 90 days)."""
    snapshot = Snapshot.open(spark, data_dir)
    since, recent_df = read_recent_period(snapshot, since)
    return summary.monthly_state_report(recent_df, snapshot.merchants, since)


def top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by fraud amount for each month."""
    snapshot = Snapshot.open(spark, data_dir)
    return merchants.top_fraud_merchants(snapshot.transactions, snapshot.merchants)


def global_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants by all-time fraud amount."""
    snapshot = Snapshot.open(spark, data_dir)
    return merchants.global_top_merchants(snapshot.transactions, snapshot.merchants)


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time fraud totals for each merchant state."""
    snapshot = Snapshot.open(spark, data_dir)
    return merchants.fraud_by_state(snapshot.transactions, snapshot.merchants)


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time fraud totals for each merchant category."""
    snapshot = Snapshot.open(spark, data_dir)
    return merchants.fraud_by_category(
        snapshot.transactions, snapshot.merchants, snapshot.categories
    )


def refunds_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund count, amount and rate for each merchant category."""
    snapshot = Snapshot.open(spark, data_dir)
    return merchants.refunds_by_category(
        snapshot.transactions, snapshot.merchants, snapshot.categories
    )


def merchant_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active merchant's fraud, confirmed losses, refunds and lift over its category."""
    snapshot = Snapshot.open(spark, data_dir)
    return merchants.merchant_risk_scorecard(
        snapshot.transactions, snapshot.merchants, snapshot.alerts
    )


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a customer spent more than twice their monthly average."""
    snapshot = Snapshot.open(spark, data_dir)
    return customers.spend_spikes(
        snapshot.transactions, snapshot.cards, snapshot.cardholders
    )


def spend_income_top_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of customers by spend-to-income ratio."""
    snapshot = Snapshot.open(spark, data_dir)
    return customers.spend_income_top_decile(
        snapshot.transactions, snapshot.cards, snapshot.cardholders
    )


def card_channel_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud rate and average amounts by card type and entry method."""
    snapshot = Snapshot.open(spark, data_dir)
    return customers.card_channel_risk(snapshot.transactions, snapshot.cards)


def cross_state_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate of out-of-state transactions by home state and merchant state."""
    snapshot = Snapshot.open(spark, data_dir)
    return customers.cross_state_fraud(
        snapshot.transactions, snapshot.cards, snapshot.cardholders, snapshot.merchants
    )


def alert_workflow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts, amounts and time to review by alert status."""
    snapshot = Snapshot.open(spark, data_dir)
    return workload.alert_workflow_report(snapshot.alerts, snapshot.transactions)


def reviewer_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision counts and review turnaround times by analyst and month."""
    return workload.analyst_turnaround(Snapshot.open(spark, data_dir).alerts)


def alert_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily opened, closed and backlog counts for the review queue."""
    return workload.alert_backlog_daily(Snapshot.open(spark, data_dir).alerts)


def export_monthly_summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly summary as sorted JSON and read the export back."""
    output_store = create_scratch_store(spark)
    publish.export_summary_json(Snapshot.open(spark, data_dir), output_store)
    return publish.read_summary_json(output_store)


def publish_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the eight standard reports and return their control totals."""
    return publish.publish_report_pack(
        Snapshot.open(spark, data_dir), create_scratch_store(spark)
    )


def _load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_monthly_summary(Snapshot.open(spark, data_dir))
