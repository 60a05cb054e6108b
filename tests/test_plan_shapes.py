"""Tests that physical plans keep the optimizations needed for large tables."""

import re

import pytest

from cardrisk.plans import dashboard, investigation, patterns, reports
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def find_transaction_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if re.search("FileScan.*card_transactions", line)
    ]


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (investigation.card_history, "EqualTo(card_id,"),
        (investigation.merchant_history, "EqualTo(merchant_id,"),
        (investigation.recent_fraud, "GreaterThanOrEqual(txn_timestamp,"),
        (reports.top_fraud_merchants, "EqualTo(is_fraud,true)"),
    ],
)
def test_filters_are_pushed_down_to_single_scan(spark, small_dir, query, pushed):
    (scan,) = find_transaction_scans(get_physical_plan(query(spark, small_dir)))
    assert pushed in scan and "use_chip" not in scan


def test_portfolio_kpis_scan_is_pruned_to_two_columns(spark, small_dir):
    (scan,) = find_transaction_scans(
        get_physical_plan(dashboard.portfolio_kpis(spark, small_dir))
    )
    assert "ReadSchema: struct<amount:decimal(12,2),is_fraud:boolean>" in scan


@pytest.mark.parametrize(
    "query",
    [
        reports.monthly_fraud_summary,
        reports.refunds_by_category,
        reports.card_channel_risk,
        reports.spend_spikes,
    ],
)
def test_reports_pre_aggregate_before_shuffle_join(
    spark, as_if_large, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    (scan,) = find_transaction_scans(plan)
    first_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "partial_sum" in first_stage and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query", [investigation.customer_history, reports.top_fraud_merchants]
)
def test_window_group_limit_applies_before_shuffle(spark, small_dir, query):
    assert re.search(
        "WindowGroupLimit.*Partial", get_physical_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query", [patterns.card_velocity, patterns.rapid_state_changes]
)
def test_time_series_queries_use_one_shuffle_and_one_window(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert (plan.count(" Exchange "), plan.count(" Window ")) == (1, 1)
