"""Tests that reports match hand-computed results for one small portfolio."""

from datetime import date
from decimal import Decimal

import pytest

from cardrisk.operators import (
    dashboard,
    investigation,
    merchants,
    patterns,
    profiles,
    quality,
    reconcile,
    summary,
    workload,
)
from cardrisk.schema import (
    ALERTS,
    CARDHOLDERS,
    CARDS,
    CATEGORIES,
    MERCHANTS,
    TRANSACTIONS,
)
from tests.support import NOON, after, make_df, collect_sorted, values

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def make_transaction(card_id, merchant_id, days, amount, is_fraud=False):
    foreign_keys = {"card_id": card_id, "merchant_id": merchant_id}
    return {
        **foreign_keys,
        "txn_timestamp": after(days=days),
        "amount": amount,
        "is_fraud": is_fraud,
    }


def alert(transaction_id, days, status="OPEN", hours_waited=None):
    row = {
        "transaction_id": transaction_id,
        "created_at": after(days=days),
        "alert_status": status,
    }
    if hours_waited is None:
        return row
    return {
        **row,
        "reviewed_by": "kim",
        "reviewed_at": after(days=days, hours=hours_waited),
    }


# No card, customer, merchant, category or transaction has ID 9, so rows referencing it are orphans.
PORTFOLIO = {
    CATEGORIES: [{}, {}],
    CARDHOLDERS: [{}],
    CARDS: [{}, {"customer_id": 9}],
    MERCHANTS: [
        {},
        {"merchant_state": None, "mcc": 2},
        {"merchant_state": "av", "mcc": 9},
    ],
    TRANSACTIONS: [
        make_transaction(1, 1, 0, 10),
        make_transaction(2, 1, 0, 20),
        make_transaction(1, 1, 1, 100, is_fraud=True),
        make_transaction(1, 1, 2, -40, is_fraud=True),
        make_transaction(2, 2, 30, 60, is_fraud=True),
        make_transaction(9, 1, 3, 5),
        make_transaction(1, 3, 0, 7),
        make_transaction(1, 9, 31, 1, is_fraud=True),
    ],
    ALERTS: [
        alert(3, 1, "CONFIRMED", hours_waited=1.5),
        alert(3, 1, "CONFIRMED", hours_waited=72),
        alert(4, 2),
        alert(1, 0, "DISMISSED", hours_waited=-30),
        alert(9, 2),
        alert(5, 2),
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    return lambda *table_defs: [
        make_df(spark, table, *PORTFOLIO[table]) for table in table_defs
    ]


def test_fraud_by_state(tables):
    report_df = merchants.fraud_by_state(*tables(TRANSACTIONS, MERCHANTS))
    expected = {("AV", 5, 2, 60, 40), ("av", 1, 0, 0, 0), (None, 1, 1, 60, 100)}
    assert set(report_df.collect()) == expected


def test_fraud_by_category(tables):
    report_df = merchants.fraud_by_category(
        *tables(TRANSACTIONS, MERCHANTS, CATEGORIES)
    )
    assert collect_sorted(report_df) == [
        (1, "Groceries", 5, 2, 60, 40),
        (2, "Groceries", 1, 1, 60, 100),
    ]


def test_global_top_merchants_breaks_ties_by_id(tables):
    report_df = merchants.global_top_merchants(*tables(TRANSACTIONS, MERCHANTS))
    assert collect_sorted(report_df) == [
        (1, 1, "Corner Shop", "AV", 2, 60),
        (2, 2, "Corner Shop", None, 1, 60),
    ]


def test_merchant_risk_scorecard_does_not_double_count_confirmed_loss(tables):
    assert collect_sorted(
        merchants.merchant_risk_scorecard(*tables(TRANSACTIONS, MERCHANTS, ALERTS))
    ) == [
        (1, 1, 5, 3, 1, 2, 100, 40, 1.0),
        (2, 2, 1, 1, 0, 1, 0, 100, 1.0),
        (3, 9, 1, 1, 0, 0, 0, 0, None),
    ]


def test_analyst_turnaround_includes_negative_durations(tables):
    report_df = workload.analyst_turnaround(*tables(ALERTS))
    assert collect_sorted(report_df) == [("kim", JANUARY, 3, 2, 1, 1.5, 72.0, 72.0)]


def test_alert_backlog_includes_days_without_activity(tables):
    daily_counts = [(1, 1, 0), (2, 1, 1), (3, 0, 4), (0, 0, 4), (0, 1, 3)]
    expected = [
        (date(2025, 1, day), *counts) for day, counts in enumerate(daily_counts, 15)
    ]
    assert collect_sorted(workload.alert_backlog_daily(*tables(ALERTS))) == expected


def test_open_alert_queue_requires_matching_transaction_but_not_customer(tables):
    queue_df = dashboard.open_alert_queue(
        *tables(ALERTS, TRANSACTIONS, MERCHANTS, CARDS)
    )
    assert values(queue_df, *queue_df.columns) == [
        (3, after(days=2), 4, -40, "Corner Shop", 1),
        (6, after(days=2), 5, 60, "Corner Shop", 9),
    ]


def test_dashboard_snapshot(tables):
    input_dfs = tables(TRANSACTIONS, ALERTS, MERCHANTS, CARDS, CARDHOLDERS)
    panels_df = dashboard.dashboard_snapshot(*input_dfs)
    assert [
        tuple(value for value in row if value is not None)
        for row in collect_sorted(panels_df)
    ] == [
        ("alerts", 1, "AV", -40, 3, "OPEN", after(days=2), "Corner Shop", 1),
        ("alerts", 2, "AV", 100, 1, "CONFIRMED", after(days=1), "Corner Shop", 1),
        ("alerts", 3, "AV", 100, 2, "CONFIRMED", after(days=1), "Corner Shop", 1),
        ("alerts", 4, "AV", 10, 4, "DISMISSED", NOON, "Corner Shop", 1),
        ("kpis", 1, 8, 4, 50, 163, 3),
        ("monthly", 1, FEBRUARY, 1, 1, 100, 60),
        ("monthly", 2, JANUARY, "AV", 5, 2, 40, 95),
        ("monthly", 3, JANUARY, "av", 1, 0, 0, 7),
    ]


def test_recent_window_start_is_clamped_to_earliest_transaction(tables):
    parameters_df = investigation.investigation_parameters(*tables(TRANSACTIONS))
    assert collect_sorted(parameters_df) == [(1, 5, 1, 5, NOON, after(days=31), NOON)]


def test_recent_fraud_start_time_is_inclusive(tables):
    report_df = investigation.recent_fraud(
        *tables(TRANSACTIONS, CARDS, MERCHANTS), after(days=2)
    )
    assert values(report_df, *report_df.columns) == [
        (5, after(days=30), 60, 9, "Corner Shop", None),
        (4, after(days=2), -40, 1, "Corner Shop", "AV"),
    ]


def test_customer_history_with_limit_above_window_group_limit_threshold(
    tables, as_if_large
):
    history_df = investigation.customer_history(*tables(TRANSACTIONS, CARDS), n=5000)
    assert collect_sorted(
        history_df, "customer_id", "recency_rank", "transaction_id"
    ) == [
        *((1, rank, n) for rank, n in enumerate([8, 4, 3, 1, 7], 1)),
        *((9, rank, n) for rank, n in enumerate([5, 2], 1)),
    ]


def test_common_purchase_points_include_purchase_exactly_thirty_days_before_fraud(
    tables,
):
    report_df = patterns.common_purchase_points(*tables(TRANSACTIONS))
    assert collect_sorted(report_df) == [(1, 2, 3, 2 / 3, NOON, NOON)]


def test_key_skew_profile(tables):
    assert collect_sorted(
        profiles.key_skew_profile(*tables(TRANSACTIONS, CARDS, MERCHANTS))
    ) == [
        ("card_id", 3, 0, 5, 0.625, 1.875),
        ("customer_id", 2, 0.125, 5, 0.625, 1.875),
        ("merchant_id", 4, 0, 5, 0.625, 2.5),
        ("merchant_state", 2, 0.25, 5, 0.625, 1.875),
        ("month", 2, 0, 6, 0.75, 1.5),
    ]


def test_check_references_finds_orphans_for_all_five_foreign_keys(tables):
    assert collect_sorted(
        quality.check_references(dict(zip(PORTFOLIO, tables(*PORTFOLIO))))
    ) == [
        ("card_transactions", 6, "card_id", 9),
        ("card_transactions", 8, "merchant_id", 9),
        ("cards", 2, "customer_id", 9),
        ("fraud_alerts", 5, "transaction_id", 9),
        ("merchants", 3, "mcc", 9),
    ]


def test_reconcile_alerts(tables):
    report_df = reconcile.reconcile_alerts(*tables(TRANSACTIONS, ALERTS))
    assert collect_sorted(report_df) == [(4, 6, 1, 1, 1, 1, False, False)]


def test_reconciliation_detects_unknown_merchant_transaction_missing_from_summary(
    tables,
):
    monthly_df = summary.monthly_fraud_summary(*tables(TRANSACTIONS, MERCHANTS))
    assert collect_sorted(
        reconcile.reconcile_summary(*tables(TRANSACTIONS), monthly_df)
    ) == [
        (JANUARY, 6, Decimal(102), 2, 6, Decimal(102), 2, True),
        (FEBRUARY, 2, Decimal(61), 2, 1, Decimal(60), 1, False),
    ]
    checks_df = reconcile.validate(
        *tables(TRANSACTIONS, ALERTS, CARDS, MERCHANTS), monthly_df
    )
    assert dict(values(checks_df, "check_name", "violations")) == {
        "alert_count": 2,
        "no_legitimate_alert": 1,
        "one_alert_per_fraud": 2,
        "summary_reconciles": 1,
        "no_orphans": 2,
    }
