"""Tests for reports on small, hand-computed cases and for report publishing."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from cardrisk.jobs import publish
from cardrisk.jobs.live_views import get_monthly_summary
from cardrisk.operators import (
    customers,
    dashboard,
    investigation,
    merchants,
    summary,
    workload,
)
from cardrisk.plans import investigation as investigation_plans
from cardrisk.plans import reports
from cardrisk.schema import (
    ALERTS,
    CARDHOLDERS,
    CARDS,
    CATEGORIES,
    MERCHANTS,
    TRANSACTIONS,
)
from cardrisk.sources.store import Snapshot, Store
from tests.support import NOON, after, collect_multiset, make_df, collect_sorted, values


@pytest.fixture
def rows(spark):
    return lambda table, *overrides: make_df(spark, table, *overrides)


def make_transaction_in_month(month, **overrides):
    return {"txn_timestamp": datetime(2025, month, 10), **overrides}


def test_fraud_rate_change_does_not_fill_missing_months(rows):
    transactions_df = rows(
        TRANSACTIONS,
        make_transaction_in_month(1, is_fraud=True),
        *[make_transaction_in_month(1)] * 31,
        make_transaction_in_month(3),
    )
    monthly_df = summary.monthly_fraud_summary(
        transactions_df, rows(MERCHANTS, {"merchant_state": None})
    )
    assert values(
        summary.fraud_rate_change(monthly_df), "month", "fraud_pct", "fraud_pct_change"
    ) == [
        (date(2025, 1, 1), Decimal("3.13"), None),
        (date(2025, 3, 1), 0, Decimal("-3.13")),
    ]


def test_monthly_state_report_excludes_rows_before_mid_month_cutoff(rows):
    transactions_df = rows(TRANSACTIONS, {"txn_timestamp": after(microseconds=-1)}, {})
    report_df = summary.monthly_state_report(
        transactions_df, rows(MERCHANTS, {}), since=NOON
    )
    assert values(report_df, "txn_count") == [1]


def test_top_fraud_merchants_respects_limit_on_ties(rows):
    transactions_df = rows(
        TRANSACTIONS, *({"merchant_id": n, "is_fraud": True} for n in range(1, 7))
    )
    merchants_df = rows(MERCHANTS, *({"merchant_name": name} for name in "abcdef"))
    top_df = merchants.top_fraud_merchants(transactions_df, merchants_df)
    assert values(top_df, "merchant_name") == list("abcde")


@pytest.mark.parametrize(("third_month", "spikes"), [(40, 0), (41, 1)])
def test_spend_spike_requires_strictly_more_than_twice_the_mean(
    rows, third_month, spikes
):
    txns = [
        make_transaction_in_month(1),
        make_transaction_in_month(2),
        make_transaction_in_month(6, amount=third_month),
        make_transaction_in_month(7, amount=-5),
    ]
    input_dfs = rows(TRANSACTIONS, *txns), rows(CARDS, {}), rows(CARDHOLDERS, {})
    assert customers.spend_spikes(*input_dfs).count() == spikes


def test_refunds_by_category_groups_mccs_with_same_description(rows):
    report_df = merchants.refunds_by_category(
        rows(TRANSACTIONS, {"amount": -1}, {"amount": -2, "merchant_id": 2}),
        rows(MERCHANTS, {}, {"mcc": 2}),
        rows(CATEGORIES, {}, {}),
    )
    assert collect_sorted(report_df) == [("Groceries", 2, 0, -3, None, 100)]


def test_hours_to_review_are_fractional(rows):
    alerts_df = rows(
        ALERTS, {}, {"alert_status": "CONFIRMED", "reviewed_at": after(minutes=90)}
    )
    report_df = workload.alert_workflow_report(alerts_df, rows(TRANSACTIONS, {}))
    hours_by_status = values(report_df, "alert_status", "avg_hours_to_review")
    assert hours_by_status == [("CONFIRMED", 1.5), ("OPEN", None)]


def test_card_channel_risk_keeps_null_entry_method_as_channel(rows):
    transactions_df = rows(
        TRANSACTIONS, *({"amount": a, "use_chip": None} for a in ("1.00", "1.01"))
    )
    report_df = customers.card_channel_risk(transactions_df, rows(CARDS, {}))
    assert collect_sorted(report_df) == [
        ("Credit", None, 2, 0, 0, Decimal("1.01"), None)
    ]


def test_zero_income_customer_ranks_first_in_top_decile(rows):
    ids = range(1, 12)
    report_df = customers.spend_income_top_decile(
        rows(TRANSACTIONS, *({"card_id": n, "amount": n} for n in ids)),
        rows(CARDS, *({"customer_id": n} for n in ids)),
        rows(CARDHOLDERS, *({"yearly_income": 0 if n == 4 else 3} for n in ids)),
    )
    ratios = values(report_df, "customer_id", "spend_income_ratio")
    assert ratios == [(4, None), (11, Decimal("3.6667"))]


def test_cross_state_fraud_requires_distinct_non_null_states_and_three_transactions(
    rows,
):
    merchant_ids = [1] * 3 + [2] * 2 + [3] * 3 + [4] * 3
    report_df = customers.cross_state_fraud(
        rows(TRANSACTIONS, *({"merchant_id": n} for n in merchant_ids)),
        rows(CARDS, {}),
        rows(CARDHOLDERS, {}),
        rows(
            MERCHANTS,
            *({"merchant_state": state} for state in ("av", "BX", None, "AV")),
        ),
    )
    assert values(report_df, "customer_home_state", "merchant_state") == [("AV", "av")]


def test_portfolio_kpis_returns_one_row_of_zeros_for_empty_input(rows):
    assert collect_sorted(
        dashboard.portfolio_kpis(rows(TRANSACTIONS), rows(ALERTS))
    ) == [(0,) * 5]


@pytest.mark.parametrize("large", [False, True])
def test_single_key_query_matches_filtered_full_result(
    spark, awkward_dir, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    snapshot = Snapshot.open(spark, awkward_dir)
    for query, input_dfs, key in (
        (investigation.customer_history, [snapshot.cards], "customer_id"),
        (
            investigation.card_investigation,
            [snapshot.alerts, snapshot.merchants],
            "card_id",
        ),
    ):
        actual = collect_multiset(query(snapshot.transactions, *input_dfs, 1))
        assert actual and actual == collect_multiset(
            query(snapshot.transactions, *input_dfs).filter(f"{key} = 1")
        )


def test_tables_and_summary_are_registered_as_views(spark, small_dir):
    reports.monthly_fraud_summary(spark, small_dir)
    investigation_plans.enriched_transactions(spark, small_dir)
    counts_df = spark.sql(
        """SELECT (SELECT sum(txn_count) FROM monthly_fraud_summary),
                  (SELECT count(mcc) FROM enriched_transactions),
                  (SELECT count(*) FROM card_transactions JOIN merchants USING (merchant_id))"""
    )
    assert len(set(counts_df.first())) == 1


def test_json_export_round_trips_and_overwrites_previous_export(
    spark, small_dir, awkward_dir, tmp_path
):
    target = Store(spark, str(tmp_path))
    publish.export_summary_json(Snapshot.open(spark, small_dir), target)
    source = Snapshot.open(spark, awkward_dir)
    export_dir = Path(publish.export_summary_json(source, target).removeprefix("file:"))
    lines = [
        line
        for part in sorted(export_dir.glob("*.json"))
        for line in part.open(encoding="utf-8")
    ]
    assert all(
        list(json.loads(line)) == list(summary.MONTHLY_SUMMARY.columns)
        for line in lines
    )
    assert collect_multiset(
        publish.read_summary_json(target).drop("line_no")
    ) == collect_multiset(get_monthly_summary(source))


def test_publish_report_pack_overwrites_previous_pack(
    spark, small_dir, empty_dir, tmp_path
):
    target = Store(spark, str(tmp_path))
    source = Snapshot.open(spark, small_dir)
    publish.publish_report_pack(source, target)
    spikes_df = reports.spend_spikes(spark, small_dir)
    assert collect_multiset(
        publish.read_report(target, "spend_spikes")
    ) == collect_multiset(spikes_df)
    publish.publish_report_pack(Snapshot.open(spark, empty_dir), target)
    for name, build_report in publish.REPORTS.items():
        published_df = publish.read_report(target, name)
        assert (
            published_df.isEmpty()
            and published_df.dtypes == build_report(source).dtypes
        )
