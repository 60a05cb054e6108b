"""Tests for fraud pattern detection: window boundaries and brute-force comparisons."""

import random
from datetime import timedelta

import pytest

from cardrisk.operators import patterns
from cardrisk.operators.bursts import detect_card_bursts
from cardrisk.operators.network import (
    connected_components,
    fraud_rings,
    fraud_risk_propagation,
)
from cardrisk.operators.velocity import card_velocity
from cardrisk.schema import ALERTS, MERCHANTS, TRANSACTIONS
from tests.support import NOON, after, make_df, collect_sorted, values


def at(minutes, micros=0, **overrides):
    return {"txn_timestamp": after(minutes=minutes, microseconds=micros), **overrides}


def test_double_charge_window_includes_exactly_five_minutes(spark):
    df = make_df(spark, TRANSACTIONS, at(0), at(0), at(5), at(10, 1), at(11, amount=9))
    pairs = values(
        patterns.double_charges(df), "transaction_id", "previous_transaction_id"
    )
    assert sorted(pairs) == [(2, 1), (3, 2)]


def test_double_charges_form_one_chain_across_partitions(spark, as_if_large):
    result_df = patterns.double_charges(make_df(spark, TRANSACTIONS, *[{}] * 200))
    assert collect_sorted(result_df, "transaction_id", "previous_transaction_id") == [
        (n + 1, n) for n in range(1, 200)
    ]


def test_rapid_state_changes_ignore_online_transactions(spark):
    online_txn = at(10, merchant_id=2, use_chip="Online Transaction")
    df = make_df(
        spark, TRANSACTIONS, at(0), online_txn, at(60, merchant_id=2), at(120, 1)
    )
    merchants_df = make_df(spark, MERCHANTS, {}, {"merchant_state": "BX"})
    result_df = patterns.rapid_state_changes(df, merchants_df)
    assert values(result_df, "transaction_id", "previous_transaction_id") == [(3, 1)]


def test_card_testing_ignores_small_purchase_at_same_merchant(spark):
    txns = (
        at(0, amount=1),
        at(5, amount=500),
        at(10, amount=1),
        at(70, amount=100, merchant_id=2),
    )
    result_df = patterns.card_testing(make_df(spark, TRANSACTIONS, *txns))
    assert values(result_df, "transaction_id", "probe_id") == [(4, 3)]


def test_match_refunds_prefers_same_amount_over_more_recent_purchase(spark):
    purchases = [at(0, amount=7), at(5, amount=9)]
    refunds = [at(9, amount=-7), at(5, amount=-1, transaction_id=0), at(-1, amount=-7)]
    matches_df = patterns.match_refunds(
        make_df(spark, TRANSACTIONS, *purchases, *refunds)
    )
    assert collect_sorted(matches_df, "refund_id", "match_kind", "purchase_id") == [
        (0, "other_amount", 2),
        (3, "same_amount", 1),
        (5, "none", None),
    ]


@pytest.mark.parametrize(
    "days",
    [
        pytest.param(range(-20_400, -19_900, 6), id="spread_over_weeks"),
        pytest.param(range(2), id="crowded_into_days"),
    ],
)
def test_card_velocity_matches_brute_force_for_hot_key(spark, as_if_large, days):
    rng = random.Random(2)
    timestamps = [
        after(
            days=rng.choice(days), hours=rng.choice([0, 1, 24, 25]), microseconds=n % 2
        )
        for n in range(300)
    ]
    timestamps.append(after(days=5000))
    df = make_df(spark, TRANSACTIONS, *({"txn_timestamp": ts} for ts in timestamps))

    def compute_expected(ts):
        gaps = [ts - other_ts for other_ts in timestamps if other_ts < ts]
        count_1h, count_24h = (
            sum(gap <= timedelta(hours=n) for gap in gaps) for n in (1, 24)
        )
        return count_1h, count_24h, 10 * count_24h, ts - min(gaps) if gaps else None

    result_df = card_velocity(df).orderBy("transaction_id")
    assert values(result_df, *result_df.columns[2:]) == [
        compute_expected(ts) for ts in timestamps
    ]


def test_burst_continues_after_gap_of_exactly_thirty_minutes(spark):
    df = make_df(
        spark, TRANSACTIONS, at(0), at(30, amount=-1), at(60), at(90, 1), at(91)
    )
    assert collect_sorted(detect_card_bursts(df)) == [
        (1, NOON, after(hours=1), 3, 19, 0)
    ]


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(-1500, 1500))
    random.Random(4).shuffle(nodes)
    chains = [nodes[:2000], nodes[2000:2999], nodes[2999:] * 2]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    result_df = connected_components(
        spark.createDataFrame(edges, "node bigint, neighbour bigint")
    )
    members = {}
    for node, component in result_df.collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        sorted(set(chain)) for chain in chains
    )


def test_fraud_rings_treat_card_and_merchant_with_same_id_as_distinct_nodes(spark):
    edges = [(1, 2), (2, 3), (3, 3), (3, 3)]
    fraud_txns = (
        {"card_id": card, "merchant_id": merchant, "is_fraud": True}
        for card, merchant in edges
    )
    rings_df = fraud_rings(
        make_df(spark, TRANSACTIONS, *fraud_txns, {"card_id": 1, "merchant_id": 3})
    )
    assert collect_sorted(
        rings_df, "card_id", "ring_id", "ring_merchants", "ring_txns"
    ) == [
        (1, 1, 1, 1),
        (2, 2, 1, 3),
        (3, 2, 1, 3),
    ]


@pytest.mark.parametrize(("status", "total"), [("CONFIRMED", 1), ("DISMISSED", 0)])
def test_risk_propagation_conserves_total_risk(spark, status, total):
    df = make_df(
        spark, TRANSACTIONS, {}, {}, {"card_id": 2}, {"card_id": 2, "merchant_id": 2}
    )
    risk_df = fraud_risk_propagation(
        df, make_df(spark, ALERTS, {"alert_status": status}), sweeps=2
    )
    assert sum(values(risk_df, "risk")) == pytest.approx(total)
