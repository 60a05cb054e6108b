"""Tests that sketch-based estimates stay within their stated error bounds."""

import math

import pytest

from cardrisk.operators import profiles as operators
from cardrisk.plans import profiles
from cardrisk.schema import MERCHANTS
from tests.support import connect_duckdb, make_df, values


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_cards(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT ['month_state', 'month', 'state', 'all'][1 + grouping(month, merchant_state)],
                  month, merchant_state, count(*), count(DISTINCT card_id)
           FROM (SELECT *, date_trunc('month', txn_timestamp)::DATE AS month FROM card_transactions)
                JOIN merchants USING (merchant_id)
           GROUP BY CUBE (month, merchant_state) HAVING count(*) > 0"""
    )
    estimates = {
        row[:4]: row[4]
        for row in profiles.approx_active_cards(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact.fetchall()}, rel=0.05, abs=2
    )


def test_amount_percentiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT (mcc, is_fraud), list(amount ORDER BY amount)
           FROM card_transactions JOIN merchants USING (merchant_id)
           WHERE amount > 0 GROUP BY ALL"""
    )
    amounts_by_group = dict(exact.fetchall())
    for row in profiles.approx_amount_percentiles(spark, data_dir).collect():
        amounts = amounts_by_group.pop((row.mcc, row.is_fraud))
        assert row.purchases == len(amounts)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((q - 0.001) * len(amounts)), 1)
            assert (
                estimate
                in amounts[min_rank - 1 : math.ceil((q + 0.001) * len(amounts)) + 1]
            )
    assert not amounts_by_group


def test_hot_keys(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""SELECT (name, value), count(*)
           FROM (UNPIVOT card_transactions ON card_id, merchant_id) GROUP BY ALL""")
    counts = dict(exact.fetchall())
    total = sum(counts.values()) // 2
    for name, key, estimate, reported_total in profiles.approx_hot_keys(
        spark, data_dir
    ).collect():
        count = counts.pop((name, key))
        assert reported_total == total and count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total
    assert all(count < 0.005 * total for count in counts.values())


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark, as_if_large):
    transactions_df = spark.range(400_000).selectExpr(
        "id AS transaction_id",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 0 THEN -2 ELSE id END AS card_id",
        "1L AS merchant_id",
        "TIMESTAMP_NTZ '2025-01-01' AS txn_timestamp",
    )
    hot_key_counts = dict(
        values(operators.approx_hot_keys(transactions_df), "key_value", "est_txns")
    )
    assert hot_key_counts == pytest.approx({-1: 2000, 1: 400_000}, abs=400)
    active_cards_df = operators.approx_active_cards(
        transactions_df, make_df(spark, MERCHANTS, {})
    )
    assert values(active_cards_df, "active_cards") == pytest.approx(
        [396_416] * 4, rel=0.05
    )
