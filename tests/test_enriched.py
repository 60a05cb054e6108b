"""Tests for joining alerts to transactions without shuffling the whole transactions table."""

from cardrisk.operators.investigation import enriched_transactions
from cardrisk.schema import (
    ALERTS,
    CARDHOLDERS,
    CARDS,
    CATEGORIES,
    MERCHANTS,
    TRANSACTIONS,
)
from cardrisk.sources.scratch import materialize
from tests.support import collect_multiset, make_df, get_physical_plan, settings


def build_enriched_df(spark, transactions_df, alerts_df):
    dimension_dfs = (
        make_df(spark, table, {})
        for table in (CARDS, CARDHOLDERS, MERCHANTS, CATEGORIES)
    )
    return enriched_transactions(transactions_df, *dimension_dfs, alerts_df)


def test_joins_alerts_regardless_of_fraud_label(spark, as_if_large):
    labels = [(1, True), (1, False), (-2, False), (3, None), (4, False), (None, False)]
    transactions_df = make_df(
        spark, TRANSACTIONS, *({"transaction_id": n, "is_fraud": f} for n, f in labels)
    )
    alerts_df = make_df(
        spark, ALERTS, *({"transaction_id": n} for n in (1, -2, -2, 3, 68, None))
    )
    actual = collect_multiset(
        build_enriched_df(spark, transactions_df, alerts_df),
        "transaction_id",
        "alert_id",
    )
    assert actual == {(1, 1): 2, (-2, 2): 1, (3, 4): 1, (4, None): 1, (None, None): 1}


def test_large_alerts_join_shuffles_only_fraud_rows(spark):
    transactions_df = materialize(
        make_df(spark, TRANSACTIONS, {"is_fraud": True}, {}, {})
    )
    alerts_df = spark.range(50_000).selectExpr(
        "id alert_id", "id transaction_id", "'OPEN' alert_status"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        plan = get_physical_plan(
            build_enriched_df(spark, transactions_df, materialize(alerts_df))
        )
    after_union, _, branches = plan.partition("Union")
    assert "SortMergeJoin" not in after_union and branches.count("SortMergeJoin") == 1
