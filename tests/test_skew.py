"""Tests that skew-aware joins and windows split hot keys and match their plain equivalents."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    spark_partition_id,
    when,
)

from cardrisk.operators import joins
from cardrisk.operators.ordering import (
    preceding_sum,
    last_preceding_value,
    with_running_aggregates,
    add_global_row_number,
)
from cardrisk.operators.skew import find_hot_keys
from tests.support import collect_multiset, get_physical_plan, values

ROW_COUNT = 900


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on key 7, a third on null, the rest on 100 keys."""
    return spark.range(ROW_COUNT).selectExpr(
        "id AS transaction_id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 100 END AS key",
        "id * 37 % 11 AS time",
    )


@pytest.fixture
def labels(spark):
    return spark.range(50).selectExpr("int(id) AS key", "id % 4 AS label")


def get_max_partition_size(df):
    return max(Counter(values(df, spark_partition_id())).values())


def test_find_hot_keys_flags_only_skewed_keys(as_if_large, skewed):
    hot_keys = find_hot_keys(skewed, ["key"], "transaction_id")
    assert set(values(skewed.filter(hot_keys.is_hot), "key")) == {7, None}


def test_find_hot_keys_returns_none_for_small_table(skewed):
    assert find_hot_keys(skewed, ["key"], "transaction_id") is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, labels, how):
    assert collect_multiset(
        joins.lookup(skewed, labels, "key", how)
    ) == collect_multiset(skewed.join(labels, "key", how))


def test_lookup_spreads_hot_key_across_partitions(as_if_large, skewed, labels):
    single_key_df = skewed.withColumn("key", col("transaction_id") % 1)
    joined_df = joins.lookup(single_key_df, labels, "key", "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df) < ROW_COUNT / 2


def test_lookup_broadcasts_small_table(skewed, labels):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        joins.lookup(skewed, labels, "key")
    )


def test_pre_aggregation_before_join_preserves_sums(as_if_large, skewed, labels):
    result_df = joins.join_and_sum(
        skewed, {"key": labels}, ["label"], n=lit(1), time=col("time")
    )
    expected_df = (
        skewed.join(labels, "key").groupBy("label").agg(count("*"), F.sum("time"))
    )
    assert collect_multiset(result_df) == collect_multiset(
        expected_df.toDF("label", "n", "time")
    )


def test_repeated_lookup_caches_input_and_unpersists_on_exit(
    spark, as_if_large, skewed, labels
):
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with joins.repeated_lookup(skewed, "key", "transaction_id") as lookup_fn:
        assert collect_multiset(lookup_fn(labels)) == collect_multiset(
            skewed.join(labels, "key")
        )
        assert "InMemoryTableScan" in get_physical_plan(lookup_fn(labels.limit(9)))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached_before


@pytest.mark.parametrize("first_known", [0, 600])
def test_top_n_with_matches_searches_beyond_unmatched_candidates(
    as_if_large, skewed, first_known
):
    lookup_df = skewed.select("transaction_id").filter(
        col("transaction_id") >= first_known
    )
    top_df = joins.top_n_with_matches(
        skewed, {"transaction_id": lookup_df}, [asc("transaction_id")], 3
    )
    assert values(top_df, "transaction_id") == [
        first_known,
        first_known + 1,
        first_known + 2,
    ]


@pytest.mark.parametrize("splits", [1, 7])
def test_global_row_numbers_are_consecutive_regardless_of_partitioning(
    as_if_large, skewed, splits
):
    order_by = [desc("time"), "transaction_id"]
    numbered_df = add_global_row_number(
        skewed.repartition(splits), order_by, "n", start=10
    ).orderBy(*order_by)
    assert values(numbered_df, "n") == list(range(10, ROW_COUNT + 10))


def test_running_aggregates_across_range_partitions_match_single_window(
    as_if_large, skewed
):
    order_by = ["time", "transaction_id"]
    sparse_col = when(col("transaction_id").isin(0, 1, 299), col("transaction_id"))
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        order_by,
        total=preceding_sum(col("time")),
        last=last_preceding_value(sparse_col),
    )
    window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("time").over(window), lit(0)).alias("total"),
        last(sparse_col, ignorenulls=True).over(window).alias("last"),
    )
    assert collect_multiset(result_df) == collect_multiset(expected_df)


def test_running_aggregates_spread_hot_key_across_partitions(as_if_large, skewed):
    single_key_df = skewed.withColumn("key", col("transaction_id") % 1)
    result_df = with_running_aggregates(
        single_key_df, ["key"], ["transaction_id"], n=preceding_sum(lit(1))
    )
    assert (
        get_max_partition_size(result_df.filter("n = transaction_id")) < ROW_COUNT / 3
    )
