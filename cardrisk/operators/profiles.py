"""Profile the transaction table: exact key skew statistics and single-pass sketch estimates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from cardrisk.functions.clock import month_start
from cardrisk.functions.exact import coalesce_zero
from cardrisk.operators.joins import lookup, union_all
from cardrisk.operators.measures import is_purchase

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per group.
_DISTINCT_SKETCH_BITS = 14
# Limits a percentile's rank error to 1/10,000 of the group size.
_PERCENTILE_ACCURACY = 10_000
# A frequent-items sketch that tracks m keys has a count error below 3 / m of the total rows.
_TRACKED_KEYS_PER_REPORTED = 50
_SKETCH_MERGE_TASKS = 256


def key_skew_profile(
    transactions: DataFrame, cards: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Measure transaction skew by card, merchant, customer, merchant state and month."""
    card_counts = transactions.groupBy("card_id").count()
    merchant_counts = transactions.groupBy("merchant_id").count()
    counts_by_key = {
        "card_id": card_counts,
        "merchant_id": merchant_counts,
        "customer_id": card_counts.join(cards, "card_id", "left"),
        "merchant_state": merchant_counts.join(merchants, "merchant_id", "left"),
        "month": transactions.groupBy(
            month_start("txn_timestamp").alias("month")
        ).count(),
    }
    return union_all(
        _key_distribution_stats(df, key) for key, df in counts_by_key.items()
    )


def approx_active_cards(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Estimate distinct cards per month and state, per month, per state and overall.

    Only the month and state level scans transactions. The others merge its HyperLogLog sketches.
    """
    month_state_sketches = (
        lookup(
            transactions,
            merchants.select("merchant_id", "merchant_state"),
            "merchant_id",
        )
        .groupBy(month_start("txn_timestamp").alias("month"), "merchant_state")
        .agg(
            count("*").alias("txns"),
            hll_sketch_agg("card_id", _DISTINCT_SKETCH_BITS).alias("cards"),
        )
    )
    level = lit(["month_state", "month", "state", "all"])[grouping_id()]
    return (
        month_state_sketches.cube("month", "merchant_state")
        .agg(
            level.alias("level"),
            F.sum("txns").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("active_cards"),
        )
        .select("level", "month", "merchant_state", "txn_count", "active_cards")
    )


def approx_amount_percentiles(
    transactions: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amount per merchant category and fraud label."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "amount", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    purchases = transactions.filter(is_purchase())
    return (
        lookup(purchases, merchants.select("merchant_id", "mcc"), "merchant_id")
        .groupBy("mcc", "is_fraud")
        .agg(
            count("*").alias("purchases"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_hot_keys(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return cards and merchants with at least ``min_share`` of all rows, with estimated counts.

    Keys with as little as 80% of ``min_share`` may also be reported. The table is scanned once, and
    only frequent-items sketches are shuffled. They are merged in two stages, so no single task has
    to read them all.
    """
    keys = ("card_id", "merchant_id")
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    max_tracked = top_k * _TRACKED_KEYS_PER_REPORTED
    sketches = (
        transactions.withColumn("merger", spark_partition_id() % _SKETCH_MERGE_TASKS)
        .groupBy("merger")
        .agg(
            count("*").alias("txns"),
            *(
                expr(f"approx_top_k_accumulate({key}, {max_tracked}) AS {key}")
                for key in keys
            ),
        )
        .unpivot("txns", list(keys), "key_name", "sketch")
    )
    merged_sketch = expr(f"approx_top_k_combine(sketch, {max_tracked})")
    return (
        sketches.groupBy("key_name")
        .agg(F.sum("txns").alias("total_txns"), merged_sketch.alias("sketch"))
        .selectExpr(
            "key_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, est_txns)",
            "total_txns",
        )
        .filter(col("est_txns") >= threshold * col("total_txns"))
    )


def _key_distribution_stats(counts: DataFrame, key: str) -> DataFrame:
    size = col("size")
    total_rows, max_size = F.sum(size), F.max(size)
    return (
        counts.groupBy(key)
        .agg(F.sum("count").alias("size"))
        .agg(
            lit(key).alias("key_name"),
            count(key).alias("distinct_values"),
            coalesce_zero(F.sum(when(col(key).isNull(), size)) / total_rows).alias(
                "null_share"
            ),
            coalesce_zero(max_size).alias("largest_group"),
            (max_size / total_rows).alias("largest_share"),
            (max_size / avg(size)).alias("skew_ratio"),
        )
    )
