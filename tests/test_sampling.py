"""Tests that samples have the requested size and don't depend on input order or partitioning."""

import math
import random
from dataclasses import replace

import pytest

from cardrisk.operators.sampling import SamplingConfig, sample_head
from cardrisk.plans import ingest_sql, loads
from tests.support import connect_duckdb, collect_sorted


def lines(spark, num_rows):
    return spark.range(num_rows).toDF("row_no")


def collect_row_numbers(sample_df):
    return collect_sorted(sample_df, "row_no")


@pytest.mark.parametrize("size", [0, 1, 137, 450, 600, 700])
def test_sample_head_returns_lowest_row_numbers_despite_gaps(spark, size):
    rng = random.Random(3)
    row_numbers = [rng.randint(-(2**63), 2**63 - 1) for _ in range(200)]
    row_numbers += rng.sample(range(100, 900), 300) + list(range(100))
    df = spark.createDataFrame([(n,) for n in row_numbers], "row_no bigint")
    assert collect_row_numbers(sample_head(df, size)) == sorted(row_numbers)[:size]


def test_random_sample_is_trimmed_to_size_and_deterministic(spark):
    config = SamplingConfig(size=1000, estimated_lines=20_000)
    sample = collect_row_numbers(config.apply(lines(spark, 20_000)))
    assert len(set(sample)) == 1000
    assert sample == collect_row_numbers(
        config.apply(lines(spark, 20_000).repartition(5))
    )
    assert sample != collect_row_numbers(
        replace(config, seed=1).apply(lines(spark, 20_000))
    )


def test_random_sample_is_uniformly_distributed(spark):
    sample = collect_row_numbers(SamplingConfig().apply(lines(spark, 1_000_000)))
    expected = 100_000 * 1.2 * 200_000 / 24_386_900
    for decile in range(10):
        actual = sum(n // 100_000 == decile for n in sample)
        assert abs(actual - expected) < 5 * math.sqrt(expected)


def test_empty_random_sample_falls_back_to_head(spark):
    assert collect_row_numbers(
        SamplingConfig(size=3, estimated_lines=10**15).apply(lines(spark, 10))
    ) == [0, 1, 2]


def test_sampled_load_reassigns_ids_and_validates_like_full_load(spark, medium_dir):
    sample = loads.load_sampled_files(spark, medium_dir).orderBy("row_no").collect()
    accepted_sql = (
        f"SELECT transaction_id, amount FROM ({ingest_sql.BUILD_TRANSACTIONS})"
    )
    full_load_amounts = dict(connect_duckdb(medium_dir).sql(accepted_sql).fetchall())
    assert 150 < len(sample) < 290
    assert [row.transaction_id for row in sample] == list(range(1, len(sample) + 1))
    for row in sample:
        assert full_load_amounts.get(row.row_no + 1) == (
            row.amount if row.accepted else None
        )
