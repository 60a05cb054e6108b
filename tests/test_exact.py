"""Tests for exact rounding, exact ratio ordering and timezone-naive timestamp arithmetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from cardrisk.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_ntz_literal,
    month_start,
)
from cardrisk.functions.exact import percent, ratio_sort_key, rounded_ratio, sum_amounts
from tests.support import values


@pytest.mark.parametrize(
    ("dividend", "divisor", "expected"),
    [
        ("2.01", 2, Decimal("1.01")),
        ("-2.01", 2, Decimal("-1.01")),
        ("2.01", -2, Decimal("-1.01")),
        ("49999999999.99", 10**13, Decimal("0.00")),
        ("1", 0, None),
    ],
)
def test_ratio_rounds_half_away_from_zero_only_once(spark, dividend, divisor, expected):
    ratio = rounded_ratio(lit(Decimal(dividend)), lit(divisor), 2)
    assert values(spark.range(1), ratio) == [expected]


def test_percent_rounds_half_up_to_two_decimals(spark):
    assert values(spark.range(1), percent(lit(1), lit(32))) == [Decimal("3.13")]


@pytest.mark.parametrize("amount", ["9999999999.99", "-9999999999.99", "-0.01"])
def test_sum_amounts_is_exact_when_cents_overflow_int64(spark, amount):
    df = spark.range(10_000_000).select(lit(Decimal(amount)).alias("amount"))
    assert df.agg(sum_amounts("amount")).first()[0] == Decimal(amount) * 10_000_000


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    rng = random.Random(5)
    large_cents = 10**14 - 100
    pairs = [
        (large_cents + n + 1, sign * (large_cents + n))
        for n in range(20)
        for sign in (1, -1)
    ]
    pairs += [(rng.randint(1, 10**20), rng.randint(1, 10**6)) for _ in range(50)]
    df = spark.createDataFrame(
        [
            (n, *(Decimal(cents).scaleb(-2) for cents in pair))
            for n, pair in enumerate(pairs)
        ],
        "n int, total decimal(22,2), balance decimal(14,2)",
    )
    sorted_df = df.orderBy(ratio_sort_key(col("total"), col("balance")))
    assert values(sorted_df, "n") == sorted(
        range(len(pairs)), key=lambda n: Fraction(*pairs[n])
    )


def test_timestamp_arithmetic_ignores_session_dst_gap(spark):
    before_gap = timestamp_ntz_literal(datetime(2025, 3, 9, 1, 30))
    in_gap = timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30))
    actual = values(
        spark.range(1), micros_between(before_gap, in_gap), month_start(in_gap)
    )
    assert actual == [(MICROS_PER_HOUR, date(2025, 3, 1))]
