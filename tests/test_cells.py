"""Test the cell parsers against hand-picked cases and exact arithmetic in Python."""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from cardrisk.functions import cells
from tests.support import values

NBSP = "\xa0"
IDEOGRAPHIC_SPACE = chr(0x3000)
LONG_FRACTION = "0" * 45 + "1"


def read(spark, parser, texts):
    df = spark.createDataFrame(pa.table({"cell": pa.array(texts, pa.string())}))
    return values(df, parser(col("cell")))


def assert_parses_to(spark, parser, expected):
    assert dict(zip(expected, read(spark, parser, list(expected)))) == expected


def test_money(spark):
    valid = {
        "$1,234.56": "1234.56",
        "-$8.42": "-8.42",
        "$-8.42": "-8.42",
        f"{NBSP}$ 7\n": "7",
        "$0.005": "0.01",
        "-0.005": "-0.01",
        "0.00" + "4" + "9" * 50: "0",
        "9999999999.994": "9999999999.99",
        "1.5e2": "150",
        "0e99": "0",
        "1e-999999999": "0",
    }
    invalid = [
        "",
        None,
        "abc",
        "($5)",
        "$",
        "9999999999.995",
        "1e999999999999",
        "NaN",
        "1 0",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()}
    assert_parses_to(spark, cells.money, expected | dict.fromkeys(invalid))


def test_integer(spark):
    valid = {
        "3": 3,
        "3.0": 3,
        "03": 3,
        "+30e-1": 3,
        ".3E1": 3,
        "3.": 3,
        "-0": 0,
        "0e99": 0,
    }
    valid |= {f"\t3{IDEOGRAPHIC_SPACE}": 3, "-2147483648": -(2**31), "0" * 40 + "7": 7}
    invalid = [
        "3.5",
        f"3.{LONG_FRACTION}",
        "2147483648",
        "1e-400",
        "3d",
        "0x3",
        "٣",
        ".",
        "e1",
    ]
    assert_parses_to(spark, cells.integer, valid | dict.fromkeys([*invalid, "", None]))


def test_truncated(spark):
    assert_parses_to(
        spark,
        cells.truncated,
        {
            " 2206": 2206,
            "2206." + "9" * 45: 2206,
            "-7.9": -7,
            "9223372036854775807.9": 2**63 - 1,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "misc": None,
        },
    )


def test_number_accepts_only_finite_values(spark):
    invalid = dict.fromkeys(["Infinity", "inf", "NaN", "1e999", "1f", "", None])
    assert_parses_to(spark, cells.number, {"5411": 5411.0, " -2.5e1 ": -25.0} | invalid)


def test_yes_no(spark):
    valid = {
        " yes ": True,
        "TRUE": True,
        "y": True,
        "No": False,
        "N\t": False,
        "fAlSe": False,
    }
    assert_parses_to(
        spark, cells.yes_no, valid | dict.fromkeys(["1", "t", "yess", "", None])
    )


def test_only_lowercase_nan_is_treated_as_empty(spark):
    expected = {
        "Bad PIN": "Bad PIN",
        " é ": "é",
        "~": "~",
        "NaN": "NaN",
        "a\nnan": "a\nnan",
    }
    expected |= dict.fromkeys(["nan", f"nan{NBSP}", " ", "", None], "")
    assert_parses_to(spark, cells.content, expected)
    assert_parses_to(
        spark,
        cells.has_content,
        {text: bool(value) for text, value in expected.items()},
    )


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        (("2025", "3", "9", "02:30"), datetime(2025, 3, 9, 2, 30)),
        (("2024", "02", "29", "0:5"), datetime(2024, 2, 29, 0, 5)),
        (("2025", "2", "29", "10:00"), None),
        (("2025", "1", "1", "24:00"), None),
        (("2025", "1", "1", "10:00:00"), None),
        (("2025", "1", "1", "10:00\n"), None),
        (("25", "1", "1", "10:00"), None),
        (("2025", None, "1", "10:00"), None),
    ],
)
def test_parse_timestamp_ntz(spark, parts, expected):
    timestamp_col = cells.parse_timestamp_ntz(
        *(lit(part).cast("string") for part in parts)
    )
    assert values(spark.range(1), timestamp_col) == [expected]


NUMERIC_STRINGS = st.from_regex(
    r"\A[+-]?[0-9]{0,21}\.?[059]{0,25}([eE][+-]?[0-9]{1,2})?\Z"
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(NUMERIC_STRINGS, min_size=40, max_size=40, unique=True))
def test_numeric_parsers_match_exact_arithmetic(spark, texts):
    def none_if_overflow(value, limit):
        return value if -limit <= value < limit else None

    def parse_exact(text):
        if not re.match(r"[+-]?\.?[0-9]", text):
            return None, None, None
        value = Fraction(Decimal(text))
        amount = Decimal(text).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=200)
        )
        truncated = none_if_overflow(int(value), 2**63)
        integer = truncated if value.denominator == 1 else None
        return integer, truncated, amount if abs(amount) < 10**10 else None

    def apply_parsers(cell):
        return struct(
            cells.integer(cell, "bigint"), cells.truncated(cell), cells.money(cell)
        )

    assert read(spark, apply_parsers, texts) == [parse_exact(text) for text in texts]
