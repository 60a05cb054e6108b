"""Parse the string cells of a source file. Malformed values return null instead of raising.

Nearly all cells use the simplest format, so the parsers try a fast path first and fall back to
general parsing for the rest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    transform,
    when,
)

from cardrisk.schema import AMOUNT_TYPE

# The characters with Unicode's White_Space property.
_UNICODE_SPACE_CODES = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODES))

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = r"^([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"
_PLAIN_INTEGER_PATTERN = r"^[0-9]{1,18}\z"
_PLAIN_MONEY_PATTERN = r"^\$?-?[0-9]{1,9}(\.[0-9]{1,2})?\z"
_OVERFLOW_DIGITS = 20


def strip_whitespace(cell: Column) -> Column:
    """Trim leading and trailing whitespace. Null becomes an empty string."""
    return btrim(coalesce(cell, lit("")), lit(WHITESPACE))


def text(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is empty."""
    return when(cell != "", cell)


def content(cell: Column) -> Column:
    """Trim the cell and replace ``nan``, an exporter's null marker, with an empty string."""
    last_byte = substring(cell.cast("binary"), -1, 1)
    has_printable_ends = cell.between("!", "~") & last_byte.between(b"!", b"~")
    is_clean = (has_printable_ends & (cell != "nan")) | (cell == "")
    return when(is_clean, cell).otherwise(
        regexp_replace(strip_whitespace(cell), r"^nan\z", "")
    )


def has_content(cell: Column) -> Column:
    """Return whether the cell is not null, blank or ``nan``. The result is never null."""
    return ~strip_whitespace(cell).isin("", "nan")


def yes_no(cell: Column) -> Column:
    """Parse YES, TRUE or Y as true and NO, FALSE or N as false, ignoring case."""
    trimmed = strip_whitespace(cell)
    is_no = (cell == "No") | trimmed.rlike(r"(?i)^(no|false|n)\z")
    return when(is_no, False).when(trimmed.rlike(r"(?i)^(yes|true|y)\z"), True)


def number(cell: Column) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""

    def keep_if_finite(numeric_str: Column) -> Column:
        return when(F.abs(numeric_str.cast("double")) < float("inf"), numeric_str)

    return (
        _match_plain_integer(cell)
        .otherwise(_parse_if_numeric(cell, keep_if_finite))
        .cast("double")
    )


def decimal(cell: Column, sql_type: str) -> Column:
    """Parse a number as the given decimal type, rounding once, half away from zero."""

    def cast_to_decimal(numeric_str: Column) -> Column:
        # A decimal cast rejects "0e99" and would spend minutes scaling "1e-99999999".
        is_near_zero = F.abs(numeric_str.cast("double")) < 1e-40
        return when(is_near_zero, "0").otherwise(numeric_str).try_cast(sql_type)

    return _parse_if_numeric(cell, cast_to_decimal)


def money(cell: Column, sql_type: str = AMOUNT_TYPE) -> Column:
    """Parse an amount rounded to cents, ignoring dollar signs and commas in any position."""
    without_symbol = replace(cell, lit("$"))
    fast_path = when(
        cell.rlike(_PLAIN_MONEY_PATTERN), without_symbol.try_cast(sql_type)
    )
    return fast_path.otherwise(decimal(replace(without_symbol, lit(",")), sql_type))


def integer(cell: Column, sql_type: str = "int") -> Column:
    """Parse an integral value: ``3.0``, ``03`` and ``30e-1`` return 3, and ``3.5`` returns null."""

    def keep_if_integral(numeric_str: Column) -> Column:
        digits, is_integral = _extract_integer_part(numeric_str)
        return when(is_integral, digits)

    return (
        _match_plain_integer(cell)
        .otherwise(_parse_if_numeric(cell, keep_if_integral))
        .try_cast(sql_type)
    )


def truncated(cell: Column) -> Column:
    """Parse a number and truncate it to a 64-bit integer."""
    fallback = _parse_if_numeric(
        cell, lambda numeric_str: _extract_integer_part(numeric_str)[0]
    )
    return _match_plain_integer(cell).otherwise(fallback).try_cast("bigint")


def parse_timestamp_ntz(
    year: Column, month: Column, day: Column, time: Column
) -> Column:
    """Parse four untrimmed cells as a ``timestamp_ntz``, or null if the date or hour:minute is invalid."""
    timestamp_str = concat(year, lit("-"), month, lit("-"), day, lit(" "), time)
    return when(
        timestamp_str.rlike(_TIMESTAMP_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def _match_plain_integer(cell: Column) -> Column:
    return when(cell.rlike(_PLAIN_INTEGER_PATTERN), cell)


def _parse_if_numeric(cell: Column, parse: Callable[[Column], Column]) -> Column:
    """Apply ``parse`` to the trimmed cell if it is numeric, otherwise return null.

    Wrapping the cell in a one-element array trims it only once and keeps this rare branch out of
    the generated code, which for a wide file would exceed the JVM's compilation limit.
    """
    wrapped = array(strip_whitespace(cell))
    return transform(
        wrapped, lambda value: when(value.rlike(_NUMBER_PATTERN), parse(value))
    )[0]


def _extract_integer_part(numeric_str: Column) -> tuple[Column, Column]:
    """Return a number's signed integer part as a string, and whether the number is integral.

    The decimal point is shifted within the string, as doubles and decimals both round long fractions.
    """
    sign, int_part, frac_part, exponent = (
        regexp_extract(numeric_str, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    zero = lit("0")
    digits = regexp_replace(concat(int_part, frac_part), "^0+", "")
    shift = when(exponent == "", 0).otherwise(exponent.cast("double"))
    point_position = length(digits) - length(frac_part) + shift
    width = least(greatest(point_position, lit(0)), lit(_OVERFLOW_DIGITS)).cast("int")
    is_integral = length(btrim(digits, zero)) <= width
    return concat(sign, zero, rpad(digits, width, zero)), is_integral
