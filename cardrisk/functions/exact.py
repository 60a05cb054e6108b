"""Rates, means and ratios of counts and money, without floating point or double rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    try_divide,
    try_mod,
    when,
)

from cardrisk.schema import AMOUNT_TYPE, TOTAL_TYPE

_OPERAND_TYPE = "decimal(30,2)"
_LIMB_BASE = 10**15
_LOW_BITS = 20


def coalesce_zero(value: Column | str) -> Column:
    """Replace null, such as the result of a sum over no rows, with 0."""
    return coalesce(value, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate individual transaction amounts into an exact sum, or null if there are none.

    Spark's own sum would use a decimal too wide for a machine word, which is slow. Instead, the high
    and low bits of the cents are summed as integers, neither of which overflows within 8 trillion rows.
    """
    cents = ((col(amount) if isinstance(amount, str) else amount) * 100).cast("bigint")
    high_sum = F.sum(shiftright(cents, _LOW_BITS)).cast("decimal(19,0)")
    low_sum = F.sum(cents.bitwiseAND((1 << _LOW_BITS) - 1))
    return ((high_sum * (1 << _LOW_BITS) + low_sum) * lit(Decimal("0.01"))).cast(
        TOTAL_TYPE
    )


def sum_amounts_or_zero(amount: Column | str) -> Column:
    """Aggregate like ``sum_amounts``, but return 0 if there are no amounts."""
    return coalesce_zero(sum_amounts(amount)).cast(TOTAL_TYPE)


def sum_totals(total: str) -> Column:
    """Sum pre-aggregated totals, returning 0 if there are none."""
    return coalesce_zero(F.sum(total)).cast(TOTAL_TYPE)


def rounded_ratio(dividend: Column, divisor: Column, places: int) -> Column:
    """Return the exact quotient rounded once, half away from zero, to at most five decimal places.

    Decimal division and ``avg`` round internally, which can turn 0.00499975 into 0.01. To avoid this
    double rounding, the quotient is first truncated to one extra digit. A zero divisor returns null.
    """
    scale_factor = 10 ** (places + 1)
    return F.round(
        _integer_quotient(dividend.cast(_OPERAND_TYPE) * scale_factor, divisor)
        / scale_factor,
        places,
    )


def percent(part: Column, total: Column, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0."""
    return rounded_ratio(part * 100, total, places).cast(
        f"decimal({places + 3},{places})"
    )


def mean_amount(total: Column, count: Column) -> Column:
    """Return the mean amount, ``total / count``, rounded to cents."""
    return rounded_ratio(total, count, 2).cast(AMOUNT_TYPE)


def ratio_sort_key(total: Column, balance: Column) -> Column:
    """Build a key that sorts exactly like ``total / balance``, or null if the ratio is undefined.

    Two ratios may first differ in the 28th decimal place, beyond the precision of decimal division.
    The key is computed by long division: the integer part, then 30 decimal places in two limbs.
    """
    limbs = [_integer_quotient(total, balance)]
    remainder = total
    for _ in range(2):
        remainder = try_mod(remainder, balance) * _LIMB_BASE
        limbs.append(_integer_quotient(remainder, balance).cast("bigint"))
    return when(limbs[0].isNotNull(), struct(*limbs))


def _integer_quotient(dividend: Column, divisor: Column) -> Column:
    return try_divide(dividend - try_mod(dividend, divisor), divisor)
