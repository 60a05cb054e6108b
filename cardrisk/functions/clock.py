"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` convert through that zone, shifting times in a DST gap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, to_date, trunc

MICROS_PER_HOUR = 3_600_000_000


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(to_date(timestamp), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret a datetime in the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")
