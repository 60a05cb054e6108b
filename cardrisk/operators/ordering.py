"""Row numbering and running aggregates over ordered groups, with skew handling.

A plain window sorts each group in a single task. Here, hot groups are range-partitioned, the window
is evaluated per range, and one summary row per range carries its aggregate into later ranges.
Every ``order_by`` must end in a unique row id, so that results don't depend on range boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from cardrisk.functions.exact import coalesce_zero
from cardrisk.functions.literals import array_literal
from cardrisk.operators.skew import find_hot_keys
from cardrisk.session import get_shuffle_partitions
from cardrisk.sources.scratch import materialize

_RANGE_ID = "_range"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def add_global_row_number(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    start: int = 1,
    compact: bool = False,
) -> DataFrame:
    """Add consecutive row numbers across the whole table in the given order, from ``start``.

    Each range partition is sorted and numbered independently, then offset by the row counts of the
    preceding partitions. Only those counts, one per partition, are collected to the driver. For
    ``compact``, see ``materialize``.
    """
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    partitioned = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({_RANGE_ID: spark_partition_id(), output_col: local_index}),
        compact,
    )
    return partitioned.withColumn(
        output_col, col(output_col) + _range_offset(partitioned) + start
    ).drop(_RANGE_ID)


def rank_top_n(
    rows: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only those rows are moved to a single partition."""
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))


class RunningAggregate(NamedTuple):
    """An aggregate over a group's preceding rows. Create one with the factory functions below."""

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> RunningAggregate:
    """Build an aggregate that sums ``value`` over the preceding rows, or is 0 if there are none."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda values, sort_key: F.sum(values),
        merge=lambda local, carried: coalesce_zero(local) + coalesce_zero(carried),
    )


def last_preceding_value(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null ``value`` in the preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarize=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        merge=coalesce,
    )


def first_preceding_value(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the first non-null ``value`` in the preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda values: first(values, ignorenulls=True),
        summarize=lambda values, sort_key: min_by(
            values, when(values.isNotNull(), sort_key)
        ),
        merge=lambda local, carried: coalesce(carried, local),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows with the same ``keys``."""
    hot_keys = find_hot_keys(rows, keys, row_id=order_by[-1])
    if hot_keys is None:
        partitioned, window = rows, _preceding_rows_window(keys, order_by)
        carried = dict.fromkeys(aggregates, lit(None))
    else:
        partitioned = _split_hot_groups(
            rows, hot_keys.is_hot, keys, order_by, aggregates
        )
        window = _preceding_rows_window([*keys, _RANGE_ID], order_by)
        carried = {name: col("_carried")[name] for name in aggregates}
    agg_cols = (
        agg.merge(agg.fold(agg.value).over(window), carried[name]).alias(name)
        for name, agg in aggregates.items()
    )
    return partitioned.select(*rows.columns, *agg_cols)


def add_group_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1."""
    numbered = with_running_aggregates(
        rows, keys, order_by, **{output_col: preceding_sum(lit(1))}
    )
    return numbered.withColumn(output_col, col(output_col) + 1)


def _range_offset(partitioned: DataFrame) -> Column:
    if len(partitioned.inputFiles()) == 1:
        return lit(0)
    row_counts = dict(partitioned.groupBy(_RANGE_ID).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return array_literal(offsets, "bigint")[col(_RANGE_ID)]


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_hot_groups(
    rows: DataFrame,
    is_hot: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add each row's range id and ``_carried``, the aggregates of its group's preceding ranges."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_rows = materialize(
        rows.filter(is_hot)
        .repartitionByRange(num_partitions, *keys, *order_by)
        .withColumn(_RANGE_ID, spark_partition_id())
    )
    sort_key = struct(*order_by)
    range_summaries = hot_rows.groupBy(*keys, _RANGE_ID).agg(
        *(
            agg.summarize(agg.value, sort_key).alias(name)
            for name, agg in aggregates.items()
        )
    )
    preceding_ranges = _preceding_rows_window(keys, [_RANGE_ID])
    carried_cols = (
        agg.fold(col(name)).over(preceding_ranges).alias(name)
        for name, agg in aggregates.items()
    )
    # Use a struct as the join key to make the join null-safe.
    join_key = struct(*keys, _RANGE_ID).alias("_piece")
    # Safe to broadcast: at most one row per hot key plus one per range, regardless of group size.
    carried = broadcast(
        range_summaries.select(join_key, struct(*carried_cols).alias("_carried"))
    )
    # Each task gets one range of hot rows. Other groups are hash-partitioned and never split.
    non_hot_rows = rows.filter(~is_hot).withColumn(
        _RANGE_ID, pmod(F.hash(*keys), lit(num_partitions))
    )
    return (
        hot_rows.select("*", join_key)
        .join(carried, "_piece")
        .drop("_piece")
        .unionByName(non_hot_rows, allowMissingColumns=True)
        .repartitionById(num_partitions, _RANGE_ID)
    )
