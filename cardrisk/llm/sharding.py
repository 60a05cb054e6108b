"""Partition an ordered table into contiguous shards, minimizing the size of the largest.

Spark computes the group sizes and their running total. The driver then finds the smallest feasible
capacity by binary search with a greedy check. Only the totals near each cut point are needed, so
they are collected coarsely at first and refined around the cuts. Uses only DataFrame functions.
"""

from __future__ import annotations

import operator
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from cardrisk.functions.literals import array_literal
from cardrisk.llm.corpus import checkpoint, column, unused_column_name
from cardrisk.operators.ordering import add_global_row_number

# Maximum number of running totals collected per cut point in each pass.
TOTALS_PER_CUT = 512


def assign_shards(
    rows: DataFrame,
    shards: int,
    group: str,
    size: str,
    row_id: str,
    totals_per_cut: int = TOTALS_PER_CUT,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns, replacing any with the same names.

    Rows with the same ``group`` stay together, and shards are ordered by that column, nulls first.
    The largest shard is as small as these constraints allow. A group that exceeds the capacity gets
    its own shard, and the rest are balanced without it. Trailing shards stay empty if they aren't
    needed. Slots are consecutive within a shard, ordered by ``group`` and then ``row_id``.

    Null or negative sizes count as 0. Duplicate rows are each counted and assigned a slot, and
    empty input returns no rows. Row numbering is distributed across tasks even within one group.
    """
    if shards < 1 or totals_per_cut < 2:
        raise ValueError("shards must be at least 1 and totals_per_cut at least 2")
    row_number_col = unused_column_name(rows, "place")
    numbered = add_global_row_number(
        rows, [column(group), column(row_id)], row_number_col, start=0
    )
    groups = numbered.groupBy(column(group).alias("group")).agg(
        F.sum(greatest(column(size).cast("long"), lit(0))).alias("size"),
        (F.max(row_number_col) + 1).alias("rows_so_far"),
    )
    starts = _shard_starts(groups.drop("group"), shards, totals_per_cut)
    shard = _find_interval_index(col(row_number_col), starts, 0, len(starts))
    slot = col(row_number_col) - array_literal(starts, "bigint")[shard]
    return numbered.withColumns({"shard": shard, "slot": slot}).drop(row_number_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class _GroupBoundaries:
    """The group boundaries collected so far, each with its rank, cumulative size and row offset.

    Between two non-adjacent boundaries, a cut is assumed to be possible anywhere. This can only
    underestimate the capacity, so the result is optimal once every cut falls on a real boundary.
    """

    def __init__(self, boundaries: set[tuple[int, int, int]]):
        self.ranks, self.totals, self.rows = zip(*sorted(boundaries))

    def best_cuts(self, shards: int) -> list[int]:
        """Return the greedy cut points for the smallest capacity that fits all groups."""
        last_index = len(self.ranks) - 1
        capacity = bisect_left(
            range(self.totals[-1]),
            True,
            key=lambda candidate: self._cuts(candidate, shards)[-1] == last_index,
        )
        return self._cuts(capacity, shards)

    def gap_after(self, index: int) -> tuple[int, int] | None:
        """Return the ranks enclosing the uncollected boundaries right after ``index``, or None."""
        bounds = self.ranks[index : index + 2]
        return bounds if bounds[-1] - bounds[0] > 1 else None

    def _cuts(self, capacity: int, shards: int) -> list[int]:
        """Fill shards greedily, returning the last known boundary index at or before each cut."""
        cuts, index, total = [], 0, 0
        for _ in range(shards):
            furthest_index = bisect_right(self.totals, total + capacity) - 1
            if self.gap_after(furthest_index):
                index, total = furthest_index, total + capacity
            else:
                index = min(max(furthest_index, index + 1), len(self.ranks) - 1)
                total = self.totals[index]
            cuts.append(index)
        return cuts


def _shard_starts(groups: DataFrame, shards: int, totals_per_cut: int) -> list[int]:
    """Return the starting row offset of each shard."""
    totals, num_groups = _running_totals(groups)
    # Only the largest groups can exceed the capacity, so collect both of their boundaries up front.
    largest_groups = totals.orderBy(desc("size"), "rank").select("rank").take(shards)
    required_ranks = [
        num_groups,
        *(rank - offset for (rank,) in largest_groups for offset in (0, 1)),
    ]
    known_boundaries, gaps = {(0, 0, 0)}, {(0, num_groups)}
    rank = col("rank")
    while gaps:
        sample_filters = (
            rank.between(low, high)
            & ((rank - low) % ((high - low - 1) // totals_per_cut + 1) == 0)
            for low, high in gaps
            if high > low
        )
        sampled_totals = totals.filter(
            reduce(operator.or_, sample_filters, rank.isin(required_ranks))
        ).drop("size")
        known_boundaries.update(map(tuple, sampled_totals.collect()))
        boundaries = _GroupBoundaries(known_boundaries)
        cuts = boundaries.best_cuts(shards)
        gaps = set(filter(None, map(boundaries.gap_after, cuts)))
    return [0, *(boundaries.rows[cut] for cut in cuts[:-1])]


def _running_totals(groups: DataFrame) -> tuple[DataFrame, int]:
    """Return the groups with a 1-based ``rank`` and inclusive running ``total``, and their count."""
    partitioned = checkpoint(
        groups.repartitionByRange("rows_so_far").withColumn(
            "range", spark_partition_id()
        )
    )
    summaries = partitioned.groupBy("range").agg(count("*"), F.sum("size")).collect()
    partition_stats = {partition_id: stats for partition_id, *stats in summaries}
    counts, sizes = zip(
        *(
            partition_stats.get(n, (0, 0))
            for n in range(max(partition_stats, default=0) + 1)
        )
    )

    def partition_offset(values: Sequence[int]) -> Column:
        return array_literal(accumulate(values, initial=0), "bigint")[col("range")]

    window = Window.partitionBy("range").orderBy("rows_so_far")
    totals = partitioned.select(
        (partition_offset(counts) + row_number().over(window)).alias("rank"),
        (partition_offset(sizes) + F.sum("size").over(window)).alias("total"),
        "rows_so_far",
        "size",
    )
    return checkpoint(totals), sum(counts)


def _find_interval_index(
    position: Column, starts: Sequence[int], low: int, high: int
) -> Column:
    """Binary search ``starts[low:high]`` for the last start <= ``position`` with nested CASEs."""
    if high - low == 1:
        return lit(low)
    middle = (low + high) // 2
    lower = _find_interval_index(position, starts, low, middle)
    upper = _find_interval_index(position, starts, middle, high)
    return when(position < starts[middle], lower).otherwise(upper)
