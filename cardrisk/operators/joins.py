"""Many-to-one joins that handle large lookup tables and skewed join keys.

The card, customer and merchant tables grow with the business, so none is assumed to be small. Each
helper checks a table's size before broadcasting it and has a fallback strategy for larger tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, shiftright

from cardrisk.functions.exact import sum_amounts
from cardrisk.operators.skew import find_hot_keys
from cardrisk.schema import AMOUNT_TYPE
from cardrisk.session import get_broadcast_threshold, get_shuffle_partitions
from cardrisk.sources.scratch import materialize

_SALT = "_salt"
_SHORTLIST_FACTOR = 4
_MAX_BUCKETS = 4096
_MAX_RANGES = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes and the selected columns."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its estimated size exceeds the broadcast threshold.

    After a filter or aggregation, Spark's estimate stays close to the input size. Writing the
    result out gives an accurate size, which often allows a broadcast join instead of a shuffle.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_id: str = "transaction_id",
) -> DataFrame:
    """Join ``rows`` to a lookup table that is unique on the join key.

    If neither side can be broadcast, both are shuffled and hot keys are salted by ``row_id``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table) or (how == "inner" and fits_broadcast(rows)):
        # No hint needed: Spark uses the same threshold and broadcasts the smaller side if both fit.
        return rows.join(table, join_keys, how)
    return SaltedJoin(rows, join_keys, row_id).to(table, how)


def lookup_with_parent(
    rows: DataFrame, table: DataFrame, key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table and its parent table.

    A parent too large to broadcast is joined to ``table`` first, so ``rows`` is shuffled only once.
    """
    if fits_broadcast(parent):
        return lookup(lookup(rows, table, key, "left"), parent, parent_key, "left")
    return lookup(
        rows, lookup(table, parent, parent_key, "left", row_id=key), key, "left"
    )


class SaltedJoin:
    """Join skewed rows to large lookup tables, salting hot keys by ``row_id``.

    Only lookup rows with a hot key are replicated, once per salt value.
    """

    def __init__(self, rows: DataFrame, join_keys: list[str], row_id: str):
        self._hot = (
            None if row_id in join_keys else find_hot_keys(rows, join_keys, row_id)
        )
        self._keys = join_keys
        self._on = [*join_keys, _SALT] if self._hot else join_keys
        self._rows = (
            rows.withColumn(_SALT, self._hot.salt(row_id)) if self._hot else rows
        )

    def to(self, table: DataFrame, how: str = "inner") -> DataFrame:
        if self._hot:
            # Hot keys are matched by hash, and hashes are type-dependent, so align the key types.
            schema = self._rows.schema
            cast_keys = {
                key: col(key).try_cast(schema[key].dataType) for key in self._keys
            }
            table = table.withColumns(cast_keys).withColumn(
                _SALT, self._hot.every_salt()
            )
        return self._rows.join(table, self._on, how).drop(_SALT)

    def persist(self) -> DataFrame:
        """Cache the rows partitioned and sorted by join key; later joins shuffle only the table."""
        partitioned = self._rows.repartition(
            get_shuffle_partitions(self._rows.sparkSession), *self._on
        )
        self._rows = partitioned.sortWithinPartitions(*self._on).persist()
        return self._rows


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, row_id: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``lookup`` function for joining the same rows to a new table in each iteration.

    The rows are shuffled at most once. Join results must be materialized inside the ``with`` block.
    """
    with ExitStack() as stack:

        @cache
        def get_persisted_join() -> SaltedJoin:
            salted_join = SaltedJoin(rows, [key], row_id)
            stack.callback(salted_join.persist().unpersist)
            return salted_join

        def join_table(table: DataFrame) -> DataFrame:
            return (
                lookup(rows, table, key)
                if fits_broadcast(table)
                else get_persisted_join().to(table)
            )

        yield join_table


def compute_key_ranges(
    rows: DataFrame, key: str, cell_bits: int = 16
) -> list[tuple[int, int]]:
    """Return a few inclusive ranges covering all values of an integer key, split at the widest gaps.

    Values are grouped into buckets of width ``2 ** cell_bits``, widened if there are too many.
    """
    bucket_id = shiftright(col(key).cast("bigint"), cell_bits)
    buckets = (
        rows.filter(col(key).isNotNull()).groupBy(bucket_id).agg(F.min(key), F.max(key))
    )
    bounds = sorted((low, high) for _, low, high in buckets.take(_MAX_BUCKETS + 1))
    if len(bounds) > _MAX_BUCKETS:
        return compute_key_ranges(rows, key, cell_bits + 8)
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda n: bounds[n - 1][1] - bounds[n][0]
    )
    wide_gap_indices = (
        i
        for i in gap_indices[: _MAX_RANGES - 1]
        if bounds[i][0] - bounds[i - 1][1] > 1 << cell_bits
    )
    split_points = sorted({0, *wide_gap_indices, len(bounds)})
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_points)
    ]


def key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a range predicate for Parquet pushdown that matches a superset of the keys in ``rows``.

    Ids increase over time, so the filter for a recent batch skips most historical data, even if
    the batch contains a few old ids.
    """
    predicates = (
        f"{key} BETWEEN {low}L AND {high}L"
        for low, high in compute_key_ranges(rows, key)
    )
    return expr(" OR ".join(predicates) or "false")


def semi_join(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the keys in ``rows``, pruning a large table with ``key_range_filter``."""
    keys_df = rows.select(key)
    if not fits_broadcast(table):
        keys_df = materialize_if_large(keys_df.distinct())
        table = table.filter(key_range_filter(keys_df, key))
    elif not fits_broadcast(keys_df):
        keys_df = keys_df.distinct()
    return table.join(keys_df, key, "left_semi")


def prefilter_lookup_table(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a lookup table to the keys in ``rows`` if it is too large to broadcast."""
    return (
        table
        if fits_broadcast(table)
        else materialize_if_large(semi_join(table, rows, key))
    )


def flag_existing_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    flag_col: str,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add the boolean column ``flag_col``, true where the row's key exists in ``table``."""
    joined = lookup(
        rows, table.select(key, lit(True).alias(flag_col)), key, "left", row_id
    )
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def join_and_sum(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    group_by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Join ``rows`` to each table on its key, group by ``group_by``, and sum each measure.

    Rows are pre-aggregated by key before joining a table that is too large to broadcast. Only
    partial sums are shuffled, which reduces a hot key to a few rows per task.
    """

    def sum_measures(df: DataFrame, group_cols: Iterable[str]) -> DataFrame:
        dtypes = dict(df.dtypes)
        sums = (
            (sum_amounts if dtypes[name] == AMOUNT_TYPE else F.sum)(name).alias(name)
            for name in measures
        )
        return df.groupBy(*group_cols).agg(*sums)

    rows = rows.withColumns(measures)
    join_keys = list(tables)
    for i, (key, table) in enumerate(tables.items()):
        required_cols = {*join_keys[i:], *group_by}
        table = table.select(*(name for name in table.columns if name in required_cols))
        if fits_broadcast(table):
            table = broadcast(table)
        else:
            rows = sum_measures(
                rows, (name for name in rows.columns if name in required_cols)
            )
        rows = rows.join(table, key)
    return sum_measures(rows, group_by)


def top_n_with_matches(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    order_by: Sequence[Column],
    n: int,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Return the top ``n`` rows that have a match in every table.

    ``order_by`` may only reference columns of ``rows``. If any table is too large to broadcast,
    the top candidate rows are broadcast instead, so the tables are scanned but not shuffled. Falls
    back to joining all rows if too few candidates match.
    """
    if not all(fits_broadcast(table) for table in tables.values()):
        candidate_limit = n * _SHORTLIST_FACTOR
        first_key = next(iter(tables))
        candidates = materialize(rows.orderBy(*order_by).limit(candidate_limit))
        candidate_count, min_key, max_key = candidates.agg(
            count("*"), F.min(first_key), F.max(first_key)
        ).first()
        for key, table in tables.items():
            candidates = broadcast(candidates).join(table, key)
        candidates = materialize(
            candidates.filter(col(first_key).between(min_key, max_key))
        )
        if candidate_count < candidate_limit or candidates.count() >= n:
            return candidates.orderBy(*order_by).limit(n)
    for key, table in tables.items():
        rows = lookup(rows, table, key, row_id=row_id)
    return rows.orderBy(*order_by).limit(n)
