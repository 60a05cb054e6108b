"""Validate tables against the constraints in :mod:`cardrisk.schema`, which files do not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    when,
)

from cardrisk.operators.id_blocks import id_block_index, find_blocks_with_duplicates
from cardrisk.operators.joins import (
    fits_broadcast,
    lookup,
    flag_existing_keys,
    semi_join,
    materialize_if_large,
    prefilter_lookup_table,
    union_all,
)
from cardrisk.schema import ALERTS, FEED, TRANSACTIONS, TableSchema
from cardrisk.sources.scratch import materialize
from cardrisk.sources.tables import require_columns

Tables = Mapping[TableSchema, DataFrame]


def conform_to_schema(
    batch: DataFrame,
    table: TableSchema,
    carry: Sequence[str] = (),
    lenient: bool = False,
) -> DataFrame:
    """Cast a batch to a table's schema, passing the ``carry`` columns through in front.

    A missing column takes its default, or null if it is optional; otherwise an error is raised.
    Explicit nulls are never replaced by defaults. A value that doesn't fit its type fails as in any
    cast, or becomes null if ``lenient`` is set.
    """
    required_columns = (name for name in table.required if name not in table.defaults)
    require_columns(batch, [*carry, *required_columns], f"the batch for {table.name}")
    source_exprs = table.defaults | {name: name for name in batch.columns}
    cast_function = "try_cast" if lenient else "cast"
    cast_exprs = (
        f"{cast_function}({source_exprs.get(name, 'NULL')} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    )
    return batch.selectExpr(*carry, *cast_exprs)


def check_rows(tables: Tables) -> DataFrame:
    """Return one row per value rule violation and per null in a required column."""
    return union_all(_find_rule_violations(table, df) for table, df in tables.items())


def check_unique(tables: Tables) -> DataFrame:
    """Return one row per duplicated value of a primary or unique key."""
    return union_all(
        _find_duplicate_keys(table, df, key)
        for table, df in tables.items()
        for key in _keys(table)
    )


def check_pending_ids(feed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return feed ids that arrive more than once or are already stored, like ``check_unique``."""
    arrivals = feed.select("arrival_no", "transaction_id").dropna().distinct()
    stored_ids = semi_join(
        transactions.select("transaction_id"), feed, "transaction_id"
    )
    return _find_duplicate_keys(
        FEED, union_all([arrivals, stored_ids]), ("transaction_id",)
    )


def check_references(tables: Tables) -> DataFrame:
    """Return one row per foreign key reference to a missing parent row."""
    return union_all(
        _find_orphans(table, df, parent, tables[parent])
        for table, df in tables.items()
        for parent in table.parents
    )


def find_constraint_violations(
    incoming: Tables, stored: Tables | None = None
) -> DataFrame:
    """Return every constraint violation in the incoming rows as ``table_name, row_id, demand``.

    The ``demand`` column names the violated constraint. Rows in ``stored`` are not validated, but
    they satisfy foreign keys and count in uniqueness checks.
    """
    stored = stored or {}
    combined = {
        table: union_all(
            source[table] for source in (incoming, stored) if table in source
        )
        for table in {*incoming, *stored}
    }
    violations = [
        check_rows(incoming).withColumn("demand", concat(lit("rule "), "rule"))
    ]
    for table, df in incoming.items():
        for parent in table.parents:
            orphans = _find_orphans(table, df, parent, combined[parent])
            violations.append(
                orphans.withColumn("demand", lit(f"reference {parent.key}"))
            )
        for key in _keys(table):
            duplicates = _count_duplicate_keys(table, combined[table], key)
            if table in stored or key != (table.key,):
                duplicates = lookup(
                    df,
                    materialize_if_large(duplicates.drop("count")),
                    key,
                    "left_semi",
                    table.key,
                )
            constraint = lit(f"unique {','.join(key)}").alias("demand")
            violations.append(
                duplicates.select(*_row_identifier_columns(table), constraint)
            )
    return union_all(
        result.select("table_name", "row_id", "demand") for result in violations
    )


def with_quarantine_reason(
    table: TableSchema, df: DataFrame, valid_tables: Tables
) -> DataFrame:
    """Add a quarantine ``reason`` column, checking foreign keys against ``valid_tables``.

    The first matching reason is used: rule, parent, not_fraud (an alert on a legitimate
    transaction), then duplicate (a valid row with a lower id has the same unique key). The reason
    is null for valid rows.
    """
    violates_rule = expr(" OR ".join(_rule_violation_conditions(table).values()))
    checked_df = df.withColumn("reason", when(violates_rule, "rule"))

    def fill_reason(
        joined_df: DataFrame, condition: Column, reason: Column | str
    ) -> DataFrame:
        first_reason = coalesce("reason", when(condition, reason))
        return joined_df.select(*df.columns, first_reason.alias("reason"))

    for parent in table.parents:
        if table is ALERTS:
            labels = valid_tables[TRANSACTIONS].select("transaction_id", "is_fraud")
            labels = prefilter_lookup_table(labels, df, "transaction_id")
            joined_df = lookup(checked_df, labels, "transaction_id", "left", table.key)
            reason = when(col("is_fraud").isNull(), "parent").otherwise("not_fraud")
            checked_df = fill_reason(
                joined_df, ~col("is_fraud").eqNullSafe(True), reason
            )
        else:
            joined_df = flag_existing_keys(
                checked_df, valid_tables[parent], parent.key, "has_parent", table.key
            )
            checked_df = fill_reason(joined_df, ~col("has_parent"), "parent")
    for key in table.unique:
        valid_df = checked_df.filter(col("reason").isNull())
        first_ids = materialize_if_large(
            valid_df.groupBy(*key).agg(F.min(table.key).alias("first_id"))
        )
        joined_df = lookup(checked_df, first_ids, key, "left", table.key)
        checked_df = fill_reason(
            joined_df, col(table.key) > col("first_id"), "duplicate"
        )
    return checked_df


def _keys(table: TableSchema) -> list[tuple[str, ...]]:
    return [(table.key,), *table.unique]


def _row_identifier_columns(table: TableSchema) -> list[Column]:
    return [lit(table.name).alias("table_name"), col(table.key).alias("row_id")]


def _rule_violation_conditions(table: TableSchema) -> dict[str, str]:
    """Map each rule or required column name to the SQL condition that matches violating rows."""
    conditions = {name: f"{name} IS NULL" for name in table.required}
    for name, rule in table.rules.items():
        conditions[name] = f"{conditions.get(name, 'false')} OR NOT ({rule})"
    return conditions


def _find_rule_violations(table: TableSchema, df: DataFrame) -> DataFrame:
    conditions = _rule_violation_conditions(table)
    failed_rules = array(
        *(when(expr(condition), name) for name, condition in conditions.items())
    )
    return df.filter(" OR ".join(conditions.values())).select(
        *_row_identifier_columns(table),
        explode(array_compact(failed_rules)).alias("rule"),
    )


def _find_orphans(
    table: TableSchema, df: DataFrame, parent: TableSchema, parent_df: DataFrame
) -> DataFrame:
    key = parent.key
    child_df = df.filter(col(key).isNotNull())
    return lookup(child_df, parent_df.select(key), key, "left_anti", table.key).select(
        *_row_identifier_columns(table),
        lit(key).alias("column_name"),
        col(key).alias("missing_id"),
    )


def _find_duplicate_keys(
    table: TableSchema, df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    return _count_duplicate_keys(table, df, key).select(
        lit(table.name).alias("table_name"),
        lit(",".join(key)).alias("key_name"),
        concat_ws(",", *key).alias("key_value"),
        col("count").alias("row_count"),
    )


def _count_duplicate_keys(
    table: TableSchema, df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return duplicated key values with their ``count``, ignoring keys that contain a null."""
    key_values = df.select(*key).dropna()
    if key == (table.key,) and not fits_broadcast(key_values):
        # Duplicate ids are rare, so filter to the blocks that have any to avoid shuffling every id.
        duplicate_blocks = find_blocks_with_duplicates(key_values, table.key)
        key_values = key_values.select("*", id_block_index(table.key)).join(
            materialize(duplicate_blocks), "id_block"
        )
    return key_values.groupBy(*key).count().filter("count > 1")
