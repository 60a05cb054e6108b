"""Helpers for building small test tables and comparing results against DuckDB."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from cardrisk import schema
from cardrisk.operators.skew import HOT_KEY_ROWS_SETTING
from cardrisk.sources.store import Store

NOON = datetime(2025, 1, 15, 12)

# Force large-data code paths on small tables: disable auto-broadcast and lower the hot-key threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    HOT_KEY_ROWS_SETTING: "20",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    schema.AMOUNT_TYPE: pa.decimal128(12, 2),
    schema.BALANCE_TYPE: pa.decimal128(14, 2),
    schema.COORDINATE_TYPE: pa.decimal128(9, 6),
}

_DEFAULT_TRANSACTION = {
    "card_id": 1,
    "merchant_id": 1,
    "txn_timestamp": NOON,
    "amount": "10.00",
    "use_chip": "Chip Transaction",
    "is_fraud": False,
    "error_flag": False,
}

# Default column values, which tests can override. The primary key defaults to the 1-based row position.
_DEFAULT_ROWS = {
    schema.CATEGORIES: {"category_description": "Groceries"},
    schema.CARDHOLDERS: {"state": "AV", "yearly_income": 1000},
    schema.CARDS: {
        "customer_id": 1,
        "card_index": 0,
        "card_brand": "Plain",
        "card_type": "Credit",
        "has_chip": True,
    },
    schema.MERCHANTS: {
        "merchant_name": "Corner Shop",
        "merchant_state": "AV",
        "mcc": 1,
    },
    schema.TRANSACTIONS: _DEFAULT_TRANSACTION,
    schema.FEED: _DEFAULT_TRANSACTION,
    schema.ALERTS: {"transaction_id": 1, "alert_status": "OPEN", "created_at": NOON},
    schema.COMMANDS: {
        "alert_id": 1,
        "reviewer": "kim",
        "decision": "CONFIRMED",
        "command_ts": NOON,
    },
}


def after(**offset):
    return NOON + timedelta(**offset)


def make_arrow_table(table, rows):
    def convert(value, sql_type):
        is_decimal = sql_type.startswith("decimal") and value is not None
        return Decimal(str(value)) if is_decimal else value

    return pa.table(
        {
            name: pa.array(
                [convert(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for name, dtype in table.columns.items()
        }
    )


def make_df(spark, table, *overrides):
    """Build a DataFrame with one row per override dict, applied on top of valid defaults."""
    rows = [
        {table.key: n, **_DEFAULT_ROWS.get(table, {}), **row}
        for n, row in enumerate(overrides, 1)
    ]
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_store(spark, root, transactions=(), alerts=()):
    """Create a store with one category, customer, card and merchant, plus the given rows."""
    with Store(spark, str(root)).commit(reset=True) as draft:
        for table in (
            schema.CATEGORIES,
            schema.CARDHOLDERS,
            schema.CARDS,
            schema.MERCHANTS,
        ):
            draft.append(table, make_df(spark, table, {}))
        for table, rows in (
            (schema.TRANSACTIONS, transactions),
            (schema.ALERTS, alerts),
        ):
            if rows:
                draft.append(table, make_df(spark, table, *rows))
    return Store(spark, str(root))


def values(df, *columns):
    """Collect the given columns in DataFrame order, as tuples or as scalars for a single column."""
    rows = df.select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_sorted(df, *columns):
    """Return the result of ``values``, sorted. Defaults to all columns."""
    return sorted(values(df, *(columns or df.columns)))


def collect_multiset(df, *columns):
    """Return the result of ``values`` as a Counter, for order-insensitive comparison."""
    return Counter(values(df, *(columns or df.columns)))


def get_physical_plan(df):
    """Run the query and return the final physical plan as text, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def count_scanned_rows(df):
    """Return the number of rows a simple filtered Parquet scan outputs after row group pruning."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def corrupt_parquet_files(base_dir, pattern):
    """Overwrite matching Parquet files with zeros so that any subsequent read fails."""
    paths = list(base_dir.glob(f"{pattern}/**/part-*.parquet"))
    assert paths
    for path in paths:
        path.write_bytes(bytes(path.stat().st_size))


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names and values match the DuckDB result, comparing doubles approximately.

    Row order is checked only if the last line of the SQL starts with ORDER BY.
    """
    relation = connect_duckdb(data_dir).sql(sql)
    assert df.columns == relation.columns
    actual = [tuple(row) for row in df.collect()]
    expected = relation.fetchall()
    if not sql.strip().splitlines()[-1].startswith("ORDER BY"):
        actual.sort(key=_non_float_sort_key)
        expected.sort(key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])
