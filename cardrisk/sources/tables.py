"""Read typed tables from a plain folder containing one ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cardrisk.errors import MissingInputError
from cardrisk.schema import TableSchema


def table_path(data_dir: str, table: TableSchema) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise ``MissingInputError``, naming ``source``, if ``df`` lacks any required columns."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingInputError(f"{source} has no column {', '.join(missing)}")
