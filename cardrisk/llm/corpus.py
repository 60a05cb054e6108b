"""Shared DataFrame helpers for deduplication, column handling and checkpointing."""

from __future__ import annotations

import string
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, max_by, struct, transform, translate

from cardrisk.llm.words import BATCH_BYTES
from cardrisk.sources.scratch import materialize

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_lock = threading.Lock()


def deduplicate_by_key(df: DataFrame, key: str, prefer: str) -> DataFrame:
    """Keep the row with the greatest ``prefer`` value for each ``key``, dropping null keys.

    The duplicate check reads only the key column, so full rows are never shuffled when the keys
    are already unique.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    row_struct = struct(*map(column, df.columns))
    return (
        df.groupBy(key)
        .agg(max_by(row_struct, struct(prefer)).alias("row"))
        .select("row.*")
    )


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the greatest ``text`` for each non-null ``doc_id``, with all columns."""
    return deduplicate_by_key(documents, "doc_id", prefer="text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def column(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), func)[0]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at ``BATCH_BYTES``, unless a limit is already set.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch. The setting is
    not restored, because Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(BATCH_BYTES))


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, read it back, and clean up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the thread that enabled the setting disables it, so the original value is always restored.
    """
    with _setting_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _setting_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
