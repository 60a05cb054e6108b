"""Store intermediate tables in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cardrisk.errors import MissingInputError
from cardrisk.sources.files import TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TempFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise MissingInputError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the enclosing scope or else on application exit."""
    parent = _scope.get() or _get_application_folder(
        spark.sparkContext, get_shared_folder(spark)
    )
    return f"{parent.path}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer the
    actual size instead of an estimate. ``compact`` uses zstd, which is worthwhile for large tables.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression="zstd" if compact else None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs don't accumulate it.

    DataFrames created inside the block must not be used after it exits.
    """
    folder = TempFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


@lru_cache(maxsize=4)
def _get_application_folder(context: SparkContext, parent: str) -> TempFolder:
    return TempFolder(context, parent)
