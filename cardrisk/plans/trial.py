"""Temporary stores that let plans run jobs without modifying their input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cardrisk.sources.scratch import new_scratch_path
from cardrisk.sources.store import Snapshot, Store


def create_scratch_store(spark: SparkSession, data_dir: str | None = None) -> Store:
    """Create a store in scratch space, seeded from ``data_dir`` if given and otherwise empty."""
    initial_snapshot = Snapshot.open(spark, data_dir) if data_dir else None
    return Store.create(spark, new_scratch_path(spark, "store"), initial_snapshot)
