"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and folders are never modified or deleted. A small versioned
manifest lists each table's folders, and changes become visible to readers only when the next
manifest is written. A job that is rejected or interrupted before then leaves the store unchanged.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from cardrisk import schema
from cardrisk.errors import MissingInputError, StoreConflictError
from cardrisk.schema import TableSchema
from cardrisk.sources.files import HadoopFileSystem
from cardrisk.sources.scratch import materialize, scratch_scope
from cardrisk.sources.tables import table_path

FoldersByTable = dict[str, list[str]]

# Key in ``notes`` for tables loaded from plain files, which bypassed validation and may be invalid.
UNCHECKED = "unchecked"

_VERSION_FOLDER_PATTERN = re.compile(r"/v[0-9]+-[0-9a-f]{12}$")

_write_locks: dict[str, threading.RLock] = defaultdict(threading.RLock)


class Snapshot:
    """A point-in-time view of all tables in a store.

    Attributes:
        tables: Data folders, keyed by table name.
        notes: Small metadata values committed with the data, such as a stream's last batch ID.
    """

    def __init__(
        self, spark: SparkSession, tables: FoldersByTable, notes: dict | None = None
    ):
        self.spark = spark
        self.tables = tables
        self.notes = notes or {}

    @staticmethod
    def open(spark: SparkSession, location: str) -> Snapshot:
        """Open a store's latest version, or a plain ``<table>.parquet`` folder as a snapshot."""
        store = Store(spark, location)
        if store.exists():
            return store.snapshot()
        tables = {
            table.name: [table_path(store.root, table)]
            for table in schema.STORED_TABLES
        }
        return Snapshot(spark, tables, {UNCHECKED: True})

    def copy(self) -> Snapshot:
        return Snapshot(self.spark, deepcopy(self.tables), deepcopy(self.notes))

    def folders(self, table: TableSchema) -> list[str]:
        return list(self.tables.get(table.name, ()))

    def read_folders(self, table: TableSchema, folders: Sequence[str]) -> DataFrame:
        """Read folders with the table's declared schema. The result is empty if there are none."""
        if folders:
            return self.spark.read.schema(table.ddl).parquet(*folders)
        nulls = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        return self.spark.range(0).selectExpr(*nulls).limit(0)

    def read(self, table: TableSchema) -> DataFrame:
        """Read a full table. Alerts are returned with their reviews applied."""
        rows = self.read_folders(table, self.folders(table))
        if table is schema.ALERTS and self.folders(schema.REVIEWS):
            return apply_alert_reviews(rows, self.read(schema.REVIEWS))
        return rows

    def since(self, earlier: Snapshot) -> Snapshot:
        """Return only the data written after an earlier snapshot of the same store."""
        added = {
            name: _exclude_folders(folders, earlier.tables.get(name, ()))
            for name, folders in self.tables.items()
        }
        return Snapshot(self.spark, added)

    def create_views(self) -> None:
        """Register each of the six stored tables as a temporary view under its own name."""
        for table in schema.STORED_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    @property
    def categories(self) -> DataFrame:
        return self.read(schema.CATEGORIES)

    @property
    def cardholders(self) -> DataFrame:
        return self.read(schema.CARDHOLDERS)

    @property
    def cards(self) -> DataFrame:
        return self.read(schema.CARDS)

    @property
    def merchants(self) -> DataFrame:
        return self.read(schema.MERCHANTS)

    @property
    def transactions(self) -> DataFrame:
        return self.read(schema.TRANSACTIONS)

    @property
    def alerts(self) -> DataFrame:
        return self.read(schema.ALERTS)

    @property
    def alerts_as_opened(self) -> DataFrame:
        """Alerts without the latest reviews applied, which is cheaper when only IDs are needed."""
        return self.read_folders(schema.ALERTS, self.folders(schema.ALERTS))


class Draft(Snapshot):
    """A store's uncommitted next version. Its writes are visible only to it until ``publish``."""

    def __init__(self, store: Store, version: int, base: Snapshot):
        super().__init__(store.spark, deepcopy(base.tables), deepcopy(base.notes))
        self._store = store
        self._version = version

    def new_folder(self, table: TableSchema) -> str:
        return (
            f"{self._store.root}/{table.name}/v{self._version}-{uuid.uuid4().hex[:12]}"
        )

    def set_folders(self, table: TableSchema, folders: Iterable[str]) -> None:
        self.tables[table.name] = list(folders)

    def add_folders(self, table: TableSchema, folders: Iterable[str]) -> None:
        self.set_folders(table, [*self.folders(table), *folders])

    def append(self, table: TableSchema, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage."""
        folder = self.write(table, rows)
        self.add_folders(table, [folder])
        return self.read_folders(table, [folder])

    def replace(self, table: TableSchema, rows: DataFrame) -> None:
        self.set_folders(table, [self.write(table, rows)])

    def write(self, table: TableSchema, rows: DataFrame) -> str:
        """Write a table's columns to a new folder, without adding the folder to any table."""
        folder = self.new_folder(table)
        rows.select(*table.columns).write.parquet(folder)
        return folder

    def write_split(
        self,
        table: TableSchema,
        rows: DataFrame,
        condition: Column,
        is_large: bool = False,
    ) -> tuple[list[str], list[str]]:
        """Write ``rows`` split by ``condition`` and return the matching and non-matching folders.

        ``rows`` is computed once. A partitioned write sorts each task's rows in memory, so a large
        table is instead staged in scratch space and each subset is streamed to its folder.
        """
        flagged = rows.withColumn("passed", condition.eqNullSafe(True))
        if not is_large:
            written = self.write_partitions(table, flagged, "passed")
            return written["true"], written["false"]
        folder = self.new_folder(table)
        paths_by_flag = {"true": [], "false": []}
        with scratch_scope(self.spark):
            staged = materialize(flagged, compact=True)
            for (flag,) in staged.selectExpr("string(passed)").distinct().collect():
                path = f"{folder}/passed={flag}"
                staged.filter(f"passed = {flag}").drop("passed").write.parquet(path)
                paths_by_flag[flag].append(path)
        return paths_by_flag["true"], paths_by_flag["false"]

    def write_partitions(
        self, table: TableSchema, rows: DataFrame, partition_col: str
    ) -> FoldersByTable:
        """Write all columns of ``rows`` in one pass, partitioned by ``partition_col``.

        Returns the folders keyed by partition value as a string. The caller assigns them to tables.
        """
        folder = self.new_folder(table)
        rows.write.partitionBy(partition_col).parquet(folder)
        return partitions(self._store.files.entries(folder), partition_col)

    def publish(self) -> None:
        """Commit all changes atomically by writing the manifest."""
        content = {"tables": self.tables, "notes": self.notes}
        manifest = json.dumps(
            _rebase_paths(content, self._store.root, "."), indent=1, sort_keys=True
        )
        if not self._store.files.create_text(
            self._store.manifest_path(self._version), manifest
        ):
            raise StoreConflictError(
                f"{self._store.root} changed while this job was running"
            )


class Store:
    """A table store at ``root``. Supports concurrent readers and a single writing application."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.resolve(str(root))
        self.write_lock = _write_locks[self.root]

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, base: Snapshot | None = None
    ) -> Store:
        """Create a store of six empty tables, or a shallow clone that shares ``base``'s files."""
        store = cls(spark, root)
        empty = Snapshot(spark, {table.name: [] for table in schema.STORED_TABLES})
        Draft(store, 1, base or empty).publish()
        return store

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def exists(self) -> bool:
        return self.files.exists(self.manifest_path(1))

    def version(self) -> int:
        """Return the latest manifest version, or 0 if the store does not exist yet.

        Versions are consecutive, so an exponential search avoids listing a stream's many manifests.
        """
        latest, step = 0, 1
        while step:
            if self.files.exists(self.manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of ``version``, defaulting to the latest."""
        path = self.manifest_path(self.version() if version is None else version)
        if not self.files.exists(path):
            raise MissingInputError(f"there is no store at {self.root}")
        content = json.loads(self.files.read_text(path))
        return Snapshot(self.spark, **_rebase_paths(content, ".", self.root))

    def unused_folders(self) -> list[str]:
        """List this store's data folders that the latest version does not reference.

        They come from earlier versions and from rejected or interrupted jobs. Deleting them is left
        to the operator, and is safe only when no job is running and no shallow clone needs them.
        """
        used = {
            folder for folders in self.snapshot().tables.values() for folder in folders
        }
        used_parents = {folder.rpartition("/")[0] for folder in used}
        written = []
        for table_folder in self.files.entries(self.root):
            for folder in filter(
                _VERSION_FOLDER_PATTERN.search, self.files.entries(table_folder)
            ):
                written += (
                    self.files.entries(folder) if folder in used_parents else [folder]
                )
        return _exclude_folders(written, used)

    def draft(self, reset: bool = False) -> Draft:
        """Start the next version from the latest, which must exist, or from empty if ``reset``."""
        version = self.version()
        base = Snapshot(self.spark, {}, {}) if reset else self.snapshot(version)
        return Draft(self, version + 1, base)

    @contextmanager
    def commit(self, reset: bool = False) -> Iterator[Draft]:
        """Yield a draft and publish it if the block succeeds. A lock serializes writer threads."""
        with self.write_lock:
            draft = self.draft(reset)
            yield draft
            draft.publish()


def apply_alert_reviews(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Update alerts with their review fields. Expects at most one review per alert."""
    review_cols = [
        n for n in ("alert_status", "reviewed_by", "reviewed_at") if n in alerts.columns
    ]
    updates = reviews.select(
        "alert_id", *(col(name).alias(f"new_{name}") for name in review_cols)
    )
    return (
        alerts.join(updates, "alert_id", "left")
        .withColumns({name: coalesce(f"new_{name}", name) for name in review_cols})
        .select(*alerts.columns)
    )


def partitions(
    folders: Iterable[str], partition_col: str
) -> dict[str | None, list[str]]:
    """Group folders by their ``<partition_col>=value`` suffix. All others are keyed by None."""
    grouped = defaultdict(list)
    for folder in folders:
        column, _, value = folder.rpartition("/")[2].partition("=")
        grouped[value if column == partition_col else None].append(folder)
    return grouped


def _rebase_paths(value: Any, old_root: str, new_root: str) -> Any:
    """Replace the root of every path. Manifests use relative paths so that a store can be moved."""
    if isinstance(value, dict):
        return {
            key: _rebase_paths(item, old_root, new_root) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_rebase_paths(item, old_root, new_root) for item in value]
    is_path = isinstance(value, str) and value.startswith(f"{old_root}/")
    return new_root + value[len(old_root) :] if is_path else value


def _exclude_folders(folders: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded = set(excluded)
    return [folder for folder in folders if folder not in excluded]
