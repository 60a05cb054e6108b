"""Co-locate related tables in Spark buckets, by card or by customer.

Identically bucketed tables join on their key without a shuffle, and a filter on a single key value
reads only one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cardrisk.errors import MissingInputError, InputRejectedError
from cardrisk.operators.alerts import prefilter_alerted_transactions
from cardrisk.operators.investigation import card_dossier
from cardrisk.operators.joins import lookup
from cardrisk.operators.skew import find_hot_keys
from cardrisk.schema import (
    ALERTS,
    CARDHOLDERS,
    CARDS,
    MERCHANTS,
    TRANSACTIONS,
    TableSchema,
)
from cardrisk.session import run_concurrently
from cardrisk.sources.store import Draft, Snapshot, Store

_LAYOUT = "shard_layout"
_FEWEST_SHARDS = 8
# Spark allows at most 100,000 buckets per table.
_MOST_SHARDS = 1 << 16
_ROWS_PER_SHARD = 1_000_000


class ShardedTables:
    """The tables at ``location``, all bucketed by ``key`` into ``count`` shards.

    The layout is stored with the data, so any session can open the tables. They are also registered
    as SQL views such as ``by_card_fraud_alerts``. The merchants table is included unsharded.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._stored = Store(spark, location).snapshot()
        if _LAYOUT not in self._stored.notes:
            raise MissingInputError(f"there are no shards at {location}")
        self.key, self.count, self._tables = self._stored.notes[_LAYOUT]
        for name, metadata in self._tables.items():
            self._register(name, metadata["columns"])

    def read(self, table: TableSchema) -> DataFrame:
        return self.spark.table(_catalog_name(*self._stored.folders(table)))

    def card_dossier(self, card_id: int | None, n: int | None = None) -> DataFrame:
        """Return all or the latest ``n`` of a card's transactions, reading one shard per table."""
        if self.key != CARDS.key:
            raise InputRejectedError(f"these shards are by {self.key}, not by card")
        card_dfs = (
            self.rows_of(table, card_id) for table in (TRANSACTIONS, CARDS, ALERTS)
        )
        return card_dossier(*card_dfs, self._stored.merchants, n)

    def rows_of(self, table: TableSchema, key_value: int) -> DataFrame:
        """Return the rows for one card or customer, reading only its shard."""
        return self.read(table).filter(col(self.key) == key_value)

    def totals(self, table: TableSchema, *aggregates: Column) -> DataFrame:
        """Aggregate a table by key, using one task per shard and no shuffle.

        A shard with a hot key would become a straggler, so a skewed table is read as plain Parquet
        instead, and only its partial aggregates are shuffled.

        The result is hinted for a sort-merge join, since a broadcast would send the totals of all
        shards to every task.
        """
        df = self.read(table)
        if self._tables[table.name]["is_skewed"]:
            df = self.spark.read.schema(df.schema).parquet(*self._stored.folders(table))
        return df.groupBy(self.key).agg(*aggregates).hint("merge")

    def shard_no(self) -> Column:
        """Return an expression for the bucket id that Spark assigns to a row."""
        return _shard_id(self.key, self.count)

    def _register(self, name: str, columns: str) -> None:
        (folder,) = self._stored.tables[name]
        escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_name(folder)} ({columns}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        view_name = f"by_{self.key.removesuffix('_id')}_{name}"
        self.spark.table(_catalog_name(folder)).createOrReplaceTempView(view_name)


def colocate_by_card(
    snapshot: Snapshot, location: str, count: int | None = None
) -> ShardedTables:
    """Shard cards, transactions and alerts by card. Alerts use their transaction's ``card_id``."""
    tables = {
        CARDS: snapshot.cards,
        TRANSACTIONS: snapshot.transactions,
        ALERTS: _alerts_with_card(snapshot),
    }
    return _write_shards(snapshot, tables, location, "card_id", count)


def colocate_by_customer(
    snapshot: Snapshot, location: str, count: int | None = None
) -> ShardedTables:
    """Shard customers, cards, transactions and alerts by ``customer_id`` (null if unmatched)."""
    card_owners = snapshot.cards.select("card_id", "customer_id")
    alerts = lookup(
        _alerts_with_card(snapshot), card_owners, "card_id", "left", "alert_id"
    )
    tables = {
        CARDHOLDERS: snapshot.cardholders,
        CARDS: snapshot.cards,
        TRANSACTIONS: lookup(snapshot.transactions, card_owners, "card_id", "left"),
        ALERTS: alerts.drop("card_id"),
    }
    return _write_shards(snapshot, tables, location, "customer_id", count)


def _write_shards(
    source: Snapshot,
    tables: Mapping[TableSchema, DataFrame],
    location: str,
    key: str,
    count: int | None,
) -> ShardedTables:
    """Write all tables in one commit, replacing any existing shards at ``location``."""
    store, count = Store(source.spark, location), count or _choose_shard_count(
        source.transactions
    )
    if store.exists() and _LAYOUT not in store.snapshot().notes:
        raise InputRejectedError(
            f"{location} holds a store, which shards would replace"
        )
    with store.commit(reset=True) as draft:
        write_tasks = (
            partial(_write_table, draft, *entry, key, count) for entry in tables.items()
        )
        copy_merchants = partial(draft.append, MERCHANTS, source.merchants)
        results = run_concurrently(draft.spark, *write_tasks, copy_merchants)
        draft.notes[_LAYOUT] = [
            key,
            count,
            {t.name: metadata for t, metadata in zip(tables, results)},
        ]
    return ShardedTables(source.spark, location)


def _write_table(
    draft: Draft, table: TableSchema, rows: DataFrame, key: str, count: int
) -> dict:
    """Write a bucketed table, one task per shard. Hot keys are salted across tasks, one file each."""
    hot_keys = (
        None if table.key == key else find_hot_keys(rows, [key], table.key, tasks=count)
    )
    if hot_keys is None:
        repartitioned = rows.repartition(count, key)
    else:
        repartitioned = rows.repartitionById(
            count, _shard_id(key, count) + hot_keys.salt(table.key)
        )
    folder = draft.new_folder(table)
    writer = repartitioned.write.bucketBy(count, key).sortBy(key).format("parquet")
    writer.saveAsTable(_catalog_name(folder), path=folder)
    draft.set_folders(table, [folder])
    return {
        "columns": rows.schema.toNullable().toDDL(),
        "is_skewed": hot_keys is not None,
    }


def _catalog_name(folder: str) -> str:
    """Derive a table name from an immutable folder's path, as bucketing requires a catalog table."""
    return f"cardrisk_shards_{sha256(folder.encode()).hexdigest()[:24]}"


def _shard_id(key: str, count: int) -> Column:
    return pmod(F.hash(key), lit(count))


def _choose_shard_count(transactions: DataFrame) -> int:
    """Return a power of two that keeps each shard small enough for one task to sort in memory.

    File sizes are a poor guide, since a row takes about ten times as much space in memory.
    """
    target_count = max(
        _FEWEST_SHARDS, math.ceil(transactions.count() / _ROWS_PER_SHARD)
    )
    return min(_MOST_SHARDS, 1 << (target_count - 1).bit_length())


def _alerts_with_card(snapshot: Snapshot) -> DataFrame:
    alerts = snapshot.alerts
    txn_cards = snapshot.transactions.select("transaction_id", "card_id", "is_fraud")
    alerted_txns = prefilter_alerted_transactions(txn_cards, alerts).drop("is_fraud")
    return lookup(alerts, alerted_txns, "transaction_id", "left", "alert_id")
