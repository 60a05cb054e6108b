"""Pack small numeric entries (about one per word) into one row per bucket for shuffling.

A Spark row takes several times as many bytes as a single entry. The bucket count is derived from
the corpus size so that each bucket fits in a task, and hot keys are detected up front so their
entries can be spread across buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, xxhash64

from cardrisk.llm.arrays import (
    split_batches_by_bytes,
    find,
    counts_to_offsets,
    run_start_mask,
    run_lengths,
)
from cardrisk.llm.words import BATCH_BYTES
from cardrisk.operators.skew import hot_key_rows
from cardrisk.session import get_shuffle_partitions

Entries = dict[str, np.ndarray]

ENTRIES_PER_BUCKET = 1_500_000
MAX_HOT_KEYS = 1 << 17
_SAMPLED_ENTRIES_PER_HOT_KEY = 20


class EntryLayout:
    """Field names and NumPy dtypes of an entry. Each field is packed into one binary column."""

    def __init__(self, **dtypes: type):
        self.types = dtypes
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])

    def pack(self, entries: Entries, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row per non-empty bucket."""
        downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
        order = np.argsort(downcast_ids, kind="stable")
        is_run_start = run_start_mask(bucket_ids[order])
        offsets = counts_to_offsets(run_lengths(is_run_start))
        columns = {"bucket": pa.array(bucket_ids[order[is_run_start]].astype(np.int32))}
        for name, dtype in self.types.items():
            values = entries[name].astype(dtype, copy=False)[order]
            buffers = [
                None,
                pa.py_buffer(offsets * values.itemsize),
                pa.py_buffer(values),
            ]
            packed = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
            columns[name] = packed.cast(pa.binary())
        return pa.record_batch(columns)

    def unpack(self, table: pa.Table) -> Entries:
        return {
            name: np.frombuffer(b"".join(table[name].to_pylist()), dtype)
            for name, dtype in self.types.items()
        }


def take(entries: Entries, indexer: np.ndarray) -> Entries:
    return {name: values[indexer] for name, values in entries.items()}


def concat_entries(*parts: Entries) -> Entries:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def choose_bucket_count(df: DataFrame, entries_per_row: Column) -> int:
    """Return a bucket count that fits all entries and is a multiple of the shuffle partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    total_entries = df.agg(F.sum(entries_per_row)).first()[0] or 1
    return num_partitions * math.ceil(
        total_entries / ENTRIES_PER_BUCKET / num_partitions
    )


def group_by_bucket(df: DataFrame) -> GroupedData:
    """Group by ``bucket``, assigning buckets to partitions round-robin."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "bucket"
    ).groupBy("bucket")


def find_hot_entries(
    documents: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    layout: EntryLayout,
) -> Entries:
    """Return the entry with the lowest sampled ``doc_id`` for each hot ``key``, sorted by key.

    A key is hot if it is too frequent for one task. As in ``find_hot_keys``, detection is based on
    a sample. A missed key is simply not spread across buckets.
    """
    threshold = hot_key_rows(documents.sparkSession)
    stride = max(1, threshold // _SAMPLED_ENTRIES_PER_HOT_KEY)
    sample_df = documents.filter(xxhash64("doc_id") % stride == 0)
    hot_keys_df = _aggregate_by_key(sample_df, extract_entries, layout).filter(
        col("n") >= threshold / stride
    )
    return _collect_earliest(
        hot_keys_df.orderBy(desc("n"), "key").limit(MAX_HOT_KEYS), layout
    )


def find_earliest_entries(
    documents: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    layout: EntryLayout,
    keys: np.ndarray,
) -> Entries:
    """Return each key's entry with the lowest ``doc_id``. ``keys`` must be small and ascending."""

    def extract_matching_entries(batch: pa.RecordBatch) -> Entries:
        entries = extract_entries(batch)
        return take(entries, find(keys, entries["key"]) >= 0)

    return _collect_earliest(
        _aggregate_by_key(documents, extract_matching_entries, layout), layout
    )


def _aggregate_by_key(
    documents: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    layout: EntryLayout,
) -> DataFrame:
    """Return the entry count ``n`` and the ``earliest`` entry for each ``key``."""
    field_names = ["doc_id", *(name for name in layout.types if name != "doc_id")]

    def to_entry_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in map(
            extract_entries, split_batches_by_bytes(batches, BATCH_BYTES)
        ):
            yield pa.record_batch(
                {name: entries[name].astype(np.int64) for name in field_names}
            )

    return (
        documents.mapInArrow(
            to_entry_rows, ", ".join(f"{name} long" for name in field_names)
        )
        .groupBy("key")
        .agg(count("*").alias("n"), F.min(struct(*field_names)).alias("earliest"))
    )


def _collect_earliest(aggregated_df: DataFrame, layout: EntryLayout) -> Entries:
    table = aggregated_df.select("earliest.*").toArrow()
    entries = {
        name: table[name].to_numpy().astype(dtype)
        for name, dtype in layout.types.items()
    }
    return take(entries, np.argsort(entries["key"]))
