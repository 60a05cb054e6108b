"""Shuffle rows of many short strings as compressed blobs to avoid Spark's per-field padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame


def repartition_packed(
    df: DataFrame, num_partitions: int, partition_id: Column
) -> DataFrame:
    """Like ``repartitionById``, but pack each batch into one Parquet blob per ``partition_id``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target_ids = batch.column(0).to_numpy()
            table = pa.table(batch.remove_column(0))
            for target_id in np.unique(target_ids):
                buffer = pa.BufferOutputStream()
                pq.write_table(
                    table.filter(target_ids == target_id), buffer, compression="zstd"
                )
                yield pa.record_batch(
                    {"part": [target_id], "rows": [buffer.getvalue().to_pybytes()]}
                )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["rows"]:
                yield from pq.ParquetFile(blob.as_buffer()).iter_batches(
                    use_threads=False
                )

    packed_df = df.select(partition_id.cast("int"), "*").mapInArrow(
        pack, "part int, rows binary"
    )
    return packed_df.repartitionById(num_partitions, "part").mapInArrow(
        unpack, df.schema
    )
