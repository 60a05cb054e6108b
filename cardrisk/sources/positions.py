"""Compute each record's position in a file or folder of part files, regardless of input splits."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from cardrisk.errors import InputRejectedError
from cardrisk.sources.scratch import materialize

FILE_COL = "_file"
SPLIT_COL = "_split"
SPLIT_POSITION_COL = "_place"
ORIGIN_COLS = (FILE_COL, SPLIT_COL, SPLIT_POSITION_COL)


def with_origin(scan_df: DataFrame) -> DataFrame:
    """Add the file name, split offset and a counter within the split to each row of a file scan."""
    return scan_df.select(
        "*",
        col("_metadata.file_name").alias(FILE_COL),
        col("_metadata.file_block_start").alias(SPLIT_COL),
        monotonically_increasing_id().alias(SPLIT_POSITION_COL),
    )


def assign_row_numbers(
    records: DataFrame, output_col: str, start: int = 0
) -> DataFrame:
    """Replace the ``with_origin`` columns with consecutive row numbers.

    No rows may have been dropped since the scan. The records are materialized first, because a
    second scan might produce different splits. Raises ``InputRejectedError`` if a record fails
    the scan's validation.
    """
    try:
        records = materialize(records, compact=True)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputRejectedError(error.getMessageParameters()["errorMessage"]) from None
    splits = collect_in_file_order(
        records.groupBy(FILE_COL, SPLIT_COL).agg(
            count("*").alias("size"), F.min(SPLIT_POSITION_COL).alias("first")
        )
    )
    offsets = []
    for split in splits:
        offsets.append(start - split.first)
        start += split.size
    with_offsets = join_split_values(records, splits, _shift=offsets)
    return with_offsets.withColumn(
        output_col, col("_shift") + col(SPLIT_POSITION_COL)
    ).drop("_shift", *ORIGIN_COLS)


def collect_in_file_order(splits: DataFrame) -> list[Row]:
    """Collect one row per split, ordered by file name (natural sort) and then split offset."""

    def sort_key(split: Row) -> tuple:
        tokens = re.split(r"([0-9]+)", split[FILE_COL])
        natural_key = [int(token) if i % 2 else token for i, token in enumerate(tokens)]
        return natural_key, split[FILE_COL], split[SPLIT_COL]

    return sorted(splits.collect(), key=sort_key)


def join_split_values(
    rows: DataFrame, splits: list[Row], **columns: Sequence[int]
) -> DataFrame:
    """Broadcast join per-split values onto ``rows``. The lookup table has one row per read task."""
    int_columns = {SPLIT_COL: [split[SPLIT_COL] for split in splits], **columns}
    lookup = pa.table(
        {
            FILE_COL: pa.array([split[FILE_COL] for split in splits], pa.string()),
            **{
                name: pa.array(values, pa.int64())
                for name, values in int_columns.items()
            },
        }
    )
    return rows.join(
        broadcast(rows.sparkSession.createDataFrame(lookup)), [FILE_COL, SPLIT_COL]
    )
