"""Sets of integer ids stored as bitmaps, 64 ids per row.

Ids are assigned sequentially, so adjacent ids are in the same file. Packing them before a shuffle
makes queries on a table's keys up to 64 times cheaper, and never takes more than one row per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, count, expr, shiftright

# Bit n of the ``taken`` bitmap represents the id 64 * id_block + n.
BLOCK_COLUMNS = {"id_block": "bigint", "taken": "bigint"}


def id_block_index(id_col: str) -> Column:
    """Return the index of the block that contains an id, as ``id_block``."""
    return shiftright(id_col, 6).alias("id_block")


def id_bitmask(id_col: str) -> Column:
    """Return the mask for an id's bit in ``taken``."""
    return expr(f"1L << int({id_col} & 63)")


def to_id_blocks(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Convert each row's id to a block with a single bit set."""
    return df.select(id_block_index(id_col), id_bitmask(id_col).alias("taken"))


def pack(blocks: DataFrame) -> DataFrame:
    """Merge bitmaps with bitwise OR into one row per block."""
    return blocks.groupBy("id_block").agg(bit_or("taken").alias("taken"))


def find_blocks_with_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Return the blocks that have more rows than distinct ids."""
    return (
        to_id_blocks(df, id_col)
        .groupBy("id_block")
        .agg((count("*") > bit_count(bit_or("taken"))).alias("has_repeat"))
        .filter("has_repeat")
        .select("id_block")
    )
