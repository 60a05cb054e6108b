"""Detect hot keys, which have too many rows for one task, so joins, windows and writes can split them.

Detection uses a sample and only affects how work is partitioned. It never changes results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cardrisk.session import get_shuffle_partitions

# A key with fewer rows than this is never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.cardrisk.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# A hot key has at least this fraction of the average rows per task, which caps the number of them.
_HOT_KEY_TASK_FRACTION = 1 / 4
_SPLITS_PER_HOT_THRESHOLD = 4
_SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Salting expressions for hot keys.

    ``ways`` is the number of salt buckets for a row's key. It is 1 for a regular key and grows with
    the row count for a hot key.
    """

    ways: Column

    @property
    def is_hot(self) -> Column:
        return self.ways > 1

    def salt(self, row_id: str) -> Column:
        """Return a row's salt. It is deterministic, so a retried task partitions rows identically."""
        return pmod(F.hash(row_id), self.ways)

    def every_salt(self) -> Column:
        return explode(sequence(lit(0), self.ways - 1))


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is worth splitting."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_id: str, tasks: int = 0
) -> HotKeys | None:
    """Return the hot keys in ``df``, or None if there are none.

    Rows are sampled with a filter on ``row_id``, which distinguishes rows with the same key. Spark
    pushes the filter down to the scan, so any joins upstream of ``df`` only process the sample. If
    ``tasks`` exceeds the number of shuffle partitions, keys with fewer rows count as hot.
    """
    spark = df.sparkSession
    min_rows = hot_key_rows(spark)
    stride = max(1, min_rows // _SAMPLED_ROWS_PER_HOT_KEY)
    max_hot_keys = int(
        max(tasks, get_shuffle_partitions(spark)) / _HOT_KEY_TASK_FRACTION
    )
    key_hash = xxhash64(*keys)
    # The rollup adds a grand total row with a null hash, which gives the sample size.
    sample_counts = dict(
        df.filter(xxhash64(row_id) % stride == 0)
        .rollup(key_hash)
        .count()
        .orderBy(desc("count"))
        .take(max_hot_keys + 1)
    )
    threshold = max(min_rows / stride, sample_counts.pop(None, 0) / max_hot_keys)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, count in sample_counts.items():
        if count >= threshold:
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(_SPLITS_PER_HOT_THRESHOLD * count / threshold))
            ].append(hash_value)
    cases = [
        when(key_hash.isin(hashes), salt_count)
        for salt_count, hashes in hashes_by_salt_count.items()
    ]
    return HotKeys(coalesce(*cases, lit(1))) if cases else None
