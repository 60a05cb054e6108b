"""Test that Python workers receive small batches and release freed memory. All text is synthetic."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cardrisk.llm.arrays import split_batches_by_bytes
from tests.support import values

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_rss_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20


def test_task_releases_freed_memory_to_os():
    for _ in split_batches_by_bytes([pa.record_batch({"text": ["word"]})], 100):
        arrays = [np.ones(8192) for _ in range(2000)]
        # Keep a few arrays alive to fragment the heap, so it cannot shrink automatically.
        arrays = arrays[49::50]
        task_rss_mb = get_rss_mb()
    assert get_rss_mb() < task_rss_mb - 60


@pytest.mark.parametrize(("own_limit", "most_mb"), [(None, 5), ("1m", 2)])
def test_arrow_batch_size_is_bounded_for_long_texts(spark, own_limit, most_mb):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"doc_id": [batch.nbytes], "text": [""]})

    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_SETTING, own_limit)
    texts_df = session.range(0, 200, 1, 1).selectExpr(
        "repeat(concat(id + 1000, ' '), 20000) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        measure_batch_sizes, "doc_id long, text string"
    )
    batch_sizes = values(
        corpus_pipeline.tokenize(session, batch_sizes_df, ""), "doc_id"
    )
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < most_mb << 20
