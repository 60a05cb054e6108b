"""Find passages duplicated word for word from an earlier document, using sparse suffix arrays.

Only suffixes at minimizers are indexed. The minimizer of a window of ``min_words`` words is the
position whose n-gram (the seed) has the lowest hash. Identical windows select the same position,
so no duplicate is missed. Suffixes whose seed occurs in multiple documents are sorted, longest
common prefixes (LCP) are computed between neighbours, and matches are extended to the left and
right of the seed. Words are compared by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from cardrisk.llm.arrays import (
    split_batches_by_bytes,
    list_lengths,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from cardrisk.llm.buckets import group_by_bucket
from cardrisk.llm.corpus import checkpoint, select_id_and_text, deduplicate_by_doc_id
from cardrisk.llm.spans import SPAN_SCHEMA, remove_spans, merge_spans
from cardrisk.llm.words import BATCH_BYTES, HashedWords, split_words
from cardrisk.operators.joins import lookup
from cardrisk.operators.skew import hot_key_rows
from cardrisk.session import get_shuffle_partitions

MIN_WORDS = 50
SUFFIXES_PER_BUCKET = 100_000

_WORD_BYTES = 4
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# A suffix starts at ``position``, the minimizer of the windows starting at ``first`` to ``last``.
_SUFFIX_SCHEMA = "doc_id long, seed long, position int, first int, last int"


def find_repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find all windows of ``min_words`` words that also occur in a document with a lower id.

    Returns maximal spans: ``doc_id``, ``start_word``, ``end_word`` and ``source_doc_id``, the
    lowest id of a document containing any of the span's windows. First occurrences and repeats
    within a single document produce no span. Matching is case-sensitive but ignores differences
    in whitespace.

    Null or short texts produce no spans, and empty input returns no rows. Duplicate ``doc_id``
    rows are deduplicated, keeping the maximum text. Null ids and extra columns are ignored.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    spark = documents.sparkSession
    margin = min_words // 2
    documents = deduplicate_by_doc_id(select_id_and_text(documents))

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES):
            words = split_words(batch["text"], fold_case=False)
            yield select_minimizers(
                batch["doc_id"].to_numpy(), words, min_words, margin
            )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return _extend_matches(bucket.sort_by("doc_id"), min_words, margin)

    suffixes = checkpoint(documents.mapInArrow(extract_suffixes, _SUFFIX_SCHEMA))
    shared_seeds = checkpoint(
        suffixes.groupBy("seed")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"), count("*").alias("n"))
        .filter("shared")
        .select("seed", (col("n") > hot_key_rows(spark)).alias("hot"))
    )
    candidates = checkpoint(lookup(suffixes, shared_seeds, "seed", row_id="doc_id"))
    candidate_count, hot_count = candidates.agg(count("*"), count_if("hot")).first()
    contexts = _with_contexts(documents, candidates, min_words, margin)
    if hot_count:
        contexts = checkpoint(contexts)
    num_buckets = max(
        get_shuffle_partitions(spark), math.ceil(candidate_count / SUFFIXES_PER_BUCKET)
    )
    bucketed = contexts.filter("NOT hot").withColumn(
        "bucket", pmod("seed", num_buckets).cast("int")
    )
    matches = group_by_bucket(bucketed).applyInArrow(match_bucket, SPAN_SCHEMA)
    if hot_count:
        matches = matches.union(
            _match_hot_seeds(contexts.filter("hot"), min_words, margin)
        )
    return merge_spans(matches)


def remove_repeated_spans(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, dropping documents left with no words."""
    documents = deduplicate_by_doc_id(documents)
    return remove_spans(
        documents, checkpoint(find_repeated_spans(documents, min_words))
    )


def select_minimizers(
    doc_ids: np.ndarray, words: HashedWords, min_words: int, margin: int
) -> pa.RecordBatch:
    """Return the suffixes that start at a minimizer.

    A seed is ``margin`` words shorter than a window. Ties resolve to the leftmost position.
    """
    seeds = words.shingles(min_words - margin)
    window_min = seeds & ~_LOW_32_MASK | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width <= margin:
        step = min(width, margin + 1 - width)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        width = width + step
    doc_offsets = counts_to_offsets(words.counts)[:-1]
    window_counts = np.maximum(words.counts - min_words + 1, 0)
    window_starts = concat_ranges(doc_offsets, window_counts)
    minimizers = (window_min[window_starts] & _LOW_32_MASK).astype(np.int64)
    is_run_start = run_start_mask(minimizers)
    doc_idx = segment_ids(window_counts)[is_run_start]
    first = window_starts[is_run_start] - doc_offsets[doc_idx]
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_idx],
            "seed": seeds[minimizers[is_run_start]].view(np.int64),
            "position": (minimizers[is_run_start] - doc_offsets[doc_idx]).astype(
                np.int32
            ),
            "first": first.astype(np.int32),
            "last": (first + run_lengths(is_run_start) - 1).astype(np.int32),
        }
    )


def _with_contexts(
    documents: DataFrame, suffixes: DataFrame, min_words: int, margin: int
) -> DataFrame:
    """Add the ``left`` and ``right`` word hashes of each suffix's windows, outward from its seed."""
    fields = ["seed", "position", "first", "last", "hot"]
    suffixes_by_doc = suffixes.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("suffixes")
    )

    def add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, BATCH_BYTES // 4):
            words = split_words(batch["text"], fold_case=False)
            doc_idx = segment_ids(list_lengths(batch["suffixes"]))
            columns = dict(zip(fields, batch["suffixes"].flatten().flatten()))
            position, first, last = (columns[name].to_numpy() for name in fields[1:4])
            seed_idx = counts_to_offsets(words.counts)[doc_idx] + position
            left = _context_hashes(words, seed_idx - 1, -1, position - first, margin)
            right = _context_hashes(
                words,
                seed_idx + min_words - margin,
                1,
                last + margin - position,
                margin,
            )
            doc_ids = batch["doc_id"].take(doc_idx)
            yield pa.record_batch(
                {"doc_id": doc_ids, **columns, "left": left, "right": right}
            )

    schema = f"{_SUFFIX_SCHEMA}, hot boolean, left binary, right binary"
    return documents.join(suffixes_by_doc, "doc_id").mapInArrow(add_contexts, schema)


def _context_hashes(
    words: HashedWords, start: np.ndarray, step: int, counts: np.ndarray, width: int
) -> pa.Array:
    """Return 32-bit hashes of ``counts`` words from ``start`` in direction ``step``, zero-padded."""
    hashes = np.zeros((len(start), width), np.uint32)
    for offset in range(width):
        hashes[counts > offset, offset] = words.hashes[
            start[counts > offset] + step * offset
        ]
    row_type = pa.binary(width * _WORD_BYTES)
    rows = pa.Array.from_buffers(row_type, len(hashes), [None, pa.py_buffer(hashes)])
    return rows.cast(pa.binary())


def _suffix_ranks_and_lcp(
    seeds: np.ndarray, contexts: pa.ChunkedArray
) -> tuple[np.ndarray, ...]:
    """Return each suffix's rank and the LCP array in context words, negative where seeds differ."""
    context = np.frombuffer(b"".join(contexts.to_pylist()), np.uint32).reshape(
        len(seeds), -1
    )
    rows = np.column_stack([seeds.view(np.uint32).reshape(-1, 2), context])
    order = np.argsort(rows.view(f"S{rows.shape[1] * _WORD_BYTES}").ravel())
    rows = rows[order]
    lcp = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1) - 2
    return np.argsort(order), np.append(-1, lcp)


def _extend_matches(suffixes: pa.Table, min_words: int, margin: int) -> pa.Table:
    """Extend seed matches into repeated spans. ``suffixes`` must be sorted by ``doc_id``."""
    doc_ids, seeds, position, first, last = (
        suffixes[name].to_numpy()
        for name in ("doc_id", "seed", "position", "first", "last")
    )
    left_rank, left_lcp = _suffix_ranks_and_lcp(seeds, suffixes["left"])
    right_rank, right_lcp = _suffix_ranks_and_lcp(seeds, suffixes["right"])
    # The lowest doc_id containing each window: a row per suffix, a column per window on its seed.
    source_ids = np.repeat(doc_ids[:, None], margin + 1, axis=1)
    for right_len in range(margin + 1):
        start = position - (margin - right_len)
        rows = np.flatnonzero((first <= start) & (start <= last))
        left_class = np.cumsum(left_lcp < margin - right_len)[left_rank[rows]]
        right_class = np.cumsum(right_lcp < right_len)[right_rank[rows]]
        window_key = left_class * (len(doc_ids) + 1) + right_class
        _, first_idx, inverse_idx = np.unique(
            window_key, return_index=True, return_inverse=True
        )
        source_ids[rows, right_len] = doc_ids[rows[first_idx[inverse_idx]]]

    suffix_idx, right_len = np.nonzero(source_ids < doc_ids[:, None])
    is_run_start = run_start_mask(suffix_idx, right_len - np.arange(len(suffix_idx)))
    start = (position[suffix_idx] - margin + right_len)[is_run_start]
    return pa.table(
        {
            "doc_id": doc_ids[suffix_idx[is_run_start]],
            "start_word": start.astype(np.int32),
            "end_word": (start + run_lengths(is_run_start) - 1 + min_words).astype(
                np.int32
            ),
            "source_doc_id": np.minimum.reduceat(
                source_ids[suffix_idx, right_len], np.flatnonzero(is_run_start)
            ),
        }
    )


def _match_hot_seeds(suffixes: DataFrame, min_words: int, margin: int) -> DataFrame:
    """Find matches for seeds too frequent to sort in one task, by grouping on seed and extension."""
    left_len = col("position") - col("start_word")
    left = substring("left", 1, left_len * _WORD_BYTES)
    right = substring("right", 1, (margin - left_len) * _WORD_BYTES)
    windows = suffixes.withColumn(
        "start_word", explode(sequence("first", "last"))
    ).select(
        "doc_id",
        "start_word",
        "seed",
        xxhash64(left_len, left, right).alias("extension"),
    )
    source_docs = windows.groupBy("seed", "extension").agg(
        F.min("doc_id").alias("source_doc_id")
    )
    matches = lookup(
        windows, checkpoint(source_docs), ["seed", "extension"], row_id="doc_id"
    )
    return matches.filter("source_doc_id < doc_id").select(
        "doc_id", "start_word", col("start_word") + min_words, "source_doc_id"
    )
