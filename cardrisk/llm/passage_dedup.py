"""Find passages that are exact or near duplicates of a passage in an earlier document.

Compact windows split each document into intervals of passages that share a signature. Each interval
is paired only with the earliest one of the same signature, so the work per document does not grow
with the number of copies. Regions with enough overlapping collisions become candidates, and their
text is fetched and verified against each source.

A passage in such a region is "shadowed": its signatures point to other documents, which may contain
only fragments or variants of it, so its own duplicates may never collide with it. Shadowed passages
missing from their source are therefore also compared with each other, in ``shadowed_passages``.
Every exact duplicate is found and every result is verified, but a near duplicate can be missed if
it shares too few signatures; see ``SimilarityConfig``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    stack,
    substring,
    when,
)

from cardrisk.llm.arrays import (
    split_batches_by_bytes,
    find,
    splitmix64,
    run_start_mask,
    run_lengths,
)
from cardrisk.llm.buckets import (
    Entries,
    EntryLayout,
    choose_bucket_count,
    group_by_bucket,
    concat_entries,
    find_earliest_entries,
    find_hot_entries,
    take,
)
from cardrisk.llm.compact_windows import (
    Passages,
    SimilarityConfig,
    merge_collision_intervals,
    signature_intervals,
    find_similar_spans,
)
from cardrisk.llm.corpus import checkpoint, select_id_and_text, deduplicate_by_doc_id
from cardrisk.llm.shadowed_passages import build_passage_runs, find_spans_among_runs
from cardrisk.llm.spans import SPAN_SCHEMA, remove_spans, merge_spans
from cardrisk.llm.words import BATCH_BYTES
from cardrisk.operators.joins import lookup

_LOCATION_FIELDS = {"doc_id": np.int64} | dict.fromkeys(
    ["first", "count", "begin", "length"], np.int32
)
_INTERVAL_LAYOUT = EntryLayout(key=np.uint64, **_LOCATION_FIELDS)
_COLLISION_LAYOUT = EntryLayout(
    **_LOCATION_FIELDS,
    source_doc_id=np.int64,
    source_begin=np.int32,
    source_length=np.int32,
)
_REGION_COLUMNS = ["doc_id", "source_doc_id", "first", "shadow_start", "shadow_end"]


def find_similar_passages(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Find spans whose ``min_words``-word passages are similar to those of a lower ``doc_id``.

    Returns maximal spans with ``doc_id``, ``start_word``, ``end_word`` and ``source_doc_id``, the
    lowest document id the span matched. First occurrences and repeats within a single document are
    not reported. Words are split on ASCII whitespace, and only A to Z are lowercased. Spans are
    trimmed to shingles present in the source, so they can be shorter than ``min_words``.

    Null or short texts produce no spans, and empty input returns no rows. Rows are deduplicated by
    ``doc_id``, keeping the greatest text. Rows with a null id and extra columns are ignored.
    """
    documents = deduplicate_by_doc_id(select_id_and_text(documents))
    regions = checkpoint(_find_candidate_regions(documents, similarity))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(
            batches, BATCH_BYTES // 2, ("text", "source")
        ):
            yield from _verify_candidates(batch, similarity)

    candidates = _attach_texts(regions, documents)
    schema = f"{SPAN_SCHEMA}, first int, last int, shingles array<long>"
    results = checkpoint(candidates.mapInArrow(verify_batches, schema))
    matches = results.filter("source_doc_id IS NOT NULL").drop("shingles")
    runs = results.filter("source_doc_id IS NULL").select("doc_id", "first", "shingles")
    shadowed_spans = find_spans_among_runs(
        runs, matches.select("doc_id", "first", "last"), similarity
    )
    return merge_spans(matches.drop("first", "last").unionByName(shadowed_spans))


def remove_similar_passages(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Remove the spans from ``find_similar_passages`` and drop documents left with no words."""
    documents = deduplicate_by_doc_id(documents)
    return remove_spans(
        documents, checkpoint(find_similar_passages(documents, similarity))
    )


def _find_candidate_regions(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find regions that may duplicate a source, with their byte ranges in both documents."""
    # Each MinHash value changes about twice per passage. The estimate assumes short words.
    intervals_per_word = (
        2
        * similarity.signatures
        * similarity.hashes_per_signature
        / (similarity.width + 1)
    )
    num_buckets = np.uint64(
        choose_bucket_count(documents, octet_length("text") / 3 * intervals_per_word)
    )

    def compute_intervals(batch: pa.RecordBatch) -> Entries:
        return signature_intervals(batch, similarity)

    # To avoid skew, replicate the earliest interval of each hot signature to every bucket under the
    # bit-inverted key, so intervals from later documents can be spread across tasks. The sample is
    # used only to detect hot keys.
    hot_entries = find_hot_entries(documents, compute_intervals, _INTERVAL_LAYOUT)
    if len(hot_entries["key"]):
        hot_entries = find_earliest_entries(
            documents, compute_intervals, _INTERVAL_LAYOUT, hot_entries["key"]
        )
    replicated_entries = hot_entries | {"key": ~hot_entries["key"]}

    def partition_intervals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in map(
            compute_intervals, split_batches_by_bytes(batches, BATCH_BYTES)
        ):
            partition_keys = entries["key"].copy()
            hot_idx = find(hot_entries["key"], entries["key"])
            later_idx = np.flatnonzero(hot_idx >= 0)
            later_idx = later_idx[
                entries["doc_id"][later_idx] > hot_entries["doc_id"][hot_idx[later_idx]]
            ]
            entries["key"][later_idx], partition_keys[later_idx] = ~partition_keys[
                later_idx
            ], splitmix64(entries["doc_id"][later_idx])
            yield _INTERVAL_LAYOUT.pack(entries, partition_keys % num_buckets)

    def find_bucket_collisions(bucket: pa.Table) -> pa.Table:
        bucket_collisions = _find_collisions(
            concat_entries(_INTERVAL_LAYOUT.unpack(bucket), replicated_entries)
        )
        return pa.table(
            _COLLISION_LAYOUT.pack(
                bucket_collisions, splitmix64(bucket_collisions["doc_id"]) % num_buckets
            )
        )

    def merge_bucket_collisions(bucket: pa.Table) -> pa.Table:
        return pa.table(
            merge_collision_intervals(_COLLISION_LAYOUT.unpack(bucket), similarity)
        )

    intervals = documents.mapInArrow(partition_intervals, _INTERVAL_LAYOUT.schema)
    collisions = group_by_bucket(intervals).applyInArrow(
        find_bucket_collisions, _COLLISION_LAYOUT.schema
    )
    byte_range_fields = "begin int, length int, source_begin int, source_length int"
    shadow_fields = "shadow_start int, shadow_end int"
    return group_by_bucket(collisions).applyInArrow(
        merge_bucket_collisions,
        f"doc_id long, source_doc_id long, first int, {byte_range_fields}, {shadow_fields}",
    )


def _find_collisions(intervals: Entries) -> Entries:
    """Pair each later interval with the earliest of its signature, even in the same document."""
    order = np.argsort(intervals["key"])
    keys = intervals["key"][order]
    group_sizes = run_lengths(run_start_mask(keys))
    colliding = take(intervals, order[np.repeat(group_sizes > 1, group_sizes)])
    colliding = take(
        colliding,
        np.lexsort((colliding["first"], colliding["doc_id"], colliding["key"])),
    )
    is_earliest = run_start_mask(colliding["key"])
    earliest_idx = np.repeat(np.flatnonzero(is_earliest), run_lengths(is_earliest))
    colliding |= {
        f"source_{name}": colliding[name][earliest_idx]
        for name in ("doc_id", "begin", "length")
    }
    return take(colliding, ~is_earliest)


def _attach_texts(regions: DataFrame, documents: DataFrame) -> DataFrame:
    """Extract each region's ``text`` and ``source`` substrings from the documents in a single join.

    ``source`` is null for a region that collided with its own document.
    """
    # A signature that repeats in the source points only to its first occurrence, which may end too
    # early, so fetch at least the region's length.
    source_length = greatest("source_length", "length")
    sides = stack(
        lit(2),
        *(lit("text"), "doc_id", "begin", "length"),
        *(lit("source"), "source_doc_id", "source_begin", source_length),
    )
    requests = regions.select(
        *_REGION_COLUMNS, sides.alias("side", "holder", "begin", "length")
    )
    requests = requests.filter("side = 'text' OR holder <> doc_id")
    texts = documents.select(col("doc_id").alias("holder"), col("text").cast("binary"))
    substrings = lookup(requests, texts, "holder", row_id="doc_id").select(
        *_REGION_COLUMNS,
        "side",
        substring("text", col("begin") + 1, "length").alias("piece"),
    )
    pivot_columns = (
        F.max(when(col("side") == side, col("piece"))).alias(side)
        for side in ("text", "source")
    )
    return substrings.groupBy(_REGION_COLUMNS).agg(*pivot_columns)


def _verify_candidates(
    regions: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the spans similar to their source, then the runs of shadowed passages missing from it.

    Both cover passages ``first`` through ``last``. Runs have ``shingles`` instead of a source.
    """
    region_start, shadow_start, shadow_end = (
        regions[name].to_numpy() for name in ("first", "shadow_start", "shadow_end")
    )

    def build_batch(
        row_idx, start, end, first, last, source_doc_id, shingles
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": regions["doc_id"].take(row_idx),
                "start_word": (region_start[row_idx] + start).astype(np.int32),
                "end_word": (region_start[row_idx] + end).astype(np.int32),
                "source_doc_id": source_doc_id,
                "first": (region_start[row_idx] + first).astype(np.int32),
                "last": (region_start[row_idx] + last).astype(np.int32),
                "shingles": shingles,
            }
        )

    target, source = (
        Passages(regions[name], similarity) for name in ("text", "source")
    )
    is_copied = target.copied_from(source)
    row_idx, *span_bounds = find_similar_spans(target, source, is_copied, similarity)
    null_shingles = pa.nulls(len(row_idx), pa.list_(pa.int64()))
    yield build_batch(
        row_idx, *span_bounds, regions["source_doc_id"].take(row_idx), null_shingles
    )

    start = target.starts - target.origins[target.rows]
    is_shadowed = (
        ~is_copied
        & (start >= shadow_start[target.rows])
        & (start < shadow_end[target.rows])
    )
    row_idx, first, last, shingles = build_passage_runs(target, is_shadowed, similarity)
    null_source_ids = pa.nulls(len(row_idx), pa.int64())
    yield build_batch(
        row_idx,
        first,
        last + similarity.min_words,
        first,
        last,
        null_source_ids,
        shingles,
    )
