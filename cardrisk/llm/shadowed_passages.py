"""Exact similarity search among shadowed passages, whose signatures point to other documents.

Identical passages are deduplicated by digest, and only the earliest document's copy is searched
further. Comparing all passages with the same signature would pair every two documents that share a
line, so candidates come from prefix filtering, which has no false negatives: with shingles sorted
rarest first, two similar passages must share a prefix shingle. Each passage probes an inverted
index of those shingles in growing rounds, until it finds a match or runs out of candidates. Within
each index block, a 64-bit sketch prunes candidates that cannot match. The cost is quadratic only
when many distinct passages fall just below the threshold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    array_union,
    bit_count,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cardrisk.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from cardrisk.llm.compact_windows import Passages, SimilarityConfig
from cardrisk.llm.corpus import checkpoint
from cardrisk.llm.passage_prefixes import with_prefixes
from cardrisk.operators.joins import lookup, union_all
from cardrisk.session import get_shuffle_partitions

_PASSAGES_PER_RUN = 256
_HOLDERS_PER_BLOCK = 64
_GROWTH = 16
_GROUP = ["shingle", "source_size", "source_rest"]
_PASSAGE = ["run", "doc_id", "start_word", "shared", "sketch"]


def build_passage_runs(
    passages: Passages, mask: np.ndarray, similarity: SimilarityConfig
) -> tuple:
    """Group consecutive passages selected by ``mask`` into runs of bounded length.

    Returns each run's row index, first passage, last passage and shingles.
    """
    rows = passages.rows[mask]
    starts = passages.starts[mask]
    positions = starts - passages.origins[rows]
    is_run_start = run_start_mask(
        rows, positions - np.arange(len(positions)), positions // _PASSAGES_PER_RUN
    )
    counts = run_lengths(is_run_start)
    lengths = counts + similarity.width - 1
    shingles = passages.shingles[concat_ranges(starts[is_run_start], lengths)].view(
        np.int64
    )
    return (
        rows[is_run_start],
        positions[is_run_start],
        positions[is_run_start] + counts - 1,
        to_list_array(lengths, shingles),
    )


def find_spans_among_runs(
    runs: DataFrame, settled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a span for each passage in ``runs`` similar to one in a run with a lower ``doc_id``.

    Each run has a ``doc_id``, its ``first`` passage and its ``shingles``. ``settled`` lists the
    ``first`` to ``last`` ranges of passages that already have a match. These can still be sources,
    but are themselves checked only for exact duplicates.
    """
    runs = checkpoint(runs.withColumn("run", monotonically_increasing_id()))
    passages = checkpoint(with_prefixes(runs, settled, similarity))
    end_word = (col("start_word") + similarity.min_words).alias("end_word")
    duplicates = passages.filter("source_doc_id < doc_id")
    spans = [duplicates.select("doc_id", "start_word", end_word, "source_doc_id")]

    originals = passages.filter("source_doc_id = doc_id").drop("source_doc_id")
    probes, index = _build_probes_and_index(originals, similarity)
    start_slot, end_slot = 0, _GROWTH
    while not probes.isEmpty():
        pairs = _find_candidate_pairs(probes, index, start_slot, end_slot, similarity)
        matches = checkpoint(_alike(pairs, runs, similarity))
        spans.append(matches.drop("passage"))
        matched_keys = matches.select("doc_id", col("passage").alias("start_word"))
        remaining_probes = probes.filter(col("slots") > end_slot)
        probes = checkpoint(
            remaining_probes.join(matched_keys, ["doc_id", "start_word"], "left_anti")
        )
        start_slot = end_slot
        end_slot = end_slot * _GROWTH
    return union_all(spans)


def _build_probes_and_index(
    passages: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Build the probes and the inverted index for prefix filtering.

    Probes pair each passage that has no match yet with every group that may contain one, and the
    index lists those groups' passages. Passages are grouped by size, prefix shingle and the number
    of shared shingles from that one onward. To avoid a sort, each group is hashed into as many
    ``slots`` as it has passages, except that those of the earliest document go to slot 0.
    """

    def explode_prefixes(df: DataFrame) -> DataFrame:
        exploded = df.select("*", posexplode("prefix").alias("at", "shingle"))
        return exploded.withColumn("rest", col("shared") - col("at"))

    def may_match(group: Column) -> Column:
        max_overlap = least("rest", group.source_rest)
        can_reach_threshold = (
            max_overlap / (col("size") + group.source_size - max_overlap)
            >= similarity.threshold
        )
        return can_reach_threshold & (group.earliest < col("doc_id"))

    probe_postings = explode_prefixes(passages.filter("NOT is_settled"))
    column_names = (*_PASSAGE, "size", "rest")
    source_postings = explode_prefixes(passages.filter("is_first")).select(
        "shingle",
        "digest",
        *(col(name).alias(f"source_{name}") for name in column_names),
    )
    groups = source_postings.groupBy(_GROUP).agg(
        count("*").alias("slots"), F.min("source_doc_id").alias("earliest")
    )
    group_list = collect_list(struct(*_GROUP[1:], "slots", "earliest")).alias("groups")
    groups = checkpoint(groups.groupBy("shingle").agg(group_list))
    probes = checkpoint(
        lookup(probe_postings, groups, "shingle", "left", row_id="doc_id").select(
            *_PASSAGE, "size", "shingle", inline(F.filter("groups", may_match))
        )
    )
    probed_groups = checkpoint(probes.select(*_GROUP, "slots", "earliest").distinct())
    hash_slot = pmod(xxhash64("digest"), "slots")
    slot = when(col("source_doc_id") == col("earliest"), 0).otherwise(hash_slot)
    index = lookup(source_postings, probed_groups, _GROUP, row_id="digest").withColumn(
        "slot", slot
    )
    return probes.drop("earliest"), checkpoint(
        index.drop("digest", "slots", "earliest")
    )


def _find_candidate_pairs(
    probes: DataFrame,
    holders: DataFrame,
    start_slot: int,
    end_slot: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Pair probes with passages of earlier documents in the ``holders`` index, grouped by run pair.

    Only slots in ``[start_slot, end_slot)`` are searched. Each bit that differs between two
    sketches implies a shared shingle found in only one of the two passages. This gives an upper
    bound on their overlap, so pruning never drops a true match.
    """

    def may_match(posting: Column) -> Column:
        hamming_distance = bit_count(col("sketch").bitwiseXOR(posting.source_sketch))
        max_overlap = (col("shared") + posting.source_shared - hamming_distance) / 2
        can_reach_threshold = (
            max_overlap / (col("size") + col("source_size") - max_overlap)
            >= similarity.threshold
        )
        return (posting.source_doc_id < col("doc_id")) & can_reach_threshold

    posting = struct(*(f"source_{name}" for name in _PASSAGE))
    blocks = checkpoint(
        holders.filter(col("slot").between(start_slot, end_slot - 1))
        .groupBy(*_GROUP, floor(col("slot") / _HOLDERS_PER_BLOCK).alias("block"))
        .agg(collect_list(posting).alias("holders"))
    )
    last_block = floor((least("slots", lit(end_slot)) - 1) / _HOLDERS_PER_BLOCK)
    block_probes = probes.repartition(
        get_shuffle_partitions(probes.sparkSession), "run"
    ).withColumn(
        "block", explode(sequence(lit(start_slot // _HOLDERS_PER_BLOCK), last_block))
    )
    return (
        lookup(block_probes, blocks, [*_GROUP, "block"], "left", row_id="doc_id")
        .select("run", "doc_id", "start_word", inline(F.filter("holders", may_match)))
        .groupBy("run", "source_run")
        .agg(collect_set(struct("start_word", "source_start_word")).alias("pairs"))
    )


def _alike(
    pairs: DataFrame, runs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs by Jaccard similarity and trim each match to the common shingles."""
    pairs = checkpoint(pairs)
    paired_run_ids = pairs.select(
        explode(array("run", "source_run")).alias("run")
    ).distinct()
    runs = checkpoint(runs.join(checkpoint(paired_run_ids), "run", "left_semi"))
    source_runs = runs.toDF(*(f"source_{name}" for name in runs.columns))
    joined = lookup(pairs, source_runs, "source_run", "left", row_id="run")
    joined = lookup(joined, runs, "run", "left", row_id="source_run")
    target_shingles, source_shingles = (
        F.slice(
            f"{side}shingles",
            expr(f"{side}start_word - {side}first + 1"),
            similarity.width,
        )
        for side in ("", "source_")
    )
    jaccard = size(array_intersect("own", "other")) / size(array_union("own", "other"))
    trimmed_start = col("start_word") + array_position("is_held", True) - 1
    trailing_unmatched = array_position(reverse("is_held"), True) - 1
    return (
        joined.select("*", inline("pairs"))
        .withColumns({"own": target_shingles, "other": source_shingles})
        .filter(jaccard >= similarity.threshold)
        .withColumn(
            "is_held",
            transform("own", lambda shingle: array_contains("other", shingle)),
        )
        .select(
            "doc_id",
            col("start_word").alias("passage"),
            trimmed_start.cast("int").alias("start_word"),
            (col("start_word") + similarity.min_words - trailing_unmatched)
            .cast("int")
            .alias("end_word"),
            "source_doc_id",
        )
        .groupBy("doc_id", "passage", "start_word", "end_word")
        .agg(F.min("source_doc_id").alias("source_doc_id"))
    )
