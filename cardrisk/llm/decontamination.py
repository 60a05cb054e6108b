"""Find benchmark text in training documents with a positional inverted index.

The documents are scanned once to build postings of term, document and position. Candidate matches
for each benchmark window come from the postings of its rarest word, shifted by that word's offset.
They are intersected with the second rarest word's postings, and the few that remain are verified
against all words of the window. Uses only built-in DataFrame functions.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased. They
are compared by a 64-bit hash.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    asc_nulls_first,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cardrisk.functions.exact import coalesce_zero
from cardrisk.llm.corpus import checkpoint, select_id_and_text, deduplicate_by_doc_id
from cardrisk.operators.joins import lookup

WINDOW_WORDS = 10
# Benchmark-derived tables hold a few numbers per row, and are broadcast up to this many rows.
MAX_BROADCAST_ROWS = 500_000

_SEPARATORS = "".join(chr(code) for code in range(0x80) if not chr(code).isalnum())
# Words are never empty, so "" can mark a document's end. Its position is the document's word count.
_END_SENTINEL = ""
# The bitmap filter of candidate documents has at most this many rows of 64 bits.
_BITMAP_FILTER_ROWS = 1 << 19
_CANDIDATE_COLUMNS = ["doc_id", "window", "origin"]


class BenchmarkWindows:
    """Sliding windows (n-grams) of ``window_words`` words over each benchmark item.

    A shorter item yields a single window. Items with no words or a null id yield none.

    Attributes:
        items: Distinct pairs of ``window`` id and the ``item_id`` that contains it.
        words: One row per word of each distinct ``window``: ``length``, ``offset`` and ``term``.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        if window_words < 1:
            raise ValueError("window_words must be at least 1")
        hashes = transform(_words("text"), lambda word: xxhash64(word))
        items = benchmark.filter("item_id IS NOT NULL").select(
            "item_id", hashes.alias("all_terms")
        )
        starts = sequence(
            lit(1), greatest(size("all_terms") - window_words + 1, lit(1))
        )
        ngrams = transform(
            starts, lambda start: F.slice("all_terms", start, window_words)
        )
        windows = checkpoint(
            items.select("item_id", explode(ngrams).alias("terms"))
            .withColumns({"window": xxhash64("terms"), "length": size("terms")})
            .filter("length > 0")
        )
        self._is_small = (
            windows.agg(F.sum("length")).first()[0] or 0
        ) <= max_broadcast_rows
        windows = self.gathered(windows)
        self.items = windows.select("window", "item_id").distinct()
        words = posexplode("terms").alias("offset", "term")
        self.words = windows.select("window", "length", words).distinct()

    def gathered(self, benchmark_df: DataFrame) -> DataFrame:
        """Coalesce a benchmark-derived table to one partition if it will be broadcast.

        The table must have at most one row per window word.
        """
        return benchmark_df.coalesce(1) if self._is_small else benchmark_df

    def join(self, df: DataFrame, benchmark_df: DataFrame, join_key: str) -> DataFrame:
        """Join ``df`` to a benchmark-derived table: broadcast if small, otherwise salted."""
        if self._is_small:
            return df.join(broadcast(benchmark_df), join_key)
        return lookup(df, benchmark_df, join_key, row_id="doc_id")


def build_index(
    documents: DataFrame, windows: BenchmarkWindows | None = None
) -> DataFrame:
    """Build ``term, doc_id, position`` postings, optionally limited to the terms in ``windows``.

    Store the full index to reuse it across benchmarks. Documents are deduplicated by ``doc_id``,
    keeping the greatest text, and rows with a null id are dropped.
    """
    words = array_append(_words("text"), _END_SENTINEL)
    postings = (
        deduplicate_by_doc_id(select_id_and_text(documents))
        .select("doc_id", posexplode_outer(words).alias("position", "word"))
        .select(xxhash64("word").alias("term"), "doc_id", "position")
    )
    if windows is None:
        return postings
    sentinel = documents.sparkSession.range(1, numPartitions=1).select(
        xxhash64(lit(_END_SENTINEL))
    )
    terms = windows.words.select("term").distinct().union(sentinel)
    return windows.join(postings, terms, "term")


def find_matches(
    postings: DataFrame, windows: BenchmarkWindows, slop: int = 0
) -> DataFrame:
    """Return each window occurrence as ``doc_id``, ``window`` and word range ``[start, end)``.

    With ``slop`` 0 these are exact phrase matches. Otherwise they are proximity matches: the words
    appear in order with at most ``slop`` others among them. Each start keeps its earliest end.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    probes = _rank_probes_by_rarity(postings, windows)
    rarest = windows.join(postings, probes.filter("rank = 1"), "term")
    candidates = rarest.select(
        "doc_id", "window", expr("position - offset").alias("origin")
    )

    second_rarest = probes.filter(col("rank") == least("length", lit(2)))
    pruned_postings = windows.join(
        postings, windows.gathered(second_rarest).select("term").distinct(), "term"
    )
    hits = _intersect_postings(
        windows.join(candidates, second_rarest, "window"), pruned_postings, slop
    )
    candidates = checkpoint(hits.select(_CANDIDATE_COLUMNS).distinct())

    pruned_postings = _prefilter_postings(postings, candidates)
    hits = _intersect_postings(
        windows.join(candidates, probes, "window"), pruned_postings, slop
    )
    matches = (
        hits.groupBy(*_CANDIDATE_COLUMNS, "length")
        .agg(sort_array(collect_list(struct("offset", "position"))).alias("found"))
        .filter(size("found") >= col("length"))
        .withColumn(
            "start", explode(F.filter("found", lambda hit: hit.offset == 0).position)
        )
        .withColumn("end", _find_match_end(col("found"), col("start"), col("length")))
        .filter(col("end") - col("start") <= col("length") + slop)
    )
    return matches.groupBy("doc_id", "window", "start").agg(F.min("end").alias("end"))


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each document.

    ``n_hit`` counts the words covered by any match, and ``item_ids`` is the sorted, distinct list
    of benchmark items with a matching window. A null text has no words, and an empty benchmark
    matches nothing. Documents are deduplicated by ``doc_id``, keeping the greatest text. Rows with
    a null id and extra columns are ignored.
    """
    windows = BenchmarkWindows(benchmark, window_words)
    postings = checkpoint(build_index(documents, windows))
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hits = (
        windows.join(find_matches(postings, windows, slop), windows.items, "window")
        .withColumn("n_hit", newly_covered)
        .groupBy("doc_id")
        .agg(F.sum("n_hit").alias("n_hit"), collect_set("item_id").alias("item_ids"))
    )
    doc_ends = postings.filter(col("term") == xxhash64(lit(_END_SENTINEL)))
    return doc_ends.join(hits, "doc_id", "left").select(
        "doc_id",
        col("position").cast("long").alias("n_words"),
        coalesce_zero("n_hit").alias("n_hit"),
        coalesce(sort_array("item_ids"), array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the uncontaminated documents, deduplicated by ``doc_id``, with all their columns."""
    documents = deduplicate_by_doc_id(documents)
    contaminated = contamination(documents, benchmark, window_words, slop).filter(
        "contaminated"
    )
    return documents.join(
        checkpoint(contaminated.select("doc_id")), "doc_id", "left_anti"
    )


def _words(text_col: str) -> Column:
    normalized = translate(
        coalesce(col(text_col).cast("string"), lit("")),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _rank_probes_by_rarity(postings: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """Rank the words of each window by corpus frequency, with ``rank`` 1 for the rarest."""
    terms = windows.words.select("term").distinct()
    term_counts = windows.join(postings, terms, "term").groupBy("term").count()
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    with_counts = windows.gathered(windows.words.join(term_counts, "term", "left"))
    return checkpoint(
        with_counts.withColumn("rank", row_number().over(by_frequency)).drop("count")
    )


def _intersect_postings(probes: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join each probe to its term's postings within ``slop`` of the expected position."""
    expected = col("origin") + col("offset")
    exploded = probes.withColumn(
        "position", explode(sequence(expected - slop, expected + slop))
    )
    return exploded.join(postings, ["doc_id", "position", "term"])


def _prefilter_postings(postings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Drop most postings of non-candidate documents before the shuffle, using a bounded bitmap."""
    bucket = pmod(xxhash64(shiftright("doc_id", 6)), lit(_BITMAP_FILTER_ROWS)).alias(
        "row"
    )
    bit_mask = expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = candidates.groupBy(bucket).agg(bit_or(bit_mask).alias("bits"))
    joined = postings.select("*", bucket).join(broadcast(bitmap), "row")
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).select(postings.columns)


def _find_match_end(hits: Column, start: Column, length: Column) -> Column:
    """Greedily match the words from ``start``. Return the exclusive end, or null if incomplete."""

    def make_state(offset: Column, position: Column) -> Column:
        return struct(offset.alias("offset"), position.alias("position"))

    def advance(acc: Column, hit: Column) -> Column:
        is_next_word = (hit.offset == acc.offset) & (hit.position >= acc.position)
        return when(
            is_next_word, make_state(hit.offset + 1, hit.position + 1)
        ).otherwise(acc)

    return aggregate(
        hits,
        make_state(lit(0), start),
        advance,
        lambda acc: when(acc.offset == length, acc.position),
    )
