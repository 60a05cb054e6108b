import random

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm import shadowed_passages
from cardrisk.llm.arrays import splitmix64
from cardrisk.llm.compact_windows import (
    SimilarityConfig,
    compact_windows,
    signature_intervals,
)
from cardrisk.llm.passage_dedup import remove_similar_passages, find_similar_passages
from cardrisk.llm.shadowed_passages import find_spans_among_runs
from cardrisk.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.support import (
    collect_by_id,
    get_covered_words,
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)
from tests.support import settings


def brute_force_near_duplicate_words(texts):
    """Return (doc_id, position) for words in 50-word passages with Jaccard >= 0.8 to an earlier text's passage."""
    covered, passages_by_shingle = set(), {}
    for doc_id, words in enumerate(texts):
        shingles = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
        passages = [frozenset(shingles[n : n + 46]) for n in range(len(words) - 49)]
        for start, passage in enumerate(passages):
            candidates = set().union(
                *(passages_by_shingle.get(shingle, ()) for shingle in passage)
            )
            if any(
                5 * len(passage & other) >= 4 * len(passage | other)
                for other in candidates
            ):
                covered |= {(doc_id, n) for n in range(start, start + 50)}
        for passage in passages:
            for shingle in passage:
                passages_by_shingle.setdefault(shingle, set()).add(passage)
    return covered


def brute_force_exact_duplicate_words(texts, length=50):
    """Return (doc_id, position) for words in passages that appear verbatim in an earlier text."""
    covered, first_doc_ids = set(), {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - length + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + length]), doc_id)
                < doc_id
            ):
                covered |= {(doc_id, n) for n in range(start, start + length)}
    return covered


def changed(words, index, replacement):
    """Return a copy with one word replaced, as a synthetic edit for the tests."""
    return [*words[:index], replacement, *words[index + 1 :]]


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("values", [3, 10**6])
def test_each_long_range_maps_to_one_window_with_its_min_hash(values):
    hashes = splitmix64(np.random.default_rng(1).integers(values, size=90))
    ranges = np.array([[0, 40], [44, 48], [50, 90]])
    windows = compact_windows(hashes, ranges, 6).tolist()
    for low, high in ranges:
        for start in range(low, high):
            for end in range(start + 6, high + 1):
                (centre,) = (
                    c for left, c, right in windows if left <= start <= c < end <= right
                )
                assert hashes[centre] == hashes[start:end].min()


def test_no_false_positives_and_high_recall(spark):
    rng = random.Random(1)
    texts = [generate_words(seed, 200) for seed in range(30)]
    for seed in range(30):
        passage = apply_random_edits(texts[seed][20:170], seed % 4, rng)
        texts.append(
            generate_words(100 + seed, 30) + passage + generate_words(200 + seed, 30)
        )
    spans = find_similar_passages(documents(spark, map(" ".join, texts))).collect()
    actual = get_covered_words(spans)
    expected = brute_force_near_duplicate_words(texts)
    assert actual <= expected
    # A passage may extend a few words past the copied region; those are trimmed intentionally.
    copied = {
        (doc_id, n) for doc_id, n in expected if 30 <= n < len(texts[doc_id]) - 30
    }
    assert len(actual & copied) >= 0.97 * len(copied)
    assert all(span.source_doc_id == span.doc_id - 30 for span in spans)


def test_common_passage_is_flagged_in_all_but_first_document(spark, as_if_large):
    passage = generate_words(0, 50)
    texts = [
        generate_words(1 + n, n) + passage + generate_words(1000 + n, 20)
        for n in range(120)
    ]
    spans = find_similar_passages(documents(spark, map(" ".join, texts))).collect()
    assert sorted(map(tuple, spans)) == [(n, n, n + 50, 0) for n in range(1, 120)]


def test_finds_duplicate_when_earlier_documents_contain_its_fragments(spark):
    passages = [generate_words(seed, 52) for seed in range(40)]
    fragments = [
        passage[start : start + 42] for start in (0, 5, 10) for passage in passages
    ]
    texts = [
        generate_words(1000 + n, 30) + fragment + generate_words(2000 + n, 30)
        for n, fragment in enumerate(fragments)
    ]
    texts += [
        generate_words(5000 + n, 7) + passage for n, passage in enumerate(passages * 2)
    ]
    spans_df = find_similar_passages(documents(spark, map(" ".join, texts))).filter(
        "doc_id >= 160"
    )
    assert sorted(map(tuple, spans_df.collect())) == [
        (160 + n, 7, 59, 120 + n) for n in range(40)
    ]


@pytest.mark.parametrize("hot_key_rows", [60, 100_000])
def test_finds_all_exact_duplicates_in_repetitive_texts(spark, hot_key_rows):
    rng = random.Random(2)
    lines = [generate_words(seed, rng.randrange(3, 45)) for seed in range(9)]
    texts = [sum(rng.choices(lines, k=rng.randrange(1, 12)), []) for _ in range(150)]
    with settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
        spans = find_similar_passages(documents(spark, map(" ".join, texts))).collect()
    assert not brute_force_exact_duplicate_words(texts) - get_covered_words(spans)
    # All-pairs comparison is expensive, so run it on the first few texts only.
    early_spans = [span for span in spans if span.doc_id < 15]
    assert not get_covered_words(early_spans) - brute_force_near_duplicate_words(
        texts[:15]
    )
    assert all(span.source_doc_id < span.doc_id for span in spans)


def test_splitting_hot_signatures_preserves_spans_and_sources(spark):
    passage = generate_words(0, 50)
    copies = [
        changed(passage, 5 + n % 40, f"x{n}") if n % 3 else passage for n in range(400)
    ]
    docs_df = documents(spark, map(" ".join, copies))
    # Thresholds of 100 and 140 rows sample one in five and one in seven documents.
    for hot_key_rows in (100, 140, 100_000):
        with settings(spark, {HOT_KEY_ROWS_SETTING: str(hot_key_rows)}):
            spans = find_similar_passages(docs_df).collect()
        assert sorted(map(tuple, spans)) == [(n, 0, 50, 0) for n in range(1, 400)]


def test_finds_near_duplicate_shadowed_by_earlier_fragments_and_variants(spark):
    def get_signatures(words):
        batch = pa.record_batch({"doc_id": [0], "text": [" ".join(words)]})
        return set(signature_intervals(batch, SimilarityConfig())["key"])

    texts = []
    for seed in range(100):
        passage = generate_words(seed, 50)
        fragment = (
            generate_words(1000 + seed, 20)
            + passage[:38]
            + generate_words(2000 + seed, 20)
        )
        texts += [
            fragment,
            changed(passage, 10, "x"),
            passage,
            changed(passage, 40, "y"),
        ]
    spans = find_similar_passages(documents(spark, map(" ".join, texts))).collect()
    assert get_covered_words(spans) <= brute_force_near_duplicate_words(texts)
    copy_ids = range(3, len(texts), 4)
    candidate_ids = [
        n
        for n in copy_ids
        if len(get_signatures(texts[n]) & get_signatures(texts[n - 1])) >= 2
    ]
    assert len(candidate_ids) >= 90
    assert not {(n, 0, 50, n - 1) for n in candidate_ids} - set(map(tuple, spans))


def test_shadowed_passages_are_compared_with_all_viable_candidates(spark, as_if_large):
    # With so few distinct shingles, each occurs in many runs and most candidates do not match.
    rng = random.Random(3)
    shingles = splitmix64(np.arange(1, 23)).view(np.int64).tolist()
    runs = [(n, 0, rng.choices(shingles, k=14)) for n in range(700)]
    passages = [
        (n, set(run[start : start + 12])) for n, _, run in runs for start in range(3)
    ]
    expected = {
        (n, source_id)
        for n, passage in passages
        for source_id, other in passages[: 3 * n]
        if 5 * len(passage & other) >= 4 * len(passage | other)
    }
    spans = find_spans_among_runs(
        spark.createDataFrame(runs, "doc_id long, first int, shingles array<long>"),
        spark.createDataFrame([], "doc_id long, first int, last int"),
        SimilarityConfig(min_words=12, shingle_words=1),
    ).collect()
    assert {(span.doc_id, span.source_doc_id) for span in spans} <= expected
    assert {span.doc_id for span in spans} == {n for n, _ in expected}


def test_reports_near_duplicate_trimmed_below_min_passage_length(spark):
    passage = generate_words(0, 52)
    texts = [passage, changed(passage, 3, "x"), changed(passage, 48, "y")]
    spans = find_similar_passages(documents(spark, map(" ".join, texts))).collect()
    assert sorted(map(tuple, spans)) == [(1, 4, 52, 0), (2, 0, 48, 0)]


def test_remove_similar_passages_handles_edge_cases(spark):
    passage = " ".join(generate_words(1, 60))
    long_text = " ".join(generate_words(2, 200_000))
    repetitive_text = " ".join(
        generate_words(3, 9) * 8
        + generate_words(4, 30)
        + generate_words(3, 9) * 20
        + ["é"] * 300
    )
    texts = {
        -1: f"é {passage} and again {passage}",
        1: f" voilà\n{passage.upper()}\n after ",
        2: " ".join(generate_words(1, 45) + generate_words(5, 45)),
        3: repetitive_text,
        4: "",
        5: None,
        6: f"{long_text} {passage}",
        8: " ".join(generate_words(1, 44) + generate_words(6, 45)),
    }
    rows = [
        *texts.items(),
        (7, repetitive_text),
        (7, repetitive_text),
        (None, passage),
        (2, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_similar_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = {n: row.text for n, row in collect_by_id(deduped_df).items()}
    # In a 50-word passage, 45 shared words meet the Jaccard threshold (41/51); 44 do not (40/52).
    assert actual == texts | {
        1: " voilà\nafter ",
        2: " ".join(generate_words(5, 45)),
        6: f"{long_text} ",
    }


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_input_without_passages_returns_no_spans(spark, texts):
    assert find_similar_passages(documents(spark, texts)).collect() == []


def test_config_rejects_match_threshold_above_signature_count():
    with pytest.raises(ValueError, match="enough"):
        SimilarityConfig(signatures=2, enough=3)


def test_passages_sharing_only_one_line_are_not_candidate_pairs(spark, monkeypatch):
    lines = (
        splitmix64(np.arange(1, 1 + 24 * 23)).view(np.int64).reshape(24, 23).tolist()
    )
    runs = [(n, 0, lines[n // 12 % 12] + lines[12 + n % 12]) for n in range(144)]
    runs.append((144, 0, [*runs[77][2][:-1], 5]))
    pair_counts = []
    original_alike = shadowed_passages._alike

    def spy_alike(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_alike(pairs_df, *args)

    monkeypatch.setattr(shadowed_passages, "_alike", spy_alike)
    spans = find_spans_among_runs(
        spark.createDataFrame(runs, "doc_id long, first int, shingles array<long>"),
        spark.createDataFrame([], "doc_id long, first int, last int"),
        SimilarityConfig(),
    ).collect()
    assert list(map(tuple, spans)) == [(144, 0, 49, 77)]
    assert sum(pair_counts) == 1


def test_shuffle_write_is_bounded_for_runs_of_common_lines(spark, as_if_large):
    rng = random.Random(4)
    lines = (
        splitmix64(np.arange(1, 1 + 300 * 40)).view(np.int64).reshape(300, 40).tolist()
    )
    runs = [(n, 0, sum(rng.sample(lines, 2), [])) for n in range(1000)]
    runs += [(1000 + n, 0, run) for n, _, run in runs]
    runs_df = spark.createDataFrame(
        runs, "doc_id long, first int, shingles array<long>"
    )
    resolved_df = runs_df.selectExpr("doc_id", "first", "34 AS last")
    bytes_before = get_shuffle_write_bytes(spark)
    span_count = (
        find_spans_among_runs(runs_df, resolved_df, SimilarityConfig())
        .filter("doc_id >= 1000")
        .count()
    )
    assert span_count == 1000 * 35
    assert get_shuffle_write_bytes(spark) - bytes_before < 14 * len(runs) * 80 * 8


def test_duplicate_and_overlapping_runs_report_each_passage_once(spark):
    shingles = splitmix64(np.arange(1, 49)).view(np.int64).tolist()
    min_id, max_id = -(2**63), 2**63 - 1
    runs = [
        (min_id, 0, shingles),
        (max_id, 3, shingles),
        (max_id, 3, shingles),
        (max_id, 4, shingles[1:]),
    ]
    spans = find_spans_among_runs(
        spark.createDataFrame(runs, "doc_id long, first int, shingles array<long>"),
        spark.createDataFrame(
            [(n, 0, 9) for n in range(20)], "doc_id long, first int, last int"
        ),
        SimilarityConfig(),
    ).collect()
    assert sorted(map(tuple, spans)) == [(max_id, n, n + 50, min_id) for n in (3, 4, 5)]
