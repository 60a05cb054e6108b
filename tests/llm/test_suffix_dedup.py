import random

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm.suffix_dedup import (
    select_minimizers,
    remove_repeated_spans,
    find_repeated_spans,
)
from cardrisk.llm.words import split_words
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)


def brute_force_repeated_spans(texts, min_words):
    first_doc_ids, spans = {}, []
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - min_words + 1):
            source_id = first_doc_ids.setdefault(
                tuple(words[start : start + min_words]), doc_id
            )
            if (
                source_id < doc_id
                and spans
                and spans[-1][0] == doc_id
                and start <= spans[-1][2]
            ):
                spans[-1] = (
                    doc_id,
                    spans[-1][1],
                    start + min_words,
                    min(source_id, spans[-1][3]),
                )
            elif source_id < doc_id:
                spans.append((doc_id, start, start + min_words, source_id))
    return spans


@pytest.mark.parametrize("min_words, vocabulary", [(7, 3), (20, 1000)])
def test_spans_match_brute_force(spark, as_if_large, min_words, vocabulary):
    rng = random.Random(min_words)
    texts = [generate_words(seed, 120, vocabulary) for seed in range(8)] + [
        ["same"] * 70,
        ["same"] * 30,
    ]
    for seed in range(60):
        passage = apply_random_edits(rng.choice(texts)[rng.randrange(10) :], 2, rng)[
            :90
        ]
        texts.append(
            generate_words(100 + seed, 9, vocabulary)
            + passage
            + texts[0][30:60] * (seed % 2)
        )
    actual = find_repeated_spans(
        documents(spark, map(" ".join, texts)), min_words
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_repeated_spans(texts, min_words)


def test_minimizers_select_small_fraction_of_suffixes():
    words = split_words(
        pa.array([" ".join(generate_words(1, 20_000))]), fold_case=False
    )
    assert len(select_minimizers(np.array([1]), words, 50, 25)) < 20_000 / 12


def test_remove_repeated_spans_handles_edge_cases(spark):
    passage = " ".join(generate_words(1, 50))
    long_text = " ".join(generate_words(2, 200_000))
    texts = {
        -1: f"{passage} and again {passage}",
        1: f" before\n{passage.replace(' ', chr(9))}\n after ",
        2: passage.upper(),
        3: passage.partition(" ")[2],
        4: "",
        5: None,
        6: f"{long_text} {passage}",
    }
    rows = [*texts.items(), (7, passage), (7, passage), (None, passage), (2, None)]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = remove_repeated_spans(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = {n: row.text for n, row in collect_by_id(deduped_df).items()}
    assert actual == texts | {1: " before\nafter ", 6: f"{long_text} "}


def test_empty_input_returns_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).collect() == []
