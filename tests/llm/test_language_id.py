import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cardrisk.llm import language_id
from cardrisk.llm.language_id import (
    identify_languages,
    filter_by_language,
    train,
    viterbi,
)
from tests.llm.support import collect_by_id, documents, with_clashing_columns

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta"],
    "bb": ["ur", "sch", "ta", "en"],
    "cc": ["да", "ну"],
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(lang, 60, n), lang) for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    rows += [(None, None, "dd"), (9, "x", None)]
    return train(with_clashing_columns(make_labelled_df(spark, rows)))


def test_viterbi_matches_exhaustive_search():
    lengths, penalty = np.array([5, 0, 1, 6, 3]), 1.5
    scores = np.random.default_rng(1).normal(0, 2, (lengths.sum(), 3))
    scores[::4, 0] = -np.inf

    def score_path(rows, labels):
        switches = sum(prev != curr for prev, curr in pairwise(labels))
        return sum(row[label] for row, label in zip(rows, labels)) - penalty * switches

    offsets = np.cumsum(lengths)[:-1]
    paths = np.split(viterbi(scores, lengths, penalty), offsets)
    for rows, labels in zip(np.split(scores, offsets), paths):
        best_score = max(
            score_path(rows, candidate)
            for candidate in product(range(3), repeat=len(rows))
        )
        assert score_path(rows, labels) == pytest.approx(best_score)


def test_labels_each_span_of_mixed_language_text(spark, model):
    parts = [
        generate_text("aa", 30) + " urschen " + generate_text("aa", 30),
        generate_text("bb", 12),
        "ДАЛЬШЕ",
    ]
    text = "😀 " + "; ".join(parts) + "."
    row = identify_languages(documents(spark, [text]), model).first()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [*zip(SYLLABLES, parts)]
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert (row.lang, row.score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )


@pytest.mark.parametrize(
    ("languages", "kept"),
    [
        (None, [0, 1, 2, 3]),
        (["aa"], [0]),
        (["aa", "bb"], [0, 1, 2]),
        (["cc"], [3]),
        ([], []),
    ],
)
def test_filter_uses_combined_coverage_of_requested_languages(
    spark, model, languages, kept
):
    texts = [
        generate_text("aa", 40),
        f"{generate_text('aa', 20)} {generate_text('bb', 40)} {generate_text('aa', 20)}",
        " ".join(generate_text(language, 30) for language in SYLLABLES),
        f"{generate_text('aa', 10)} {generate_text('cc', 40)}",
        generate_text("aa", 10) + " 漢字" * 40,
    ]
    filtered_df = filter_by_language(
        documents(spark, texts), model, languages=languages
    )
    assert sorted(collect_by_id(filtered_df)) == kept


def test_filter_drops_ambiguous_text(spark):
    ambiguous_model = train(
        make_labelled_df(
            spark, [(1, "kalomi", "aa"), (2, "kalomi", "bb"), (3, "ну", "cc")]
        )
    )
    assert list(
        collect_by_id(
            filter_by_language(documents(spark, ["kalomi", "ну"]), ambiguous_model)
        )
    ) == [1]


def test_filter_drops_gibberish_in_known_script_but_tolerates_minor_noise(spark, model):
    # Synthetic noise drawn from the letters of the two Latin-script languages.
    rng = random.Random(1)
    noise = ["".join(rng.choices("kalomitursche", k=7)) for _ in range(60)]
    texts = [" ".join(noise), " ".join([generate_text("aa", 60), *noise[:3]]), "kalomi"]
    assert sorted(
        collect_by_id(filter_by_language(documents(spark, texts), model))
    ) == [1, 2]


def test_filter_keeps_unseen_text_with_large_alphabet_and_sparse_training_data(spark):
    def generate_han_text(seed):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5000), k=2000))
        )

    sparse_model = train(
        make_labelled_df(
            spark, [(1, generate_han_text(1), "zz"), (2, generate_text("aa", 60), "aa")]
        )
    )
    assert (
        filter_by_language(
            documents(spark, [generate_han_text(2)]), sparse_model
        ).count()
        == 1
    )


def test_filter_rejects_unknown_language(spark, model):
    with pytest.raises(ValueError, match="zz"):
        filter_by_language(documents(spark, []), model, languages=["aa", "zz"])


def test_handles_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 ?! \u0301",
        "漢字",
        generate_text("bb", 60_000),
        (None, "kalomi"),
        (7, "ну"),
    ]
    docs_df = with_clashing_columns(documents(spark, [*texts, (7, "ну")]))
    actual = [
        (r.doc_id, r.lang, round(r.score, 1))
        for r in identify_languages(docs_df, model).collect()
    ]
    assert actual == [
        *[(n, "und", 0) for n in range(3)],
        *[(3, "aa", 0), (4, "bb", 1), (None, "aa", 1), (7, "cc", 1), (7, "cc", 1)],
    ]
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [4, None, 7, 7]


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    docs_df = documents(spark, ["kalomi"])
    empty_model = train(make_labelled_df(spark, []))
    assert tuple(collect_by_id(identify_languages(docs_df, empty_model))[0]) == (
        0,
        "und",
        0.0,
        [],
    )
    assert filter_by_language(docs_df, empty_model).collect() == []


def test_train_rejects_too_many_labels(spark):
    rows = [(n, "text", str(n)) for n in range(language_id.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="different values"):
        train(make_labelled_df(spark, rows))


def test_filter_scores_large_batch_with_bounded_memory(model):
    languages = [*SYLLABLES] * 400
    texts = pa.array(
        [generate_text(lang, n * 37 % 600, n) for n, lang in enumerate(languages)]
    )
    tracemalloc.start()
    scores = language_id._score_languages(texts, model, 12.0)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 10 * texts.nbytes
    assert scores == pytest.approx(language_id._label_texts(texts, model, 12.0)[1])
