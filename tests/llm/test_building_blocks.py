import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardrisk.llm.components import components
from cardrisk.llm.corpus import checkpoint
from cardrisk.llm.words import split_words
from cardrisk.session import run_concurrently
from tests.llm.support import reference_connected_components


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAzZ@[\0é\xa0 \t\r", max_size=60)), st.booleans())
def test_word_hashes_match_iff_words_are_equal(texts, fold_case):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], fold_case)
    encoded = [(text or "").encode() for text in texts]
    expected = [(text, word) for text in encoded for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in encoded]
    for (text, word), begin, end in zip(expected, words.begins, words.ends):
        assert text[begin:end] == word
    normalized = [word.lower() if fold_case else word for _, word in expected]
    assert (
        len(set(normalized))
        == len(set(words.hashes))
        == len(set(zip(normalized, words.hashes)))
    )


def test_connected_components_handle_chains_and_hubs(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(path, path[1:]),
        *(rng.sample(range(-50, 150), 2) for _ in range(100)),
    ]
    edges += [(2500, spoke) for spoke in range(2000, 2300)]
    edges_df = spark.createDataFrame([*edges, (500, 500)], "one long, other long")
    actual = dict(components(edges_df).collect())
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_concurrent_checkpoints_preserve_session_config(spark):
    counts = run_concurrently(
        spark, *[lambda: checkpoint(spark.range(9).distinct()).count()] * 6
    )
    assert counts == [9] * 6
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
