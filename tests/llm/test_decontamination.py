import pytest

from cardrisk.llm.decontamination import (
    BenchmarkWindows,
    build_index,
    contamination,
    drop_contaminated,
    find_matches,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def find_earliest_match_end(words, start, phrase, slop):
    remaining = iter(range(start, min(len(words), start + len(phrase) + slop)))
    positions = [
        next((n for n in remaining if words[n] == word), None) for word in phrase
    ]
    return (
        positions[-1] + 1 if positions[0] == start and None not in positions else None
    )


def test_contamination_matches_hand_computed_results(spark):
    items = [
        (7, "one two three four"),
        (10, "Two, three; FOUR!"),
        (2, "Émile"),
        (3, " ?! "),
    ]
    items += [(4, None), (None, "plain"), (7, "one two three four")]
    texts = [
        "zero ONE\ntwo_three-four five",
        "one two; or three four",
        "émile Émile Émiles plain",
        "",
        None,
        (None, "one two three"),
        *[(9, "one two three")] * 2,
        (10, "filler " * 200_000 + "one two three"),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    result_df = contamination(
        docs_df, with_clashing_columns(benchmark(spark, items)), window_words=3
    )
    assert "Python" not in get_physical_plan(result_df)
    assert {n: tuple(row)[1:] for n, row in collect_by_id(result_df).items()} == {
        0: (6, 4, [7, 10], True),
        1: (5, 0, [], False),
        2: (4, 1, [2], True),
        3: (0, 0, [], False),
        4: (0, 0, [], False),
        9: (3, 3, [7], True),
        10: (200_003, 3, [7], True),
    }
    clean_df = drop_contaminated(docs_df, benchmark(spark, items), window_words=3)
    assert clean_df.columns == docs_df.columns and sorted(collect_by_id(clean_df)) == [
        1,
        3,
        4,
    ]


@pytest.mark.parametrize("slop, broadcast_rows", [(0, 0), (2, 1000)])
def test_persisted_index_matches_brute_force_scan(
    spark, as_if_large, tmp_path, slop, broadcast_rows
):
    texts = [generate_words(seed, 60, vocabulary=4) for seed in range(12)]
    items = [generate_words(100 + seed, 1 + seed, vocabulary=5) for seed in range(8)]
    docs_df = documents(
        spark, [(n * 64 - 200, " ".join(words)) for n, words in enumerate(texts)]
    )
    build_index(docs_df).write.parquet(str(tmp_path / "index"))
    windows = BenchmarkWindows(
        benchmark(spark, [*enumerate(map(" ".join, items))]), 4, broadcast_rows
    )
    matches_df = find_matches(
        spark.read.parquet(str(tmp_path / "index")), windows, slop
    )
    result_df = matches_df.join(windows.items, "window").select(
        "doc_id", "item_id", "start", "end"
    )
    assert set(map(tuple, result_df.collect())) == {
        (n * 64 - 200, item_id, start, end)
        for n, words in enumerate(texts)
        for item_id, phrase in enumerate(items)
        for offset in range(max(len(phrase) - 3, 1))
        for start in range(len(words))
        if (
            end := find_earliest_match_end(
                words, start, phrase[offset : offset + 4], slop
            )
        )
    }


def test_handles_empty_input(spark):
    assert (
        contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    rows = contamination(documents(spark, ["a b"]), benchmark(spark, [])).collect()
    assert [tuple(row) for row in rows] == [(0, 2, 0, [], False)]
