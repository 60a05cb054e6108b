"""Helpers for small synthetic corpora, and pure Python reference implementations of the operators."""

import random
from collections import defaultdict

# Column names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "bucket",
        "component_id",
        "count",
        "cuts",
        "group",
        "key",
        "length",
        "place",
        "position",
    ),
    *(
        "row",
        "score",
        "size",
        "source",
        "start_word",
        "system",
        "term",
        "tokens",
        "odd.`name`",
    ),
)


def documents(spark, texts):
    """Create a DataFrame from texts (with ids starting at 0) or from ``(doc_id, text)`` pairs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'kept' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS)
    )


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def generate_words(seed, length, vocabulary=100_000):
    """Generate random words. With the default vocabulary, different seeds share no word sequence."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(words, num_edits, rng):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"e{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return words


def reference_connected_components(ids, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def get_covered_words(spans):
    return {
        (row.doc_id, n) for row in spans for n in range(row.start_word, row.end_word)
    }
