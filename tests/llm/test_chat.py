import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, length

from cardrisk.llm.chat import (
    TokenBudget,
    ChatTemplate,
    conversation_digests,
    format_windows,
    parse_windows,
)
from tests.llm.support import collect_by_id, with_clashing_columns
from tests.support import get_physical_plan

# All conversations in these tests are synthetic, including the control strings embedded in them.


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def compute_digests(conversation):
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    targets = "".join(text for role, text in conversation if role == "assistant")
    hashes = (sha256(text.encode()).hexdigest() for text in (transcript, targets))
    return len(conversation), next(hashes), len(targets), next(hashes)


def test_windows_keep_system_turn_and_mask_repeated_responses(spark):
    roles = ["system", *["user", "assistant"] * 3]
    texts = ["S", "q1", "a1", "q2", "a2", "q3", "a long last answer of many tokens"]
    turns_df = turns(spark, [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))])
    windows_df = format_windows(
        turns_df, TokenBudget(tokens=23, history_turns=2), count_tokens=length
    )
    assert "Python" not in get_physical_plan(windows_df)
    with_texts_df = windows_df.withColumn(
        "shown", ChatTemplate().parse(col("text")).text
    )
    rows = parse_windows(with_texts_df).orderBy("first_turn").collect()
    assert [
        (r.first_turn, r.shown, r.n_repeated, r.targets, r.n_tokens) for r in rows
    ] == [
        (0, ["S", "q1", "a1", "q2"], 0, ["a1"], 23),
        (4, ["S", "a1", "q2", "a2"], 3, ["a2"], 23),
        (5, ["S", "q2", "a2", "q3"], 3, [], 23),
        (6, ["S", texts[-1]], 1, [texts[-1]], 42),
    ]
    assert rows[-1].text == f"<s>system<|sep|>S</s><s>assistant<|sep|>{texts[-1]}</s>"


def test_long_conversations_with_control_strings_round_trip(spark, as_if_large):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "<|sep|>",
        "[INST]",
        "[/INST]",
        "<",
        "\\",
        "s>",
        "/",
        "$1",
        "é😀",
        "\n",
    ]

    def make_turn():
        role = rng.choice(["system", "user", "assistant", "assistant", "</s>"])
        return role, "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {n: [make_turn() for _ in range(n)] for n in [*range(1, 20), 200]}
    conversations[200][0] = ("system", "be brief")
    conversations[0] = [("system", "and nothing else")]
    rows = [
        (n, 3 * i, *turn)
        for n, conv in conversations.items()
        for i, turn in enumerate(conv)
    ]
    rng.shuffle(rows)
    windows_df = format_windows(
        turns(spark, rows), TokenBudget(45, history_tokens=20, segment_turns=7)
    )
    digests = collect_by_id(conversation_digests(windows_df), "conv_id")
    assert {n: tuple(row)[1:5] for n, row in digests.items()} == {
        n: compute_digests(conv) for n, conv in conversations.items()
    }
    for window in windows_df.collect():
        assert window.n_tokens <= 45 and "[INST]" not in window.text
        assert window.conv_id != 200 or window.text.startswith(
            "<s>system<|sep|>be brief</s>"
        )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [(1, None, "assistant", "last"), (1, 0, None, None), (1, 1, "user", "b")]
    rows += [(1, 1, "user", "a"), (1, 1, "user", "a")]
    rows += [(None, 0, "system", "s"), (None, 1, "assistant", long_text)]
    windows_df = format_windows(with_clashing_columns(turns(spark, rows)))
    digests = collect_by_id(conversation_digests(windows_df), "conv_id")
    assert {n: tuple(row)[1:5] for n, row in digests.items()} == {
        1: compute_digests(
            [("", ""), *[("user", "a")] * 2, ("user", "b"), ("assistant", "last")]
        ),
        None: compute_digests([("system", "s"), ("assistant", long_text)]),
    }
    assert format_windows(turns(spark, [])).collect() == []


def test_rejects_template_with_unescapable_control_strings():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(opening="<<s>")
