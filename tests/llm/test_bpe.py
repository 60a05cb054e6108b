import json
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardrisk.errors import MissingInputError
from cardrisk.llm import bpe
from tests.llm.support import documents, with_clashing_columns

BYTE_TOKENIZER = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [bpe.WORD_TOKENIZER, BYTE_TOKENIZER]
)

EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's 2024, ISN'T it?  They'll   say so.\r\n",
    "ΟΔΟΣ İstanbul e\u0301 ﬁ \x1c\x85\xa0\u2003 Ⱥ",
    "日本語のテキスト 😀👍🏽 नमस्ते",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 20_001,
    "=-" * 999 + "!" * 1_000,
]


@cache
def tools(name):
    path = bpe.get_tokenizer_path(name)
    vocabulary = bpe.Vocabulary(path)
    return vocabulary, bpe.Encoder(vocabulary), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name, texts):
    vocabulary, encoder, reference = tools(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = encoder.encode([text.encode() for text in texts])
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@parametrize_tokenizers
def test_matches_reference_on_edge_cases(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS)


@parametrize_tokenizers
def test_matches_reference_on_code_points_below_u2100(name):
    chars = map(chr, range(0x2100))
    assert_matches_reference_tokenizer(
        name, [f"a{c}\u0323 !{c}{c} 1{c}'s  {c}" for c in chars]
    )


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aeinrst '.-\n", max_size=60))
def test_matches_reference_on_arbitrary_text(name, text):
    assert_matches_reference_tokenizer(name, [text])


def test_encoder_backtracks_and_vocabulary_rejects_dropout(tmp_path):
    with open(bpe.get_tokenizer_path(BYTE_TOKENIZER), encoding="utf-8") as file:
        spec = json.load(file) | {"added_tokens": []}
    spec["model"]["vocab"] = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    # "ab" matches first, but "bc" has higher merge priority, so neither "ab" nor "abc" is produced.
    spec["model"]["merges"] = ["b c", "a b", "ab c"]
    (tmp_path / "tiny.json").write_text(json.dumps(spec))
    encoder = bpe.Encoder(bpe.Vocabulary(str(tmp_path / "tiny.json")))
    assert encoder.encode([b"abc", b"abab"]).to_pylist() == [[0, 3], [4, 4]]

    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.Vocabulary(str(tmp_path / "random.json"))


def test_encode_decode_round_trip_preserves_rows(spark):
    path = bpe.get_tokenizer_path(BYTE_TOKENIZER)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
    ]
    rows.append((22, "a very long text. " * 100_000))
    decoded_df = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, rows)), path), path
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        (n, text or "") for n, text in rows
    ]
    assert bpe.encode(documents(spark, []), path, with_decoded=True).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 320, 10**9, 49407])], ["doc_id", "ids"]
    )
    rows = bpe.decode(df, bpe.get_tokenizer_path()).collect()
    assert [row.decoded for row in rows] == ["", "a</w> <|endoftext|>"]


def test_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        bpe.get_tokenizer_path()
