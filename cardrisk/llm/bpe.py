"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence matches the standard BPE output if and only if every adjacent pair is compatible,
meaning that encoding the pair's concatenated text returns the same two tokens. Instead of replaying
merges, the encoder takes the longest Aho-Corasick match at each position, falls back to shorter
tokens if it is incompatible with the previous token, and backtracks if none is compatible. Failed
positions are memoized, so encoding runs in linear time.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Hashable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardrisk.errors import MissingInputError
from cardrisk.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    list_lengths,
    segment_ids,
    to_utf8_bytes,
)
from cardrisk.llm.corpus import select_id_and_text
from cardrisk.llm.pretokenizer import Pretokenizer, decode_byte_level

WORD_TOKENIZER = "word_bpe_49k.json"

_BATCH_BYTES = 1 << 20
_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_KEY_LENGTH = 64
# Each byte is one symbol. With an end-of-word suffix, a word's last byte is offset by this value.
_WORD_END_SHIFT = 0x100


def get_tokenizer_path(name: str = WORD_TOKENIZER, directory: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file. ``directory`` defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def encode(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text and return ``doc_id`` and token ``ids``, matching the tokenizers library.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. Special tokens are recognised
    but never added. ``with_decoded`` adds a ``decoded`` column by decoding the ids in the same task.

    Returns one row per input row, including duplicates, without a shuffle. Null text is treated as
    empty, null ids are passed through, and other columns are ignored.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            ids = encoder.encode(to_utf8_bytes(batch["text"]))
            decoded = {"decoded": vocabulary.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})
        encoder.forget()

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(documents).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``decoded``.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = vocabulary.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": texts})

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<long>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded string")


class Vocabulary:
    """Tokenizer lookup tables, built once and sent to every task. Size scales with the JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _require_supported(spec)
        model = spec["model"]
        self._end_suffix = model["end_of_word_suffix"]
        self._end_shift = _WORD_END_SHIFT if self._end_suffix else 0
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.pretokenizer = Pretokenizer(spec)
        self._read_merges(model["vocab"], model["merges"])
        self._read_spellings(model["vocab"], as_bytes=spec["decoder"] is not None)

    def compatible(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Undoes the tokens' merges in reverse order to check every pair that met at the boundary.
        """
        while self.pair_ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self.origins[left]
            right_rank, right_head, _ = self.origins[right]
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            else:
                # Equal-rank merges apply left to right, so the one crossing the boundary wins ties.
                right, rank_limit = right_head, right_rank + 1
        return False

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list by looking up its tokens in the offset table and joining them."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        counts = list_lengths(ids)
        valid = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        if not valid.all():
            flat_ids = flat_ids[valid]
            counts = np.bincount(segment_ids(counts)[valid], minlength=len(ids))
        joined = pc.binary_join(
            to_list_array(counts, self.spellings.take(flat_ids)), self.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def symbols(self, word: bytes) -> str:
        """Convert a complete word to the symbol string used for token matching."""
        return word[:-1].decode("latin-1") + chr(word[-1] + self._end_shift)

    def _read_merges(self, token_ids: dict[str, int], merges: list) -> None:
        symbols = {}
        for token, token_id in token_ids.items():
            if len(token) == 1:
                symbols[token_id] = decode_byte_level(token).decode("latin-1")
            elif token[1:] == self._end_suffix:
                symbols[token_id] = self.symbols(decode_byte_level(token[0]))
        self.origins = {token_id: (-1, token_id, token_id) for token_id in symbols}
        self.pair_ranks = {}
        for rank, merge in enumerate(merges):
            head, tail = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token_id = (
                token_ids[head],
                token_ids[tail],
                token_ids[head + tail],
            )
            # Skip unreachable merges, which are always preempted by earlier ones.
            if left in symbols and right in symbols and self.compatible(left, right):
                symbols[token_id] = symbols[left] + symbols[right]
                self.origins[token_id] = (rank, left, right)
                self.pair_ranks[left, right] = rank
        id_by_symbols = {text: token_id for token_id, text in symbols.items()}
        self.lengths, self.shorter = [0] * (max(symbols) + 1), [None] * (
            max(symbols) + 1
        )
        # Store tokens reversed so that matches are grouped by start position.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id, text in symbols.items():
            prefix_ids = (
                id_by_symbols.get(text[:n]) for n in range(len(text) - 1, 0, -1)
            )
            self.shorter[token_id] = next(
                (prefix for prefix in prefix_ids if prefix is not None), None
            )
            self.lengths[token_id] = len(text)
            self.automaton.add_word(text[::-1], token_id)
        self.automaton.make_automaton()

    def _read_spellings(self, token_ids: dict[str, int], as_bytes: bool) -> None:
        bytes_by_id = {
            token_id: decode_byte_level(token) if as_bytes else token.encode()
            for token, token_id in token_ids.items()
        } | {token_id: token for token, token_id in self.specials.items()}
        # An Arrow binary array serves as the offset table: one byte buffer plus offsets into it.
        self.spellings = pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
        )
        self.separator = b"" if as_bytes else b" "


class Encoder:
    """Per-task BPE encoder with bounded caches for words and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        )
        self._words = _BoundedCache(self._encode_word)
        self._compatible = _BoundedCache(lambda pair: vocabulary.compatible(*pair))

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        packed = [self._encode_text(text) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            np.array([len(row) // ids.itemsize for row in packed], np.int64), ids
        )

    def forget(self) -> None:
        """Clear the caches to free memory now, since the worker is reused for other tasks."""
        self._words.clear()
        self._compatible.clear()

    def _encode_text(self, text: bytes) -> bytes:
        parts = self._special.split(text)
        parts[1::2] = [
            _pack_tokens([self._vocabulary.specials[token]]) for token in parts[1::2]
        ]
        parts[::2] = map(self._encode_ordinary, parts[::2])
        return b"".join(parts)

    def _encode_ordinary(self, text: bytes) -> bytes:
        words = self._vocabulary.pretokenizer.words(text.decode(errors="replace"))
        return b"".join(map(self._words.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        vocabulary = self._vocabulary
        compatible = self._compatible
        lengths = vocabulary.lengths
        longest_prefix = vocabulary.shorter
        reversed_symbols = vocabulary.symbols(word.encode())[::-1]
        # Positions count down to -1 at the end of the word. Matches are longest first per position.
        longest_match = dict(reversed([*vocabulary.automaton.iter(reversed_symbols)]))
        tokens = []
        failed_positions = set()
        position = len(reversed_symbols) - 1
        token = longest_match[position]
        while position >= 0:
            if token is None:
                failed_positions.add(position)
                position += lengths[tokens[-1]]
                token = longest_prefix[tokens.pop()]
            elif position - lengths[token] in failed_positions or (
                tokens and not compatible[tokens[-1], token]
            ):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position -= lengths[token]
                token = longest_match.get(position)
        return _pack_tokens(tokens)


class _BoundedCache(dict):
    """Cache that computes values on a miss, stores only short keys, and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self._compute(key)
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(key) <= _CACHE_MAX_KEY_LENGTH:
            self[key] = value
        return value


def _pack_tokens(tokens: list[int]) -> bytes:
    return array("i", tokens).tobytes()


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    last_step = pretokenizer.get("pretokenizers", [pretokenizer])[-1]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
