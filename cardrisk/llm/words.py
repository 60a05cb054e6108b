"""Vectorized ASCII whitespace tokenization and word hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardrisk.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
)

# Bytes of text a task processes at once. Intermediate arrays use about 20 times as much memory.
BATCH_BYTES = 4 << 20

_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class HashedWords:
    """The flattened words of several texts, each with its hash and byte range within its text."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def shingles(self, size: int) -> np.ndarray:
        """Hash the ``size``-word shingle starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.hashes)) + segment_ids(self.counts) * (size - 1)
        length = len(self.hashes) + len(self.counts) * (size - 1)
        padded = np.zeros(length + size, np.uint64)
        padded[positions] = self.hashes
        rolling_hashes = np.zeros(length, np.uint64)
        for offset in range(size):
            rolling_hashes *= _ROLLING_HASH_BASE
            rolling_hashes += padded[offset : offset + length]
        return splitmix64(rolling_hashes[positions])


def split_words(texts: pa.Array, fold_case: bool) -> HashedWords:
    """Split texts into hashed words. Nulls yield no words, and ``fold_case`` lowercases A to Z."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    # Pad with eight spaces to separate texts and allow reading the last word in 8-byte chunks.
    padding = (pa.scalar(part, pa.large_binary()) for part in (b" " * 8, b""))
    _, offsets, data = pc.binary_join_element_wise(texts, *padding).buffers()
    text_bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data, np.uint8, text_bounds[-1])
    if fold_case:
        data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    word_bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    begins, ends = word_bounds[::2], word_bounds[1::2]
    counts = np.diff(np.searchsorted(begins, text_bounds))
    text_starts = np.repeat(text_bounds[:-1], counts)
    return HashedWords(
        _hash_slices(data, begins, ends),
        begins - text_starts,
        ends - text_starts,
        counts,
    )


def _hash_slices(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunks(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - start).astype(np.uint64)
        return splitmix64(
            splitmix64(uint64_view[start] << 8 * (8 - np.minimum(remaining, 8)))
            + remaining
        )

    hashes = hash_chunks(begins, ends)
    long_word_idx = np.flatnonzero(ends - begins > 8)
    tail_chunk_counts = (ends[long_word_idx] - begins[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_chunk_counts)
    tail_hashes = hash_chunks(
        begins[word_idx] + 8 * concat_ranges(1, tail_chunk_counts), ends[word_idx]
    )
    hashes[long_word_idx] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes
