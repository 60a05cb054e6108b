"""NumPy and Arrow helpers for ragged arrays: many short sequences stored in one flat array."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask from ``run_start_mask``."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def find(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each value in an ascending array, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from sequence lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in an Arrow column, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int,
    text_columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``target_bytes`` of text, to bound task memory.

    Python workers are reused across tasks, so unused memory is released before and after.
    """
    release_memory()
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in text_columns
        )
        is_chunk_start = run_start_mask(
            counts_to_offsets(row_bytes)[:-1] // target_bytes
        )
        for start, length in zip(
            np.flatnonzero(is_chunk_start), run_lengths(is_chunk_start)
        ):
            yield batch.slice(start, length)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, as the Arrow and NumPy allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
