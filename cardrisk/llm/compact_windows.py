"""Compute MinHash signatures for all passages of a text at once, and verify candidate matches.

A compact window is a node of the Cartesian tree over a text's shingle hashes: every range within
its bounds that covers its centre has the centre's hash as its MinHash. A small number of windows
therefore represents all passages. Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at
Scale" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cardrisk.llm.arrays import (
    find,
    splitmix64,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from cardrisk.llm.buckets import Entries, concat_entries, take
from cardrisk.llm.words import split_words

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_PASSAGE_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate passage detection.

    Two passages of ``min_words`` words match if the Jaccard similarity of their shingle sets is at
    least ``threshold``. Each passage has ``signatures`` signatures of ``hashes_per_signature``
    MinHash values each. It is compared with earlier passages that share at least ``enough``
    signatures until one matches. With the defaults, a single passage exactly at the threshold
    becomes a candidate in 94% of cases. Exact duplicates are found under any settings.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    signatures: int = 5
    hashes_per_signature: int = 2
    enough: int = 2

    def __post_init__(self):
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "a passage must hold a shingle, and threshold must be in (0, 1]"
            )
        if not 1 <= self.enough <= self.signatures or self.hashes_per_signature < 1:
            raise ValueError(
                "enough must be from 1 to signatures, each of at least one hash"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1


def compact_windows(
    hashes: np.ndarray, ranges: np.ndarray, min_width: int
) -> np.ndarray:
    """Return each range's Cartesian tree nodes that are at least ``min_width`` wide, in text order.

    ``ranges`` has (start, end) rows, and the result has (start, centre, end) rows. All trees are
    built together, one level at a time. Ties are broken by a hash of the position, which keeps the
    trees shallow on repetitive text.
    """
    tiebreakers = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    keys = np.append(hashes & ~_LOW_32_MASK, np.uint64(0)) | tiebreakers
    levels = [np.empty((0, 3), np.int64)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= min_width]):
        starts, ends = ranges.T
        min_keys = np.minimum.reduceat(keys[: ends[-1] + 1], ranges.ravel())[::2]
        centres = (
            min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
        ).astype(np.int64)
        levels.append(np.column_stack([starts, centres, ends]))
        ranges = np.column_stack([starts, centres, centres + 1, ends]).reshape(-1, 2)
    windows = np.concatenate(levels)
    return windows[np.argsort(windows[:, 1])]


def signature_intervals(batch: pa.RecordBatch, config: SimilarityConfig) -> Entries:
    """Return, for each signature, the intervals of consecutive passages over which it is constant.

    Each entry has the signature as ``key``, the word index of its ``first`` passage, the ``count``
    of passages, and the byte range they cover as ``begin`` and ``length``.
    """
    words = split_words(batch["text"], fold_case=True)
    shingles = words.shingles(config.shingle_words)
    offsets = counts_to_offsets(words.counts)
    ranges = np.column_stack([offsets[:-1], offsets[1:] - config.shingle_words + 1])
    shape = config.signatures, config.hashes_per_signature
    parts = []
    for multipliers in splitmix64(np.arange(1, np.prod(shape) + 1)).reshape(
        shape
    ) | np.uint64(1):
        trees = [
            compact_windows(shingles * m, ranges, config.width).T for m in multipliers
        ]
        # Start of each window's first passage. The windows of one tree partition all passages.
        breakpoints = [
            np.maximum(start, centre - config.width + 1) for start, centre, _ in trees
        ]
        first = np.sort(np.concatenate(breakpoints))
        key = np.full(len(first), multipliers[0])
        for tree_breakpoints, (_, centre, _) in zip(breakpoints, trees):
            key = splitmix64(
                key
                + shingles[
                    centre[np.searchsorted(tree_breakpoints, first, "right") - 1]
                ]
            )
        row = np.searchsorted(offsets, first, "right") - 1
        is_run_start = run_start_mask(row, key)
        key = key[is_run_start]
        row = row[is_run_start]
        first = first[is_run_start]
        last_in_text = offsets[row + 1] - config.min_words
        last = np.minimum(np.append(first[1:], offsets[-1]) - 1, last_in_text)
        parts.append(
            {
                "key": key,
                "doc_id": batch["doc_id"].to_numpy()[row],
                "first": first - offsets[row],
                "count": last - first + 1,
                "begin": words.begins[first],
                "length": words.ends[last + config.min_words - 1] - words.begins[first],
            }
        )
    return concat_entries(*parts)


def merge_collision_intervals(collisions: Entries, config: SimilarityConfig) -> Entries:
    """Merge collision intervals per document and source, keeping those with a candidate passage.

    A passage is a candidate if at least ``config.enough`` of its signatures were seen before, in
    any combination of sources. ``shadow_start`` and ``shadow_end`` bound the candidates within a
    merged interval, relative to its ``first``.
    """
    order = np.lexsort(
        (collisions["first"], collisions["source_doc_id"], collisions["doc_id"])
    )
    intervals = take(collisions, order)
    starts, ends = _offset_intervals_by_key(intervals, "doc_id", "source_doc_id")
    run_starts = np.flatnonzero(starts > np.append(0, np.maximum.accumulate(ends)[:-1]))
    merged = {
        name: intervals[name][run_starts]
        for name in ("doc_id", "source_doc_id", "first")
    }
    for begin_field, length_field in (
        ("begin", "length"),
        ("source_begin", "source_length"),
    ):
        merged[begin_field] = np.minimum.reduceat(intervals[begin_field], run_starts)
        end = np.maximum.reduceat(
            intervals[begin_field] + intervals[length_field], run_starts
        )
        merged[length_field] = end - merged[begin_field]

    starts, ends = _offset_intervals_by_key(intervals, "doc_id")
    low = starts[run_starts]
    high = np.maximum.reduceat(ends, run_starts)
    overlap_starts, overlap_ends = _find_overlaps(starts, ends, config.enough)
    start = np.append(overlap_starts, np.iinfo(np.int64).max)[
        np.searchsorted(overlap_ends, low, "right")
    ]
    end = np.append(0, overlap_ends)[np.searchsorted(overlap_starts, high)]
    start = np.clip(start, low, high)
    end = np.clip(end, low, high)
    merged["shadow_start"] = (start - low).astype(np.int32)
    merged["shadow_end"] = (end - low).astype(np.int32)
    return take(merged, start < end)


def _offset_intervals_by_key(
    intervals: Entries, *keys: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return interval starts and ends, offset per key so that one sweep can process all keys."""
    starts = (
        np.cumsum(run_start_mask(*(intervals[key] for key in keys))) << 32
    ) + intervals["first"]
    return starts, starts + intervals["count"]


def _find_overlaps(
    starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of ranges covered by at least ``min_depth`` intervals."""
    overlap_starts = np.sort(starts)[min_depth - 1 :]
    overlap_ends = np.sort(ends)[: len(overlap_starts)]
    return (
        overlap_starts[overlap_starts < overlap_ends],
        overlap_ends[overlap_starts < overlap_ends],
    )


class Passages:
    """All passages of a batch of texts, located by text index (``rows``) and first word (``starts``).

    ``digests`` holds the sum of each passage's shingle hashes, so equal digests indicate a
    similarity of 1.
    """

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        words = split_words(texts, fold_case=True)
        self.counts = words.counts
        self.origins = counts_to_offsets(words.counts)
        self.shingles = words.shingles(config.shingle_words)
        passage_counts = np.maximum(words.counts - config.min_words + 1, 0)
        self.rows, self.starts = segment_ids(passage_counts), concat_ranges(
            self.origins[:-1], passage_counts
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.shingles))
        self.digests = (
            prefix_sums[self.starts + config.width] - prefix_sums[self.starts]
        )

    def copied_from(self, source: Passages) -> np.ndarray:
        """Return a mask of the passages that also occur in the source text of the same row."""
        keys, source_keys = (
            side.digests + side.rows.astype(np.uint64) for side in (self, source)
        )
        return find(np.sort(source_keys), keys) >= 0


def find_similar_spans(
    target: Passages,
    source: Passages,
    is_exact_match: np.ndarray,
    config: SimilarityConfig,
) -> tuple[np.ndarray, ...]:
    """Find the spans of each target text that are similar to the source text in the same row.

    Passages not flagged in ``is_exact_match`` are verified by their exact Jaccard similarity to the
    aligned source passage. Spans are trimmed to start and end on a shingle present in the source.

    Returns five arrays: each span's row, start and end, and the starts of its first and last
    passages.
    """
    shingles = target.shingles
    source_shingles = source.shingles
    offsets = target.origins
    source_offsets = source.origins
    shingle_rows = segment_ids(target.counts)
    source_keys = source_shingles + segment_ids(source.counts).astype(np.uint64)
    order = np.argsort(source_keys, kind="stable")
    matches = find(source_keys[order], shingles + shingle_rows.astype(np.uint64))
    anchors = np.flatnonzero(matches >= 0)
    shifts = order[matches[anchors]] - anchors

    first = np.searchsorted(anchors, target.starts)
    last = np.searchsorted(anchors, target.starts + config.width) - 1
    valid = (first <= last) & (source.counts[target.rows] >= config.min_words)
    row = target.rows[valid]
    starts = target.starts[valid]
    first = first[valid]
    last = last[valid]
    is_similar = is_exact_match[valid]
    checked_starts = []
    dominant_shifts = _dominant_shifts(shingle_rows[anchors], shifts, len(offsets))
    source_bounds = source_offsets[row], source_offsets[row + 1] - config.min_words
    for shift in (dominant_shifts[row], shifts[first], shifts[last]):
        source_starts = np.clip(starts + shift, *source_bounds)
        needs_check = np.logical_and.reduce(
            [~is_similar, *(source_starts != prev for prev in checked_starts)]
        )
        for chunk in _iter_chunks(np.flatnonzero(needs_check)):
            passages = sliding_window_view(shingles, config.width)[starts[chunk]]
            source_passages = sliding_window_view(source_shingles, config.width)[
                source_starts[chunk]
            ]
            is_similar[chunk] = _jaccard(passages, source_passages) >= config.threshold
        checked_starts.append(source_starts)

    row = row[is_similar]
    begin = anchors[first[is_similar]]
    end = anchors[last[is_similar]] + config.shingle_words
    run_starts = np.flatnonzero(run_start_mask(row) | (begin > np.roll(end, 1)))
    text_offset = offsets[row[run_starts]]
    starts = starts[is_similar]
    word_bounds = begin[run_starts], np.maximum.reduceat(end, run_starts)
    passages = starts[run_starts], np.maximum.reduceat(starts, run_starts)
    return row[run_starts], *(
        positions - text_offset for positions in (*word_bounds, *passages)
    )


def _dominant_shifts(rows: np.ndarray, shifts: np.ndarray, num_rows: int) -> np.ndarray:
    """Return, for each row, the shift of its longest run of shingles with the same alignment."""
    run_starts = np.flatnonzero(run_start_mask(rows, shifts))
    ranked_runs = run_starts[
        np.lexsort((-np.diff(run_starts, append=len(rows)), rows[run_starts]))
    ]
    longest_runs = ranked_runs[run_start_mask(rows[ranked_runs])]
    dominant_shifts = np.zeros(num_rows, np.int64)
    dominant_shifts[rows[longest_runs]] = shifts[longest_runs]
    return dominant_shifts


def _iter_chunks(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[i : i + _PASSAGE_BATCH_SIZE]
        for i in range(0, len(indices), _PASSAGE_BATCH_SIZE)
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Jaccard similarity of two arrays, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        rows = np.sort(rows, axis=1)
        return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)

    similarity = np.ones(len(left))
    is_different = (left != right).any(axis=1)
    left = left[is_different]
    right = right[is_different]
    union_size = count_distinct(np.hstack([left, right]))
    similarity[is_different] = (
        count_distinct(left) + count_distinct(right) - union_size
    ) / union_size
    return similarity
