"""Flag exact duplicate passages in shingle runs and compute prefix-filter prefixes for the rest.

Runs overlap and repeat more as a corpus grows, so shingles and passages are not shuffled
individually. All runs of a document go to one home bucket. Each home bucket sends one request per
distinct shingle and passage, and the responses are restored to request order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from cardrisk.llm.arrays import (
    to_list_array,
    list_lengths,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from cardrisk.llm.buckets import (
    Entries,
    EntryLayout,
    choose_bucket_count,
    group_by_bucket,
    take,
)
from cardrisk.llm.compact_windows import SimilarityConfig
from cardrisk.operators.joins import union_all

_REQUEST_LAYOUT = EntryLayout(
    key=np.int64, home=np.int32, n=np.int32, holders=np.uint8, doc_id=np.int64
)
# ``lead`` is the requesting id minus the key's minimum id. It is usually 0, so it compresses well.
_RESPONSE_LAYOUT = EntryLayout(route=np.int32, n=np.int32, lead=np.int64)
_ENTRIES_PER_SHINGLE = 3
_PASSAGE_BATCH_SIZE = 1 << 12
_SCHEMA = (
    "run long, doc_id long, start_word int, source_doc_id long, digest long, is_first boolean, "
    "is_settled boolean, size int, shared int, sketch long, prefix array<long>"
)


def with_prefixes(
    runs: DataFrame, settled: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per passage that shares enough shingles with other documents to match one.

    ``source_doc_id`` is the lowest id of a document with an identical passage, and ``prefix`` is
    populated only in that document. ``is_first`` marks one representative per set of identical
    passages. ``is_settled`` marks passages within a ``first`` to ``last`` range of ``settled``.
    """
    num_buckets = choose_bucket_count(runs, F.size("shingles") * _ENTRIES_PER_SHINGLE)

    def group_by_home_bucket() -> GroupedData:
        bucket_id = pmod(xxhash64("doc_id"), lit(num_buckets)).cast("int")
        return group_by_bucket(
            union_all([runs, settled]).withColumn("bucket", bucket_id)
        )

    def build_requests(rows: pa.Table) -> pa.Table:
        home_bucket = _PassageBucket(rows, similarity)
        return pa.table(
            _REQUEST_LAYOUT.pack(
                home_bucket.questions(), home_bucket.routes(num_buckets)
            )
        )

    def build_passages(packed_responses: pa.Table, rows: pa.Table) -> pa.Table:
        home_bucket = _PassageBucket(rows, similarity)
        bucket_responses = _RESPONSE_LAYOUT.unpack(packed_responses)
        send_order = np.argsort(home_bucket.routes(num_buckets), kind="stable")
        order = np.empty_like(send_order)
        order[send_order] = np.argsort(bucket_responses["route"], kind="stable")
        return home_bucket.passages(take(bucket_responses, order))

    requests = group_by_home_bucket().applyInArrow(
        build_requests, _REQUEST_LAYOUT.schema
    )
    responses = group_by_bucket(requests).applyInArrow(
        _answer_key_requests, _RESPONSE_LAYOUT.schema
    )
    return (
        group_by_bucket(responses)
        .cogroup(group_by_home_bucket())
        .applyInArrow(build_passages, _SCHEMA)
    )


def _answer_key_requests(bucket: pa.Table) -> pa.Table:
    """Compute each key's minimum ``doc_id`` and count (0 unless it is in multiple documents)."""
    requests = _REQUEST_LAYOUT.unpack(bucket)
    keys, key_idx = np.unique(requests["key"], return_inverse=True)
    counts = np.bincount(key_idx, requests["n"]) * (
        np.bincount(key_idx, requests["holders"]) > 1
    )
    min_doc_ids = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_idx, requests["doc_id"])
    responses = {
        "route": np.full(len(key_idx), bucket["bucket"][0].as_py(), np.int32),
        "n": np.minimum(counts, np.iinfo(np.int32).max)[key_idx],
        "lead": requests["doc_id"] - min_doc_ids[key_idx],
    }
    return pa.table(_RESPONSE_LAYOUT.pack(responses, requests["home"]))


class _PassageBucket:
    """One home bucket's deduplicated runs, with passages sorted by document and start word."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self._number = rows["bucket"][0].as_py()
        self._similarity = similarity
        self._settled = rows.filter(rows["run"].is_null())
        runs = rows.filter(rows["run"].is_valid())
        run_ids, doc_ids, run_starts = (
            runs[name].to_numpy() for name in ("run", "doc_id", "first")
        )
        lengths = list_lengths(runs["shingles"])
        order = np.lexsort((run_ids, lengths, run_starts, doc_ids))
        order = order[run_start_mask(doc_ids[order], run_starts[order], lengths[order])]
        run_ids = run_ids[order]
        doc_ids = doc_ids[order]
        run_starts = run_starts[order]
        lengths = lengths[order]
        shingles = runs["shingles"].combine_chunks().take(order).flatten().to_numpy()
        self._shingles, self._shingle_no = np.unique(shingles, return_inverse=True)
        self._holders = np.repeat(doc_ids, lengths)

        passages_per_run = lengths - similarity.width + 1
        run_idx = segment_ids(passages_per_run)
        start_words = concat_ranges(run_starts, passages_per_run).astype(np.int32)
        order = np.lexsort((start_words, doc_ids[run_idx]))
        order = order[run_start_mask(doc_ids[run_idx[order]], start_words[order])]
        self._starts = concat_ranges(counts_to_offsets(lengths)[:-1], passages_per_run)[
            order
        ]
        cumulative_sums = np.append(0, np.cumsum(shingles))
        self._passages = {
            "run": run_ids[run_idx[order]],
            "doc_id": doc_ids[run_idx[order]],
            "start_word": start_words[order],
            "digest": cumulative_sums[self._starts + similarity.width]
            - cumulative_sums[self._starts],
        }
        self._digests, self._earliest, self._digest_no = np.unique(
            self._passages["digest"], return_index=True, return_inverse=True
        )

    def questions(self) -> Entries:
        """Build the requests: shingles with counts, then digests with their earliest ``doc_id``."""
        any_doc_id = np.empty(len(self._shingles), np.int64)
        any_doc_id[self._shingle_no] = self._holders
        capped_doc_counts = np.ones(len(self._shingles), np.uint8)
        capped_doc_counts[
            self._shingle_no[self._holders != any_doc_id[self._shingle_no]]
        ] = 2
        left_pad = (len(self._shingles), 0)
        right_pad = (0, len(self._digests))
        return {
            "key": np.append(self._shingles, self._digests),
            "home": np.full(
                len(self._shingles) + len(self._digests), self._number, np.int32
            ),
            "n": np.pad(np.bincount(self._shingle_no), right_pad),
            "holders": np.pad(capped_doc_counts, right_pad),
            "doc_id": np.pad(self._passages["doc_id"][self._earliest], left_pad),
        }

    def routes(self, num_buckets: int) -> np.ndarray:
        """Return each request's destination bucket. Shingles and digests use disjoint buckets."""
        bucket_ids = np.append(
            self._shingles % num_buckets, self._digests % num_buckets + num_buckets
        )
        return bucket_ids.astype(np.min_scalar_type(2 * num_buckets))

    def passages(self, responses: Entries) -> pa.Table:
        counts = responses["n"][: len(self._shingles)]
        doc_id_deltas = responses["lead"][len(self._shingles) :]
        order = np.argsort(counts, kind="stable")
        shingles_by_rank = self._shingles[order]
        num_unshared = np.count_nonzero(counts == 0)
        ranks = np.argsort(order).astype(np.int32)[self._shingle_no]
        width = self._similarity.width
        windows = sliding_window_view(np.pad(ranks, (0, width)), width)
        is_first = np.zeros(len(self._starts), bool)
        is_first[self._earliest[doc_id_deltas == 0]] = True
        source_doc_ids = self._passages["doc_id"][self._earliest] - doc_id_deltas
        passages = self._passages | {
            "source_doc_id": source_doc_ids[self._digest_no],
            "is_first": is_first,
            "is_settled": self._is_settled(),
        }
        batches = np.array_split(
            np.arange(len(is_first)), len(is_first) // _PASSAGE_BATCH_SIZE + 1
        )
        return pa.concat_tables(
            self._prefixes(
                take(passages, batch_idx),
                windows[self._starts[batch_idx]],
                shingles_by_rank,
                num_unshared,
            )
            for batch_idx in batches
        )

    def _is_settled(self) -> np.ndarray:
        settled_doc_ids = self._settled["doc_id"].to_numpy()
        doc_ids = self._passages["doc_id"]
        all_doc_ids = np.union1d(settled_doc_ids, doc_ids)
        range_starts, range_ends = (
            np.sort(
                (np.searchsorted(all_doc_ids, settled_doc_ids) << 32)
                + self._settled[name].to_numpy()
            )
            for name in ("first", "last")
        )
        positions = (np.searchsorted(all_doc_ids, doc_ids) << 32) + self._passages[
            "start_word"
        ]
        return np.searchsorted(range_starts, positions, "right") > np.searchsorted(
            range_ends, positions
        )

    def _prefixes(
        self,
        passages: Entries,
        ranks: np.ndarray,
        shingles_by_rank: np.ndarray,
        num_unshared: int,
    ) -> pa.Table:
        """Add the prefix-filter columns and drop passages that cannot match.

        ``size`` counts a passage's distinct shingles, and ``shared`` counts those that also occur
        in other documents. ``prefix`` holds the rarest shared shingles, enough that the rest alone
        cannot reach the threshold. Each shared shingle flips one bit of ``sketch``.
        """
        ranks = np.sort(ranks, axis=1)
        is_distinct = np.diff(ranks, axis=1, prepend=np.int32(-1)) > 0
        is_shared = is_distinct & (ranks >= num_unshared)
        size = is_distinct.sum(axis=1, dtype=np.int32)
        remaining_shared = np.cumsum(is_shared[:, ::-1], axis=1, dtype=np.int32)[
            :, ::-1
        ]
        in_prefix = is_shared & (
            remaining_shared / size[:, None] >= self._similarity.threshold
        )
        is_duplicate = passages["source_doc_id"] < passages["doc_id"]
        in_prefix[is_duplicate] = False
        columns = {
            "size": size,
            "shared": remaining_shared[:, 0],
            "sketch": np.bitwise_xor.reduce(
                (1 << (shingles_by_rank[ranks] & 63)) * is_shared, axis=1
            ),
            "prefix": to_list_array(
                in_prefix.sum(axis=1), shingles_by_rank[ranks[in_prefix]]
            ),
        }
        return pa.table(passages | columns).filter(
            pa.array(is_duplicate | in_prefix.any(axis=1))
        )
