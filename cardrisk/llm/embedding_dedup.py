"""Cluster near-duplicate embeddings by cosine similarity.

Each label's distinct vectors are hash-partitioned into shards of bounded size, each with its own
HNSW graph. Every graph is queried with its own vectors and with those of every earlier shard, so
each pair of vectors is covered by exactly one search. Each search first widens its beam until it
passes a recall audit against brute force. Matches are verified in double precision and merged into
connected components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardrisk.functions.exact import coalesce_zero
from cardrisk.llm.arrays import list_lengths
from cardrisk.llm.components import components, union_find
from cardrisk.llm.corpus import checkpoint, deduplicate_by_key
from cardrisk.llm.hnsw import BATCH_SIZE, NO_NODE, HnswGraph, paired_dot_products
from cardrisk.operators.joins import lookup
from cardrisk.session import get_shuffle_partitions

COSINE_THRESHOLD = 0.98


@dataclass(frozen=True)
class SearchConfig:
    """HNSW build and search settings. A task holds two shards of about ``shard_size`` vectors.

    A recall audit runs ``audit_queries`` real queries, and as many synthetic ones made by rotating
    shard vectors to a similarity just above the threshold. Both sets must reach ``recall``.
    """

    shard_size: int = 8192
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 16
    audit_queries: int = 128
    recall: float = 0.98

    def __post_init__(self):
        sizes = self.shard_size, self.build_beam, self.first_beam, self.audit_queries
        if min(sizes) < 1 or self.degree < 2 or not 0 < self.recall <= 1:
            raise ValueError(
                "degree must be at least 2, other sizes 1, and recall in (0, 1]"
            )


def near_duplicate_clusters(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each ``vec_id``.

    Two vectors are linked if they share a ``label`` and dimension, and the search finds them with a
    cosine similarity of at least ``threshold``. Exact duplicates are always linked.
    ``component_id`` is the lowest id in the connected component, and ``kept`` marks that vector.
    ``audited_recall`` is the lowest recall measured for any search involving the vector.

    A vector that is null, empty or zero, contains a null or non-finite value, or has a null label
    has no links. Rows are deduplicated by ``vec_id``, keeping the greatest embedding. Rows with a
    null id and extra columns are ignored, and an empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    typed = embeddings.select(col("vec_id").cast("long"), "label", vector)
    # Two 64-bit hashes form a 128-bit join key that replaces (label, embedding) in equality checks.
    digest = struct(*(xxhash64(lit(seed), "label", "embedding") for seed in (1, 2)))
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    deduped = deduplicate_by_key(typed, "vec_id", "embedding").withColumn(
        "digest", when(is_valid, digest)
    )
    points = checkpoint(
        deduped.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("point_id"), count("*").alias("copies"))
        .withColumn("digest", digest)
    )
    matches = checkpoint(
        _search_shards(checkpoint(_build_graphs(points, search)), threshold, search)
    )
    clusters = components(matches.select("point_id", "root")).withColumnRenamed(
        "node", "point_id"
    )
    link_stats = matches.groupBy("point_id").agg(
        F.sum("partners").alias("partners"), F.min("recall").alias("audited_recall")
    )
    point_results = points.drop("label", "embedding").join(link_stats, "point_id")
    point_results = point_results.join(clusters, "point_id", "left")
    component_id = coalesce("component_id", "point_id", "vec_id")
    return lookup(deduped, point_results, "digest", "left", row_id="vec_id").select(
        "vec_id",
        coalesce_zero(col("partners") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
        "audited_recall",
    )


class ShardSearcher:
    """Search one shard's HNSW graph and verify the matches in double precision."""

    def __init__(
        self, unit_vectors: np.ndarray, layers: list[np.ndarray], threshold: float
    ):
        self._units = unit_vectors
        self._graph = HnswGraph(unit_vectors, layers)
        self._threshold = threshold

    def links(
        self, queries: np.ndarray, self_nodes: np.ndarray, beam: int
    ) -> tuple[np.ndarray, ...]:
        """Return the linked query and node indices, excluding self-matches in ``self_nodes``."""
        # Search with a looser threshold, since a near miss may be the only path between two hits.
        query_idx, node_idx = self._graph.within(
            queries, 2 * self._threshold - 1.0001, beam, self_nodes
        )
        is_link = (
            paired_dot_products(queries, query_idx, self._units, node_idx)
            >= self._threshold
        )
        is_link &= node_idx != self_nodes[query_idx]
        return query_idx[is_link], node_idx[is_link]

    def audited_beam(
        self, queries: np.ndarray, self_nodes: np.ndarray, search: SearchConfig
    ):
        """Double the beam until it meets the target recall or covers the graph.

        Returns the beam width and its measured recall.
        """
        sample_size = search.audit_queries
        synthetic = _rotate_to_cosine(
            self._units[-sample_size:], self._threshold + (1 - self._threshold) / 10
        )
        audits = [
            (queries[-sample_size:], self_nodes[-sample_size:]),
            (synthetic, np.full(len(synthetic), NO_NODE)),
        ]
        beam = search.first_beam
        while True:
            recall = min(self._recall(*audit, beam) for audit in audits)
            if recall >= search.recall or beam >= self._graph.size:
                return beam, recall
            beam *= 2

    def _recall(self, queries: np.ndarray, self_nodes: np.ndarray, beam: int) -> float:
        """Return the lower of micro and macro recall, so large clusters don't mask small ones."""
        ground_truth = queries @ self._units.T >= self._threshold
        expected = (
            ground_truth & (np.arange(self._graph.size) != self_nodes[:, None])
        ).sum(axis=1)
        if not expected.any():
            return 1.0
        retrieved = np.bincount(
            self.links(queries, self_nodes, beam)[0], minlength=len(queries)
        )
        macro_recall = np.mean(retrieved[expected > 0] / expected[expected > 0])
        return min(retrieved.sum() / expected.sum(), macro_recall, 1.0)


def _build_graphs(points: DataFrame, search: SearchConfig) -> DataFrame:
    """Build an HNSW graph per shard, adding each point's ``node`` and neighbours in ``layers``."""
    points = points.withColumn("length", F.size("embedding"))
    vector_spaces = points.groupBy("label", "length").agg(
        F.min("point_id").alias("space"),
        ceil(count("*") / search.shard_size).cast("int").alias("shards"),
    )
    point_hash = xxhash64("point_id")
    shard = pmod(point_hash, "shards").cast("int").alias("shard")
    sharded = lookup(
        points, checkpoint(vector_spaces), ["label", "length"], row_id="point_id"
    ).select(
        "space",
        "shards",
        shard,
        "point_id",
        "copies",
        "embedding",
        point_hash.alias("draw"),
    )

    def build_shard_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("draw").drop_columns("draw")
        layers = HnswGraph.build(_units(table), search.degree, search.build_beam).layers
        nodes = range(len(table))
        neighbours = [
            [layer[node] for layer in layers if node < len(layer)] for node in nodes
        ]
        table = table.append_column("node", pa.array(nodes, pa.int32()))
        return table.append_column(
            "layers", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )

    passthrough_ddl = sharded.drop("draw").schema.toNullable().toDDL()
    schema = f"{passthrough_ddl}, node int, layers array<array<int>>"
    return _repartition_and_group(sharded, "space", "shard").applyInArrow(
        build_shard_graph, schema
    )


def _search_shards(
    graphs: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Search every shard pair, returning one row per pair and point.

    Each row has the point's union-find ``root``, link count (``partners``) and audited ``recall``.
    """
    shard_pairs = graphs.withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    shard_pairs = shard_pairs.withColumns(
        {"asking": least("shard", "other"), "searched": greatest("shard", "other")}
    )

    def search_shard_pair(points: pa.Table) -> pa.Table:
        points = points.sort_by([("shard", "descending"), ("node", "ascending")])
        graph_size = pc.sum(pc.equal(points["shard"], points["searched"])).as_py()
        is_same_shard = points["asking"][0] == points["searched"][0]
        query_rows = np.arange(
            0 if is_same_shard else graph_size, len(points) if graph_size else 0
        )
        self_nodes = query_rows if is_same_shard else np.full(len(query_rows), NO_NODE)
        ids, copies = (points[name].to_numpy() for name in ("point_id", "copies"))
        unit_vectors = _units(points)
        roots = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        recall = 1.0
        if len(query_rows):
            searcher = ShardSearcher(
                unit_vectors[:graph_size],
                _unpack_layers(points["layers"][:graph_size]),
                threshold,
            )
            beam, recall = searcher.audited_beam(
                unit_vectors[query_rows], self_nodes, search
            )
        for start in range(0, len(query_rows), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            query_idx, dst = searcher.links(
                unit_vectors[query_rows[batch]], self_nodes[batch], beam
            )
            src = query_rows[batch][query_idx]
            src, dst = src[src > dst], dst[src > dst]
            roots = union_find(roots, src, dst)
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
        columns = {"point_id": ids, "root": ids[roots], "partners": link_counts}
        return pa.table(columns | {"recall": np.full(len(ids), recall)})

    schema = "point_id long, root long, partners long, recall double"
    return _repartition_and_group(
        shard_pairs, "space", "asking", "searched"
    ).applyInArrow(search_shard_pair, schema)


def _repartition_and_group(df: DataFrame, *keys: str):
    """Group with a fixed partition count, so AQE won't coalesce small but expensive partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _units(points: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(points["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(points), -1)
    )
    # Scale by the largest magnitude first so that squaring doesn't overflow or underflow.
    return _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _unpack_layers(node_layers: pa.ChunkedArray) -> list[np.ndarray]:
    layer_counts = list_lengths(node_layers)
    layer_sizes = [
        np.count_nonzero(layer_counts > level) for level in range(layer_counts[0])
    ]
    return [
        pc.list_flatten(pc.list_element(node_layers[:size], level))
        .to_numpy()
        .reshape(size, -1)
        for level, size in enumerate(layer_sizes)
    ]


def _rotate_to_cosine(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each vector in a seeded random direction to the given cosine with the original."""
    noise = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    orthogonal = _l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return _l2_normalize(cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal)
