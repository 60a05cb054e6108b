import numpy as np
import pytest

from cardrisk.llm.embedding_dedup import (
    SearchConfig,
    ShardSearcher,
    near_duplicate_clusters,
)
from cardrisk.llm.hnsw import NO_NODE, HnswGraph
from tests.llm.support import (
    collect_by_id,
    reference_connected_components,
    with_clashing_columns,
)


def embeddings(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cross_shard_links_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    centres = l2_normalize(rng.normal(size=(400, 32)))
    # A third of the rows cluster around one centre, and many pairs are close to the threshold.
    near_duplicates = centres[[0] * 250 + [*range(1, 101)]] + rng.normal(
        0, 0.024, (350, 32)
    )
    vectors = np.vstack([centres, near_duplicates, centres[5:8], centres[5:8]])
    df = embeddings(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    rows_by_id = collect_by_id(
        near_duplicate_clusters(df, search=SearchConfig(shard_size=300)), "vec_id"
    )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    expected_counts = adjacency.sum(axis=1) - 1
    counts = np.array([rows_by_id[n].n_links for n in range(len(vectors))])
    assert (counts <= expected_counts).all()
    assert (
        np.mean(counts[expected_counts > 0] / expected_counts[expected_counts > 0])
        >= 0.98
    )
    component_ids = reference_connected_components(
        rows_by_id, np.argwhere(adjacency).tolist()
    )
    assert all(
        component_ids[row.component_id] == component_ids[n]
        for n, row in rows_by_id.items()
    )
    assert (
        np.mean([row.component_id == component_ids[n] for n, row in rows_by_id.items()])
        >= 0.99
    )
    assert min(row.audited_recall for row in rows_by_id.values()) >= 0.98


def test_beam_widens_until_recall_target_is_met_on_low_quality_graph():
    rng = np.random.default_rng(2)
    unit_vectors = l2_normalize(rng.normal(size=(1500, 48)))
    queries = l2_normalize(unit_vectors[:256] + rng.normal(0, 0.01, (256, 48)))
    graph = HnswGraph.build(unit_vectors, degree=4, beam=8)
    assert [len(layer) for layer in graph.layers] == [1500, 375, 93, 23, 5]
    searcher = ShardSearcher(unit_vectors, graph.layers, 0.98)
    no_nodes = np.full(256, NO_NODE)
    beam, recall = searcher.audited_beam(queries, no_nodes, SearchConfig(first_beam=1))
    assert 1 < beam < 1500 and recall >= 0.98
    assert len(searcher.links(queries, no_nodes, 1)[0]) < 200
    query_ids, node_ids = searcher.links(queries, no_nodes, beam)
    assert (query_ids == node_ids).all() and len(query_ids) >= 0.95 * 256


def test_handles_edge_case_rows(spark):
    def unit_vector(degrees):
        return [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]

    nan, inf = float("nan"), float("inf")
    chain = [
        (3, unit_vector(0), 1),
        (2, unit_vector(10), 1),
        (1, unit_vector(20), 1),
        (4, [1e300, 0.0], 1),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    singletons = [
        (5, unit_vector(32), 1),
        (6, unit_vector(0), 2),
        (7, unit_vector(0), None),
        (8, unit_vector(0), None),
    ]
    singletons += [(9, [1.0, 0.0, 0.0], 1), (10, [2.0], 1)]
    singletons += [(20 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    duplicates = [(40, [0.0, 1.0], 3), (41, [-0.0, 1.0], 3)]
    df = embeddings(
        spark, [*chain, *singletons, *duplicates, chain[0], (None, unit_vector(0), 1)]
    )
    rows_by_id = collect_by_id(
        near_duplicate_clusters(with_clashing_columns(df)), "vec_id"
    )
    assert {n: tuple(row)[1:4] for n, row in rows_by_id.items()} == {
        **{1: (1, 1, True), 2: (3, 1, False), 3: (2, 1, False), 4: (2, 1, False)},
        **{40: (1, 40, True), 41: (1, 40, False)},
        **{n: (0, n, True) for n, _, _ in singletons},
    }


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_clusters(embeddings(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_clusters(embeddings(spark, []), threshold=1.5)
