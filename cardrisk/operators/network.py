"""Graph algorithms on the bipartite graph of cards and merchants, with transactions as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from cardrisk.functions.exact import sum_totals, coalesce_zero
from cardrisk.operators.alerts import confirmed_transaction_ids
from cardrisk.operators.joins import (
    SaltedJoin,
    lookup,
    semi_join,
    materialize_if_large,
    repeated_lookup,
)
from cardrisk.sources.scratch import materialize

_HOPS_PER_CONTRACTION = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` in a table of undirected ``node, neighbour`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes are clustered by the
    minimum hash in their neighbourhood, and the edges between clusters form the next, smaller
    graph. The number of contractions is logarithmic in component size, regardless of diameter.
    """
    levels = []
    edges = materialize(_both_ways(edges))
    while not (levels and edges.isEmpty()):
        clusters = materialize(_cluster_by_min_hash(edges))
        levels.append(clusters)
        edges = materialize(_contract_edges(edges, clusters))

    components = None
    for depth, clusters in reversed(list(enumerate(levels))):
        root_label = struct(lit(depth).alias("depth"), "cluster")
        if components is None:
            components = clusters.select("node", root_label.alias("component"))
        else:
            parent_components = components.withColumnRenamed("node", "cluster")
            components = lookup(
                clusters, parent_components, "cluster", "left", row_id="node"
            ).select("node", coalesce("component", root_label).alias("component"))
    return components


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Return each defrauded card with the id and totals of its fraud ring.

    A ring is a connected component of cards and merchants linked by fraud transactions. Its
    ``ring_id`` is its lowest card id.
    """
    edges = materialize(
        transactions.filter("is_fraud")
        .groupBy("card_id", "merchant_id")
        .agg(count("*").alias("txns"), F.sum("amount").alias("amount"))
    )
    # Represent each merchant by its lowest card id to avoid generating all pairs of its cards.
    anchors = edges.groupBy("merchant_id").agg(F.min("card_id").alias("anchor"))
    with_anchors = lookup(
        edges, materialize_if_large(anchors), "merchant_id", row_id="card_id"
    )
    components = connected_components(
        with_anchors.selectExpr("card_id node", "anchor neighbour")
    )
    ring_members = materialize(
        with_anchors.groupBy("card_id")
        .agg(
            count_if(col("anchor") == col("card_id")).alias("merchants"),
            F.sum("txns").alias("txns"),
            F.sum("amount").alias("amount"),
        )
        .join(components.withColumnRenamed("node", "card_id"), "card_id")
    )
    rings = ring_members.groupBy("component").agg(
        F.min("card_id").alias("ring_id"),
        count("*").alias("ring_cards"),
        F.sum("merchants").alias("ring_merchants"),
        F.sum("txns").alias("ring_txns"),
        sum_totals("amount").alias("ring_amount"),
    )
    cards = ring_members.select("card_id", "component")
    return lookup(cards, rings, "component", row_id="card_id").drop("component")


def fraud_risk_propagation(
    transactions: DataFrame, alerts: DataFrame, sweeps: int = 5, damping: float = 0.85
) -> DataFrame:
    """Run ``2 * sweeps`` iterations of personalised PageRank, seeded by cards with confirmed fraud.

    In each iteration a node distributes the fraction ``damping`` of its risk evenly among its
    neighbours, and the rest restarts at the seed cards. The graph is bipartite, so a sweep
    propagates risk from cards to merchants and back, reading each edge once per iteration instead
    of twice. The ``even`` and ``odd`` columns track card risk after even and odd iterations.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    edges = materialize(transactions.select("card_id", "merchant_id").distinct())
    confirmed_txns = semi_join(
        transactions, confirmed_transaction_ids(alerts), "transaction_id"
    )
    seed_cards = materialize(confirmed_txns.select("card_id").distinct())
    seed_weights = seed_cards.withColumn("base", lit(1 / max(seed_cards.count(), 1)))
    base_risk = coalesce_zero("base")
    restart_risk = (1 - damping) * base_risk
    cards = edges.groupBy("card_id").agg(count("*").alias("degree"))
    cards = cards.join(seed_weights, "card_id", "left").withColumns(
        {"even": base_risk, "odd": restart_risk}
    )
    cards = materialize(cards.drop("base"))
    with (
        repeated_lookup(edges, "card_id", "merchant_id") as join_card_edges,
        repeated_lookup(edges, "merchant_id", "card_id") as join_merchant_edges,
    ):
        for _ in range(sweeps):
            merchants = materialize(
                _propagate_risk(join_card_edges(cards), "merchant_id", damping)
            )
            cards = materialize(
                _propagate_risk(join_merchant_edges(merchants), "card_id", damping)
                .join(seed_weights, "card_id", "left")
                .withColumns(
                    {name: col(name) + restart_risk for name in ("even", "odd")}
                )
                .drop("base")
            )
    return cards.selectExpr(
        "'card' node_type", "card_id node_id", "degree", "even risk"
    ).union(merchants.selectExpr("'merchant'", "merchant_id", "degree", "odd"))


def _propagate_risk(edges: DataFrame, dst_col: str, damping: float) -> DataFrame:
    """Sum incoming risk per destination node. Each edge holds its source's degree and risks."""
    incoming_risks = (
        (damping * F.sum(col(name) / col("degree"))).alias(name)
        for name in ("even", "odd")
    )
    return edges.groupBy(dst_col).agg(*incoming_risks, count("*").alias("degree"))


def _both_ways(edges: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "node", "neighbour", "neighbour", "node")
    return edges.select(endpoints.alias("node", "neighbour")).distinct()


def _cluster_by_min_hash(edges: DataFrame) -> DataFrame:
    """Assign each node the minimum hash in its neighbourhood as its ``cluster``.

    xxhash64 is a bijection on 64-bit integers, so cluster ids cannot collide.
    """
    node_hash = xxhash64("node")
    clusters = edges.groupBy("node").agg(
        least(node_hash, F.min(xxhash64("neighbour"))).alias("cluster")
    )
    salted_join = SaltedJoin(edges, ["neighbour"], "node")
    for _ in range(_HOPS_PER_CONTRACTION - 1):
        clusters = (
            salted_join.to(clusters.withColumnRenamed("node", "neighbour"))
            .groupBy("node")
            .agg(F.min("cluster").alias("cluster"))
        )
    return clusters


def _contract_edges(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    src_clusters = clusters.toDF("node", "near")
    dst_clusters = clusters.toDF("neighbour", "far")
    cluster_edges = lookup(
        lookup(edges, src_clusters, "node", row_id="neighbour"),
        dst_clusters,
        "neighbour",
        row_id="node",
    )
    return (
        cluster_edges.filter("near <> far")
        .selectExpr("near node", "far neighbour")
        .distinct()
    )
