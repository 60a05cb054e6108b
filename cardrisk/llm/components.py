"""Find connected components and label each with its minimum node id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.corpus import checkpoint
from cardrisk.operators.joins import lookup
from cardrisk.operators.network import connected_components


def components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum id in its component as ``component_id``.

    ``pairs_df`` is a two-column edge list. No task holds all edges or an entire component. Nodes
    that have only self-loops are dropped.
    """
    edges_df = pairs_df.toDF("node", "neighbour").filter("node <> neighbour")
    labelled_df = checkpoint(connected_components(edges_df))
    min_ids_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return checkpoint(
        lookup(labelled_df, min_ids_df, "component", row_id="node").drop("component")
    )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left``/``right`` index pairs and return the minimum index in each element's set."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
