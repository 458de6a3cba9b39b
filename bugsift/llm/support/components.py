"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least

from bugsift.llm.support.scratch import ScratchDir
from bugsift.operators.skew import find_hot_keys_from_counts, lookup_join


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of an in-memory graph with the smallest node in their component."""
    labels = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        left, right = labels[left], labels[right]
    return labels


def _summarize_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour (including itself), its degree, and whether it is a star centre or leaf."""
    bidirectional_edges = (
        "inline(array((high AS node, low AS other), (low AS node, high AS other)))"
    )
    return (
        edges.selectExpr(bidirectional_edges)
        .groupBy("node")
        .agg(F.min(least("node", "other")).alias("least"), count("*").alias("copies"))
        .withColumn("settled", expr("least = node OR copies = 1"))
    )


def connected_components(edge_list: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``id`` to its ``component_id``, the smallest id in its component. That smallest id gets no row.

    ``edge_list`` has two id columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    every component is a star. The edge count never grows, and a chain converges in a logarithmic number of steps.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    for large_star in cycle((False, True)):
        edges = scratch.table(edges.filter("high != low").distinct())
        nodes = scratch.table(_summarize_neighbours(edges))
        if nodes.filter("NOT settled").isEmpty():
            break
        keyed_edges = edges.withColumn("node", col("low" if large_star else "high"))
        joined = lookup_join(
            keyed_edges, nodes, "node", find_hot_keys_from_counts(nodes, "node")
        )
        high_expr = "high" if large_star else "IF(low = least, high, low)"
        edges = joined.selectExpr(f"{high_expr} AS high", "least AS low")
    return edges.toDF("id", "component_id")
