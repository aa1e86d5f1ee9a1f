"""Connected components: in memory for small graphs within a task, and distributed for graphs of any size."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.llm.workspace import Workspace


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, given the edge endpoints ``left`` and ``right``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node id connected to it. Self-loops are dropped first.

    ``edges`` has two node id columns. Each iteration links every node to its minimum neighbor, shortcuts those
    links to the grandparent, and moves all other edges to the parents, until only star graphs remain. The edge
    count never grows, and the iteration count is polylogarithmic even for a path graph. See Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components" (2019).
    """
    high, low = F.col("high"), F.col("low")
    edges = workspace.store(_canonicalize_edges(edges, *map(F.col, edges.columns)))
    while True:
        endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), low)
        nodes = workspace.store(
            endpoints.groupBy("node").agg(
                F.min(low).alias("parent"), F.count("*").alias("degree")
            )
        )
        if nodes.where(
            (F.col("parent") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", F.col("parent").alias("component"))
        for endpoint in ("high", "low"):
            edges = edges.join(
                nodes.select(
                    F.col("node").alias(endpoint),
                    F.col("parent").alias(f"{endpoint}_parent"),
                ),
                endpoint,
            )
        new_high = F.when(low == F.col("high_parent"), high).otherwise(
            F.col("high_parent")
        )
        edges = workspace.store(
            _canonicalize_edges(edges, new_high, F.col("low_parent"))
        )


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.where(src != dst).select(*endpoints).distinct()
