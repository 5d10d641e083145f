"""Connected components of a graph given as an edge list.

Large-star and small-star steps alternate until every component is a star around its
smallest node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Long
chains take a logarithmic number of iterations, and high-degree nodes are salted.
Between iterations each task contracts bounded batches of edges locally, which eliminates most
iterations in practice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterdeal.operators.skew import with_group_aggregates
from afterdeal.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)`` of 64-bit ids, return ``(node, root)``.

    ``root`` is the smallest node of the component. Roots have no row of their own.
    """
    while True:
        edges = materialize(edges.select("node", "other").where("node <> other"))
        coalesced = edges.coalesce(1 + edges.count() // EDGES_PER_TASK)
        edges = materialize(
            coalesced.mapInArrow(_merge_batches, "node bigint, other bigint")
        )
        if _is_star_forest(edges):
            return edges.distinct().withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges)).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
    )
    return nodes.where("lowest < node AND lowest < highest").isEmpty()


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], spread_by=["other"], lowest=F.min("other")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger = _with_lowest_neighbour(_symmetrize_edges(edges)).where("other > node")
    return larger.selectExpr("other AS node", "least(node, lowest) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller = _with_lowest_neighbour(edges)
    return smaller.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        n_buffered = n_buffered + len(batch)
        if n_buffered >= EDGES_PER_TASK:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return a star forest with the same connected components as ``edges``."""
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    u, v = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while np.any(root[u] != root[v]):
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while np.any(root != root[root]):
            root = root[root]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[root][is_leaf]})
