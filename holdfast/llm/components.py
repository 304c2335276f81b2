"""Distributed connected components for graphs too large for a single task.

Edges are rewritten iteratively until every component is a star rooted at its smallest node (Kiveris
et al., "Connected Components in MapReduce and Beyond", 2014). Each task first contracts the edges in
its own partition, so typical duplicate clusters converge in one or two iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.tables import join_per_key
from holdfast.sources.workspace import compact

EDGE_BYTES_PER_TASK = 8 << 20
BATCHES_AT_ONCE = 100


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with the same connectivity, processing a bounded number of batches at a time."""
    while chunk := list(islice(batches, BATCHES_AT_ONCE)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        roots = np.arange(len(nodes))
        while not np.array_equal(*(endpoint_roots := roots[endpoints.reshape(2, -1)])):
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
        is_leaf = nodes != nodes[roots]
        yield pa.RecordBatch.from_pydict(
            {"node": nodes[is_leaf], "root": nodes[roots][is_leaf]}
        )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("root").alias("node"), F.col("node").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = join_per_key(
        _reverse_edges(edges), _min_neighbours(edges), ["node"], "left"
    )
    return reversed_edges.select(
        F.col("root").alias("node"), F.coalesce("lowest", "node").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_per_key(edges, _min_neighbours(edges), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.withColumn("node", F.explode(F.array("node", "root")))
    endpoints = endpoints.groupBy("node").agg(
        F.count("*").alias("n"), F.min("root").alias("lowest")
    )
    return endpoints.filter(
        (F.col("n") > 1) & (F.col("lowest") < F.col("node"))
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest id in its component."""
    while True:
        edges = compact(
            compact(edges, EDGE_BYTES_PER_TASK).mapInArrow(
                _contract_local_edges, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(compact(_large_star(edges)))
