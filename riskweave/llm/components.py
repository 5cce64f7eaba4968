"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.storage import Materializer

EDGE_SCHEMA = "node long, parent long"
# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Label each non-root `node` with its `component`, the smallest node id reachable from it.

    Each iteration contracts the edges within each task into stars, repartitions by node, contracts
    again and replaces every parent with its own parent (pointer jumping), until only stars remain.
    A node has at most one edge per task in the shuffle, so high-degree nodes cause no key skew.

    Args:
        edges: Two columns of non-null node ids.
    """
    edges = edges.toDF("node", "parent")
    while True:
        contracted = edges.mapInArrow(_contract_batches, EDGE_SCHEMA)
        stars = store(
            contracted.repartition("node").mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
        parent_bounds = (
            F.min("parent").alias("component"),
            F.max("parent").alias("last"),
        )
        parents = store(stars.groupBy("node").agg(*parent_bounds))
        grandparents = parents.selectExpr("node AS parent", "component AS grandparent")
        multi_parent_nodes = parents.filter("component < last").select("node")
        multi_hop_nodes = stars.join(grandparents, "parent", "left_semi").select("node")
        if multi_parent_nodes.union(multi_hop_nodes).isEmpty():
            return parents.select("node", "component")
        edges = stars.join(grandparents, "parent", "left").selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )


def contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Contract edges into stars, where each `node` has its component's minimum as `parent`."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root < np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        yield contract_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )
