"""Connected components of an edge table, using alternating large-star and small-star steps (Kiveris et al., 2014).

Edges stay on the executors and a node's neighbours are never collected, so a component may be of any size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, least, posexplode, when

from holdfast.llm.batches import Batches
from holdfast.runtime import checkpointed
from holdfast.skew import with_group_aggregates

EDGE_SUMMARY_SCHEMA = "node long, root long, n_links long"

_EDGE_BATCH_SIZE = 1_000_000


def summarise_edges(
    ids: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate the edges between a block's ``left`` and ``right`` rows into one row per connected ``node``.

    ``root`` is the smallest id reachable within the block, and ``n_links`` is the sum of the neighbours' ``copies``.
    This is enough to compute components and degrees, and takes space linear in the block size for any edge count.
    """
    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    roots = unique_ids[
        _find_component_roots(node_indices[left], node_indices[right], len(unique_ids))[
            node_indices
        ]
    ]
    degrees = (
        np.bincount(left, copies[right], len(ids))
        + np.bincount(right, copies[left], len(ids))
    ).astype(np.int64)
    has_edges = degrees > 0
    return pa.table(
        {
            "node": ids[has_edges],
            "root": roots[has_edges],
            "n_links": degrees[has_edges],
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ``node`` and ``root``, return each node with its component's smallest id as ``root``.

    The smallest node of each component is omitted. Runs a logarithmic number of iterations and checkpoints each one.
    """
    stars = _contract_partitions(
        edges.select("node", "root").where(col("node") != col("root"))
    )
    while not _is_star_forest(stars):
        stars = _contract_partitions(
            _small_star_step(checkpointed(_large_star_step(stars)))
        )
    return stars


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition-local component into a star centred on its smallest node, saving most iterations."""

    def build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            batch[column].to_numpy() for column in ("node", "root") for batch in batches
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = nodes[_find_component_roots(*np.split(node_indices, 2), len(nodes))]
        return pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return checkpointed(
        edges.hint("rebalance", "node").mapInArrow(
            contract_partition, "node long, root long"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        bool_or(col("end") == 0).alias("has_root"), count("*").alias("n_links")
    )
    return degrees.where("has_root AND n_links > 1").isEmpty()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF("centre", "node")
    with_min = with_group_aggregates(
        symmetric_edges, ["centre"], "node", smallest=(F.min, "node")
    )
    return with_min.where(col("node") > col("centre")).select(
        "node", least("centre", "smallest").alias("root")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(edges, ["node"], "root", smallest=(F.min, "root"))
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return with_min.select(child.alias("node"), col("smallest").alias("root"))
