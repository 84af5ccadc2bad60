"""Connected components by repeated random contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, min_by, xxhash64

from staymart.operators.joins import lookup_join
from staymart.shipping import ship_library
from staymart.sources.scratch import materialise

# Number of Arrow batches (10,000 edges each by default) that a task buffers before proposing leaders for their nodes.
_BATCHES_PER_GROUP = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each linked node in the bigint edges ``a, b``. Component ids are member nodes.

    Each iteration merges every node into the lowest-hash node reachable from it within a single task, which
    covers at least all of its neighbours. This removes a constant fraction of the nodes for any graph shape, so
    even a long chain converges in a logarithmic number of progressively cheaper iterations. Iteration stops when
    no edges remain. No adjacency lists are built, so high-degree nodes need no special handling.
    """
    ship_library(edges.sparkSession)
    levels: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while not levels or not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(levels))
        levels.append(leaders)
        contracted = edges
        for endpoint in ("a", "b"):
            joined = lookup_join(
                contracted, leaders, {"node": col(endpoint)}, "inner", key_source=edges
            )
            contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = _normalize_edges(contracted)

    components = levels.pop()
    for leaders in reversed(levels):
        merged = lookup_join(
            leaders, components.toDF("component", "final"), ["component"]
        )
        components = materialise(
            merged.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return components


def min_reachable_nodes(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node index reachable from each node, given task-local edges as rows of two node indices."""
    root = np.arange(node_count)
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return root


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialise(ordered.distinct(), "edges")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # For a given seed, xxhash64 is collision-free on bigints.
    ranked = edges.select(
        "a",
        "b",
        *(xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"),
    )
    candidates = ranked.mapInArrow(_propose_leaders, "node bigint, offered bigint")
    leader = min_by("offered", xxhash64(lit(seed), "offered"))
    return materialise(
        candidates.groupBy("node").agg(leader.alias("component")), "leaders"
    )


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_GROUP):
        edges = np.concatenate(
            [np.column_stack(batch.columns) for batch in batch_group]
        )
        _, first_indices, node_indices = np.unique(
            edges[:, 2:].ravel(), return_index=True, return_inverse=True
        )
        nodes = edges[:, :2].ravel()[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "offered": nodes[
                    min_reachable_nodes(node_indices.reshape(-1, 2), len(nodes))
                ],
            }
        )
