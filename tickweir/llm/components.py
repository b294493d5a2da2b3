"""Connected components of a graph of any size and shape.

Each iteration first merges components locally, within bounded batches of edges. Until every
component is a star centred on its smallest node, a large-star and a small-star step follow (Kiveris
et al., "Connected Components in MapReduce and Beyond"), so even long chains converge in a few
iterations. No step increases the edge count or collects a node's adjacency list.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweir.llm.staging import materialize
from tickweir.operators.joins import look_up

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``.

    ``edges`` has two long columns. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    edges = edges.select(*endpoints)
    while True:
        edges = materialize(
            edges.filter(F.col("high") > F.col("low")).distinct(), "edges"
        )
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        merge = partial(_merge_batches, edges_per_task)
        edges = materialize(
            edges.coalesce(num_partitions).mapInArrow(merge, "high long, low long"),
            "stars",
        )
        if _is_star_forest(edges):
            break
        edges = _small_star(materialize(_large_star(edges), "edges"))
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add a ``lowest`` column: the minimum of the node in ``node_col`` and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    joined = look_up(edges, materialize(min_neighbours, "lowest"), [node_col])
    return joined.withColumn("lowest", F.coalesce("lowest", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of its neighbourhood."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges, "high").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _merge_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()]))
        num_edges += len(batch)
        if num_edges >= limit:
            yield _to_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Collapse each component into a star centred on its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(edges.shape)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})
