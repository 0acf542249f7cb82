"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    posexplode,
)

from wickmill.llm.frames import Columns, map_batches, checkpoint_and_free_shuffles

EDGE_SCHEMA = "node long, root long"


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Contract edges into stars that link each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = nodes != nodes[roots]
    return {"node": nodes[non_root], "root": nodes[roots[non_root]]}


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each node to the smallest node in its component.

    Input edges must point from a ``node`` to a smaller ``root``. The smallest node of a component
    has no output row. Each iteration merges the roots of each node, contracts the edges within each
    task, and applies pointer jumping to halve all path lengths. Edges are partitioned by their
    larger endpoint, so the root of a huge component never becomes a skewed grouping key.
    """
    edges = checkpoint_and_free_shuffles(edges)
    # Local contraction is more effective with more edges, so give each task as many as it can hold.
    num_tasks = edges.count() // links_per_task + 1
    contract = partial(_contract_edges, links_at_once=links_per_task)
    while True:
        neighbours = edges.groupBy("node").agg(collect_set("root").alias("roots"))
        forest = checkpoint_and_free_shuffles(
            map_batches(neighbours.coalesce(num_tasks), EDGE_SCHEMA, contract)
        )
        if num_tasks == 1 or _is_star_forest(forest):
            return forest
        parents = forest.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges = forest.join(
            checkpoint_and_free_shuffles(parents), "root", "left"
        ).select("node", coalesce("above", "root").alias("root"))


def _contract_edges(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        roots = batch["roots"]
        nodes = np.repeat(batch["node"].to_numpy(), roots.value_lengths().to_numpy())
        buffer.append(np.stack((nodes, roots.flatten().to_numpy())))
        if sum(edges.shape[1] for edges in buffer) >= links_at_once:
            yield compute_star_edges(*np.hstack(buffer))
            buffer = []
    if buffer:
        yield compute_star_edges(*np.hstack(buffer))


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that every node has a single root and that no root points to another node."""
    endpoints = forest.select(posexplode(array("node", "root")).alias("is_root", "end"))
    node_stats = endpoints.groupBy("end").agg(
        count_if(col("is_root") == 0).alias("roots"), F.max("is_root").alias("is_root")
    )
    return node_stats.where(col("roots") + col("is_root") > 1).count() == 0
