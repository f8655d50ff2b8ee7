"""Connected components for graphs with many small, dense clusters, such as near-duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.graph.algorithms import connected_components
from postpulse.llm.blocks import rebatch_by_rows

EDGES_PER_TASK = 1_000_000


def find_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in `edges` (`source`, `target`) with the smallest node in its `component`.

    Each task first merges components locally within a bounded batch of edges, so the graph
    contracts in fewer iterations than it would by merging neighbours alone.
    """
    return connected_components(
        edges, partial(_merge_local_components, edges_per_task=edges_per_task)
    )


def find_min_reachable(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to `num_nodes` - 1."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _merge_local_components(graph: DataFrame, edges_per_task: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_rows(batches, edges_per_task):
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            endpoints = (
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            roots = nodes.take(find_min_reachable(len(nodes), *endpoints))
            yield pa.record_batch({"source": nodes, "target": roots})

    # The graph stores every edge in both directions.
    num_partitions = 1 + graph.count() // (2 * edges_per_task)
    canonical_edges = graph.filter(F.col("source") <= F.col("target")).coalesce(
        num_partitions
    )
    return canonical_edges.mapInArrow(merge_partition, graph.schema)
