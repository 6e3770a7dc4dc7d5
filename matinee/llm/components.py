"""Connected components, computed in memory within a task or with Spark across the whole graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.llm.tasks import buffer_batches, map_batches
from matinee.operators.graphs import connected_components
from matinee.runtime import materialize

_EDGE_BYTES = 16


def label_local_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the smallest node in its connected component."""
    labels = np.arange(node_count)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return labels


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Reduce (``high``, ``low``) edges to one edge from each id to the smallest id in its connected component.

    Each task first contracts about ``links_per_task`` edges into star graphs, which avoids most distributed iterations.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in buffer_batches(batches, 2 * links_per_task * _EDGE_BYTES):
            ids, node_indices = np.unique(
                np.concatenate([batch["high"], batch["low"]]), return_inverse=True
            )
            root_ids = ids[label_local_components(len(ids), *np.split(node_indices, 2))]
            yield {"high": ids[root_ids < ids], "low": root_ids[root_ids < ids]}

    edges = materialize(edges.select("high", "low"))
    num_partitions = 1 + edges.count() // links_per_task
    return connected_components(
        map_batches(
            edges.coalesce(num_partitions), contract_edges, "high long, low long"
        )
    )
