"""Group linked documents into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stampbook.operators.components import connected_components
from stampbook.storage.scratch import materialize

# Union-find on this many edges takes one task a second or two and about 200 MB.
EDGES_PER_TASK = 2_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `doc_id` in the materialized edges with `class_id`, its component's smallest id.

    Up to `edges_per_task` edges are processed with union-find in a single task. Larger graphs use
    distributed contraction, with the same result.
    """
    edges = edges.toDF("node", "other")
    if edges.count() > edges_per_task:
        components = connected_components(edges).select("node", "component")
    else:
        components = edges.coalesce(1).mapInArrow(
            _union_find, "node long, component long"
        )
    return materialize(components.toDF("doc_id", "class_id"), "classes")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Attach each edge's larger root to the smaller one and compress paths until convergence."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
