"""Connected components of near-duplicate graphs, which have many small components and a few very large ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchcast.operators.components import contract_graph, propagate_labels

# Each edge is two longs, so the final contraction task holds at most 16 MB of edges.
MAX_EDGES_PER_TASK = 1_000_000


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same components, linking all other nodes to their component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = merge_roots(
        np.arange(len(nodes)), endpoints[: len(src)], endpoints[len(src) :]
    )
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the `src`-`dst` edges and return `roots`, the smallest member of each node's set."""
    while len(src := src[disjoint := roots[src] != roots[dst]]):
        dst = dst[disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def label_connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` that has an edge, with a representative of its connected component as `label`.

    Edges are undirected and given by the long columns `a` and `b`. In each iteration, every node merges into the node
    with the smallest hash among itself and its neighbors, which shrinks any graph by a constant fraction. Once at most
    `max_edges_per_task` edges remain, a single task contracts them, avoiding a long tail of nearly empty iterations.
    """
    merges, remaining_edges = contract_graph(edges_df, until=max_edges_per_task)
    labels_df = remaining_edges.rows.coalesce(1).mapInArrow(
        _contract_edges, "node long, label long"
    )
    return propagate_labels(merges, labels_df, remaining_edges.metrics["links"])


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, labels = compute_star_edges(edges["a"].to_numpy(), edges["b"].to_numpy())
        yield pa.record_batch({"node": nodes, "label": labels})
