"""Graph kernels that run within a single task on bounded chunks of edges."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

EDGES_PER_PIECE = 2_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk to edges that link every node to the minimum ID in its local component."""
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= EDGES_PER_PIECE:
            yield _build_star_edges(pa.Table.from_batches(chunk))
            chunk, n_edges = [], 0
    if chunk:
        yield _build_star_edges(pa.Table.from_batches(chunk))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    node_ids, indices = np.unique(endpoints, return_inverse=True)
    src_idx, dst_idx = np.split(indices, 2)
    root = np.arange(len(node_ids))
    while (roots_differ := root[src_idx] != root[dst_idx]).any():
        src_idx = root[src_idx[roots_differ]]
        dst_idx = root[dst_idx[roots_differ]]
        np.minimum.at(root, np.maximum(src_idx, dst_idx), np.minimum(src_idx, dst_idx))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    is_leaf = node_ids != node_ids[root]
    return pa.record_batch({"src": node_ids[is_leaf], "dst": node_ids[root[is_leaf]]})
