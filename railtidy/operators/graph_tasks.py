"""Executor-side functions that process one bounded partition of a graph's edges.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace (node, parent) links with one link from each node to its smallest reachable node."""
    batches = list(batches)
    if not batches:
        return
    links = pa.Table.from_batches(batches)
    nodes = (
        pa.chunked_array(links["node"].chunks + links["parent"].chunks).unique().sort()
    )
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in links.columns]
    )
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
    )


def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute BFS hop distances for complete components given as (origin, key_a, key_b) edges."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = pa.chunked_array(edges["key_a"].chunks + edges["key_b"].chunks).unique()
    origins, a, b = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    sources = np.concatenate([a, b])
    neighbours = np.concatenate([b, a])[np.argsort(sources)]
    degrees = np.bincount(sources)
    end_offsets = degrees.cumsum()
    hops = np.full(len(nodes), -1, np.int32)
    frontier = np.unique(origins)
    level = 0
    while len(frontier):
        hops[frontier], counts = level, degrees[frontier]
        indices = np.repeat(
            end_offsets[frontier] - counts.cumsum(), counts
        ) + np.arange(counts.sum())
        reached = neighbours[indices]
        frontier = np.unique(reached[hops[reached] < 0])
        level = level + 1
    yield pa.record_batch({"node": nodes, "hops": hops})
