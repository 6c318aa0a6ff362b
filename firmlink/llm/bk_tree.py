"""Vectorized construction and search of BK-trees (Burkhard and Keller 1973) over 64-bit fingerprints.

A tree is a list of nodes with the root first. Each node holds a `fingerprint`, the list index of its `parent`,
and its Hamming `distance` to that parent, which is unique among its siblings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from firmlink.llm.arrays import build_struct_lists, sizes_to_offsets, expand_ranges

TREE_SCHEMA = "array<struct<fingerprint: long, parent: int, distance: byte>>"
_EDGES_PER_NODE = 65
_SEARCH_BATCH_SIZE = 1 << 16


def build_trees(fingerprint_lists: pa.ListArray) -> pa.ListArray:
    """Build one tree per list of distinct fingerprints. All trees are built together, one level per iteration."""
    fingerprints = fingerprint_lists.flatten().to_numpy()
    offsets, roots = _tree_offsets_and_roots(fingerprint_lists)
    parents = roots.copy()
    distances = np.zeros(len(roots), np.int64)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while len(pending):
        distances[pending] = _hamming_distance(
            fingerprints[pending], fingerprints[parents[pending]]
        )
        edges = parents[pending] * _EDGES_PER_NODE + distances[pending]
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_indices]
        is_unplaced = children != pending
        pending = pending[is_unplaced]
        parents[pending] = children[is_unplaced]
    parent_indices = (parents - roots).astype(np.int32)
    return build_struct_lists(
        offsets,
        fingerprint=fingerprints,
        parent=parent_indices,
        distance=distances.astype(np.int8),
    )


def search_trees(
    trees: pa.ListArray, queries: pa.ListArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-row (query, node) pairs within `radius`, as indices into the flattened lists.

    By the triangle inequality, a query at distance `d` from a node only needs to follow edges within `radius` of `d`.
    """
    fingerprints, parents, distances = (
        field.to_numpy() for field in trees.flatten().flatten()
    )
    offsets, roots = _tree_offsets_and_roots(trees)
    edges = (roots + parents) * _EDGES_PER_NODE + distances
    children = np.argsort(edges)
    edges = edges[children]
    query_fingerprints = queries.flatten().to_numpy()
    stack = [
        (
            np.arange(len(query_fingerprints)),
            np.repeat(offsets[:-1], queries.value_lengths().to_numpy()),
        )
    ]
    while stack:
        query_indices, nodes = stack.pop()
        if len(query_indices) > _SEARCH_BATCH_SIZE:
            stack += zip(np.array_split(query_indices, 2), np.array_split(nodes, 2))
            continue
        distance = _hamming_distance(
            query_fingerprints[query_indices], fingerprints[nodes]
        )
        yield query_indices[distance <= radius], nodes[distance <= radius]
        starts = np.searchsorted(
            edges, nodes * _EDGES_PER_NODE + np.maximum(distance - radius, 1)
        )
        stops = np.searchsorted(
            edges, nodes * _EDGES_PER_NODE + np.minimum(distance + radius, 64), "right"
        )
        pair_indices, edge_indices = expand_ranges(starts, stops - starts)
        if len(edge_indices):
            stack.append((query_indices[pair_indices], children[edge_indices]))


def _tree_offsets_and_roots(trees: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the trees in the flattened node array, and the root index for each node."""
    sizes = trees.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    return offsets, np.repeat(offsets[:-1], sizes)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
