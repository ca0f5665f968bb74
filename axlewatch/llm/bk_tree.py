"""Vectorised Burkhard-Keller trees of 64-bit fingerprints, stored in flat arrays.

Each edge is labelled with the Hamming distance between parent and child. By the triangle
inequality, a probe at distance d from a node need only follow the edges from d - radius to
d + radius. Fingerprints in the same bucket form one tree; `parents` holds each node's parent
index, or -1 for a root.
"""

from collections.abc import Iterator

import numpy as np

_NUM_DISTANCES = 65
_PROBE_BATCH_SIZE = 256


def build_trees(buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Insert the fingerprints in order, one tree per bucket, and return the parent indices."""
    parents = np.full(len(fingerprints), -1)
    _, roots, tree_idx = np.unique(buckets, return_index=True, return_inverse=True)
    pending = np.arange(len(fingerprints))
    current = roots[tree_idx]
    while (unplaced := pending != current).any():
        pending = pending[unplaced]
        current = current[unplaced]
        edges = current * _NUM_DISTANCES + _hamming_distance(
            fingerprints[pending], fingerprints[current]
        )
        _, first_idx, edge_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_idx]] = current[first_idx]
        current = pending[first_idx][edge_idx]
    return parents


def search_trees(
    buckets: np.ndarray,
    fingerprints: np.ndarray,
    parents: np.ndarray,
    probe_buckets: np.ndarray,
    probes: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, node) indices for all nodes within `radius` in a probe's bucket."""
    roots = np.flatnonzero(parents < 0)
    children = np.flatnonzero(parents >= 0)
    roots = roots[np.argsort(buckets[roots])]
    parent_idx = parents[children]
    edges = parent_idx * _NUM_DISTANCES + _hamming_distance(
        fingerprints[children], fingerprints[parent_idx]
    )
    children = children[np.argsort(edges)]
    edges = np.sort(edges)

    probes_with_tree = np.flatnonzero(np.isin(probe_buckets, buckets[roots]))
    for start in range(0, len(probes_with_tree), _PROBE_BATCH_SIZE):
        probe_idx = probes_with_tree[start : start + _PROBE_BATCH_SIZE]
        node_idx = roots[np.searchsorted(buckets[roots], probe_buckets[probe_idx])]
        while len(probe_idx):
            distance = _hamming_distance(probes[probe_idx], fingerprints[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            base = node_idx * _NUM_DISTANCES
            low = np.searchsorted(edges, base + np.maximum(distance - radius, 0))
            high = np.searchsorted(
                edges, base + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            )
            fanout = high - low
            probe_idx = np.repeat(probe_idx, fanout)
            node_idx = children[
                np.repeat(high - np.cumsum(fanout), fanout) + np.arange(len(probe_idx))
            ]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
