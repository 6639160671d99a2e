"""Vantage-point trees over 64-bit fingerprints under the Hamming distance.

A node splits fingerprints by their distance to its vantage point. By the triangle inequality,
two fingerprints within `radius` of each other differ by at most `radius` in that distance, which
lets a search prune branches.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
N_VANTAGE_CANDIDATES = 8
# Reject splits that leave more than this fraction on one side: the replication outweighs the gain.
MAX_SPLIT_FRACTION = 0.8
QUERY_BATCH_SIZE = 2**14


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


class ShardTree(NamedTuple):
    """The upper levels of a vantage-point tree, whose leaves are overlapping shards.

    A node's outer child gets fingerprints at a distance greater than `boundary`. The inner child
    gets those up to `boundary + radius`, so each near pair is co-located in at least one child.
    """

    vantages: np.ndarray
    boundaries: np.ndarray
    # Index of each node's inner child, or 0 for a leaf. The outer child is at the next index.
    inner_children: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float, radius: int) -> "ShardTree":
        rng = np.random.default_rng(0)
        nodes = []
        node_samples = [np.sort(sample)]
        for fingerprints in node_samples:
            split = (
                _find_best_split(fingerprints, radius, rng)
                if len(fingerprints) > leaf_size
                else None
            )
            nodes.append((*split, len(node_samples)) if split else (0, 0, 0))
            if split:
                distances = hamming_distances(fingerprints, split[0])
                node_samples += [
                    fingerprints[distances <= split[1] + radius],
                    fingerprints[distances > split[1]],
                ]
        return cls(*np.array(nodes, np.int64).T, radius)

    def route(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route fingerprints to shards, yielding (shard ids, fingerprints) for each tree level."""
        nodes = np.zeros(len(fingerprints), np.int64)
        while len(fingerprints):
            inner = self.inner_children[nodes]
            yield nodes[inner == 0], fingerprints[inner == 0]
            margins = (
                hamming_distances(fingerprints, self.vantages[nodes])
                - self.boundaries[nodes]
            )
            inner_mask = (inner > 0) & (margins <= self.radius)
            outer_mask = (inner > 0) & (margins > 0)
            nodes = np.append(inner[inner_mask], inner[outer_mask] + 1)
            fingerprints = np.append(fingerprints[inner_mask], fingerprints[outer_mask])


def find_near_pairs(fingerprints: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield each pair within `radius` once, in (2, n) arrays. `fingerprints` must be distinct.

    The tree is searched while it is built. Each branch holds its own points, plus query points
    from other branches that the triangle inequality could not prune.
    """
    rng = np.random.default_rng(0)
    stack = [(fingerprints, fingerprints[:0])]
    while stack:
        points, queries = stack.pop()
        if len(points) <= LEAF_SIZE:
            pairs = _pairs_within_radius(points, points, radius)
            yield pairs[:, pairs[0] < pairs[1]]
            for start in range(0, len(queries), QUERY_BATCH_SIZE):
                yield _pairs_within_radius(
                    points, queries[start : start + QUERY_BATCH_SIZE], radius
                )
            continue
        vantage = points[rng.integers(len(points))]
        points = points[np.argsort(hamming_distances(points, vantage), kind="stable")]
        inner, outer = np.array_split(points, 2)
        for child, candidates in ((inner, np.append(queries, outer)), (outer, queries)):
            min_distance, max_distance = hamming_distances(
                child[[0, -1]], vantage
            ).tolist()
            distances = hamming_distances(candidates, vantage)
            is_in_range = (distances >= min_distance - radius) & (
                distances <= max_distance + radius
            )
            stack.append((child, candidates[is_in_range]))


def _pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    rows, columns = np.nonzero(hamming_distances(left[:, None], right) <= radius)
    return np.array([left[rows], right[columns]])


def _find_best_split(
    fingerprints: np.ndarray, radius: int, rng: np.random.Generator
) -> tuple[int, int] | None:
    """Return the vantage point and boundary that minimize the larger side, or None if too skewed.

    Candidates include data points, which separate clusters, and random points, which are better
    at splitting a tight cluster.
    """
    random_points = np.frombuffer(rng.bytes(8 * N_VANTAGE_CANDIDATES), np.int64)
    candidate_splits = []
    for vantage in np.append(
        rng.choice(fingerprints, N_VANTAGE_CANDIDATES), random_points
    ):
        cum_counts = np.bincount(
            hamming_distances(fingerprints, vantage), minlength=65 + radius
        ).cumsum()
        larger_side_sizes = np.maximum(
            cum_counts[radius:], len(fingerprints) - cum_counts[:65]
        )
        candidate_splits.append(
            (larger_side_sizes.min(), vantage, larger_side_sizes.argmin())
        )
    size, vantage, boundary = min(candidate_splits)
    return (
        (vantage, boundary) if size <= MAX_SPLIT_FRACTION * len(fingerprints) else None
    )
