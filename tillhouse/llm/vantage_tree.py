"""Vantage-point trees over 64-bit fingerprints, built within a single task.

Each node has a vantage point and a distance bound. The outer branch holds points farther than the bound from the
vantage point, and the inner branch holds points within the bound plus the search radius. By the triangle inequality,
if two points are within the radius of each other, their distances to the vantage point differ by at most the radius.
They therefore always share a branch, and no cross-branch comparisons are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np

FINGERPRINT_BITS = 64
LEAF_SIZE = 256
VANTAGE_TRIALS = 8
MAX_SPLIT_COST_RATIO = 0.9
COMPARISONS_PER_BATCH = 1 << 18

IndexPairs = tuple[np.ndarray, np.ndarray]


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64))


def _find_split(
    points: np.ndarray, radius: int
) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Return a vantage point, its bound and both branch masks, or None if no candidate saves enough comparisons."""
    for vantage in points[:: -(-len(points) // VANTAGE_TRIALS)]:
        distances = hamming_distance(points, vantage)
        cdf = np.cumsum(
            np.bincount(distances, minlength=FINGERPRINT_BITS + 1 + radius)
        ) / len(points)
        cost_ratios = cdf[radius:] ** 2 + (1 - cdf[: FINGERPRINT_BITS + 1]) ** 2
        bound = int(cost_ratios.argmin())
        if cost_ratios[bound] < MAX_SPLIT_COST_RATIO:
            return int(vantage), bound, distances <= bound + radius, distances > bound
    return None


@dataclass(frozen=True)
class ShardTree:
    """Top levels of a tree, with shards as leaves. Children are at ``inner`` (-1 for a leaf) and ``inner + 1``."""

    vantage: np.ndarray
    bound: np.ndarray
    inner: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float, radius: int) -> "ShardTree":
        """Build a tree by splitting a sample until each leaf has at most ``leaf_size`` points or cannot be split."""
        nodes = [(0, 0, -1)]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size and (split := _find_split(points, radius)):
                vantage, bound, inner_mask, outer_mask = split
                nodes[node] = (vantage, bound, len(nodes))
                stack += [
                    (len(nodes), points[inner_mask]),
                    (len(nodes) + 1, points[outer_mask]),
                ]
                nodes += [(0, 0, -1)] * 2
        return cls(*np.array(nodes, dtype=np.int64).T, radius)

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shard IDs and their points, one tree level at a time. Points near a boundary go to both branches."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(points):
            is_leaf = self.inner[nodes] < 0
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            margins = hamming_distance(points, self.vantage[nodes]) - self.bound[nodes]
            inner_mask = margins <= self.radius
            outer_mask = margins > 0
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )
            points = np.concatenate([points[inner_mask], points[outer_mask]])


def iter_close_pairs(points: np.ndarray, radius: int) -> Iterator[IndexPairs]:
    """Yield the indexes of all pairs within ``radius`` in bounded batches, lower index first. Pairs may repeat."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(indices) > LEAF_SIZE and (split := _find_split(node_points, radius)):
            stack += [indices[branch_mask] for branch_mask in split[2:]]
            continue
        batch_size = COMPARISONS_PER_BATCH // (len(indices) + 1) + 1
        for start in range(0, len(indices), batch_size):
            is_close = (
                hamming_distance(
                    node_points[start : start + batch_size, None], node_points[start:]
                )
                <= radius
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            upper_triangle = rows < columns
            yield indices[start + rows[upper_triangle]], indices[
                start + columns[upper_triangle]
            ]


def label_components(points: np.ndarray, radius: int) -> np.ndarray:
    """Label each point with the lowest index in its connected component, connecting points within ``radius``."""
    roots = np.arange(len(points))
    for pair_batches in batched(iter_close_pairs(points, radius), 16):
        left, right = map(np.concatenate, zip(*pair_batches))
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots
