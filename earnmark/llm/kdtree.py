"""A kd-tree over the projected points of one task, or over a sample of all points."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree of median splits, where node ``n`` has children ``2n + 1, 2n + 2``.

    The leaf cells cover the entire space, so points unseen at build time also map to a leaf.
    """

    axes: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, max_leaves: int
    ) -> tuple[KdTree, list[np.ndarray]]:
        """Return a tree and each leaf's row indices. Leaf count rounds down to a power of two."""
        num_internal = 2 ** (max(min(max_leaves, len(points)), 1).bit_length() - 1) - 1
        axes = np.zeros(num_internal, int)
        splits = np.zeros(num_internal)
        high = np.full((2 * num_internal + 1, points.shape[1]), np.inf)
        low, node_rows = -high, [np.arange(len(points))]
        for node in range(num_internal):
            axis = axes[node] = points[node_rows[node]].var(axis=0).argmax()
            rows = node_rows[node][
                np.argsort(points[node_rows[node], axis], kind="stable")
            ]
            left = 2 * node + 1
            right = 2 * node + 2
            mid = len(rows) // 2
            low[[left, right]], high[[left, right]] = low[node], high[node]
            splits[node] = high[left, axis] = low[right, axis] = points[rows[mid], axis]
            node_rows += [rows[:mid], rows[mid:]]
        return cls(axes, splits, low, high), node_rows[num_internal:]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.axes)

    def leaves_within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        return np.flatnonzero(
            self._gaps(slice(len(self.axes), None), point) <= squared_radius
        )

    def nearest_first(
        self, points: np.ndarray, get_squared_radii: Callable[[], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, point_indices)`` so that every point visits its nearest cells first.

        Implements the best-first search of Hjaltason and Samet (TODS 1999), doubling the number of
        cells visited per point in each round. A point skips cells beyond its search radius, which
        may shrink at any step.
        """
        first_leaf = len(self.axes)
        num_leaves = len(self.axes) + 1
        sq_dists = np.stack(
            [self._gaps(first_leaf + leaf, points) for leaf in range(num_leaves)]
        )
        rounds = np.log2(
            1 + sq_dists.argsort(axis=0, kind="stable").argsort(axis=0)
        ).astype(int)
        for round_idx in range(num_leaves.bit_length()):
            to_visit = (rounds == round_idx) & (sq_dists <= get_squared_radii())
            if not to_visit.any():
                return
            for leaf in np.flatnonzero(to_visit.any(axis=1)):
                yield leaf, np.flatnonzero(
                    to_visit[leaf] & (sq_dists[leaf] <= get_squared_radii())
                )

    def _gaps(self, nodes: slice | int, points: np.ndarray) -> np.ndarray:
        """Return squared distances from one point to many cells, or many points to one cell."""
        closest = np.minimum(np.maximum(points, self.low[nodes]), self.high[nodes])
        return squared_norms(closest - points)


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
