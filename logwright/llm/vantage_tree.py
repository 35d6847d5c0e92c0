"""A vantage-point tree over 64-bit fingerprints under the Hamming distance.

Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (1993).
Traversal is vectorised over arrays of queries, so the cost per node is a few NumPy calls.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_CANDIDATES = 8
_QUERY_BATCH_SIZE = 1024


class _Fork(NamedTuple):
    """An internal node. Each child is another internal node or a leaf index.

    Points within ``boundary`` bits of ``vantage`` are under ``inner``; the rest are under ``outer``.
    """

    vantage: np.uint64
    boundary: int
    inner: "_Fork | int"
    outer: "_Fork | int"


class VantagePointTree:
    """Partitions distinct ``points`` until no leaf's ``load`` exceeds ``leaf_size``.

    ``leaves`` holds the point indices of each leaf.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        load: Callable[[np.ndarray], int] = len,
    ):
        self.points = points
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(
            np.arange(len(points)), lambda node_points: load(node_points) <= leaf_size
        )

    def _grow(
        self, indices: np.ndarray, fits_in_leaf: Callable[[np.ndarray], bool]
    ) -> _Fork | int:
        if fits_in_leaf(self.points[indices]):
            self.leaves.append(indices)
            return len(self.leaves) - 1
        vantage, boundary = _find_balanced_split(self.points[indices])
        is_inner = np.bitwise_count(self.points[indices] ^ vantage) <= boundary
        return _Fork(
            vantage,
            boundary,
            self._grow(indices[is_inner], fits_in_leaf),
            self._grow(indices[~is_inner], fits_in_leaf),
        )

    def reach(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf index with the indices of the queries whose ball of ``radius`` bits overlaps it.

        By the triangle inequality, two fingerprints within ``radius`` of each other differ by at most
        that much in their distances to a vantage point. A branch further away is pruned.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            distance = np.bitwise_count(queries[query_indices] ^ node.vantage)
            stack.append((node.outer, query_indices[distance > node.boundary - radius]))
            stack.append(
                (node.inner, query_indices[distance <= node.boundary + radius])
            )

    def pairs(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and point indices of all pairs within ``radius`` of each other, in bounded batches."""
        for leaf, query_indices in self.reach(queries, radius):
            point_indices = self.leaves[leaf]
            for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                batch = query_indices[start : start + _QUERY_BATCH_SIZE]
                matches = np.flatnonzero(
                    np.bitwise_count(self.points[point_indices, None] ^ queries[batch])
                    <= radius
                )
                if len(matches):
                    yield batch[matches % len(batch)], point_indices[
                        matches // len(batch)
                    ]


def _find_balanced_split(points: np.ndarray) -> tuple[np.uint64, int]:
    """Return the candidate vantage point and boundary that split the points most evenly. Neither side is empty."""
    candidates = points[:: -(-len(points) // _VANTAGE_CANDIDATES)]
    inner_counts = np.array(
        [
            np.bincount(np.bitwise_count(points ^ vantage), minlength=65).cumsum()
            for vantage in candidates
        ]
    )
    best_index, boundary = np.unravel_index(
        np.abs(2 * inner_counts - len(points)).argmin(), inner_counts.shape
    )
    return candidates[best_index], int(boundary)
