"""A vantage-point tree over 64-bit fingerprints under Hamming distance."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 64
_VANTAGE_POINT_TRIALS = 3
_COMPARISON_BATCH_SIZE = 1 << 20


class Split(NamedTuple):
    """Points within ``threshold`` of ``vantage`` go to node ``inner``, others to ``inner + 1``."""

    vantage: np.uint64
    threshold: int
    inner: int


@dataclass(frozen=True)
class VantageTree:
    """A VP-tree over the ``mask`` bits. Node 0 is the root; a node without a split is a leaf."""

    mask: np.uint64
    splits: dict[int, Split] = field(default_factory=dict)

    @classmethod
    def grow(cls, points: np.ndarray, mask: int, leaf_size: int) -> "VantageTree":
        """Split ``points`` by distance until each leaf has at most ``leaf_size``, or all equal."""
        tree = cls(np.uint64(mask))
        rng = np.random.default_rng(0)
        stack = [(0, np.sort(points & tree.mask))]
        while stack:
            node, node_points = stack.pop()
            if len(node_points) <= leaf_size or node_points[0] == node_points[-1]:
                continue
            candidates = node_points[
                rng.integers(len(node_points), size=_VANTAGE_POINT_TRIALS)
            ]
            _, threshold, vantage = min(
                (*_find_balanced_split(node_points, point), point)
                for point in candidates
            )
            inner = 2 * len(tree.splits) + 1
            tree.splits[node] = Split(vantage, threshold, inner)
            is_inside = np.bitwise_count(node_points ^ vantage) <= threshold
            stack += [
                (inner, node_points[is_inside]),
                (inner + 1, node_points[~is_inside]),
            ]
        return tree

    def route(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of queries that may match there within ``radius``.

        By the triangle inequality, if a point is within ``radius`` of a query, their distances to
        the vantage point differ by at most ``radius``. Branches outside that range are pruned.
        With radius 0, each query is routed only to the leaf that contains it.
        """
        masked = queries & self.mask
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if len(query_indices) == 0:
                continue
            if node not in self.splits:
                yield node, query_indices
                continue
            vantage, threshold, inner = self.splits[node]
            distance = np.bitwise_count(masked[query_indices] ^ vantage).astype(
                np.int16
            )
            stack.append((inner, query_indices[distance - radius <= threshold]))
            stack.append((inner + 1, query_indices[distance + radius > threshold]))


def _find_balanced_split(points: np.ndarray, vantage: np.uint64) -> tuple[int, int]:
    """Return the imbalance and distance threshold of the most balanced split around ``vantage``."""
    cumulative_counts = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage)))
    imbalance = np.abs(2 * cumulative_counts - len(points))
    return int(imbalance.min()), int(imbalance.argmin())


def search(
    points: np.ndarray, queries: np.ndarray, mask: int, masked_radius: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, point) index pairs within Hamming distance ``radius``.

    A pair is guaranteed to be found if it differs in at most ``masked_radius`` bits of ``mask``.
    """
    tree = VantageTree.grow(points, mask, _LEAF_SIZE)
    points_by_leaf = dict(tree.route(points, 0))
    for leaf, query_indices in tree.route(queries, masked_radius):
        if (point_indices := points_by_leaf.get(leaf)) is None:
            continue
        batch_size = max(_COMPARISON_BATCH_SIZE // len(point_indices), 1)
        for start in range(0, len(query_indices), batch_size):
            batch_indices = query_indices[start : start + batch_size]
            is_match = (
                np.bitwise_count(queries[batch_indices, None] ^ points[point_indices])
                <= radius
            )
            rows, columns = np.nonzero(is_match)
            if len(rows):
                yield batch_indices[rows], point_indices[columns]
