"""A bulk-loaded R-tree over the count vectors of sets, for Jaccard range queries."""

import numpy as np

from rentlens.llm.blocks import concat_ranges

FANOUT = 16


def meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """Check whether the overlap and set sizes give at least `percent` Jaccard similarity. Accepts arrays or columns."""
    return (100 + percent) * overlap >= percent * (size + other_size)


class CountVectorTree:
    """Indexes sets as points: coordinate g counts the tokens that hash into bucket g.

    The overlap of two sets is bounded by the sum of their element-wise minima. The bound is monotonic in each
    coordinate, so pruning a subtree needs only the upper corner of its bounding box and its minimum set size.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(points, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            corners, min_sizes = self._levels[0]
            offsets = np.arange(0, len(min_sizes), FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(corners, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                ),
            )

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Return the indices of all points whose overlap bound allows `percent` similarity with the query set."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            children = concat_ranges(
                nodes * FANOUT, np.minimum(FANOUT, len(min_sizes) - nodes * FANOUT)
            )
            bound = np.minimum(corners[children], point).sum(axis=1)
            nodes = children[
                meets_jaccard_threshold(
                    bound, size, np.maximum(min_sizes[children], bound), percent
                )
            ]
        return self._order[nodes]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `indices` in leaf order by recursively splitting on the widest dimension at subtree boundaries."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
