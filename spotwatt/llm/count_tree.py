"""An R-tree over count vectors, built and searched within a single task for a bounded number of sets.

Each set's tokens are hashed into buckets, and the bucket counts form its vector. The intersection size of
two sets is at most the sum of their element-wise minima. The same sum against a bounding box's upper corner
is an upper bound for every set in that box, so one check can prune a whole subtree.
"""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8

_FEWEST_GROUPS, _MOST_GROUPS = 16, 2**15
_MAX_COUNTS_PER_BATCH = 2**21


def group_count(size: int) -> int:
    """Return the bucket count: about one per token for a tight bound, and a power of two so vectors can be folded."""
    return min(max(1 << (size - 1).bit_length(), _FEWEST_GROUPS), _MOST_GROUPS)


def count_vector(tokens: np.ndarray) -> bytes:
    """Count hashed tokens per bucket and serialise the counts using the smallest integer type that fits."""
    n_buckets = group_count(len(tokens))
    counts = np.bincount(tokens & (n_buckets - 1), minlength=n_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def fold_vectors(
    vectors: Sequence[bytes], sizes: Sequence[int], n_buckets: int
) -> np.ndarray:
    """Stack count vectors as matrix rows, folded as if their tokens had been hashed into ``n_buckets``."""
    rows = [
        np.frombuffer(vector, f"u{len(vector) // group_count(size)}")
        .reshape(-1, n_buckets)
        .sum(axis=0, dtype=np.uint32)
        for vector, size in zip(vectors, sizes, strict=True)
    ]
    matrix = np.array(rows)
    return matrix.astype(np.min_scalar_type(matrix.max()))


class Entries(NamedTuple):
    """Points or bounding boxes. A box holds the maximum counts and reach and the minimum size and rank of its points.

    ``reach`` is the maximum size of a matching set. A set is only paired with sets of lower ``rank``.
    """

    counts: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    rank: np.ndarray

    def take(self, indices: np.ndarray) -> "Entries":
        """Return the entries at the given indices."""
        return Entries(*(field[indices] for field in self))

    def boxes(self) -> "Entries":
        """Return a bounding box for each group of ``FANOUT`` consecutive entries."""
        starts = np.arange(0, len(self.size), FANOUT)
        return Entries(
            np.array(
                [self.counts[start : start + FANOUT].max(axis=0) for start in starts]
            ),
            np.minimum.reduceat(self.size, starts),
            np.maximum.reduceat(self.reach, starts),
            np.minimum.reduceat(self.rank, starts),
        )


class CountTree:
    """A packed R-tree, bulk-loaded top down by splitting the points on the dimension with the largest range."""

    def __init__(self, points: Entries):
        self._order = _bulk_load_order(points.counts, np.arange(len(points.size)))
        self._levels = [points.take(self._order)]
        while len(self._levels[0].size) > FANOUT:
            self._levels.insert(0, self._levels[0].boxes())

    def search(
        self, probes: Entries, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probe indices, point indices and Jaccard upper bounds for pairs that may meet the threshold."""
        probe_idx = np.arange(len(probes.size))
        entry_idx = np.zeros_like(probe_idx)
        for level in self._levels:
            probe_idx = np.repeat(probe_idx, FANOUT)
            entry_idx = (entry_idx[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            in_bounds = entry_idx < len(level.size)
            probe_idx = probe_idx[in_bounds]
            entry_idx = entry_idx[in_bounds]
            size_ok = (level.size[entry_idx] <= probes.reach[probe_idx]) & (
                probes.size[probe_idx] <= level.reach[entry_idx]
            )
            eligible = size_ok & (level.rank[entry_idx] < probes.rank[probe_idx])
            probe_idx = probe_idx[eligible]
            entry_idx = entry_idx[eligible]
            overlap = _sum_pairwise_minima(
                probes.counts, probe_idx, level.counts, entry_idx
            )
            union = probes.size[probe_idx] + level.size[entry_idx] - overlap
            is_candidate = (
                overlap * threshold.denominator >= union * threshold.numerator
            )
            probe_idx = probe_idx[is_candidate]
            entry_idx = entry_idx[is_candidate]
        return (
            probe_idx,
            self._order[entry_idx],
            overlap[is_candidate] / union[is_candidate],
        )


def _bulk_load_order(counts: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(counts[indices], axis=0).argmax()
    indices = indices[np.argsort(counts[indices, split_dim], kind="stable")]
    split_idx = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _bulk_load_order(counts, indices[:split_idx]),
            _bulk_load_order(counts, indices[split_idx:]),
        ]
    )


def _sum_pairwise_minima(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    sums = np.zeros(len(left_rows), np.int64)
    batch_size = _MAX_COUNTS_PER_BATCH // left.shape[1]
    for start in range(0, len(sums), batch_size):
        batch = slice(start, start + batch_size)
        sums[batch] = np.minimum(left[left_rows[batch]], right[right_rows[batch]]).sum(
            axis=1, dtype=np.uint32
        )
    return sums
