"""Histogram-based regression trees, grown level by level on features encoded as one byte each.

``codes`` always has shape ``(n_features, n_examples)``.
"""

from collections.abc import Sequence

import numpy as np

N_CODES = 256

# Limit on trees per shared aggregation, which needs a histogram for every subset of those trees.
_MAX_SHARED_TREES = 5
# Node IDs down to this depth fit in a byte.
_COMPARED_LEVELS = 6
# Minimum examples per joint histogram cell for two features to be aggregated together.
_EXAMPLES_PER_CELL = 2
_NODE_DTYPE = np.dtype(
    [
        ("count", "f8"),
        ("total", "f8"),
        ("feature", "i8"),
        ("cut", "u1"),
        ("left", "i8"),
        ("gain", "f8"),
    ]
)


class QuantileEncoder:
    """Encodes feature values with one code per interval between the quantiles of a sample.

    Each tree groups consecutive codes into ``n_bins`` bins, using a random offset. For a feature with at most
    ``n_bins`` distinct values, the codes are spaced far enough apart that they never share a bin.
    """

    def __init__(self, sample: list[np.ndarray], n_bins: int):
        max_code = (n_bins - 1) * (N_CODES // n_bins)
        self._thresholds = [_thresholds(values, max_code) for values in sample]
        self._codes = [
            np.arange(len(cuts) + 1) * max_code // max(len(cuts), 1)
            for cuts in self._thresholds
        ]

    def encode(self, columns: list[np.ndarray]) -> np.ndarray:
        """Encode feature columns as one-byte codes."""
        features = zip(self._codes, self._thresholds, columns, strict=True)
        return np.array(
            [codes[cuts.searchsorted(values)] for codes, cuts, values in features],
            np.uint8,
        )

    def threshold(self, feature: int, cut: int) -> float:
        """Return the largest feature value whose code is at most ``cut``."""
        return float(
            self._thresholds[feature][
                self._codes[feature].searchsorted(cut, "right") - 1
            ]
        )


def _thresholds(values: np.ndarray, max_thresholds: int) -> np.ndarray:
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) <= max_thresholds:
        return midpoints
    quantile_idx = counts.cumsum().searchsorted(
        np.arange(1, max_thresholds + 1) * len(values) / (max_thresholds + 1)
    )
    return midpoints[np.unique(quantile_idx.clip(max=len(midpoints) - 1))]


class Tree:
    """A regression tree grown on its own subsample, which is determined by the example keys.

    A node's right child is at index ``left + 1``. A leaf is its own left child, with a ``cut`` that no code exceeds.
    """

    def __init__(self, n_bins: int, subsampling_rate: float, draw: np.random.Generator):
        self.nodes = np.array([_make_leaf(0, 0, 0)], _NODE_DTYPE)
        self.depth = 0
        # Pending nodes, whose histograms must be computed from the examples to grow the next level.
        self.wanted = [0]
        self._n_bins = n_bins
        self._width = N_CODES // n_bins
        self._offset = int(draw.integers(self._width))
        self._scrambler = draw.integers(2**64, dtype=np.uint64) | np.uint64(1)
        self._last_sampled = np.uint64(min(int(subsampling_rate * 2**64), 2**64 - 1))

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each example.

        In the top levels, which have few nodes, a vectorized comparison per node is faster than a lookup per example.
        """
        node_ids, level = np.zeros(codes.shape[1], np.uint8), [0]
        features = self.nodes["feature"]
        cuts = self.nodes["cut"]
        lefts = self.nodes["left"]
        for _ in range(min(self.depth, _COMPARED_LEVELS)):
            splits = [(node, int(lefts[node])) for node in level if lefts[node] != node]
            for node, left in splits:
                child_offsets = (codes[features[node]] > cuts[node]).view(np.uint8)
                child_offsets += left - node
                child_offsets *= (node_ids == node).view(np.uint8)
                node_ids += child_offsets
            level = [left + side for _, left in splits for side in (0, 1)]
        for _ in range(_COMPARED_LEVELS, self.depth):
            node_ids = lefts.take(node_ids) + (
                codes.take(
                    features.take(node_ids) * len(node_ids) + np.arange(len(node_ids))
                )
                > cuts.take(node_ids)
            )
        return node_ids

    def predict(self, codes: np.ndarray) -> np.ndarray:
        """Return the mean label of each example's leaf."""
        return (self.nodes["total"] / self.nodes["count"].clip(1)).take(
            self.leaves(codes)
        )

    def places(self, codes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the 1-based position of each example's node in ``wanted``, or 0 if not sampled or not pending."""
        position_by_node = np.zeros(
            len(self.nodes), np.min_scalar_type(len(self.wanted))
        )
        position_by_node[self.wanted] = np.arange(len(self.wanted)) + 1
        return position_by_node.take(self.leaves(codes)) * (
            keys * self._scrambler <= self._last_sampled
        )

    def sums(
        self, codes: np.ndarray, keys: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the sampled examples by pending node, feature and bin."""
        positions = self.places(codes, keys)
        n_cells = len(self.wanted) * self._n_bins
        indices = np.flatnonzero(positions > 0)
        offsets = (positions.take(indices) - 1).astype(
            np.min_scalar_type(n_cells)
        ) * self._n_bins
        bins = _take_codes(codes, indices)
        bins += self._offset
        bins //= self._width
        return _sum_weights_by_bin(
            bins, offsets, weights.take(indices), len(self.wanted), self._n_bins
        ).swapaxes(0, 1)

    def in_bins(self, code_sums: np.ndarray) -> np.ndarray:
        """Aggregate sums by feature and code into this tree's bins."""
        return np.add.reduceat(
            code_sums,
            (np.arange(self._n_bins) * self._width - self._offset).clip(0),
            axis=1,
        )

    def with_siblings(
        self, node_histograms: np.ndarray, parents: np.ndarray
    ) -> np.ndarray:
        """Return all histograms of the last level, deriving each sibling's by subtraction from its parent's."""
        level = np.repeat(parents - node_histograms, 2, axis=1)
        level[:, np.array(self.wanted, np.intp) - len(self.nodes)] = node_histograms
        return level

    def split(
        self,
        level: np.ndarray,
        feature_mask: np.ndarray,
        min_instances: float,
        min_gain: float,
    ) -> np.ndarray:
        """Split each node in the last level on the candidate feature with the largest variance reduction.

        A split must satisfy ``min_instances`` and ``min_gain``, and its smaller child becomes a pending node.
        Returns the histograms of the nodes that were split.
        """
        left = level.cumsum(axis=3)
        totals = left[..., -1:]
        right = totals - left
        mean_diff = left[1] / left[0].clip(1) - right[1] / right[0].clip(1)
        is_valid = feature_mask[..., None] & (
            np.minimum(left[0], right[0]) >= min_instances
        )
        gains = np.where(
            is_valid, left[0] * right[0] * (mean_diff / totals[0].clip(1)) ** 2, 0
        )
        if len(self.nodes) == 1:
            self.nodes[0] = _make_leaf(0, *totals[:, 0, 0, 0])
        children, parents, self.wanted = [], [], []
        for i, node_gains in enumerate(gains):
            best = feature, last_bin = np.unravel_index(
                node_gains.argmax(), node_gains.shape
            )
            if node_gains[best] > 0 and node_gains[best] >= min_gain:
                child = len(self.nodes) + len(children)
                cut = (last_bin + 1) * self._width - 1 - self._offset
                self.nodes[i - len(gains)] = (
                    *totals[:, i, 0, 0],
                    feature,
                    cut,
                    child,
                    node_gains[best],
                )
                children += [
                    _make_leaf(child, *left[:, i, *best]),
                    _make_leaf(child + 1, *right[:, i, *best]),
                ]
                self.wanted.append(child + int(right[0, i, *best] < left[0, i, *best]))
                parents.append(i)
        self.nodes, self.depth = np.append(
            self.nodes, np.array(children, _NODE_DTYPE)
        ), self.depth + bool(children)
        return level[:, parents]


def compute_histograms(
    block: Sequence[Tree], codes: np.ndarray, keys: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the count and label sum of the sampled examples by pending node, feature and bin.

    Nodes are concatenated in tree order. Count and label are packed into a complex number so one addition sums both.
    """
    active_trees = [tree for tree in block if tree.wanted]
    weights = 1 + 1j * labels
    parts = []
    for start in range(0, len(active_trees), _MAX_SHARED_TREES):
        trees = active_trees[start : start + _MAX_SHARED_TREES]
        if len(trees) > 1 and all(len(tree.wanted) == 1 for tree in trees):
            parts.append(_compute_shared_sums(trees, codes, keys, weights))
        else:
            parts += [tree.sums(codes, keys, weights) for tree in trees]
    sums = np.concatenate(parts)
    return np.array([sums.real, sums.imag])


def _compute_shared_sums(
    trees: Sequence[Tree], codes: np.ndarray, keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute histogram sums for trees that each have one pending node.

    Each example is aggregated once, grouped by the subset of trees that use it.
    """
    n_subsets = 2 ** len(trees)
    bitmasks = sum(tree.places(codes, keys) << i for i, tree in enumerate(trees))
    indices = np.flatnonzero(bitmasks > 0)
    offsets = bitmasks.take(indices).astype(np.uint16) * N_CODES
    subset_sums = _sum_weights_by_bin(
        _take_codes(codes, indices), offsets, weights.take(indices), n_subsets, N_CODES
    )
    is_member = np.arange(n_subsets) >> np.arange(len(trees))[:, None] & 1
    tree_sums = (is_member.astype(float) @ subset_sums.view(float)).view(complex)
    return np.array([tree.in_bins(tree_sums[:, i]) for i, tree in enumerate(trees)])


def _take_codes(codes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select codes by example index. Indices are always in range, and clipping is cheaper than bounds checking."""
    return codes.take(indices, axis=1, mode="clip")


def _sum_weights_by_bin(
    bins: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    n_groups: int,
    n_bins: int,
) -> np.ndarray:
    """Sum weights by feature, group and bin. ``offsets`` holds the first cell index of each example's group.

    Accumulating histograms dominates training time. With enough examples, features are therefore aggregated in
    pairs into a joint histogram, whose marginals give each feature's totals.
    """
    totals = np.zeros((len(bins), n_groups, n_bins), complex)
    n_joint = n_groups * n_bins**2
    n_paired = len(bins) // 2 * 2 if len(weights) >= _EXAMPLES_PER_CELL * n_joint else 0
    for feature in range(0, n_paired, 2):
        cells = (offsets + bins[feature]).astype(
            np.min_scalar_type(n_joint), copy=False
        ) * n_bins + bins[feature + 1]
        joint = _sum_weights_by_cell(cells, weights, n_joint).reshape(
            n_groups, n_bins, n_bins
        )
        totals[feature], totals[feature + 1] = joint.sum(axis=2), joint.sum(axis=1)
    for feature in range(n_paired, len(bins)):
        totals[feature] = _sum_weights_by_cell(
            offsets + bins[feature], weights, n_groups * n_bins
        ).reshape(n_groups, n_bins)
    return totals


def _sum_weights_by_cell(
    cells: np.ndarray, weights: np.ndarray, n_cells: int
) -> np.ndarray:
    totals = np.zeros(n_cells, complex)
    np.add.at(totals, cells, weights)
    return totals


def _make_leaf(number: int, count: float, total: float) -> tuple:
    return count, total, 0, N_CODES - 1, number, 0
