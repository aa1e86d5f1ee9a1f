"""Spill trees: random-projection trees over unit vectors with overlapping splits (Dasgupta and Sinha 2013)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

_NORMAL = NormalDist()
_Z_SCORES = np.linspace(-6, 6, 601)
_CDF = np.array([_NORMAL.cdf(score) for score in _Z_SCORES])
_LEVELS_PER_PASS = 12


@dataclass(frozen=True)
class SpillForest:
    """A forest of trees that split each node by a random hyperplane and assign vectors near it to both children.

    ``spill`` is the half-width of the overlap, in standard deviations of the node's projections. Nodes with up to
    ``leaf_size`` vectors are leaves. Nodes with up to ``cell_size`` are processed by one task; larger ones are split
    across the cluster. The forest has at least ``min_trees`` trees, and enough for a pair at the similarity
    ``threshold`` to share a leaf with probability ``target_recall``, assuming normally distributed projections.
    Each tree needs its own copy of the vectors on disk, so only ``trees_at_once`` are built at a time.

    Splits within a cluster of vectors separate far more pairs than the global variance predicts. Each split therefore
    also estimates each vector's *collision probability*: the probability that a neighbour at the threshold lands in
    the same child. A vector needs more trees until its cumulative miss probability falls to ``allowed_miss``.
    """

    threshold: float = 0.9
    target_recall: float = 0.999
    min_trees: int = 12
    trees_at_once: int = 16
    spill: float = 0.1
    leaf_size: int = 256
    cell_size: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.target_recall < 1
            and 0 <= self.spill <= 0.5
        ):
            raise ValueError(
                "threshold and target_recall must be in (0, 1), and spill in [0, 0.5]"
            )
        if (
            not 2 <= self.leaf_size <= self.cell_size
            or min(self.min_trees, self.trees_at_once) < 1
        ):
            raise ValueError(
                "leaf_size must be between 2 and cell_size, and the numbers of trees at least 1"
            )

    @property
    def dense_spread(self) -> float:
        """The maximum mean squared distance from the centroid at which a node is compared exhaustively, not split.

        Vectors in such a node are nearly as close as matching pairs, so any split would separate many matches.
        """
        return min(2 * (1 - self.threshold), 0.5)

    @property
    def allowed_miss(self) -> float:
        """The per-vector miss probability limit, halved because the search for a pair ends when either vector stops."""
        return (1 - self.target_recall) / 2

    def trees_for(self, n_vectors: int, variance: float) -> int:
        """Return the number of trees needed, where ``variance`` is the mean squared distance from the centroid."""
        if n_vectors <= self.leaf_size or variance <= self.dense_spread:
            return self.min_trees
        correlation = max(1 - (1 - self.threshold) / variance, 0)
        conditional_std = math.sqrt(1 - correlation**2)
        step = 0.01
        tail_grid = np.arange(self.spill + step / 2, 8, step)
        separation_prob = (
            2
            * step
            * sum(
                _NORMAL.pdf(x)
                * _NORMAL.cdf((-self.spill - correlation * x) / conditional_std)
                for x in tail_grid
            )
        )
        collision_prob = (1 - separation_prob) ** self._levels(
            n_vectors, self.leaf_size
        )
        return max(
            self.min_trees,
            math.ceil(
                math.log1p(-self.target_recall)
                / math.log1p(-min(collision_prob, 0.999))
            ),
        )

    def descend(
        self, node_id: int, node_size: int, centroid: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Route a batch from a large node down several levels; return row indices, paths and collision probabilities.

        Hyperplanes pass through the node's centroid and depend only on its id, so all tasks split it consistently.
        """
        levels = min(self._levels(node_size, self.cell_size / 2), _LEVELS_PER_PASS)
        centred = vectors - centroid
        margin = self.spill * math.sqrt(1 - centroid @ centroid)
        projections = centred @ self._random(node_id).standard_normal(
            (len(centroid), levels)
        )
        left_probs = self._partner_below(
            projections, np.square(centred).sum(axis=1, keepdims=True), -margin, margin
        )
        rows = np.arange(len(vectors))
        paths = np.zeros(len(vectors), np.int64)
        collision_probs = np.ones(len(vectors))
        for level in range(levels):
            in_left = projections[rows, level] <= margin
            in_right = projections[rows, level] > -margin
            collision_probs = np.append(
                (collision_probs * left_probs[rows, level])[in_left],
                (collision_probs * (1 - left_probs[rows, level]))[in_right],
            )
            rows = np.append(rows[in_left], rows[in_right])
            paths = np.append(2 * paths[in_left], 2 * paths[in_right] + 1)
        return rows, paths, collision_probs

    def leaves(
        self, node_id: int, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Recursively split a node at the median, yielding each leaf's row indices and collision probabilities.

        Only dense leaves can exceed ``leaf_size``.
        """
        rng = self._random(node_id)
        stack = [(np.arange(len(vectors)), np.ones(len(vectors)))]
        while stack:
            rows, collision_probs = stack.pop()
            centred = vectors[rows]
            centred -= centred.mean(axis=0)
            squared_distances = np.einsum("ij,ij->i", centred, centred)
            if (
                len(rows) <= self.leaf_size
                or squared_distances.mean() <= self.dense_spread
            ):
                yield rows, collision_probs
                continue
            projections = centred @ rng.standard_normal(vectors.shape[1], np.float32)
            order = projections.argsort()
            median_index = len(rows) // 2
            rows = rows[order]
            collision_probs = collision_probs[order]
            projections = projections[order]
            margin = self.spill * projections.std()
            low, high = np.searchsorted(
                projections, projections[median_index] + np.array([-margin, margin])
            )
            # Each child excludes at least a quarter of the node, however many vectors lie near the median.
            quarter = (len(rows) + 3) // 4
            low = min(max(low, quarter), median_index)
            high = max(min(high, len(rows) - quarter), median_index)
            left_probs = self._partner_below(
                projections,
                squared_distances[order],
                projections[low - 1],
                projections[high - 1],
            )
            stack += [
                (rows[:high], (collision_probs * left_probs)[:high]),
                (rows[low:], (collision_probs * (1 - left_probs))[low:]),
            ]

    def _partner_below(
        self,
        projections: np.ndarray,
        squared_distances: np.ndarray,
        low: float,
        high: float,
    ) -> np.ndarray:
        """Return each vector's collision probability in the left child (projections <= ``high``).

        The complement applies to the right child (projections > ``low``). ``projections`` and ``squared_distances``
        are relative to the node's centroid, and the neighbour is assumed to be equally far from it. For a vector in
        both children, the neighbour counts only towards the child on its side of the overlap's midpoint.
        """
        cosine_distance = 1 - self.threshold
        correlation = 1 - cosine_distance / np.maximum(
            squared_distances, cosine_distance
        )
        boundary = np.where(
            projections <= low,
            high,
            np.where(projections > high, low, (low + high) / 2),
        )
        return np.interp(
            (boundary - correlation * projections)
            / np.sqrt(cosine_distance * (1 + correlation)),
            _Z_SCORES,
            _CDF,
        )

    def _levels(self, node_size: int, target_size: float) -> int:
        return math.ceil(
            math.log(target_size / node_size) / math.log(_NORMAL.cdf(self.spill))
        )

    def _random(self, node_id: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, node_id % 2**64])
