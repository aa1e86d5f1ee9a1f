"""MinHash signatures and prefix-trie search for an LSH forest (Bawa, Condie and Ganesan 2005)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from flightlag.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    mix_bits,
)
from flightlag.llm.words import Words

# Big-endian, so that sorting labels as bytes matches sorting them by digit.
DIGIT_DTYPE = np.dtype(">u2")

_BITSET_WORDS_PER_BATCH = 2**17


@dataclass(frozen=True)
class LshForest:
    """An LSH forest of ``trees`` prefix tries, each labelling a text with ``depth`` MinHash digits.

    Two texts with Jaccard similarity s match on each digit with probability s, so shorter prefixes give higher
    recall. ``target_recall`` is the desired probability of finding all of a text's links, assuming their
    similarity is exactly ``threshold``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    target_recall: float = 0.9999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.trees, self.depth) < 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], and shingle_words, trees and depth at least 1"
            )
        if self.miss_chance(1) > 1 - self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall} at this threshold"
            )

    def miss_chance(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of this length in any tree."""
        return (1 - self.threshold**prefix_length) ** self.trees

    @property
    def routing_prefix(self) -> int:
        """The longest prefix length at which a single link meets the target recall. Every search reaches this level."""
        return next(
            n
            for n in range(self.depth, 0, -1)
            if self.miss_chance(n) <= 1 - self.target_recall
        )

    def signatures(self, words: Words) -> np.ndarray:
        """Compute MinHash signatures as an array of shape (texts, trees, depth)."""
        words = words.padded(self.shingle_words)
        starts, counts = words.windows(self.shingle_words)
        word_hashes = words.vocabulary_hashes()[words.ids]
        shingles = np.zeros(len(starts), np.uint64)
        for position in range(self.shingle_words):
            shingles = mix_bits(shingles + word_hashes[starts + position])
        shingles = (shingles >> 32).astype(np.uint32) | 1
        text_offsets = lengths_to_offsets(counts)[:-1]

        # Multiplying by an odd number permutes the hashes, which are already random.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.trees * self.depth, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.empty((len(text_offsets), len(multipliers)), np.uint64)
        permuted = np.empty_like(shingles)
        for column, multiplier in enumerate(multipliers):
            min_hashes[:, column] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), text_offsets
            )
        return (
            (mix_bits(min_hashes) >> 48)
            .astype(DIGIT_DTYPE)
            .reshape(-1, self.trees, self.depth)
        )

    def links(
        self, signatures: np.ndarray, words: Words, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH candidate pairs in the square ``pair_mask`` whose exact similarity meets the threshold.

        The search starts at the leaves and shortens each text's prefix while its probability of a missed link is
        above the target. That probability grows with the links found, so texts in dense regions use shorter prefixes.
        """
        shingles = ShingleSets(words, self.shingle_words)
        unchecked = pair_mask.copy()
        linked = np.zeros_like(pair_mask)
        is_active = np.ones(len(pair_mask), bool)
        for prefix_length, nodes in self._climb(signatures):
            shares_node = (nodes[:, :, None] == nodes[:, None, :]).any(axis=0)
            left, right = np.nonzero(
                unchecked & shares_node & (is_active[:, None] | is_active)
            )
            unchecked[left, right] = False
            linked[left, right] = shingles.jaccard(left, right) >= self.threshold
            n_links = linked.sum(axis=0) + linked.sum(axis=1)
            is_active = (n_links + 1) * self.miss_chance(
                prefix_length
            ) > 1 - self.target_recall
            if not (is_active.any() and unchecked.any()):
                break
        return np.nonzero(linked)

    def _climb(self, signatures: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length, longest first, with every text's node id in each tree.

        A trie is represented by its sorted labels: a node is a contiguous run of labels with the same prefix.
        """
        labels = np.ascontiguousarray(signatures.transpose(1, 0, 2))
        order = labels.view(f"S{self.depth * DIGIT_DTYPE.itemsize}")[:, :, 0].argsort(
            axis=1
        )
        sorted_labels = np.take_along_axis(labels, order[:, :, None], axis=1)
        match_lengths = np.logical_and.accumulate(
            sorted_labels[:, 1:] == sorted_labels[:, :-1], axis=2
        ).sum(axis=2)
        for prefix_length in range(self.depth, 0, -1):
            nodes = np.zeros(order.shape, np.int32)
            np.put_along_axis(
                nodes,
                order[:, 1:],
                np.cumsum(match_lengths < prefix_length, axis=1),
                axis=1,
            )
            yield prefix_length, nodes


class ShingleSets:
    """Exact word-shingle sets for a batch of texts, stored as bitsets over the shingles found in at least two texts."""

    def __init__(self, words: Words, size: int):
        words = words.padded(size)
        shingles = words.window_ids(size)
        counts = words.windows(size)[1]
        pairs = np.sort(shingles * len(counts) + lengths_to_run_ids(counts))
        shingles, text_ids = np.divmod(pairs[is_run_start(pairs)], len(counts))
        self._sizes = np.bincount(text_ids, minlength=len(counts))

        is_shared = np.bincount(shingles) > 1
        text_ids = text_ids[is_shared[shingles]]
        bits = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
        self._bitsets = np.zeros((len(counts), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bitsets,
            (text_ids, bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of each pair of texts."""
        intersection_sizes = np.zeros(len(left), np.int64)
        batch_size = _BITSET_WORDS_PER_BATCH // self._bitsets.shape[1] + 1
        for start in range(0, len(left), batch_size):
            pairs = slice(start, start + batch_size)
            intersection_sizes[pairs] = np.bitwise_count(
                self._bitsets[left[pairs]] & self._bitsets[right[pairs]]
            ).sum(axis=1)
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )
