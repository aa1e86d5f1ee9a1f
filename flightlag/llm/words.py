"""Dictionary-encoded words and sliding word windows (n-grams) for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flightlag.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace. ``ids`` index the batch's ``vocabulary``; ``offsets`` mark text boundaries."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            lengths_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word that is stable across batches."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def padded(self, size: int) -> "Words":
        """Pad each text with empty words to a minimum length of ``size``."""
        pad_counts = np.maximum(size - self.counts, 0)
        ids = np.insert(
            self.ids, np.repeat(self.offsets[1:], pad_counts), len(self.vocabulary)
        )
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([b""], pa.large_binary())]
        )
        return Words(vocabulary, ids, lengths_to_offsets(self.counts + pad_counts))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each window of ``size`` words, and the number of windows per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def window_ids(self, size: int, by_text: bool = False) -> np.ndarray:
        """Return a dense, zero-based id for each window.

        Windows share an id if and only if they have the same words and, with ``by_text``, belong to the same text.
        """
        starts, counts = self.windows(size)
        keys, key_bound = (
            (lengths_to_run_ids(counts), len(counts))
            if by_text
            else (np.zeros(len(starts), np.int64), 1)
        )
        for offset in range(size):
            if key_bound * len(self.vocabulary) >= 2**63:
                keys, key_bound = pd.factorize(keys)[0], len(keys)
            keys = keys * len(self.vocabulary) + self.ids[starts + offset]
            key_bound = key_bound * len(self.vocabulary)
        return pd.factorize(keys)[0]

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Return a mask of the words covered by a window that occurs more than once in the same text."""
        window_ids = self.window_ids(size, by_text=True)
        starts = self.windows(size)[0][np.bincount(window_ids)[window_ids] > 1]
        is_covered = np.zeros(len(self.ids), bool)
        for offset in range(size):
            is_covered[starts + offset] = True
        return is_covered


def count_duplicate_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines that duplicate an earlier line, and the total number of non-blank lines."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines)), len(lines)
