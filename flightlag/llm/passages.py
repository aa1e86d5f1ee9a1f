"""Split documents into passages and extract numeric features for each passage using only the text."""

import string

import numpy as np
import pyarrow as pa

from flightlag.llm.arrays import (
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from flightlag.llm.attention import Bags
from flightlag.llm.words import Words, count_duplicate_lines

# ASCII character classes. Class 0 covers all other bytes, such as those of accented letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#*$%&|<>=_~^@/\\{}[]+`",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CLASS = sum(
    class_id * np.isin(np.arange(256), list(chars.encode()))
    for class_id, chars in enumerate(_CHAR_CLASSES, 1)
)

_LENGTH_BIN_EDGES = np.array([2, 3, 4, 6, 8, 12, 20])
_WORD_BUCKETS = 64
_REPEAT_WINDOWS = (1, 3)
_N_SIZE_FEATURES = 4

N_FEATURES = (
    3 * _N_CHAR_CLASSES
    + len(_LENGTH_BIN_EDGES)
    + 1
    + _WORD_BUCKETS
    + len(_REPEAT_WINDOWS)
    + _N_SIZE_FEATURES
)


def extract_passage_features(texts: pa.Array, passage_words: int) -> Bags:
    """Cut each text evenly into passages of at most ``passage_words``; a text without words is one empty passage.

    A passage is described by the shares of its words by first byte, last byte, length and hash; by the classes of
    its bytes; by how much of it the text repeats; and by the size of the passage, its text and that text's lines.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    text_indices = lengths_to_run_ids(passage_counts)
    positions = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    passage_offsets = np.append(
        words.offsets[text_indices]
        + positions * words.counts[text_indices] // passage_counts[text_indices],
        len(words.ids),
    )
    passage_lengths = np.diff(passage_offsets)
    passage_indices = lengths_to_run_ids(passage_lengths)

    def count_by_category(categories: np.ndarray, n_categories: int) -> np.ndarray:
        flat_indices = passage_indices * n_categories + categories[words.ids]
        return np.bincount(
            flat_indices, minlength=len(passage_lengths) * n_categories
        ).reshape(-1, n_categories)

    vocab_bytes, vocab_offsets = to_byte_buffer(words.vocabulary)
    byte_classes = _BYTE_TO_CLASS[vocab_bytes]
    word_lengths = np.diff(vocab_offsets)
    class_ratios = (
        run_sums(byte_classes == class_id, vocab_offsets) / word_lengths
        for class_id in range(_N_CHAR_CLASSES)
    )
    feature_sums = [
        count_by_category(byte_classes[vocab_offsets[:-1]], _N_CHAR_CLASSES),
        count_by_category(byte_classes[vocab_offsets[1:] - 1], _N_CHAR_CLASSES),
        count_by_category(
            np.searchsorted(_LENGTH_BIN_EDGES, word_lengths, "right"),
            len(_LENGTH_BIN_EDGES) + 1,
        ),
        count_by_category(
            (words.vocabulary_hashes() % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        *(
            np.bincount(passage_indices, ratio[words.ids], len(passage_lengths))
            for ratio in class_ratios
        ),
        *(
            run_sums(words.in_repeated_window(size), passage_offsets)
            for size in _REPEAT_WINDOWS
        ),
    ]
    n_dup_lines, n_lines = np.array(
        [
            count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    ).T
    n_lines = np.maximum(n_lines, 1)
    text_features = np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(words.counts / n_lines),
            n_dup_lines / n_lines,
        ]
    )
    ratio_features = (
        np.column_stack(feature_sums) / np.maximum(passage_lengths, 1)[:, None]
    )
    return Bags(
        np.column_stack(
            [ratio_features, np.log1p(passage_lengths), text_features[text_indices]]
        ).astype(np.float32),
        lengths_to_offsets(passage_counts),
    )
