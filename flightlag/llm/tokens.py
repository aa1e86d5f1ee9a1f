"""Encode texts as token ids using a ``tokenizers`` file."""

import array
import itertools
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from tokenizers import Tokenizer

from flightlag.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    mix_bits,
)

TOKEN_DTYPE = np.dtype("<u4")

_WORDS_PER_PHRASE = 128

# UTF-8 leading bytes that never start a whitespace character.
_NEVER_SPACE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b'\n!"),.:;?'))

_PROBE_TEXT = "It's  a test, of the\n\n words.\n\nAnd 12 345 'tis \t été\n(x) .   e.g. www.site.com: \"end\"?! "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document token id, serialized with the tasks that use it."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        """Read a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the text boundary offsets.

        No other special tokens are added, and special token strings in the input are encoded as ordinary text.
        """
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _WordEncoder:
    """A tokenizer wrapper that caches token ids per word and tokenizes only cache misses.

    The output is exact if no token crosses a boundary from ``_find_word_boundaries``, as with byte-level and
    word-level BPE. If a tokenizer fails this check on a probe text, the encoder falls back to whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.post_processor = None
        self._cache, self._by_word = _WordCache(), True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            self._cache, self._by_word = _WordCache(), False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buffer, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[_find_word_boundaries(buffer, opens_text=is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(buffer, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffer(
            self._cache.fetch(words.dictionary, self._tokenize).take(words.indices)
        )
        return (
            ids.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Space-prefixed words are batched into phrases to amortize call overhead."""
        decoded_words = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        word_starts = lengths_to_offsets(np.fromiter(map(len, decoded_words), np.int64))
        first_byte, second_byte, _ = _to_fixed_width(words, 3)[0].T
        continues_phrase = (
            self._by_word & (first_byte == ord(" ")) & _NEVER_SPACE[second_byte]
        )
        continues_phrase[::_WORDS_PER_PHRASE] = False
        ids = array.array("I")
        token_starts = array.array("q")
        for low, high in itertools.pairwise(
            [*np.flatnonzero(~continues_phrase).tolist(), len(decoded_words)]
        ):
            encoding = self._tokenizer.encode(
                "".join(decoded_words[low:high]), add_special_tokens=False
            )
            phrase_start = int(word_starts[low])
            ids.fromlist(encoding.ids)
            token_starts.fromlist(
                [phrase_start + start for start, _ in encoding.offsets]
            )
        return to_binary_array(
            np.asarray(ids, TOKEN_DTYPE), np.searchsorted(token_starts, word_starts)
        )


class _WordCache:
    """A 64 MiB direct-mapped cache from short words to their token ids, with batched reads and writes."""

    _SLOT_BITS = 20
    _KEY_BYTES = 24
    _VALUE_BYTES = 40

    def __init__(self):
        self._slots = np.zeros(
            (2**self._SLOT_BITS, self._KEY_BYTES + self._VALUE_BYTES), np.uint8
        )

    def fetch(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value for each of the distinct ``words``. Cache misses go to ``compute``, grouped by first byte."""
        keys, key_fits = _to_fixed_width(words, self._KEY_BYTES)
        hashes = reduce(
            lambda acc, part: mix_bits(acc + part), keys.view(np.uint64).T, 0
        )
        slot_indices = (hashes >> 64 - self._SLOT_BITS).astype(np.intp)
        cached_keys, cached_values = np.hsplit(
            self._slots.take(slot_indices, axis=0), [self._KEY_BYTES]
        )
        is_hit = key_fits & (cached_keys.view(np.uint64) == keys.view(np.uint64)).all(
            axis=1
        )

        misses = np.flatnonzero(~is_hit)
        misses = misses[keys[misses, 0].argsort(kind="stable")]
        computed = compute(words.take(misses))
        values, value_fits = _to_fixed_width(computed, self._VALUE_BYTES)
        is_cacheable = key_fits[misses] & value_fits
        self._slots[slot_indices[misses[is_cacheable]]] = np.hstack(
            [keys[misses], values]
        )[is_cacheable]

        rows = np.cumsum(is_hit) - 1
        rows[misses] = np.arange(len(words) - len(misses), len(words))
        return pa.concat_arrays(
            [_to_variable_width(cached_values[is_hit]), computed]
        ).take(rows)


def _to_fixed_width(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return binary values as zero-padded rows with a trailing length byte, and a mask of the values that fit."""
    buffer, offsets = to_byte_buffer(values)
    lengths = np.minimum(np.diff(offsets), width).astype(np.uint8)
    rows = sliding_window_view(np.pad(buffer, (0, width)), width)[offsets[:-1]]
    rows *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    rows[:, -1] = lengths
    return rows, lengths < width


def _to_variable_width(rows: np.ndarray) -> pa.Array:
    lengths = rows[:, -1]
    return to_binary_array(
        rows[np.arange(rows.shape[1], dtype=np.uint8) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def _find_word_boundaries(buffer: np.ndarray, opens_text: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the text into words.

    Splits fall before a word's leading space, on both sides of its leading newline, and between a letter and
    word-ending punctuation or a newline.
    """
    candidates = np.flatnonzero(buffer[1:-1] < ord("A")) + 1
    chars = buffer[candidates]
    precedes_word = _NEVER_SPACE[buffer[candidates + 1]] & ~opens_text[candidates + 1]
    is_line_break = (chars == ord("\n")) & precedes_word
    split_before = (
        (chars == ord(" ")) & precedes_word
        | is_line_break
        | _ENDS_WORD[chars] & _IS_LETTER[buffer[candidates - 1]]
    )
    return np.append(candidates[split_before], candidates[is_line_break] + 1)


_get_encoder = lru_cache(maxsize=1)(_WordEncoder)
