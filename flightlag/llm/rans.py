"""Static range asymmetric numeral systems (rANS) coding (Duda 2013), with interleaved states (Giesen 2014).

Symbol ``i`` of a block belongs to lane ``i % n_lanes``. All lanes advance together in one numpy operation and share
one stream of 32-bit words. A state stays within [2**32, 2**64), so a step reads or writes at most one word per lane.
"""

from functools import cached_property

import numpy as np

STATE_DTYPE = np.dtype("<u8")
WORD_DTYPE = np.dtype("<u4")

PRECISION = 20

_SLOTS = 1 << PRECISION
_WORD_BITS = 32
_MIN_STATE = 1 << _WORD_BITS
_SYMBOLS_PER_LANE = 512


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


class FrequencyTable:
    """Symbol frequencies normalized to sum to ``2**PRECISION``, indexed by symbol."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        if self.frequencies.sum() != _SLOTS:
            raise CorruptDataError("the frequencies do not fill the table")
        self._first_slots = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by normalizing counts. Every observed symbol gets a frequency of at least 1."""
        is_present = counts > 0
        if not 0 < is_present.sum() <= _SLOTS:
            raise ValueError(f"a table holds between 1 and {_SLOTS} symbols")
        frequencies = is_present + np.floor(
            counts / counts.sum() * (_SLOTS - is_present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += _SLOTS - frequencies.sum()
        return cls(frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the final lane states (the decoder's starting checkpoint) and the word stream."""
        frequencies = self.frequencies[symbols]
        cumulative_frequencies = self._first_slots[symbols]
        if not frequencies.all():
            raise ValueError("a symbol is missing from the frequency table")
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _MIN_STATE, STATE_DTYPE)
        words = [np.empty(0, WORD_DTYPE)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[start : start + n_lanes]
            active = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(active >> (64 - PRECISION) >= frequency)
            words.append(active[renorm_lanes].astype(WORD_DTYPE))
            active[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(active, frequency)
            active[:] = (
                (quotient << PRECISION)
                + remainder
                + cumulative_frequencies[start : start + n_lanes]
            )
        return states, np.concatenate(words[::-1])

    def decode(
        self, checkpoint: np.ndarray, words: np.ndarray, count: int
    ) -> np.ndarray:
        """Decode ``count`` symbols. Raise ``CorruptDataError`` unless all lanes end in the initial encoder state."""
        states = checkpoint.copy()
        symbols = np.empty(count, WORD_DTYPE)
        words_read = 0
        for start in range(0, count, len(states)):
            active = states[: count - start]
            slot = active & (_SLOTS - 1)
            symbols[start : start + len(active)] = symbol = self._symbol_at.take(
                slot.astype(np.intp)
            )
            active[:] = (
                self.frequencies.take(symbol) * (active >> PRECISION)
                + slot
                - self._first_slots.take(symbol)
            )
            renorm_lanes = np.flatnonzero(active < _MIN_STATE)
            if words_read + len(renorm_lanes) > len(words):
                raise CorruptDataError("the stream ends early")
            active[renorm_lanes] = (
                active[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _MIN_STATE).any():
            raise CorruptDataError(
                "the stream does not lead back to the initial states"
            )
        return symbols

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.intp))
