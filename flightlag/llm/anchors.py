"""Anchors (minimizers): keys that are always shared by identical byte windows, and usually by adjacent ones.

A window's anchor is the minimum hash of its fixed-length substrings, as in winnowing (Schleimer, Wilkerson
and Aiken 2003). It depends only on the window's bytes, so partitioning by anchor co-locates identical windows.
"""

import numpy as np

from flightlag.llm.arrays import (
    is_run_start,
    lengths_to_run_ids,
    concat_ranges,
    mix_bits,
)
from flightlag.llm.suffix_arrays import words_at

# Capped so that a window's offset within its segment fits in one byte.
MAX_SEGMENT_LENGTH = 256

_HASH_MULTIPLIER = 0xD1342543DE82EF95


def segment_by_anchor(
    text: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows with the same anchor into segments; return their starts, window counts and anchors.

    ``offsets`` delimits the texts, each of which must be at least one window long. Windows never span two texts.
    """
    anchors = _sliding_minimum(
        _substring_hashes(text, anchor_bytes), window_bytes - anchor_bytes + 1
    )
    is_boundary = np.append(is_run_start(anchors), True)
    ends = offsets[1:] - window_bytes + 1
    is_boundary[offsets[:-1]] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1] < ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    counts = np.diff(boundaries)[in_bounds]

    segments_per_run = -(-counts // MAX_SEGMENT_LENGTH)
    run_ids = lengths_to_run_ids(segments_per_run)
    segment_offsets = (
        concat_ranges(np.zeros_like(segments_per_run), segments_per_run)
        * MAX_SEGMENT_LENGTH
    )
    starts = starts[run_ids] + segment_offsets
    counts = np.minimum(counts[run_ids] - segment_offsets, MAX_SEGMENT_LENGTH)
    return starts, counts, anchors[starts].view(np.int64)


def _substring_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash all ``length``-byte substrings by combining hashes of shorter ones, with a new odd multiplier per round."""
    span = min(length, 8)
    hashes = mix_bits(words_at(text, "<")[: len(text) - span + 1] << 8 * (8 - span))
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, span + 1, 2**64))
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
