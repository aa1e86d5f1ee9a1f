"""Build per-shard suffix and longest common prefix (LCP) arrays, and merge sorted runs across shards."""

import numpy as np

from flightlag.llm.arrays import is_run_start, concat_ranges

_WORD_BYTES = 8
_HEAD_BYTES = 5
# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21

MAX_SHARD_BYTES = 2**_POSITION_BITS - 2 * _WORD_BYTES

_SCALAR_FALLBACK_PAIRS = 64


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, following Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes are first grouped
    by their leading bytes. Each round sorts only the groups that are still tied, by the rank of the suffix
    ``depth`` bytes ahead, which doubles the depth.
    """
    if len(text) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(len(text), np.int64)
    # Positions past the end get the lowest ranks, in descending order, so that shorter suffixes sort first.
    ranks = np.append(
        np.empty(len(text), np.int32), np.arange(_WORD_BYTES, dtype=np.int32)[::-1]
    )
    slots = suffixes = np.arange(len(text))
    keys, depth = _prefix_keys(text), _HEAD_BYTES
    while len(slots):
        keys <<= _POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & (2**_POSITION_BITS - 1)
        is_group_start = is_run_start(keys >> _POSITION_BITS)
        suffix_array[slots] = suffixes
        ranks[suffixes] = group_ranks = (
            np.maximum.accumulate(slots * is_group_start) + _WORD_BYTES
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << _POSITION_BITS | ranks[suffixes + depth]
        depth = 2 * depth
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, following Kasai et al. (2001).

    In text order, match end positions never decrease. When both suffixes advance by one matching byte, the match
    ends at the same position, so the previous end is reused. Only the remaining (irreducible) matches are computed.
    """
    positions = np.arange(len(text))
    predecessors = np.full(len(text), len(text))
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(len(text), bool)
    is_reducible[1:] = (np.diff(predecessors) == 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    ends = np.zeros(len(text), np.int64)
    ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(ends) - positions)[suffix_array]


def merge_runs(
    text: np.ndarray,
    window: int,
    starts: np.ndarray,
    run_ids: np.ndarray,
    group_ids: np.ndarray,
) -> np.ndarray:
    """Flag each position in ``starts`` whose ``window`` bytes also appear in another run of the same group.

    ``run_ids`` maps each start to its run and ``group_ids`` maps each run to its group; both must be ascending.
    Windows within a run must be distinct and sorted. Runs are merged pairwise: each window of the right run is
    looked up in the left run by binary search and inserted if it is not found.
    """
    is_duplicate = np.zeros(len(text), bool)
    prefixes = _prefix_keys(text) >> 8 * max(_HEAD_BYTES - window, 0)
    windows = np.ndarray(len(text) - window + 1, f"S{window}", text, strides=1)
    while len(starts):
        group_sizes = np.diff(np.flatnonzero(np.append(is_run_start(group_ids), True)))
        is_right_run = concat_ranges(np.zeros_like(group_sizes), group_sizes) % 2 == 1
        is_left_run = ~is_right_run & np.repeat(group_sizes > 1, group_sizes)
        keys = (np.cumsum(is_left_run) - 1)[run_ids] << 8 * _HEAD_BYTES | prefixes[
            starts
        ]
        in_left = is_left_run[run_ids]
        in_right = is_right_run[run_ids]
        left_starts, left_keys, right_starts, right_keys = (
            starts[in_left],
            keys[in_left],
            starts[in_right],
            keys[in_right],
        )
        # The keys narrow each search to windows in the paired run that have the same prefix.
        low, high = (
            np.searchsorted(left_keys, right_keys, side) for side in ("left", "right")
        )
        indices, found = _binary_search(windows, left_starts, right_starts, low, high)
        is_duplicate[right_starts[found]] = is_duplicate[
            left_starts[indices[found]]
        ] = True
        starts = np.insert(left_starts, indices[~found], right_starts[~found])
        run_ids = (
            np.insert(left_keys, indices[~found], right_keys[~found]) >> 8 * _HEAD_BYTES
        )
        group_ids = group_ids[is_left_run]
    return is_duplicate


def words_at(text: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the 64-bit word starting at each position, including ``len(text)``. The text is zero-padded."""
    padded = np.append(text, np.zeros(_WORD_BYTES, np.uint8))
    return np.ndarray(len(text) + 1, f"{byte_order}u8", padded, strides=1).astype(
        np.uint64
    )


def _prefix_keys(text: np.ndarray) -> np.ndarray:
    return (words_at(text, ">")[:-1] >> 8 * (_WORD_BYTES - _HEAD_BYTES)).view(np.int64)


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes.

    Comparisons are vectorized one 64-bit word at a time; the last few long matches are finished individually.
    """
    words = words_at(text, "<")
    limits = len(text) - np.maximum(left, right)

    def count_matching_bytes(
        left_positions: np.ndarray, right_positions: np.ndarray
    ) -> np.ndarray:
        diff_bits = words[left_positions] ^ words[right_positions]
        return np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3

    lengths = count_matching_bytes(left, right).astype(np.int64)
    depth = _WORD_BYTES
    active = np.flatnonzero((lengths == depth) & (limits > depth))
    while len(active) > _SCALAR_FALLBACK_PAIRS:
        lengths[active] += count_matching_bytes(
            left[active] + depth, right[active] + depth
        )
        depth += _WORD_BYTES
        active = active[(lengths[active] == depth) & (limits[active] > depth)]
    for pair in active:
        mismatches = (
            text[left[pair] :][: limits[pair]] != text[right[pair] :][: limits[pair]]
        )
        lengths[pair] = mismatches.argmax() if mismatches.any() else limits[pair]
    return np.minimum(lengths, limits)


def _binary_search(
    windows: np.ndarray,
    sorted_starts: np.ndarray,
    query_starts: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Search ``sorted_starts[low:high]`` for each query window; return its insertion index and whether it was found."""
    found = np.zeros(len(query_starts), bool)
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        candidates = windows[sorted_starts[middle]]
        queries = windows[query_starts[active]]
        less = candidates < queries
        equal = candidates == queries
        found[active] = equal
        low[active] = np.where(less | equal, middle + less, low[active])
        high[active] = np.where(less, high[active], middle)
        active = active[low[active] < high[active]]
    return low, found
