"""NumPy helpers for ragged arrays: variable-length runs stored contiguously in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. An empty run sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def has_adjacent_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous or next value."""
    is_start = is_run_start(values)
    return ~(is_start & np.append(is_start[1:], True))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte buffer and its offsets for an Arrow string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 29
    return mixed


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal spans of true values in each run; return their run indices, run-relative starts and lengths."""
    is_boundary = np.append(is_run_start(mask), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_true = mask[boundaries[:-1]]
    starts = boundaries[:-1][is_true]
    lengths = np.diff(boundaries)[is_true]
    run_ids = np.searchsorted(offsets, starts, "right") - 1
    return run_ids, starts - offsets[run_ids], lengths
