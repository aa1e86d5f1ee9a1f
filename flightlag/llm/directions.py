"""Int8 quantization of vector directions. A code stores one byte per component and the angular quantization error.

Angles obey the triangle inequality, so two codes give a lower bound on the angle between the original vectors.
Pruning pairs by that bound introduces no false negatives from quantization.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightlag.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets

# Upper bound on the error of a cosine similarity computed in single precision.
ROUNDING_TOLERANCE = 1e-4

_ANGLE_ERROR_DTYPE = np.dtype("<f4")
_QUANTIZATION_STEPS = 127


def encode(vectors: pa.Array) -> pa.Array:
    """Quantize finite, nonzero vectors. Two codes have the same length if and only if their vectors do."""
    values, lengths = rescale_vectors(vectors)
    offsets = lengths_to_offsets(lengths)

    def compute_norms(components: np.ndarray) -> np.ndarray:
        return np.sqrt(np.add.reduceat(components * components, offsets[:-1]))

    quantized = np.rint(
        values
        * np.repeat(
            _QUANTIZATION_STEPS / np.maximum.reduceat(np.abs(values), offsets[:-1]),
            lengths,
        )
    )
    chord_lengths = compute_norms(
        values / np.repeat(compute_norms(values), lengths)
        - quantized / np.repeat(compute_norms(quantized), lengths)
    )
    angle_errors = to_binary_array(
        (2 * np.arcsin(chord_lengths / 2)).astype(_ANGLE_ERROR_DTYPE),
        np.arange(len(offsets)),
    )
    empty_separator = pa.scalar(b"", pa.large_binary())
    return pc.binary_join_element_wise(
        angle_errors,
        to_binary_array(quantized.astype(np.int8), offsets),
        empty_separator,
    )


def decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode equal-length codes into unit vectors and their angular quantization errors."""
    angle_errors, quantized = np.hsplit(
        to_byte_buffer(codes)[0].reshape(len(codes), -1), [_ANGLE_ERROR_DTYPE.itemsize]
    )
    vectors = quantized.view(np.int8).astype(np.float32)
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        angle_errors.copy().view(_ANGLE_ERROR_DTYPE).ravel(),
    )


def find_candidate_pairs(
    threshold: float, unit_vectors: np.ndarray, angle_errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of decoded vectors whose originals may have cosine similarity >= ``threshold``."""
    max_angles = np.minimum(
        math.acos(threshold) + angle_errors + angle_errors.max(), math.pi
    )
    is_candidate = (
        unit_vectors @ unit_vectors.T
        >= (np.cos(max_angles) - ROUNDING_TOLERANCE)[:, None]
    )
    left, right = np.nonzero(is_candidate)
    is_mutual = (left < right) & is_candidate[right, left]
    return left[is_mutual], right[is_mutual]


def rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened, rescaled components in double precision and each vector's dimension.

    Each vector is scaled by a power of two, which is exact, so that its squares neither overflow nor underflow.
    """
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = vectors.value_lengths().to_numpy()
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), lengths_to_offsets(lengths)[:-1])
    )
    return np.ldexp(values, -np.repeat(exponents, lengths)), lengths
