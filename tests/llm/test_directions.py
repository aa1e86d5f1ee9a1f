"""Tests for quantized encoding of vector directions."""

import math

import numpy as np
import pyarrow as pa
import pytest

from flightlag.llm import directions


def make_pairs_at_cosine(cosine, dimensions, outlier_scale=1):
    """Return 200 unit vectors (first component pre-scaled by ``outlier_scale``), then one at ``cosine`` to each."""
    base, orthogonal = np.random.default_rng(dimensions).standard_normal(
        (2, 200, dimensions)
    )
    base[:, 0] *= outlier_scale
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack([base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal])


def find_candidate_pair_set(vectors):
    left, right = directions.find_candidate_pairs(
        0.9, *directions.decode(directions.encode(pa.array(vectors.tolist())))
    )
    return set(zip(left.tolist(), right.tolist()))


@pytest.mark.parametrize("dimensions", [2, 3, 64, 1024])
@pytest.mark.parametrize("outlier", [1, 300])
def test_quantization_preserves_pairs_at_threshold(dimensions, outlier):
    assert find_candidate_pair_set(make_pairs_at_cosine(0.9, dimensions, outlier)) >= {
        (i, i + 200) for i in range(200)
    }


def test_prunes_pairs_just_below_threshold():
    assert not find_candidate_pair_set(make_pairs_at_cosine(0.88, 64))


def test_encodes_mixed_dimensions_and_magnitudes_in_one_batch():
    codes = directions.encode(
        pa.array([[3e300, -4e300], [-1e-320], [0.0, 2.0, 0.0], [3e-300, -4e-300]])
    )
    for code, expected in zip(
        codes, ([0.6, -0.8], [-1], [0, 1, 0], [0.6, -0.8]), strict=True
    ):
        [decoded], [error] = directions.decode(pa.array([code.as_py()]))
        assert error < 0.01 and np.linalg.norm(decoded - expected) == pytest.approx(
            error, abs=1e-6
        )
