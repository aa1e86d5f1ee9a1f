"""Tests for suffix arrays and substring deduplication."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlag.llm.substring_dedup import remove_repeated_substrings
from flightlag.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import perturb_text, make_edge_case_rows, generate_text, table

SHORT_BYTES_STRATEGY = st.lists(
    st.sampled_from([0, 0, 1, 200, 255]), min_size=1, max_size=60
).map(bytes)


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_substrings(table(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]
    reference_results = remove_duplicate_substrings([row[1] for row in rows], window)
    expected = [
        (row[0], len((row[1] or "").encode()), *reference)
        for row, reference in zip(rows, reference_results)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@settings(deadline=None, database=None)
@given(SHORT_BYTES_STRATEGY, st.integers(1, 8), SHORT_BYTES_STRATEGY)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, suffix):
    data = pattern * repeats + suffix
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(text).tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert build_lcp_array(text, np.array(expected)).tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("window", [2, 3, 7])
def test_merge_runs_finds_duplicate_windows_within_each_group(window):
    rng = np.random.default_rng(window)
    text = rng.choice(np.array([0, 255], np.uint8), 1300)
    groups = np.array([1, 2, 2, 3, 3, 3, 4, 4, 4, 4, 4, 4, 4])
    runs = [
        {
            bytes(text[start : start + window]): start
            for start in 100 * run_id + rng.integers(90, size=9)
        }
        for run_id in range(13)
    ]
    entries = [
        (start, run_id, content)
        for run_id, run in enumerate(runs)
        for content, start in sorted(run.items())
    ]
    starts, run_ids, _ = map(np.array, zip(*entries))
    run_counts = [
        sum(content in runs[n] for n in np.flatnonzero(groups == groups[run_id]))
        for _, run_id, content in entries
    ]
    duplicate_mask = merge_runs(text, window, starts, run_ids, groups)
    assert set(np.flatnonzero(duplicate_mask)) == set(starts[np.array(run_counts) > 1])


def test_injected_duplicates_and_edge_case_rows_match_brute_force(spark):
    passage = "0123456789" + generate_text("passage", 60).encode().hex()
    original = generate_text("original", 400)
    texts = [
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{passage[300:499]}>",
        f"({passage[300:499]})",
        passage[500:600],
        passage[600:700],
        passage[500:700],
        generate_text("itself", 50) * 2,
        "ab" * 101,
        "cd" * 100 + "c",
        original,
        *(perturb_text(original, seed, 4) for seed in range(6)),
    ]
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()
    assert_matches_brute_force(spark, rows, 200, shard_bytes=4000)


def test_high_frequency_anchors_are_resolved_in_additional_passes(spark):
    rng = random.Random(1)
    common_text = generate_text("common", 12)
    texts = [generate_text("copied", 40)] * 60 + [
        f"{generate_text(seed, 9)} {common_text} {generate_text(-seed, 9)}"
        for seed in range(1, 90)
    ]
    texts += ["".join(rng.choices("aaaaaaab", k=300)) for _ in range(20)]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    assert_matches_brute_force(spark, rows, 24, shard_bytes=1200, crowd=6)
