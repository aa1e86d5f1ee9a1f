"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest

from flightlag.llm.mixing import cyclic_weights, mix_sources, build_mixed_corpus
from flightlag.session import create_small_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.brute_force import split_words
from tests.llm.corpora import make_edge_case_rows, table

WEIGHTS_SCHEMA = "source string, weight double"


def make_source_documents(**counts_by_source):
    """Build the given number of documents per source, each with 5 to 15 words (10 on average)."""
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return [
        (i, "word " * (10 + (-1) ** i * (i // 2 % 6)), source)
        for i, source in enumerate(sources)
    ]


def assert_near_targets(mix_df):
    for _, group in mix_df.toPandas().groupby("source", dropna=False):
        assert (
            abs(group["size"] @ group["copies"] - group["target"].max())
            <= group["size"].max() / 2 + 1e-6
        )
        assert (
            group["copies"].max() - group["copies"].min() <= 1
            and group["copies"].between(0, 3).all()
        )


def test_weights_cycle_over_sources_in_code_point_order(spark, either_size):
    documents_df = table(
        spark,
        [(1, "", source) for source in ["b", None, "a", "B", "é", "a", "😀", "￿"]],
    )
    expected = [("B", 1), ("a", 2), ("b", 3), ("é", 1), ("￿", 2), ("😀", 3), (None, 1)]
    assert_rows(cyclic_weights(documents_df, (1, 2, 3)), expected)


def test_redistributes_excess_until_no_target_exceeds_cap(spark, either_size):
    # Source c is allocated 3/7 of 60,000 words but capped at 600. This raises b from 17,143 to 29,700, capped at 21,000.
    documents_df = table(spark, make_source_documents(a=4000, b=700, c=20, d=1280))
    mix_df = mix_sources(documents_df, cyclic_weights(documents_df, (1, 2, 3)))
    expected = [
        ("a", 40_000, 19_200.0),
        ("b", 7000, 21_000.0),
        ("c", 200, 600.0),
        ("d", 12_800, 19_200.0),
    ]
    assert_rows(mix_df.select("source", "source_size", "target").distinct(), expected)
    assert_near_targets(mix_df)


def test_smaller_mix_is_subset_of_larger_regardless_of_partitioning(spark):
    corpus = make_source_documents(a=300, b=200, unweighted=10)
    weights_df = create_small_dataframe(spark, [("a", 1.0), ("b", 1.0)], WEIGHTS_SCHEMA)
    documents_df = table(spark, corpus, partitions=5)
    smaller_df = build_mixed_corpus(documents_df, weights_df, 0.3)
    larger_df = build_mixed_corpus(table(spark, corpus), weights_df, 0.9)
    assert smaller_df.columns == documents_df.columns
    assert Counter(rows(smaller_df)) < Counter(rows(larger_df))
    assert sum(
        len(split_words(text)) for [text] in rows(larger_df, "text")
    ) == pytest.approx(0.9 * 5100, abs=15)
    assert set(rows(larger_df, "source")) == {("a",), ("b",)}


def test_handles_edge_case_rows(spark):
    corpus = [*make_edge_case_rows(), (1, "", "without words")]
    documents_df = table(spark, corpus)
    mix_df = mix_sources(documents_df, cyclic_weights(documents_df, (1, 2, 3)))
    assert_rows(
        mix_df.select("doc_id", "size"),
        [(doc_id, len(split_words(text))) for doc_id, text, _ in corpus],
    )
    targets = dict(rows(mix_df, "source", "target"))
    assert sum(targets.values()) == pytest.approx(
        sum(len(split_words(row[1])) for row in corpus)
    )
    assert (targets[None], targets["without words"]) == (210, 0)
    assert_near_targets(mix_df)
