"""Tests for sharding by balanced label propagation."""

import random

from flightlag.llm.sharding import assign_shards, link_exact_duplicates
from flightlag.session import create_small_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.corpora import make_edge_case_rows, generate_text, table

LINKS_SCHEMA = "left_id long, right_id long"


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard")["slot"]
    )


def test_colocates_duplicates_and_splits_oversized_group_to_balance_shards(spark):
    texts = [generate_text(seed, 10 + seed % 30) for seed in range(500)] + [
        generate_text(-seed, 20) for seed in range(1, 40)
    ] * 3
    documents = table(
        spark,
        [
            (doc_id, text, "a")
            for doc_id, text in enumerate(texts + [generate_text("huge", 25)] * 300)
        ],
    )
    assignments = assign_shards(
        documents, link_exact_duplicates(documents), shards=6
    ).toPandas()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 6
        and (shard_sizes - shard_sizes.mean()).abs().max()
        <= 2 * assignments["size"].max()
    )
    assert (assignments.groupby("text_crc32")["shard"].nunique() > 1).sum() <= 3
    assert_contiguous_slots(assignments)


def test_label_propagation_reduces_cross_shard_links(spark):
    rng = random.Random(0)
    links = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(200)
        for _ in range(4)
    ]
    documents = table(spark, [(doc_id, "text", "a") for doc_id in range(260)])
    links_with_invalid_ids = create_small_dataframe(
        spark, [*links, (1, None), (1, 999)], LINKS_SCHEMA
    )

    def count_cross_shard_links(max_steps):
        assignments = assign_shards(
            documents, links_with_invalid_ids, 4, "rows", max_steps
        )
        shard_by_doc_id = dict(rows(assignments, "doc_id", "shard"))
        return sum(
            shard_by_doc_id[left] != shard_by_doc_id[right] for left, right in links
        )

    assert (
        count_cross_shard_links(max_steps=5) < count_cross_shard_links(max_steps=0) / 4
    )


def test_shard_row_counts_differ_by_at_most_one_for_edge_case_rows(spark):
    corpus = make_edge_case_rows() + [(7, "one row, repeated", "a")] * 30
    documents = table(spark, corpus)
    result = assign_shards(
        documents, link_exact_duplicates(documents), shards=4, balance="rows"
    )
    assert_rows(
        result.select("doc_id", "size"),
        [(row[0], len((row[1] or "").encode()) + 1) for row in corpus],
    )
    assignments = result.toPandas()
    assert sorted(assignments["shard"].value_counts()) == [11, 11, 11, 12]
    assert_contiguous_slots(assignments)
