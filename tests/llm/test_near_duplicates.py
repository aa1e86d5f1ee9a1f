"""Tests for the Jaccard join, embedding deduplication and their shared connected components step."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from flightlag.llm.components import connected_components
from flightlag.llm.embedding_dedup import cluster_similar_vectors
from flightlag.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from flightlag.llm.linking import Comparison, verify_buckets
from flightlag.llm.lsh_forest import LshForest
from flightlag.llm.spill_trees import SpillForest
from flightlag.llm.words import Words
from flightlag.llm.workspace import workspace
from flightlag.session import create_small_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.brute_force import find_connected_components, find_jaccard_pairs
from tests.llm.corpora import perturb_text, make_edge_case_rows, generate_text, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_sequential_text(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random vector with the given cosine similarity to a unit vector."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(199, node) for node in range(100, 199)]
        + [(70, 70)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)]
    expected = find_connected_components(
        range(300), [edge for edge in edges if edge[0] != edge[1]]
    )
    with workspace(spark, "test") as work:
        components_df = connected_components(
            work, create_small_dataframe(spark, edges, "a long, b long")
        )
        assert_rows(
            components_df,
            [(node, component_id) for node, degree, component_id in expected if degree],
        )


def test_jaccard_join_matches_brute_force(spark):
    large_cluster_text = generate_text("crowd", 150)
    small_cluster_text = generate_text("small", 300)
    texts = [generate_text(seed, 80) for seed in range(60)] + [
        generate_text("copied", 90)
    ] * 40
    texts += [
        perturb_text(large_cluster_text, seed, seed % 4) for seed in range(120)
    ] + [perturb_text(small_cluster_text, seed, 3) for seed in range(4)]
    texts += [
        make_sequential_text("chain", start, start + 104) for start in range(0, 60, 10)
    ]
    texts += [
        make_sequential_text("at", 0, 104),
        make_sequential_text("at", 0, 84),
        make_sequential_text("under", 0, 104),
        make_sequential_text("under", 0, 83),
    ]
    texts += ["two  words", "two\nwords", "Two words"]
    corpus = [
        (i * 37 % 250, text, "a") for i, text in enumerate(texts)
    ] + make_edge_case_rows()
    expected = find_connected_components(
        [row[0] for row in corpus], find_jaccard_pairs([row[1] for row in corpus])
    )
    result_df = cluster_similar_documents(table(spark, corpus), block_rows=16)
    assert_rows(result_df.select("doc_id", "n_links", "class_id"), expected)


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(spark):
    def make_verifier(max_distance):
        def verify(tile, pair_mask):
            positions = tile["place"].to_numpy()
            assert (
                max_distance < 10
                or not (pair_mask & (positions < 5) & (positions < 5)[:, None]).any()
            )
            return np.nonzero(
                pair_mask & (np.abs(positions[:, None] - positions) <= max_distance)
            )

        return verify

    positions = [i % 5 for i in range(3000)] + [12, 22, 40]
    items_df = create_small_dataframe(
        spark, enumerate(positions), "item long, place long"
    ).selectExpr("*", "2L AS copies", "8 AS size")
    with workspace(spark, "test") as work:
        comparison = Comparison(("place",), make_verifier(10), make_verifier(5))
        verified_df = verify_buckets(
            work,
            items_df,
            items_df.selectExpr("item", "0L AS bucket"),
            comparison,
            block_rows=100,
        )
        neighbor_counts = [2999 + (position >= 2) for position in positions[:3000]] + [
            1801,
            1,
        ]
        assert_rows(
            verified_df.groupBy("item").sum("n_links"),
            enumerate(2 * count for count in neighbor_counts),
        )


@pytest.mark.parametrize("target", [0.9, 0.99, 0.9999])
def test_lsh_forest_shortens_prefixes_to_reach_target_recall(target):
    texts = [
        make_sequential_text(f"pair{pair}-", 0, stop)
        for pair in range(250)
        for stop in (54, 44)
    ]
    forest = LshForest(target_recall=target, trees=8)
    words = Words.of(pa.array(texts))
    left, right = forest.links(
        forest.signatures(words), words, np.triu(np.ones((500, 500), bool), 1)
    )
    assert (left // 2 == right // 2).all()
    assert len(left) / 250 >= target - 3 * math.sqrt(target * (1 - target) / 250)


def test_lsh_forest_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)


def test_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (3, perturb_text(text, 0, 1), "b"),
        (5, other_text, "a"),
        (7, None, "a"),
        (None, generate_text(3, 50), None),
    ]
    duplicates = [
        (4, text, "a"),
        (None, text, "a"),
        (5, other_text, "a"),
        (6, other_text, "a"),
        (8, " ", "a"),
    ]
    documents_df = table(spark, expected + duplicates)
    result_df = drop_near_duplicates(documents_df)
    assert result_df.columns == documents_df.columns
    assert_rows(result_df.select("doc_id", "text", "source"), expected)


def test_embedding_dedup_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((900, 32))
    base /= np.linalg.norm(base, axis=1)[:, None]
    neighbors = [
        make_vector_at_cosine(rng, base[n], (0.8999, 0.9001, 0.95)[n % 3]) * (n + 1)
        for n in range(150)
    ]
    dense_cluster = [make_vector_at_cosine(rng, base[200], 0.99) for _ in range(500)]
    vectors = np.array([*base, *neighbors, *dense_cluster, *[base[201]] * 300])
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = find_connected_components(
        ids, np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist()
    )
    embeddings_df = table(spark, list(zip(ids, vectors.tolist())), EMBEDDINGS_SCHEMA)
    forest = SpillForest(
        target_recall=0.9999, trees_at_once=8, leaf_size=32, cell_size=200
    )
    result_df = cluster_similar_vectors(embeddings_df, forest, block_rows=64)
    assert_rows(result_df, [(*row, row[0] == row[2]) for row in expected])


@pytest.mark.parametrize("mean_cosine", [0.6, 0.77])
def test_reaches_target_recall_in_large_diffuse_cluster(spark, mean_cosine):
    rng = np.random.default_rng(0)
    background = rng.standard_normal((6000, 64))
    axis = background[0] / np.linalg.norm(background[0])
    cluster = [
        make_vector_at_cosine(rng, axis, math.sqrt(mean_cosine)) for _ in range(1500)
    ]
    center = math.sqrt(mean_cosine) * axis
    radius = math.sqrt(1 - mean_cosine)
    # Rotate neighbors around the cluster axis so that they are as close to the center as the other members.
    neighbors = [
        center
        + radius
        * make_vector_at_cosine(
            rng, (vector - center) / radius, (cosine - mean_cosine) / (1 - mean_cosine)
        )
        for vector, cosine in zip(cluster, rng.uniform(0.9001, 0.93, len(cluster)))
    ]
    vectors = np.array([*cluster, *neighbors, *background[1:]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.9).sum(axis=1) - 1
            for chunk in np.array_split(unit_vectors, 10)
        ]
    )
    forest = SpillForest(leaf_size=64, cell_size=1000)
    result_df = cluster_similar_vectors(
        table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA), forest
    )
    actual = np.array(
        [n_links for _, n_links in sorted(rows(result_df, "vec_id", "n_links"))]
    )
    assert (actual <= expected).all()
    assert actual.sum() >= forest.target_recall * expected.sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    cases = [
        (vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors)
    ]
    cases += [
        (20, [1e300, 1e300], 3, 20),
        (21, [1e-300, 1e-300], 3, 20),
        (21, [1e-300, 1e-300], 3, 20),
        (None, [2.0, 2.0], 3, 20),
        (None, [-1.0, -1.0], 0, None),
        (22, [1.0, 1.0, 0.0], 0, 22),
        (23, [1.0] * 10 + [0.0], 1, 23),
        (24, [0.0] + [1.0] * 10, 1, 23),
    ]
    result_df = cluster_similar_vectors(
        table(spark, [case[:2] for case in cases], EMBEDDINGS_SCHEMA)
    )
    assert_rows(
        result_df.drop("kept"),
        [(vec_id, n_links, component) for vec_id, _, n_links, component in cases],
    )
    assert len(rows(result_df.where("kept"))) == 16


def test_tree_count_increases_with_data_size_and_skew():
    forest = SpillForest()
    assert (
        forest.min_trees
        == forest.trees_for(1000, 1.0)
        < forest.trees_for(10**9, 1.0)
        < forest.trees_for(10**9, 0.6)
    )
