"""End-to-end tests for the named corpus queries and the corpus pipeline."""

import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightlag.llm import queries
from flightlag.session import create_small_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.brute_force import (
    find_connected_components,
    find_jaccard_pairs,
    remove_duplicate_substrings,
    split_words,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    perturb_text,
    make_edge_case_rows,
    get_reference_token_ids,
    generate_text,
    table,
)

WITH_SQL = [
    (queries.line_dedup, queries.LINE_DEDUP_SQL),
    (queries.quality_rules, queries.QUALITY_RULES_SQL),
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd-corpus")
    pq.write_table(
        table(spark, make_edge_case_rows() * 2).toArrow(),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    schemas = {"documents": DOCUMENTS_SCHEMA, "labels": "doc_id long, quality int"}
    for name, schema in (
        schemas | {"embeddings": "vec_id long, embedding array<float>"}
    ).items():
        pq.write_table(
            create_small_dataframe(spark, [], schema).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("data", ["medium_data", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"), WITH_SQL, ids=[query.__name__ for query, _ in WITH_SQL]
)
def test_query_matches_reference_sql(spark, request, query, sql, data):
    data_dir = request.getfixturevalue(data)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").select(
            "doc_id, text, source"
        ).create_view("documents")
        expected = conn.sql(sql)
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_dedup,
        queries.sharding,
        queries.token_files,
        queries.quality_classifier,
        queries.substring_dedup,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_jaccard_join_query_matches_brute_force(spark, medium_data):
    documents = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    expected = find_connected_components(
        documents["doc_id"], find_jaccard_pairs(documents["text"])
    )
    assert_rows(
        queries.jaccard_join(spark, medium_data).select(
            "doc_id", "n_links", "class_id"
        ),
        expected,
    )


def test_embedding_dedup_query_matches_brute_force(spark, medium_data):
    embeddings = pq.read_table(f"{medium_data}/embeddings.parquet").to_pydict()
    vectors = np.array(embeddings["embedding"])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = find_connected_components(
        embeddings["vec_id"],
        np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.9, 1)).tolist(),
    )
    assert_rows(queries.embedding_dedup(spark, medium_data).drop("kept"), expected)


def test_substring_dedup_query_matches_brute_force(spark, small_data):
    documents = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    reference_results = zip(
        documents["doc_id"], remove_duplicate_substrings(documents["text"], 200)
    )
    expected = [
        (doc_id, sum(length for _, length in spans), len(spans))
        for doc_id, (spans, _) in reference_results
    ]
    assert_rows(
        queries.substring_dedup(spark, small_data).select(
            "doc_id", "n_removed", "n_spans"
        ),
        expected,
    )


def test_classifier_beats_majority_baseline_on_held_out_labels(spark, medium_data):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    scored = queries.quality_classifier(spark, medium_data).toPandas()
    assert scored["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"]].merge(labels)
    assert (
        (held_out["predicted"] == held_out["quality"]).mean()
        >= 0.95
        > held_out["quality"].mean()
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    shared_line = "a made-up line that two documents have"
    clean_rows = [
        (doc_id, generate_text(doc_id, 120), f"source{doc_id % 2}")
        for doc_id in range(40)
    ]
    single_line_text = generate_text("near", 300, line_words=300)
    corpus = clean_rows + [
        (50, f"{shared_line}\n{generate_text(50, 70)}", None),
        (51, f"{generate_text(51, 70)}\n{shared_line}", None),
    ]
    corpus += [
        (60, single_line_text, "source0"),
        (61, perturb_text(single_line_text, 0, 2), "source1"),
        (None, generate_text("no id", 60), None),
    ]
    corpus += [
        (70, "too short", "source0"),
        (71, "again and " * 60, "source0"),
        (72, None, None),
    ]
    documents_df, stage_rows = table(spark, corpus).selectExpr("*", "0L AS n_chars"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, documents_df, "")
        assert result_df.dtypes == documents_df.dtypes
        documents_df = spark.createDataFrame(result_df.toArrow())
        stage_rows[name] = rows(documents_df, "doc_id", "text")

    assert {doc_id for doc_id, _ in stage_rows["quality_rules"]} == {
        *range(40),
        50,
        51,
        60,
        61,
        None,
    }
    assert set(stage_rows["line_dedup"]) - set(stage_rows["quality_rules"]) == {
        (51, generate_text(51, 70))
    }
    assert [
        doc_id
        for doc_id, _ in set(stage_rows["line_dedup"]) - set(stage_rows["jaccard_join"])
    ] == [61]
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in stage_rows[name])
        for name in ("jaccard_join", "source_mixing")
    )
    assert (
        abs(words_after - words_before) <= 120
        and stage_rows["source_mixing"].count((51, generate_text(51, 70))) == 3
    )
    assert all(
        n_chars == len(text) for n_chars, text in rows(documents_df, "n_chars", "text")
    )
    token_ids = get_reference_token_ids(
        "byte_bpe_50k.json", [text for _, text in stage_rows["source_mixing"]], 0
    )
    assert sum(
        length
        for [length] in rows(corpus_pipeline.packing(spark, documents_df, ""), "length")
    ) == sum(map(len, token_ids))
