"""Tests for the quality rules and quality classifier. The junk text and site notices are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from flightlag.llm.attention import AttentionModel, Bags, TrainingConfig
from flightlag.llm.passages import N_FEATURES, extract_passage_features
from flightlag.llm.quality_classifier import QualityClassifier
from flightlag.llm.quality_rules import (
    QualityThresholds,
    clean_documents,
    evaluate_document_quality,
)
from flightlag.session import create_small_dataframe
from tests.comparing import assert_rows, rows
from tests.llm.corpora import make_edge_case_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, label int"
COOKIE_NOTICE = "Accept our cookies to go on reading"


def test_base_rules_at_boundary_values(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i:02}" for i in range(count))

    cases = [
        (make_distinct_words(49), 49, 147, 0, 0, 0, True),
        (make_distinct_words(50), 50, 150, 0, 0, 0, False),
        ("a " * 30 + make_distinct_words(30), 60, 120, 0, 0, 30, False),
        ("a " * 31 + make_distinct_words(30), 61, 121, 0, 0, 31, True),
        ("é# b|c d\n \né# b|c d\n \né# b|c d \n<>", 10, 20, 8, 1, 9, True),
        (None, 0, 0, 0, 0, 0, True),
    ]
    quality_df = evaluate_document_quality(
        table(spark, [(doc_id, case[0], "a") for doc_id, case in enumerate(cases)])
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert_rows(
        quality_df.select(*columns),
        [(doc_id, *case[1:], not case[-1]) for doc_id, case in enumerate(cases)],
    )


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    template = generate_text("template", 90)
    cleaned = [
        (doc_id, generate_text(doc_id, 60), host)
        for doc_id, host in enumerate(["a"] * 4 + [None] * 4)
    ]
    unchanged = [
        (doc_id, f"{COOKIE_NOTICE}\n{generate_text(doc_id, 60)}", "b")
        for doc_id in (0, 11, 12)
    ]
    unchanged += [
        (doc_id, generate_text("copied", 60), "a")
        for doc_id in [20, 20, *range(21, 30)]
    ]
    mostly_boilerplate = [
        (doc_id, f"{template}\n{generate_text(doc_id, 20)}", "c")
        for doc_id in range(30, 34)
    ]
    with_notice = [
        (
            doc_id,
            f" {COOKIE_NOTICE.upper() if doc_id % 2 else COOKIE_NOTICE}\n{text}",
            host,
        )
        for doc_id, text, host in cleaned
    ]
    documents_df = table(spark, with_notice + unchanged + mostly_boilerplate)
    result_df = clean_documents(
        documents_df, limits=QualityThresholds(max_line_documents=3)
    )
    assert result_df.columns == documents_df.columns
    assert_rows(result_df.select("doc_id", "text", "source"), cleaned + unchanged)


def test_detects_boilerplate_regardless_of_host_size(spark):
    template = generate_text("template", 90)
    cases = [
        (f"{template}\n{generate_text(seed, 20)}", 6, False) for seed in range(200)
    ]
    cases += [
        (f"{COOKIE_NOTICE}\n{generate_text(seed, 60)}", 1, True)
        for seed in range(200, 206)
    ]
    cases += [
        (f"A line that only five pages have\n{generate_text(seed, 60)}", None, True)
        for seed in range(206, 211)
    ]
    texts = [case[0] for case in cases] + [
        f"Another page, number {i}" for i in range(30_000)
    ]
    quality_df = evaluate_document_quality(
        table(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])
    )
    result_df = quality_df.where("NOT base_failed").selectExpr(
        "doc_id", "array_size(boilerplate_lines)", "kept"
    )
    assert_rows(result_df, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Bags(rng.standard_normal((9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1.0, 0.0, 1.0])
    model = AttentionModel.fit(
        bags,
        labels,
        TrainingConfig(hidden_units=4, attention_units=3, steps=5, learning_rate=0.2),
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.predict(bags)[0])).mean()

    for name, gradient in model.gradients(bags, labels).items():
        loss_before = compute_loss()
        delta = 1e-7 * rng.standard_normal(model.weights[name].shape)
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        ), name


def test_passage_features_are_independent_of_batching():
    texts = [generate_text(1, 200), "", generate_text(2, 65), generate_text(1, 200)]
    batched = extract_passage_features(pa.array(texts), 64)
    assert (
        batched.offsets.tolist() == [0, 4, 5, 7, 11]
        and batched.features.shape[1] == N_FEATURES
    )
    per_text_features = [
        extract_passage_features(pa.array([text]), 64).features for text in texts
    ]
    assert np.array_equal(batched.features, np.vstack(per_text_features))


def test_attention_identifies_corrupted_passage_in_held_out_documents(spark):
    def make_document_text(doc_id):
        passages = [generate_text(f"{doc_id}-{i}", 64) for i in range(8)]
        if doc_id % 3 == 0:
            passages[doc_id % 8] = passages[doc_id % 8].replace(" ", "$$$ ")
        return "\n".join(passages)

    documents_df = table(
        spark,
        [(doc_id, make_document_text(doc_id), "a") for doc_id in range(360)]
        + make_edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (99_999, 0),
    ]
    scored = (
        QualityClassifier.fit(
            documents_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
        )
        .score(documents_df)
        .collect()
    )
    assert len(scored) == 360 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    held_out = [row for row in scored if row.doc_id in range(240, 360)]
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 3 > 0) for row in held_out])
        >= 0.98
    )
    assert (
        np.mean(
            [
                np.argmax(row.attention) == row.doc_id % 8
                for row in held_out
                if row.doc_id % 3 == 0
            ]
        )
        >= 0.95
    )


def test_scores_are_neutral_when_max_passages_excludes_all_training_data(spark):
    documents_df = table(spark, [(1, generate_text(1, 500), "a"), (2, None, None)])
    classifier = QualityClassifier.fit(
        documents_df,
        create_small_dataframe(spark, [(1, 1)], LABELS_SCHEMA),
        max_passages=3,
    )
    assert rows(classifier.score(documents_df), "doc_id", "score") == [
        (1, 0.5),
        (2, 0.5),
    ]
