"""Tests for cross-document line deduplication."""

from flightlag.llm.line_dedup import drop_repeated_lines, deduplicate_lines
from tests.comparing import assert_rows, rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, table


def test_drops_repeated_lines_and_preserves_extra_columns(spark):
    cases = [
        (
            2,
            "Shared line one\nshared line one\nnine char",
            "Shared line one\nshared line one\nnine char",
            3,
            0,
        ),
        (
            3,
            "first\n \tSHARED LINE ONE\r\nnine char\nshared line one",
            "first\nnine char",
            4,
            2,
        ),
        (4, "shared line one", "", 1, 1),
        (
            5,
            "ÉÉÉÉÉÉÉÉÉÉ\nééééééééé\nÜber DEN Fluss",
            "ÉÉÉÉÉÉÉÉÉÉ\nééééééééé\nÜber DEN Fluss",
            3,
            0,
        ),
        (6, "éééééééééé\nééééééééé\nÜber den fluss\n", "éééééééééé\nééééééééé\n", 4, 1),
        (7, "ten chars.\nten chars.", "ten chars.\nten chars.", 2, 0),
        (7, "ten chars.\nten chars.", "ten chars.\nten chars.", 2, 0),
        (8, "own words\nten chars.", "own words", 2, 1),
        (8, "ten chars.\nother words", "other words", 2, 1),
        (None, "shared line one\nonly without an id", "only without an id", 2, 1),
        (None, "only without an id", "only without an id", 1, 0),
        (9, None, None, 1, 0),
        (10, "", "", 1, 0),
    ]
    result_df = drop_repeated_lines(
        table(spark, [(doc_id, text, None) for doc_id, text, *_ in cases])
    )
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert set(rows(result_df, *CONFLICTING_COLUMN_NAMES)) == {
        ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    }


def test_handles_high_frequency_line_and_long_documents(spark):
    long_text = "\n".join(f"numbered line {i}" for i in range(20_000))
    texts = [
        long_text,
        long_text + "\nthe end",
        *(f"a common header\nbody {i}" for i in range(300)),
    ]
    documents_df = table(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )
    result_df = deduplicate_lines(documents_df)
    assert result_df.columns == documents_df.columns
    expected = [long_text, "the end", texts[2], *(f"body {i}" for i in range(1, 300))]
    assert rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_threshold_counts_documents_not_occurrences(spark):
    texts = [
        "in two documents\nin two documents\nin three documents",
        "in two documents\nin three documents",
    ]
    documents_df = table(
        spark,
        [
            (doc_id, text, "a")
            for doc_id, text in enumerate([*texts, "in three documents"])
        ],
    )
    assert rows(
        drop_repeated_lines(documents_df, min_documents=3), "doc_id", "n_dropped"
    ) == [(0, 0), (1, 1), (2, 1)]
