"""Filter out documents that are short, repetitive, or mostly host-level boilerplate."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.llm.arrays import run_sums
from flightlag.llm.documents import (
    ROW_KEY_TYPE,
    WHITE_SPACE,
    row_key,
    restore_documents,
    text_or_empty,
    join_annotations,
)
from flightlag.llm.lines import hash_lines, with_remaining_text
from flightlag.llm.tasks import Columns, map_batches, split_batches
from flightlag.llm.words import Words, count_duplicate_lines
from flightlag.llm.workspace import Workspace, materialize_result, workspace

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_METRICS_SCHEMA = f"key {ROW_KEY_TYPE}, host long, n_chars long, " + ", ".join(
    f"{name} long" for name in _METRIC_COLUMNS
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document quality filters.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of its words are in trigrams that occur more than once in the document.

    A line of at least ``min_line_length`` is boilerplate for a host if it appears in more than
    ``max_line_documents`` of that host's documents, regardless of host size. A document is flagged as ``depleted``
    if boilerplate makes up more than ``max_boilerplate_share`` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_line_length: int = 10
    max_line_documents: int = 5
    max_boilerplate_share: float = 0.5


def evaluate_document_quality(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, detect boilerplate lines, and flag whether each document passes the filters.

    Returns one row per input row: ``key`` (see ``row_key``), ``host`` (a hash of that column), doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, boilerplate_lines (line positions; null if there are none),
    base_failed, depleted and kept.

    Documents with identical text count once per host, so exact duplicates do not make a text boilerplate and are
    left to deduplication. Duplicate rows and null ids therefore do not affect the flags. Null hosts form one group.
    Null text is treated as empty and fails the minimum length check. Other columns are ignored.
    """
    texts = documents.select(row_key(), _host_id(host), text_or_empty())
    fails_base_rules = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    )
    fails_boilerplate_rule = F.coalesce(
        "boilerplate_chars", F.lit(0)
    ) > limits.max_boilerplate_share * F.col("n_chars")
    with workspace(documents.sparkSession, "quality-rules") as work:
        metrics = work.store(map_batches(texts, _compute_metrics, _METRICS_SCHEMA))
        results = metrics.join(
            _find_boilerplate(work, documents, host, limits), ["key", "host"], "left"
        )
        flags = {
            "base_failed": fails_base_rules,
            "depleted": fails_boilerplate_rule,
            "kept": ~fails_base_rules & ~fails_boilerplate_rule,
        }
        columns = (
            "key",
            "host",
            "key.doc_id",
            *_METRIC_COLUMNS,
            "boilerplate_lines",
            *flags,
        )
        return materialize_result(
            results.withColumns(flags).select(*columns), "quality-verdicts"
        )


def clean_documents(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return rows that pass ``evaluate_document_quality``, preserving all columns and removing boilerplate lines."""
    passed = evaluate_document_quality(documents, host, limits).where("kept")
    join_key = F.struct("key", "host").alias("key")
    annotations = materialize_result(
        passed.select(join_key, "boilerplate_lines").distinct(), "kept-documents"
    )
    joined = join_annotations(
        documents, annotations, "inner", key=F.struct(row_key(), _host_id(host))
    )
    return restore_documents(
        with_remaining_text(joined, "boilerplate_lines"), text=F.col("remaining")
    )


def _host_id(host: str) -> Column:
    return F.xxhash64(F.col(host).cast("string")).alias("host")


def _find_boilerplate(
    work: Workspace, documents: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return the positions and total length of boilerplate lines, grouped by ``key`` and ``host``."""
    lines = work.store(
        hash_lines(documents, limits.min_line_length, host=_host_id(host))
    )
    doc_frequencies = lines.groupBy("host", "line_hash").agg(
        F.count_distinct("key.text_hash").alias("holders")
    )
    frequent_lines = work.store(
        doc_frequencies.where(F.col("holders") > limits.max_line_documents)
    )
    boilerplate = (
        lines.join(frequent_lines, ["host", "line_hash"])
        .select("key", "host", "position", "length")
        .distinct()
    )
    return work.store(
        boilerplate.groupBy("key", "host").agg(
            F.sort_array(F.collect_list("position")).alias("boilerplate_lines"),
            F.sum("length").alias("boilerplate_chars"),
        )
    )


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        words, texts = (
            Words.of(batch["text"]),
            batch["text"].cast(pa.large_binary()).to_pylist(),
        )
        n_chars = pc.utf8_length(batch["text"]).to_numpy()
        yield (
            batch["key"],
            batch["host"],
            n_chars,
            words.counts,
            n_chars - _count_occurrences(texts, WHITE_SPACE.encode()),
            _count_occurrences(texts, _SYMBOLS),
            [count_duplicate_lines(text)[0] for text in texts],
            run_sums(words.in_repeated_window(_REPEAT_WINDOW), words.offsets),
        )


def _count_occurrences(texts: list[bytes], characters: bytes) -> np.ndarray:
    return np.array(
        [len(text) - len(text.translate(None, characters)) for text in texts]
    )
