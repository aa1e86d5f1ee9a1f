"""Cross-document line deduplication using only built-in DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.llm.documents import restore_documents, join_annotations
from flightlag.llm.lines import hash_lines, with_remaining_text
from flightlag.llm.workspace import materialize_result, workspace


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop each line found in ``min_documents`` or more documents from all but the one with the smallest id.

    Lines are compared after normalisation by ``hash_lines``; those shorter than ``min_length`` are always kept.
    Returns every row with its remaining ``text``, ``n_lines`` (before dropping) and ``n_dropped``. Other
    columns pass through, unless they have one of these names.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count as one document,
    so duplicate rows do not remove each other's lines. Rows with a null id count as one document, which sorts last.

    Only hashes and positions are aggregated and joined. The texts are shuffled once, by row, to be rebuilt.
    """
    return restore_documents(
        _with_dropped_lines(documents, min_documents, min_length),
        text=F.col("remaining"),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )


def deduplicate_lines(
    documents: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop lines as ``drop_repeated_lines`` does, without adding the count columns. Only ``text`` changes."""
    return restore_documents(
        _with_dropped_lines(documents, min_documents, min_length),
        text=F.col("remaining"),
    )


def _with_dropped_lines(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    with workspace(documents.sparkSession, "line-dedup") as work:
        lines = work.store(hash_lines(documents, min_length).drop("length"))
        line_docs = lines.select("line_hash", "key.doc_id").distinct()
        doc_counts = line_docs.groupBy("line_hash").agg(
            F.count("*").alias("documents"), F.min("doc_id").alias("owner")
        )
        repeated_lines = work.store(
            doc_counts.where(F.col("documents") >= min_documents).drop("documents")
        )
        duplicates = lines.join(repeated_lines, "line_hash").where(
            ~F.col("key.doc_id").eqNullSafe(F.col("owner"))
        )
        dropped_positions = materialize_result(
            duplicates.groupBy("key").agg(F.collect_set("position").alias("dropped")),
            "dropped-lines",
        )
    return with_remaining_text(
        join_annotations(documents, dropped_positions), "dropped"
    )
