"""Helpers to split texts into hashed lines and rebuild them with selected lines removed."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.llm.documents import WHITE_SPACE, digest, row_key, text_or_empty


def hash_lines(
    documents: DataFrame, min_length: int, **extra_cols: Column
) -> DataFrame:
    """Return key, position, length, line_hash and ``extra_cols`` for each line of at least ``min_length`` code points.

    Each line is trimmed of whitespace and has A-Z lower-cased before its length and hash are computed.
    """
    texts = documents.select(
        row_key(),
        text_or_empty(),
        *(value.alias(name) for name, value in extra_cols.items())
    )
    lines = texts.select(
        "key",
        *extra_cols,
        F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).withColumn(
        "length", F.length("line")
    )
    # ``lower`` is many times faster than ``translate`` and is equivalent for ASCII-only lines.
    lowercased = F.when(
        F.octet_length("line") == F.col("length"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return (
        trimmed.where(F.col("length") >= min_length)
        .withColumn("line_hash", digest(lowercased))
        .drop("line")
    )


def with_remaining_text(df: DataFrame, dropped_col: str) -> DataFrame:
    """Add ``lines`` (split from ``document.text``) and ``remaining`` (the text minus the positions in ``dropped_col``)."""
    with_lines = df.withColumn(
        "lines", F.split(F.coalesce("document.text", F.lit("")), "\n")
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_col
    )
    rebuilt_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    return with_lines.withColumn(
        "remaining",
        F.when(F.isnull(dropped_col), F.col("document.text")).otherwise(rebuilt_text),
    )
