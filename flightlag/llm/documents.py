"""Column expressions for document tables, and helpers for joining annotations back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Return a join key that identifies documents even with null or duplicate ids. Only duplicate rows share a key.

    The key is a struct, which makes joins on it null-safe.
    """
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def digest(content: Column) -> Column:
    """Return a 128-bit content hash, wide enough to make collisions negligible across trillions of values."""
    return F.unhex(F.md5(content))


def join_annotations(
    documents: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    key: Column | None = None,
) -> DataFrame:
    """Join annotations to documents on ``key``, which defaults to ``row_key``. Annotations must be unique per key.

    The original columns are nested in a ``document`` struct to avoid name collisions.
    """
    key = row_key() if key is None else key.alias("key")
    return documents.select(F.struct("*").alias("document"), key).join(
        annotations, "key", how
    )


def restore_documents(joined: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``document`` struct created by ``join_annotations``, adding or replacing the given columns."""
    document = F.col("document")
    for name in columns:
        document = document.withField(name, F.col(name))
    computed = joined.select(
        "document", *(value.alias(name) for name, value in columns.items())
    )
    return computed.select(document.alias("document")).select("document.*")
