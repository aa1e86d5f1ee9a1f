"""Queries that run the corpus operators on a directory of tables, with equivalent DuckDB SQL where possible."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.llm.documents import doc_id, text_or_empty
from flightlag.llm.embedding_dedup import cluster_similar_vectors
from flightlag.llm.jaccard_join import cluster_similar_documents
from flightlag.llm.line_dedup import drop_repeated_lines
from flightlag.llm.mixing import cyclic_weights, mix_sources
from flightlag.llm.packing import pack_documents
from flightlag.llm.quality_classifier import QualityClassifier
from flightlag.llm.quality_rules import evaluate_document_quality
from flightlag.llm.sharding import assign_shards, link_exact_duplicates
from flightlag.llm.substring_dedup import remove_repeated_substrings
from flightlag.llm.token_files import read_token_files, write_token_files
from flightlag.llm.tokens import Vocabulary
from flightlag.storage.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table (documents, embeddings or labels) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(
    filename: str, end_id: int, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename), end_id
    )


def build_packed_chunks(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens and return the chunks with token ids and checksums."""
    chunks = pack_documents(
        documents, load_vocabulary("byte_bpe_50k.json", end_id=0), sequence_length=1024
    )
    chunk_columns = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return chunks.select(*chunk_columns, "sequence_id", "offset", "doc_start", "ids")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packed_chunks(read_table(spark, data_dir, "documents")).drop("ids")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the first document that contains it, and summarize the result per document."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select(doc_id(), "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes, co-locating exact duplicates where capacity allows."""
    documents = read_table(spark, data_dir, "documents")
    balance = "bytes"
    assignments = assign_shards(
        documents, link_exact_duplicates(documents), shards=16, balance=balance
    )
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(balance).alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to compressed token files, read them back, and return offsets, token counts and checksums."""
    path = new_scratch_path(spark, "token-files")
    vocabulary = load_vocabulary("word_bpe_49k.json", end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), vocabulary, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    mix = mix_sources(
        documents, cyclic_weights(documents, SOURCE_WEIGHTS), budget=1.0, max_repeats=3
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        doc_id(), "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9, its connected component, and whether it is retained."""
    return cluster_similar_vectors(read_table(spark, data_dir, "embeddings"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard similarity >= 0.8 over five-word shingles."""
    return cluster_similar_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links", "kept"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a quarter of the documents held out, then score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    scored = QualityClassifier.fit(documents, labels).score(documents)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        predicted,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base and boilerplate rules."""
    results = evaluate_document_quality(read_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    n_boilerplate = (
        F.coalesce(F.array_size("boilerplate_lines"), F.lit(0))
        .cast("long")
        .alias("n_boilerplate_lines")
    )
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", n_boilerplate
    )


QUALITY_RULES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM texts
), triples AS (
    SELECT row_no, word_no, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM numbered WINDOW text AS (PARTITION BY row_no ORDER BY word_no)
), repeats AS (
    SELECT row_no, count(DISTINCT word_no + step) AS repeat_words
    FROM (SELECT * FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1), range(3) AS steps(step)
    GROUP BY row_no
), keyed AS (
    SELECT row_no, source, text_hash,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_no, source, md5(body) AS text_hash, unnest(lines) AS line FROM texts)
), counted AS (
    SELECT *, count(DISTINCT text_hash) OVER (PARTITION BY source, line_key) AS holders
    FROM keyed WHERE length(line_key) >= 10
), boilerplate AS (
    SELECT row_no, count(*) AS removed_lines, sum(length(line_key)) AS removed_chars
    FROM counted WHERE holders > 5 GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND coalesce(removed_chars, 0) <= 0.5 * length(body) AS kept,
       coalesce(removed_lines, 0) AS n_boilerplate_lines
FROM texts LEFT JOIN repeats USING (row_no) LEFT JOIN boilerplate USING (row_no)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus, and summarize the result per document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
