"""Near-duplicate detection for documents by Jaccard similarity of word shingles, using a MinHash LSH forest."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.llm.arrays import to_binary_array, to_byte_buffer
from flightlag.llm.documents import digest, doc_id, text_or_empty
from flightlag.llm.linking import (
    BLOCK_ROWS,
    Comparison,
    distinct_items,
    label_rows,
    verify_buckets,
)
from flightlag.llm.lsh_forest import DIGIT_DTYPE, LshForest
from flightlag.llm.tasks import Columns, map_batches, split_batches
from flightlag.llm.words import Words
from flightlag.llm.workspace import materialize_result, workspace


def cluster_similar_documents(
    documents: DataFrame, forest: LshForest = LshForest(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link and cluster documents whose Jaccard similarity meets the forest's threshold.

    Returns one row per input row: doc_id, ``digest`` (of its text), ``n_links`` (number of directly linked rows),
    ``class_id`` (the smallest id in its cluster) and ``kept`` (whether it is the cluster's first document).

    Words are compared without normalisation. A text shorter than one shingle is treated as a single short shingle,
    so all texts without words, including nulls, are duplicates of each other. Duplicate rows link to each other
    and get the same result. Null ids sort last. Other columns are ignored.

    Spark buckets the texts by their routing prefix in each tree; ``LshForest.links`` then searches their tries and
    verifies every candidate exactly. There are therefore no false positives, and link counts are not capped.
    """
    texts = documents.select(
        doc_id().alias("id"), digest(text_or_empty()).alias("digest"), text_or_empty()
    )
    with workspace(documents.sparkSession, "jaccard-join") as work:
        signatures = map_batches(
            texts,
            partial(_compute_signatures, forest),
            "id long, digest binary, size long, signature binary",
        )
        rows = work.store(signatures)
        items = work.store(distinct_items(rows, "size", "signature"))
        verified = verify_buckets(
            work,
            items,
            _assign_buckets(items, forest),
            _build_comparison(forest, texts),
            block_rows,
        )
        is_canonical = F.col("id").eqNullSafe(F.col("class_id")) & (
            F.col("digest") == F.col("class_digest")
        )
        output_cols = (
            F.col("id").alias("doc_id"),
            "digest",
            "n_links",
            "class_id",
            is_canonical.alias("kept"),
        )
        return materialize_result(
            label_rows(work, rows, items, verified).select(*output_cols),
            "document-classes",
        )


def drop_near_duplicates(
    documents: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Keep one row per ``cluster_similar_documents`` cluster: its first document, with all columns."""
    canonical_keys = (
        cluster_similar_documents(documents, forest)
        .where("kept")
        .select(F.struct("doc_id", "digest").alias("key"))
    )
    key = F.struct(doc_id(), digest(text_or_empty()).alias("digest"))
    deduplicated = documents.select(
        key.alias("key"), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    return deduplicated.join(canonical_keys.distinct(), "key").select("document.*")


def _compute_signatures(
    forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        digits = forest.signatures(Words.of(batch["text"]))
        signatures = to_binary_array(
            digits.ravel(), np.arange(len(batch) + 1) * digits[0].size
        )
        yield batch["id"], batch["digest"], pc.binary_length(batch["text"]), signatures


def _assign_buckets(items: DataFrame, forest: LshForest) -> DataFrame:
    label_bytes = forest.depth * DIGIT_DTYPE.itemsize
    prefix_bytes = forest.routing_prefix * DIGIT_DTYPE.itemsize
    prefixes = (
        F.substring("signature", tree_id * label_bytes + 1, prefix_bytes)
        for tree_id in range(forest.trees)
    )
    bucket_keys = [
        F.xxhash64(F.lit(tree_id), prefix) for tree_id, prefix in enumerate(prefixes)
    ]
    return items.select("item", F.explode(F.array(*bucket_keys)).alias("bucket"))


def _build_comparison(forest: LshForest, texts: DataFrame) -> Comparison:
    def with_text(items: DataFrame) -> DataFrame:
        return items.join(texts.drop("id").dropDuplicates(["digest"]), "digest")

    half_distance_forest = replace(forest, threshold=(1 + forest.threshold) / 2)
    return Comparison(
        ("signature", "text"),
        partial(_verify_pairs, forest),
        partial(_verify_pairs, half_distance_forest),
        with_text,
    )


def _verify_pairs(
    forest: LshForest, tile: pa.RecordBatch, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    signatures = (
        to_byte_buffer(tile["signature"])[0]
        .view(DIGIT_DTYPE)
        .reshape(-1, forest.trees, forest.depth)
    )
    return forest.links(signatures, Words.of(tile["text"]), wanted)
