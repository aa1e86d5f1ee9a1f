"""Pack documents into training sequences by concatenating their tokens and splitting at fixed intervals."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from flightlag.llm.documents import doc_id, text_or_empty
from flightlag.llm.offsets import compute_partition_offsets
from flightlag.llm.tasks import Columns, map_batches, split_batches
from flightlag.llm.tokens import TOKEN_DTYPE, Vocabulary
from flightlag.llm.workspace import materialize_result

_TOKENIZED_SCHEMA = (
    "doc_id long, partition int, local_start long, doc_tokens long, ids binary"
)
_CHUNK_SCHEMA = "doc_id long, doc_start long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, sequence_length: int = 1024
) -> DataFrame:
    """Tokenize and concatenate documents in input order, then split them into chunks at sequence boundaries.

    Every sequence except the last is full. Returns one row per document chunk:

    - ``doc_id``, ``doc_start`` (the document's global token offset) and ``doc_tokens``;
    - ``start`` and ``length`` within the document, and ``sequence_id`` and ``offset`` within that sequence;
    - ``ids``, the token ids as little-endian unsigned 32-bit integers.

    Each input row is a separate document, even if its id is null or duplicated; ``doc_start`` distinguishes such
    rows. Null or empty text produces only the end-of-text token. Other columns are ignored.

    The first pass tokenizes and computes offsets within each partition. The second adds the token counts of the
    preceding partitions to get global offsets. Neither text nor tokens are shuffled.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    texts = documents.select(doc_id(), text_or_empty())
    tokenized = materialize_result(
        map_batches(texts, partial(_tokenize, vocabulary), _TOKENIZED_SCHEMA), "tokens"
    )
    return map_batches(
        tokenized,
        partial(
            _split_at_sequence_boundaries,
            compute_partition_offsets(tokenized, "doc_tokens"),
            sequence_length,
        ),
        _CHUNK_SCHEMA,
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` chunks into one row per sequence: sequence_id, n_tokens, ids and ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    boundary_fields = ["offset", "length", "doc_id", "start"]
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_size = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
            sequence_length
        )
        * TOKEN_DTYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            token_ids,
            padded_size.cast("int"),
            F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        ).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in split_batches(batches, "text"):
        ids, offsets = vocabulary.encode(batch["text"])
        partition_ids = np.full(len(batch), partition_id, np.int32)
        yield batch["doc_id"], partition_ids, batch_offset + offsets[:-1], np.diff(
            offsets
        ), to_binary_array(ids, offsets)
        batch_offset += len(ids)


def _split_at_sequence_boundaries(
    starts: np.ndarray, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "ids"):
        doc_start = (
            starts[batch["partition"].to_numpy()] + batch["local_start"].to_numpy()
        )
        doc_end = doc_start + batch["doc_tokens"].to_numpy()
        chunk_counts = (
            (doc_end - 1) // sequence_length - doc_start // sequence_length + 1
        )
        doc_indices = lengths_to_run_ids(chunk_counts)
        sequence_ids = concat_ranges(doc_start // sequence_length, chunk_counts)
        doc_start = doc_start[doc_indices]
        doc_end = doc_end[doc_indices]
        sequence_start = sequence_ids * sequence_length
        chunk_start = np.maximum(doc_start, sequence_start)
        length = np.minimum(doc_end, sequence_start + sequence_length) - chunk_start
        ids = to_binary_array(
            to_byte_buffer(batch["ids"])[0].view(TOKEN_DTYPE),
            lengths_to_offsets(length),
        )
        doc_ids = batch["doc_id"].take(doc_indices)
        yield doc_ids, doc_start, doc_end - doc_start, chunk_start - doc_start, length, sequence_ids, chunk_start - sequence_start, ids
