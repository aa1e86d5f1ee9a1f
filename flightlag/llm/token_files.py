"""A compressed binary format for tokenized corpora that supports parallel reads and writes.

A corpus is a directory with the following layout. All integers are little-endian.

``frequencies.bin``      one u32 per token id: the rANS frequency table shared by all blocks
``tokens-<start>.rans``  blocks of whole documents, named by the global offset of the file's first token
``index``                Parquet, one row per block: file, position, n_bytes, start, n_tokens

Blocks can be decoded independently. Each contains a header (``_HEADER``), one entry per document
(``_DOCUMENT_DTYPE``), the rANS lane states, the encoded word stream, and a CRC-32 of all of the above.

Executors open these files with ``pyarrow.fs``, so the directory must be on a file system that it supports.
"""

import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.llm.arrays import to_binary_array, lengths_to_offsets
from flightlag.llm.documents import doc_id, text_or_empty
from flightlag.llm.offsets import compute_partition_offsets
from flightlag.llm.rans import STATE_DTYPE, WORD_DTYPE, CorruptDataError, FrequencyTable
from flightlag.llm.tasks import MAX_BATCH_BYTES, Columns, map_batches, split_batches
from flightlag.llm.tokens import TOKEN_DTYPE, Vocabulary
from flightlag.llm.workspace import workspace
from flightlag.storage.files import resolve_hadoop_path, publish

_FREQUENCIES_FILE = "frequencies.bin"
_MAGIC = b"RAN1"
# Magic bytes, global token offset, CRC-32 of the token ids, and the document, lane and word counts.
_HEADER = struct.Struct("<4sQIIII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_CHECKSUM = struct.Struct("<I")

_RAW_BLOCK_SCHEMA = "partition int, local_start long, n_tokens long, documents binary, ids binary, token array<int>, uses array<int>"
_INDEX_SCHEMA = "file string, position long, n_bytes long, start long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

_BYTES_PER_READER = 32 * 2**20


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    block_bytes: int = MAX_BATCH_BYTES,
) -> None:
    """Tokenize all documents and write them to a new directory, in ascending order of ``doc_id``.

    Each block holds about ``block_bytes`` of text. Every row is a document: duplicate ids are ordered by text hash,
    and null ids sort last. Null or empty text is encoded as just the end-of-document token. Other columns are ignored.

    The directory is published atomically. Task retries are idempotent: they write the same files under the same names.
    """
    spark = documents.sparkSession
    texts_df = documents.select(
        doc_id(), text_or_empty(), F.spark_partition_id().alias("origin")
    )
    # The tie-breakers allow range partition boundaries between rows with the same id, or even identical rows.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )

    def write_corpus(output_dir: str) -> None:
        with workspace(spark, "token-blocks") as scratch:
            blocks_df = scratch.store(
                map_batches(
                    sorted_df,
                    partial(_build_raw_blocks, vocabulary, block_bytes),
                    _RAW_BLOCK_SCHEMA,
                )
            )
            table = _build_frequency_table(blocks_df, vocabulary.end_id)
            uri = _qualified_uri(spark, output_dir)
            file_system, root = FileSystem.from_uri(uri)
            file_system.create_dir(root)
            with file_system.open_output_stream(
                f"{root}/{_FREQUENCIES_FILE}"
            ) as stream:
                stream.write(table.frequencies.astype(WORD_DTYPE).tobytes())
            write_partition = partial(
                _write_blocks,
                uri,
                table,
                compute_partition_offsets(blocks_df, "n_tokens"),
            )
            map_batches(
                blocks_df.drop("token", "uses"), write_partition, _INDEX_SCHEMA
            ).write.parquet(f"{output_dir}/index")

    publish(spark, path, write_corpus)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a corpus into doc_id, start (global token offset), n_tokens, and ids (little-endian u32).

    A task that reads a corrupt block fails with ``CorruptDataError``.
    """
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    total_bytes = index_df.agg(F.sum("n_bytes")).first()[0] or 0
    n_partitions = max(
        total_bytes // _BYTES_PER_READER, spark.sparkContext.defaultParallelism
    )
    blocks_df = index_df.repartitionByRange(n_partitions, "start").sortWithinPartitions(
        "start"
    )
    return map_batches(
        blocks_df, partial(_read_blocks, _qualified_uri(spark, path)), _DOCUMENT_SCHEMA
    )


def _qualified_uri(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _build_raw_blocks(
    vocabulary: Vocabulary, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id, local_start = TaskContext.get().partitionId(), 0
    for batch in split_batches(batches, "text", block_bytes):
        ids, offsets = vocabulary.encode(batch["text"])
        entries = np.empty(len(batch), _DOCUMENT_DTYPE)
        entries["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        entries["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        entries["n_tokens"] = np.diff(offsets)
        counts = np.bincount(ids)
        unique_ids = np.flatnonzero(counts)
        yield [
            [value]
            for value in (
                partition_id,
                local_start,
                len(ids),
                entries.tobytes(),
                ids.tobytes(),
                unique_ids,
                counts[unique_ids],
            )
        ]
        local_start += len(ids)


def _build_frequency_table(blocks_df: DataFrame, end_id: int) -> FrequencyTable:
    """Build the corpus-wide frequency table. Collects one row per distinct token id to the driver."""
    totals_df = (
        blocks_df.select(F.inline(F.arrays_zip("token", "uses")))
        .groupBy("token")
        .agg(F.sum("uses"))
    )
    counts_by_token = dict(totals_df.collect()) or {end_id: 1}
    counts = np.zeros(max(counts_by_token) + 1, np.int64)
    counts[list(counts_by_token)] = list(counts_by_token.values())
    return FrequencyTable.from_counts(counts)


def _write_blocks(
    uri: str,
    table: FrequencyTable,
    starts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write each contiguous run of a task's blocks to one file, and yield the blocks' index rows."""
    file_system, root = FileSystem.from_uri(uri)
    for file_start, blocks in itertools.groupby(
        _iter_blocks_with_offsets(starts, batches), lambda block: block["file_start"]
    ):
        file_name = f"tokens-{file_start:019d}.rans"
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        index_rows = []
        with file_system.open_output_stream(temp_path) as stream:
            for block in blocks:
                encoded = _encode_block(
                    table, block["start"], block["documents"], block["ids"]
                )
                index_rows.append(
                    (
                        file_name,
                        stream.tell(),
                        len(encoded),
                        block["start"],
                        block["n_tokens"],
                    )
                )
                stream.write(encoded)
        file_system.move(temp_path, f"{root}/{file_name}")
        yield [list(column) for column in zip(*index_rows, strict=True)]


def _iter_blocks_with_offsets(
    starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield each block with its global token offset (``start``) and the offset of its contiguous run (``file_start``)."""
    file_start = previous_end = None
    for batch in batches:
        for row in range(len(batch)):
            [block] = batch.slice(row, 1).to_pylist()
            start = int(starts[block["partition"]]) + block["local_start"]
            if start != previous_end:
                file_start = start
            previous_end = start + block["n_tokens"]
            yield block | {"start": start, "file_start": file_start}


def _encode_block(
    table: FrequencyTable, start: int, documents: bytes, ids: bytes
) -> bytes:
    states, words = table.encode(np.frombuffer(ids, TOKEN_DTYPE))
    header = _HEADER.pack(
        _MAGIC,
        start,
        zlib.crc32(ids),
        len(documents) // _DOCUMENT_DTYPE.itemsize,
        len(states),
        len(words),
    )
    body = b"".join((header, documents, states.tobytes(), words.tobytes()))
    return body + _CHECKSUM.pack(zlib.crc32(body))


def _read_blocks(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    file_system, root = FileSystem.from_uri(uri)
    with file_system.open_input_stream(f"{root}/{_FREQUENCIES_FILE}") as stream:
        table = FrequencyTable(np.frombuffer(stream.read(), WORD_DTYPE))
    index_rows = (block for batch in batches for block in batch.to_pylist())
    for file_name, blocks in itertools.groupby(index_rows, lambda block: block["file"]):
        with file_system.open_input_file(f"{root}/{file_name}") as file:
            for block in blocks:
                try:
                    yield _decode_block(
                        table, file.read_at(block["n_bytes"], block["position"])
                    )
                except CorruptDataError as error:
                    raise CorruptDataError(
                        f"{file_name}, block at byte {block['position']}: {error}"
                    ) from None


def _decode_block(table: FrequencyTable, block: bytes) -> Columns:
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
        raise CorruptDataError("the checksum of the stored bytes is wrong")
    _, start, ids_checksum, n_documents, n_lanes, n_words = _HEADER.unpack_from(body)
    entries = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
    states = np.frombuffer(body, STATE_DTYPE, n_lanes, _HEADER.size + entries.nbytes)
    words = np.frombuffer(
        body, WORD_DTYPE, n_words, _HEADER.size + entries.nbytes + states.nbytes
    )
    offsets = lengths_to_offsets(entries["n_tokens"])
    ids = table.decode(states, words, offsets[-1])
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptDataError("the checksum of the decoded ids is wrong")
    doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
    return (
        doc_ids,
        start + offsets[:-1],
        np.diff(offsets),
        to_binary_array(ids, offsets),
    )
