"""Exact substring deduplication: remove every long byte string that occurs more than once, using suffix arrays.

1. Texts are batched into size-bounded shards. Each shard's suffix array and longest common prefix (LCP) array
   identify duplicate windows within the shard and give one representative per distinct window.
2. The representatives are extracted from the suffix array as sorted runs, one per text segment with the same
   anchor. Runs from all shards are then merged per anchor using binary search. Equal windows have equal anchors,
   so shards need no all-pairs comparison, and text whose anchors are unique does not need to be shuffled.
3. Hot anchors, which are too frequent for one task, are not merged. Their passages become the input of another
   pass, which deduplicates them within each shard and uses longer anchors to separate the rest.

Hashes only determine where bytes are compared. Removal is always based on comparing the actual bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.llm.anchors import MAX_SEGMENT_LENGTH, segment_by_anchor
from flightlag.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    has_adjacent_duplicate,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    lengths_to_run_ids,
    concat_ranges,
    find_true_runs,
)
from flightlag.llm.documents import ROW_KEY_TYPE, row_key, text_or_empty
from flightlag.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from flightlag.llm.tasks import Columns, map_batches, split_batches
from flightlag.llm.workspace import Workspace, materialize_result, workspace

_SHARDS_PER_MERGE = 4

_SPAN_SCHEMA = f"key {ROW_KEY_TYPE}, start long, length long"
# Three row types: duplicate spans (null anchor), sorted runs (no nulls) and passages for the next pass (null order).
_SHARD_OUTPUT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, passage binary, order binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"


@dataclass(frozen=True)
class _Pass:
    window: int
    anchor_bytes: int
    shard_bytes: int
    crowd: int

    def narrowed(self) -> "_Pass":
        return replace(
            self, anchor_bytes=self.window - (self.window - self.anchor_bytes) // 16
        )


def remove_repeated_substrings(
    documents: DataFrame, window: int = 200, shard_bytes: int = 2**17, crowd: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Texts are treated as UTF-8 bytes. Matches may overlap or occur within one document, but never cross document
    boundaries, and are all computed on the original input. A task indexes ``shard_bytes`` at a time and merges at
    most ``crowd`` runs per anchor; neither setting affects the result.

    Returns one row per input row: doc_id, n_bytes, ``spans`` (start and length of each maximal removed range) and
    ``kept`` (the remaining bytes, where a span boundary may have split a character). Null text is treated as empty.
    Duplicate rows match each other, ids do not affect matching, and other columns are ignored.
    """
    if (
        window < 2
        or crowd < 2
        or not 4 * (window + MAX_SEGMENT_LENGTH) <= shard_bytes <= MAX_SHARD_BYTES
    ):
        raise ValueError(
            "window and crowd must be at least 2, and a shard must hold a few windows but under 2 MiB"
        )
    texts_df = documents.select(row_key(), text_or_empty().cast("binary").alias("text"))
    settings = _Pass(window, window // 3 + 1, shard_bytes, crowd)
    with workspace(documents.sparkSession, "substring-dedup") as scratch:
        span_dfs, routed_df = [], _with_repeated_anchors(
            scratch, _split_into_overlapping_chunks(texts_df, settings), settings
        )
        while True:
            indexed_df = scratch.store(
                map_batches(
                    routed_df, partial(_index_shards, settings), _SHARD_OUTPUT_SCHEMA
                )
            )
            runs_df = (
                indexed_df.where(F.isnotnull("order"))
                .repartitionByRange("anchor")
                .sortWithinPartitions("anchor")
            )
            span_dfs.append(
                indexed_df.where(F.isnull("anchor")).select("key", "start", "length")
            )
            span_dfs.append(
                map_batches(runs_df, partial(_merge_shards, settings), _SPAN_SCHEMA)
            )
            hot_df = indexed_df.where(F.isnotnull("anchor") & F.isnull("order")).drop(
                "length", "order"
            )
            if hot_df.isEmpty():
                break
            settings = settings.narrowed()
            # Rebalancing co-locates duplicates for per-shard deduplication while still splitting skewed anchors.
            routed_df = (
                _with_repeated_anchors(scratch, hot_df, settings)
                .hint("rebalance", "anchor")
                .sortWithinPartitions("anchor")
            )
        grouped_spans = reduce(DataFrame.unionByName, span_dfs).groupBy("key")
        doc_spans_df = materialize_result(
            grouped_spans.agg(
                F.collect_set(F.struct("start", "length")).alias("spans")
            ),
            "repeated-spans",
        )
    return map_batches(
        texts_df.join(doc_spans_df, "key", "left"), _remove_spans, _RESULT_SCHEMA
    )


def _split_into_overlapping_chunks(texts_df: DataFrame, settings: _Pass) -> DataFrame:
    """Split texts into overlapping chunks that fit in a shard, so that each window is in exactly one chunk."""
    last_start = F.length("text") - settings.window
    step = settings.shard_bytes - settings.window + 1
    chunks_df = texts_df.where(last_start >= 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(step)))
    )
    passage = F.substring("text", F.col("start") + 1, settings.shard_bytes)
    return chunks_df.select(
        "key", F.col("start").cast("long"), passage.alias("passage")
    )


def _with_repeated_anchors(
    scratch: Workspace, passages_df: DataFrame, settings: _Pass
) -> DataFrame:
    """Add columns listing each passage's repeated anchors: ``crowded`` for hot anchors, ``shared`` for the rest."""
    tagged_df = passages_df.withColumn("tag", F.xxhash64("key", "start"))
    anchor_lists_df = map_batches(
        tagged_df.select("tag", "passage"),
        partial(_extract_anchors, settings),
        "tag long, all array<long>",
    )
    anchors_df = scratch.store(anchor_lists_df).select(
        "tag", F.explode("all").alias("anchor")
    )
    counts_df = anchors_df.groupBy("anchor").count().where(F.col("count") > 1)
    repeated_df = scratch.store(
        counts_df.select(
            "anchor", (F.col("count") > settings.crowd).alias("is_crowded")
        )
    )
    passage_anchors_df = (
        anchors_df.join(repeated_df, "anchor")
        .groupBy("tag")
        .agg(
            F.collect_set(F.when(~F.col("is_crowded"), F.col("anchor"))).alias(
                "shared"
            ),
            F.collect_set(F.when(F.col("is_crowded"), F.col("anchor"))).alias(
                "crowded"
            ),
        )
    )
    return tagged_df.join(scratch.store(passage_anchors_df), "tag", "left")


def _extract_anchors(
    settings: _Pass, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in split_batches(batches, "passage", settings.shard_bytes):
        text, offsets = to_byte_buffer(shard["passage"])
        starts, _, anchors = segment_by_anchor(
            text, offsets, settings.window, settings.anchor_bytes
        )
        yield shard["tag"], to_list_array(anchors, np.searchsorted(starts, offsets))


def _index_shards(
    settings: _Pass, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    window = settings.window
    for shard in split_batches(batches, "passage", settings.shard_bytes):
        text, offsets = to_byte_buffer(shard["passage"])
        starts, counts, anchors = segment_by_anchor(
            text, offsets, window, settings.anchor_bytes
        )
        segment_ids = np.full(len(text), -1, np.int32)
        segment_ids[concat_ranges(starts, counts)] = lengths_to_run_ids(counts)
        is_duplicate, distinct_starts = _classify_windows(
            text, segment_ids >= 0, window
        )
        spans = _build_spans(shard, offsets, is_duplicate, window)
        yield *spans, *[pa.nulls(len(spans[0]))] * 3

        window_segments = segment_ids[distinct_starts].astype(np.int64)
        distinct_counts = np.bincount(window_segments, minlength=len(starts))
        for route in ("shared", "crowded"):
            selected = (distinct_counts > 0) & np.isin(
                anchors, shard[route].flatten().to_numpy()
            )
            lengths = counts[selected] + window - 1
            order = pa.nulls(selected.sum())
            if route == "shared":
                indices = np.flatnonzero(selected[window_segments])
                indices = np.sort(window_segments[indices] << 32 | indices) & 0xFFFFFFFF
                local_starts = (
                    distinct_starts[indices] - starts[window_segments[indices]]
                ).astype(np.uint8)
                order = to_binary_array(
                    local_starts, lengths_to_offsets(distinct_counts[selected])
                )
            rows = np.searchsorted(offsets, starts[selected], "right") - 1
            passages = to_binary_array(
                text[concat_ranges(starts[selected], lengths)],
                lengths_to_offsets(lengths),
            )
            yield *_to_document_offsets(
                shard, rows, starts[selected] - offsets[rows]
            ), lengths, anchors[selected], passages, order


def _classify_windows(
    text: np.ndarray, is_start: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of a shard's duplicate window starts, and one start per distinct window in lexicographic order."""
    suffix_array = build_suffix_array(text)
    group_ids = np.cumsum(build_lcp_array(text, suffix_array) < window)
    is_full_window = is_start[suffix_array]
    suffix_array = suffix_array[is_full_window]
    group_ids = group_ids[is_full_window]
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffix_array[has_adjacent_duplicate(group_ids)]] = True
    return is_duplicate, suffix_array[is_run_start(group_ids)]


def _merge_shards(
    settings: _Pass, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _align_batches_to_anchors(
        split_batches(batches, "passage", _SHARDS_PER_MERGE * settings.shard_bytes)
    ):
        # Duplicated text produces identical runs. They match in full, so only one of them needs to be merged.
        passage_ids, order_ids = (
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("passage", "order")
        )
        yield batch.filter(np.bincount(passage_ids)[passage_ids] > 1).select(
            ["key", "start", "length"]
        ).columns
        distinct_rows = np.sort(
            np.unique(
                passage_ids.astype(np.int64) * len(batch) + order_ids, return_index=True
            )[1]
        )
        batch = batch.take(
            distinct_rows[
                has_adjacent_duplicate(batch["anchor"].to_numpy()[distinct_rows])
            ]
        )
        if len(batch):
            (text, offsets), (local_starts, run_offsets) = to_byte_buffer(
                batch["passage"]
            ), to_byte_buffer(batch["order"])
            run_ids = lengths_to_run_ids(np.diff(run_offsets))
            is_duplicate = merge_runs(
                text,
                settings.window,
                offsets[run_ids] + local_starts,
                run_ids,
                batch["anchor"].to_numpy(),
            )
            yield _build_spans(batch, offsets, is_duplicate, settings.window)


def _align_batches_to_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        if last_anchor_start := int(np.searchsorted(anchors, anchors[-1])):
            yield batch[:last_anchor_start]
        pending = [batch[last_anchor_start:]]
    yield from pending


def _build_spans(
    passages: pa.RecordBatch, offsets: np.ndarray, is_duplicate: np.ndarray, window: int
) -> Columns:
    rows, starts, counts = find_true_runs(is_duplicate, offsets)
    return *_to_document_offsets(passages, rows, starts), counts + window - 1


def _to_document_offsets(
    passages: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray
) -> Columns:
    """Convert passage-relative offsets to document keys and document-relative offsets."""
    return passages["key"].take(rows), passages["start"].to_numpy()[rows] + starts


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        (text, offsets), spans = to_byte_buffer(batch["text"]), batch["spans"].flatten()
        rows = lengths_to_run_ids(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts = offsets[rows] + spans.field("start").to_numpy()
        deltas = np.zeros(len(text) + 1, np.int32)
        np.add.at(deltas, starts, 1)
        np.add.at(deltas, starts + spans.field("length").to_numpy(), -1)
        is_removed = np.cumsum(deltas[:-1], dtype=np.int32) > 0

        rows, starts, lengths = find_true_runs(is_removed, offsets)
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        merged_spans = to_list_array(
            pa.StructArray.from_arrays([starts, lengths], ["start", "length"]),
            span_offsets,
        )
        deduplicated = to_binary_array(
            text[~is_removed], offsets - lengths_to_offsets(lengths)[span_offsets]
        )
        yield batch["key"].field("doc_id"), np.diff(offsets), merged_spans, deduplicated
