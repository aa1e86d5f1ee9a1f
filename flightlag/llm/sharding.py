"""Co-locate linked documents in evenly sized shards by balanced label propagation, using only DataFrame functions.

Based on Ugander and Backstrom, "Balanced label propagation for partitioning massive graphs" (WSDM 2013).
"""

import itertools
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.llm.documents import digest, doc_id, text_or_empty
from flightlag.llm.offsets import with_preceding_weight
from flightlag.llm.workspace import Workspace, materialize_result, workspace

# Deterministic pseudorandom total order. ``row`` only breaks ties between otherwise identical rows.
_SORT_COLUMNS = ["draw", "doc_id", "row"]
_UNASSIGNED_SHARD = -1


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    shards: int = 16,
    balance: Literal["bytes", "rows"] = "bytes",
    max_steps: int = 20,
) -> DataFrame:
    """Assign each document to a shard so that few ``links`` (columns ``left_id``, ``right_id``) cross shards.

    Documents are initially assigned by hash. In each iteration, linked documents move to the shard with the most
    of their neighbours, subject to its capacity, which reduces the edge cut. Iteration stops when no document can
    move, or after ``max_steps``. Excess documents in overloaded shards are then reassigned, unlinked documents
    first. With 'rows', shard sizes differ by at most one row; with 'bytes', each is within two documents of the mean.
    A group too large for one shard is split across several.

    Returns one row per input row: doc_id, size (UTF-8 bytes plus 1), text_crc32, shard, and slot (the zero-based
    row index within the shard). Null text is treated as empty. Rows with the same id share their links, and rows
    with a null id have none. Duplicate links count once; self-loops and links to unknown ids are ignored.
    """
    if shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError("shards must be at least 1, and balance 'bytes' or 'rows'")
    size = F.octet_length(text_or_empty()).cast("long") + 1
    checksum = F.crc32(text_or_empty())
    doc_stats = documents.select(
        doc_id(),
        size.alias("size"),
        checksum.alias("text_crc32"),
        (size if balance == "bytes" else F.lit(1).cast("long")).alias("weight"),
        F.xxhash64(doc_id(), size, checksum).alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    with workspace(documents.sparkSession, "sharding") as work:
        rows = work.store(doc_stats)
        total_weight, n_rows = rows.agg(
            F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")
        ).first()
        capacities = [
            total_weight // shards + (shard < total_weight % shards)
            for shard in range(shards)
        ]
        labels = _propagate_labels(
            work, rows, work.store(_symmetrize_edges(links)), capacities, max_steps
        )
        assignments = rows.join(
            labels.select("doc_id", "shard"), "doc_id", "left"
        ).withColumns(
            {
                "linked": F.isnotnull("shard"),
                "shard": F.coalesce("shard", _initial_shard(F.col("draw"), shards)),
            }
        )
        balanced = _rebalance_shards(
            work,
            work.store(assignments),
            capacities,
            mean_weight=total_weight / max(n_rows, 1),
        )
        numbered = with_preceding_weight(
            work, balanced.withColumn("weight", F.lit(1)), "shard", _SORT_COLUMNS
        )
        slot = F.col("weight_before").alias("slot")
        return materialize_result(
            numbered.select("doc_id", "size", "text_crc32", "shard", slot), "shards"
        )


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each duplicate document to the smallest id with the same text, giving one link per row, not per pair."""
    digests = materialize_result(
        documents.select(doc_id(), digest(text_or_empty()).alias("digest")),
        "text-digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("right_id"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize_result(
        groups.where(F.col("copies") > 1), "copied-texts"
    )
    return digests.join(duplicate_groups, "digest").select(
        F.col("doc_id").alias("left_id"), "right_id"
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    left = F.col("left_id").cast("long")
    right = F.col("right_id").cast("long")
    edges = [
        F.struct(src.alias("doc_id"), dst.alias("neighbour"))
        for src, dst in ((left, right), (right, left))
    ]
    return links.where(left != right).select(F.inline(F.array(*edges))).distinct()


def _initial_shard(hash_value: Column, shards: int) -> Column:
    return F.pmod(hash_value, F.lit(shards)).cast("int")


def _propagate_labels(
    work: Workspace,
    rows: DataFrame,
    edges: DataFrame,
    capacities: Sequence[int],
    max_steps: int,
) -> DataFrame:
    """Run label propagation and return the shard and weight of each linked document id."""
    weights = rows.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
    vertices = weights.join(edges.select("doc_id").distinct(), "doc_id")
    labels = work.store(
        vertices.withColumn(
            "shard", _initial_shard(F.xxhash64("doc_id"), len(capacities))
        )
    )
    for _ in range(max_steps):
        remaining_capacity = F.lit(_get_remaining_capacity(labels, capacities))[
            F.col("goal")
        ]
        proposed_moves = work.store(
            _propose_moves(labels, edges).where(F.col("weight") <= remaining_capacity)
        )
        if proposed_moves.isEmpty():
            break
        ranked_moves = with_preceding_weight(
            work, proposed_moves, "goal", [F.desc("gain"), "doc_id"]
        )
        accepted_moves = work.store(
            ranked_moves.where(
                F.col("weight_before") + F.col("weight") <= remaining_capacity
            ).drop("weight")
        )
        labels_with_moves = labels.join(
            _drop_conflicting_moves(accepted_moves, edges), "doc_id", "left"
        )
        labels = work.store(
            labels_with_moves.select(
                "doc_id", "weight", F.coalesce("goal", "shard").alias("shard")
            )
        )
    return labels


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return documents with more neighbours in another shard (``goal``) than their own; ``gain`` is the difference."""
    neighbour_labels = labels.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("goal")
    )
    votes = (
        edges.join(neighbour_labels, "neighbour")
        .groupBy("doc_id", "goal")
        .agg(F.count("*").alias("votes"))
    )
    candidates = (
        votes.join(labels, "doc_id")
        .groupBy("doc_id", "weight")
        .agg(
            F.max(F.struct("votes", F.xxhash64("doc_id", "goal"), "goal")).alias(
                "best"
            ),
            F.sum(
                F.when(F.col("goal") == F.col("shard"), F.col("votes")).otherwise(0)
            ).alias("at_home"),
        )
    )
    gain = F.col("best.votes") - F.col("at_home")
    return candidates.where(gain > 0).select(
        "doc_id", "weight", "best.goal", gain.alias("gain")
    )


def _drop_conflicting_moves(moves: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop the lower-priority move when two neighbours target different shards, to prevent oscillation."""
    priority = F.struct(-F.col("gain"), "doc_id", "goal")
    doc_moves = moves.select("doc_id", priority.alias("own"))
    neighbour_moves = moves.select(
        F.col("doc_id").alias("neighbour"), priority.alias("other")
    )
    conflicts = (
        edges.join(doc_moves, "doc_id")
        .join(neighbour_moves, "neighbour")
        .where(F.col("own.goal") != F.col("other.goal"))
    )
    rejected_ids = (
        conflicts.where(F.col("other") < F.col("own")).select("doc_id").distinct()
    )
    return moves.join(rejected_ids, "doc_id", "left_anti")


def _get_remaining_capacity(
    assignments: DataFrame, capacities: Sequence[int]
) -> list[int]:
    """Return each shard's capacity minus its assigned weight, which is negative if the shard is overloaded."""
    loads = dict(assignments.groupBy("shard").agg(F.sum("weight")).collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _rebalance_shards(
    work: Workspace,
    assignments: DataFrame,
    capacities: Sequence[int],
    mean_weight: float,
) -> DataFrame:
    """Reassign excess documents from overloaded shards to shards with spare capacity."""
    remaining_capacity = _get_remaining_capacity(assignments, capacities)
    if not any(remaining_capacity):
        return assignments
    midpoint = F.col("weight_before") + F.col("weight") / 2
    # Evict low-weight documents first because they fit the remaining capacity most precisely.
    eviction_order = ["linked", F.col("weight") > mean_weight, *_SORT_COLUMNS]
    ranked = work.store(
        with_preceding_weight(work, assignments, "shard", eviction_order)
    )
    should_evict = midpoint < -F.lit(remaining_capacity)[F.col("shard")]
    evicted = (
        ranked.where(should_evict)
        .select(assignments.columns)
        .withColumn("shard", F.lit(_UNASSIGNED_SHARD))
    )

    available_shards = [
        shard for shard, capacity in enumerate(remaining_capacity) if capacity > 0
    ]
    capacity_offsets = list(
        itertools.accumulate(
            (remaining_capacity[shard] for shard in available_shards[:-1]), initial=0
        )
    )
    target_shard = F.element_at(
        F.lit(available_shards),
        F.size(F.filter(F.lit(capacity_offsets), lambda offset: offset <= midpoint)),
    )
    reassigned = with_preceding_weight(
        work, evicted, "shard", _SORT_COLUMNS
    ).withColumn("shard", target_shard)
    return work.store(
        ranked.where(~should_evict).unionByName(reassigned).select(assignments.columns)
    )
