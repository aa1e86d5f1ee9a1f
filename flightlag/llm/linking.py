"""Exact link counts and clusters from near-duplicate candidate buckets, without materialising a row per pair.

Rows with identical content are first deduplicated into one *item*. Items that share buckets are grouped into
*cohorts*, large cohorts are split into *blocks* of bounded size, and a task compares one *tile* at a time: a block
with itself, or the parts of two blocks that share a bucket. Each pair of items is compared in at most one tile, so
each link is counted once, and a tile emits only per-item counts and a spanning forest.

A typical group of near duplicates fits in one block and is shuffled once, however many buckets it shares. In a very
large group, the items within half the distance threshold of its leader form a clique, by the triangle inequality, so
their links are counted without pairwise comparison. Only the other items need tiles, which are spread across executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.llm.components import connected_components, find_local_roots
from flightlag.llm.tasks import Columns, map_groups
from flightlag.llm.workspace import Workspace

# Takes a batch and a square mask of candidate pairs; returns the left and right indices of those that meet the threshold.
PairVerifier = Callable[[pa.RecordBatch, np.ndarray], tuple[np.ndarray, np.ndarray]]

BLOCK_ROWS = 256

_BLOCK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class Comparison:
    """The ``columns`` to compare items on, with verifiers for the full and half distance thresholds.

    ``fetch`` joins in any of those columns that are too large to store with every item, for the items that need them.
    """

    columns: tuple[str, ...]
    linked: PairVerifier
    within_half: PairVerifier
    fetch: Callable[[DataFrame], DataFrame] | None = None


def distinct_items(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``digest``, returning a unique ``item`` id, ``copies``, ``first_id`` and ``extra_cols``.

    The result must be materialised before use so that the generated ids are stable.
    """
    aggregates = F.count("*").alias("copies"), F.min("id").alias("first_id")
    items = rows.groupBy("digest").agg(
        *aggregates, *(F.first(name).alias(name) for name in extra_cols)
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def verify_buckets(
    work: Workspace,
    items: DataFrame,
    buckets: DataFrame,
    comparison: Comparison,
    block_rows: int,
) -> DataFrame:
    """Compare all items that share a bucket, returning ``item``, a partial ``n_links`` count and a connected ``root``.

    ``items`` has each item's content ``size`` in bytes; ``buckets`` has distinct rows of ``item`` and ``bucket``.
    Links to an item are weighted by its ``copies``.
    """
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("item").alias("leader"), F.count("*").alias("members")
    )
    members = work.store(
        buckets.join(
            work.store(bucket_stats.where(F.col("members") > 1).drop("members")),
            "bucket",
        )
    )
    effective_size = F.greatest(F.col("size"), F.lit(_BLOCK_BYTES // block_rows)).alias(
        "load"
    )
    grouped = _assign_groups(work, members).join(items, "item")
    enriched = comparison.fetch(grouped) if comparison.fetch else grouped
    candidates = work.store(
        enriched.select("item", "group", "copies", effective_size, *comparison.columns)
    )
    item_cohorts = work.store(
        _assign_cohorts(
            work, candidates, work.store(_find_cliques(work, candidates, comparison))
        )
    )

    tiles = (
        _assign_block_pairs(work, members, item_cohorts)
        .join(candidates, "item")
        .withColumn("partner", F.explode("partners"))
    )
    tile_key = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    # Tile sizes vary a hundredfold. Range partitioning balances rows across tasks; hash partitioning would be skewed.
    tiles = tiles.select(
        *tile_key, "item", "copies", "block", *comparison.columns
    ).repartitionByRange("low", "high")
    verify = partial(_verify_tile, comparison.linked)
    clique_counts = item_cohorts.where(F.col("clique_links") > 0).select(
        "item", "clique_links", "group"
    )
    return work.store(
        map_groups(
            tiles, ["low", "high"], verify, "item long, n_links long, root long"
        ).union(clique_counts)
    )


def label_rows(
    work: Workspace, rows: DataFrame, items: DataFrame, verified: DataFrame
) -> DataFrame:
    """Return ``id``, ``digest``, ``n_links``, ``class_id`` and ``class_digest`` for every row.

    The last two identify the first row of its cluster, ordered by id (nulls last) and then by digest. Exact
    duplicates link to each other. A row with no matching item has no links.
    """
    components = connected_components(
        work, verified.select("item", "root")
    ).withColumnRenamed("node", "item")
    link_counts = verified.groupBy("item").agg(F.sum("n_links").alias("other_links"))
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    linked_items = work.store(
        items.join(link_counts, "item", "left")
        .join(components, "item", "left")
        .select(
            sort_key.alias("rank"),
            F.coalesce("component", "item").alias("component"),
            (F.col("copies") - 1 + F.coalesce("other_links", F.lit(0))).alias(
                "n_links"
            ),
        )
        .where(F.col("n_links") > 0)
    )
    canonical_items = work.store(
        linked_items.groupBy("component").agg(F.min("rank").alias("first"))
    )
    labels = linked_items.join(canonical_items, "component").select(
        "rank.digest", "n_links", "first"
    )
    return rows.join(labels, "digest", "left").select(
        "id",
        "digest",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("first.first_id", "id").alias("class_id"),
        F.coalesce("first.digest", "digest").alias("class_digest"),
    )


def _assign_groups(work: Workspace, members: DataFrame) -> DataFrame:
    """Set each item's ``group`` to its leader's leader, where a leader is the smallest item id in an item's buckets."""
    leaders = work.store(members.groupBy("item").agg(F.min("leader").alias("leader")))
    leader_groups = leaders.select(
        F.col("item").alias("leader"), F.col("leader").alias("group")
    )
    return leaders.join(leader_groups, "leader").drop("leader")


def _find_cliques(
    work: Workspace, candidates: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return the items within half the distance threshold of their group's leader, for multi-block groups only."""
    large_groups = work.store(
        candidates.groupBy("group").agg(_num_blocks()).where(F.col("parts") > 1)
    )
    members = candidates.join(large_groups, "group").withColumns(
        {"part": _block_index(F.col("parts")), "leads": F.lit(False)}
    )
    leaders = candidates.withColumn("group", F.col("item")).join(large_groups, "group")
    leaders = leaders.withColumn(
        "part", F.explode(_all_block_indices(F.col("parts")))
    ).withColumn("leads", F.lit(True))
    find_near_leader = partial(_find_items_near_leader, comparison.within_half)
    return map_groups(
        members.unionByName(leaders), ["group", "part"], find_near_leader, "item long"
    )


def _assign_cohorts(
    work: Workspace, candidates: DataFrame, cliques: DataFrame
) -> DataFrame:
    """Assign each item a ``cohort`` (its group's clique or the rest of its group) and count its links within a clique."""
    flagged = candidates.join(
        cliques.withColumn("in_clique", F.lit(True)), "item", "left"
    )
    flagged = flagged.withColumn("id", F.xxhash64("group", F.isnull("in_clique")))
    cohort_sizes = work.store(
        flagged.groupBy("id").agg(_num_blocks(), F.sum("copies").alias("all_copies"))
    )
    clique_links = F.when(
        F.col("in_clique"), F.col("all_copies") - F.col("copies")
    ).alias("clique_links")
    return flagged.join(cohort_sizes, "id").select(
        "item", "group", F.struct("id", "parts").alias("cohort"), clique_links
    )


def _assign_block_pairs(
    work: Workspace, members: DataFrame, item_cohorts: DataFrame
) -> DataFrame:
    """Assign each item a ``block`` and ``partners``: the blocks of all cohorts in its buckets, except its own clique."""
    bucket_cohorts = (
        members.join(item_cohorts, "item")
        .groupBy("bucket")
        .agg(F.collect_set("cohort").alias("cohorts"))
    )
    cross_cohort_members = members.join(
        work.store(bucket_cohorts.where(F.size("cohorts") > 1)), "bucket"
    )
    adjacent_cohorts = cross_cohort_members.groupBy("item").agg(
        F.flatten(F.collect_set("cohorts")).alias("cohorts")
    )
    own_cohort = F.array("cohort")
    adjacent = F.coalesce("cohorts", F.array())
    cohorts = F.when(
        F.isnull("clique_links"), F.array_union(adjacent, own_cohort)
    ).otherwise(F.array_except(adjacent, own_cohort))

    def get_block_ids(cohort: Column) -> Column:
        return F.transform(
            _all_block_indices(cohort["parts"]),
            lambda index: F.xxhash64(cohort["id"], index),
        )

    block = F.xxhash64("cohort.id", _block_index(F.col("cohort.parts"))).alias("block")
    partner_blocks = F.flatten(F.transform(cohorts, get_block_ids)).alias("partners")
    return item_cohorts.join(adjacent_cohorts, "item", "left").select(
        "item", block, partner_blocks
    )


def _num_blocks() -> Column:
    return F.ceil(F.sum("load") / _BLOCK_BYTES).alias("parts")


def _block_index(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("item"), n_blocks)


def _all_block_indices(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _find_items_near_leader(verify: PairVerifier, block: pa.RecordBatch) -> Columns:
    is_leader = block["leads"].to_numpy(zero_copy_only=False)
    return [block["item"].take(verify(block, is_leader[:, None] & ~is_leader)[1])]


def _verify_tile(verify: PairVerifier, tile: pa.RecordBatch) -> Columns:
    tile = tile.sort_by("item")
    items, copies, blocks = (
        tile[name].to_numpy() for name in ("item", "copies", "block")
    )
    pair_keys = items if tile["low"][0] == tile["high"][0] else blocks
    left, right = verify(tile, pair_keys[:, None] < pair_keys)
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    has_links = n_links > 0
    return (
        items[has_links],
        n_links[has_links],
        items[find_local_roots(len(tile), left, right)][has_links],
    )
