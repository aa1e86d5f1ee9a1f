"""Near-duplicate detection for embeddings by cosine similarity, using a forest of random-projection trees."""

import itertools
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.llm import directions
from flightlag.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
)
from flightlag.llm.components import find_local_roots
from flightlag.llm.linking import (
    BLOCK_ROWS,
    Comparison,
    distinct_items,
    label_rows,
    verify_buckets,
)
from flightlag.llm.spill_trees import SpillForest
from flightlag.llm.tasks import Columns, map_batches, map_groups
from flightlag.llm.workspace import Workspace, materialize_result, workspace

_DESCENT_SCHEMA = "node long, path long, item long, code binary, chance float"
_SEARCH_RESULT_SCHEMA = "item long, bucket long, miss float"


def cluster_similar_vectors(
    embeddings: DataFrame,
    forest: SpillForest = SpillForest(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link and cluster (``vec_id``, ``embedding``) rows whose cosine similarity meets the forest's threshold.

    Returns one row per input row: vec_id, ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether those two ids are equal). The trees index the
    compact codes from ``directions``; every link is verified on the original vectors in double precision.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different lengths never link. Duplicate rows link to each other. Null ids sort last. Other columns are ignored.
    """
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    digest = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, digest).alias("digest"),
        vector,
    )
    with workspace(embeddings.sparkSession, "embedding-dedup") as work:
        deduplicated = distinct_items(rows.where(F.isnotnull("digest")), "embedding")
        items = work.store(deduplicated.withColumn("size", F.size(vector) * 8))
        buckets = work.store(_search_forest(work, items, forest))
        verified = verify_buckets(
            work, items, buckets, _build_comparison(forest.threshold), block_rows
        )
        labelled = label_rows(work, rows, items, verified).select(
            F.col("id").alias("vec_id"),
            "n_links",
            F.col("class_id").alias("component_id"),
            F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
        )
        return materialize_result(labelled, "vector-components")


def _search_forest(work: Workspace, items: DataFrame, forest: SpillForest) -> DataFrame:
    """Return candidate buckets of items that are connected within a leaf or share a node too dense to split.

    Additional trees are built over the items whose miss probability is still too high, until none remain.
    Their links to the other items need no further search, since those items already meet the target recall.
    """
    encoded = work.store(
        map_batches(
            items.select("item", "embedding"),
            _encode_embeddings,
            "item long, code binary",
        )
    )
    members = encoded.withColumns(
        {"node": F.length("code").cast("long"), "chance": F.lit(1).cast("float")}
    )
    tree_ids, results = range(0), []
    while True:
        roots = work.store(_compute_node_stats(members))
        largest_root = roots.orderBy(F.desc("count"), "node").first()
        n_trees = (
            forest.trees_for(largest_root["count"], largest_root["spread"])
            if largest_root
            else 1
        )
        tree_ids = range(tree_ids.stop, tree_ids.stop + n_trees)
        large_nodes = roots.where(F.col("count") > forest.cell_size)
        for start in range(0, n_trees, forest.trees_at_once):
            tree_batch = tree_ids[start : start + forest.trees_at_once]
            with workspace(items.sparkSession, "spill-trees") as batch_work:
                result = _search_trees(
                    batch_work,
                    _replicate_per_tree(members, tree_batch),
                    _replicate_per_tree(large_nodes, tree_batch),
                    forest,
                )
                results.append(work.store(result))
        combined = reduce(DataFrame.unionByName, results)
        miss_probs = combined.groupBy("item").agg(F.product("miss").alias("miss"))
        members = work.store(
            members.join(
                miss_probs.where(F.col("miss") > forest.allowed_miss),
                "item",
                "left_semi",
            )
        )
        if members.isEmpty():
            return (
                combined.where(F.isnotnull("bucket"))
                .select("item", "bucket")
                .distinct()
            )


def _replicate_per_tree(df: DataFrame, tree_ids: range) -> DataFrame:
    """Replicate each row once per tree, salting ``node`` with the tree id."""
    return df.withColumn(
        "node",
        F.explode(
            F.array(*(F.xxhash64(F.lit(tree_id), "node") for tree_id in tree_ids))
        ),
    )


def _search_trees(
    work: Workspace, members: DataFrame, large_nodes: DataFrame, forest: SpillForest
) -> DataFrame:
    """Split ``large_nodes`` in repeated distributed passes, and search each small node's subtree in a single task.

    Returns rows of ``item``, ``bucket`` (nullable) and ``miss``. The product of an item's ``miss`` values is its
    probability of sharing no leaf with a neighbour, somewhat overestimated if it spills into several cells of one tree.
    """
    is_dense = F.col("spread") <= forest.dense_spread
    results = []
    while True:
        n_dense, n_large = large_nodes.agg(F.count_if(is_dense), F.count("*")).first()
        cells = members.join(large_nodes, "node", "left_anti")
        results.append(
            map_groups(
                cells, ["node"], partial(_search_subtree, forest), _SEARCH_RESULT_SCHEMA
            )
        )
        if n_dense:
            dense_members = members.join(large_nodes.where(is_dense), "node")
            miss_prob = (1 - F.col("chance")).cast("float").alias("miss")
            results.append(
                dense_members.select("item", F.col("node").alias("bucket"), miss_prob)
            )
        if n_dense == n_large:
            return reduce(DataFrame.unionByName, results)
        routed = map_batches(
            members.join(large_nodes.where(~is_dense), "node"),
            partial(_descend, forest),
            _DESCENT_SCHEMA,
        )
        members = work.store(
            routed.select(
                F.xxhash64("node", "path").alias("node"), "item", "code", "chance"
            )
        )
        large_node_ids = work.store(
            members.groupBy("node")
            .count()
            .where(F.col("count") > forest.cell_size)
            .drop("count")
        )
        large_nodes = work.store(
            _compute_node_stats(members.join(large_node_ids, "node"))
        )


def _compute_node_stats(members: DataFrame) -> DataFrame:
    """Compute each node's ``count``, ``centre`` (packed doubles) and ``spread`` from map-side partial sums."""
    partial_sums = map_batches(
        members.select("node", "code"),
        _sum_node_vectors,
        "node long, count long, total array<double>",
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("total"))))
    node_totals = partial_sums.groupBy("node").agg(
        F.sum("count").alias("count"), total.alias("total")
    )
    return map_batches(
        node_totals,
        _compute_centroids,
        "node long, count long, centre binary, spread double",
    )


def _encode_embeddings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield batch["item"], directions.encode(batch["embedding"])


def _split_by_node(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    batch = batch.sort_by("node")
    boundaries = [*np.flatnonzero(is_run_start(batch["node"].to_numpy())), len(batch)]
    return [batch[start:stop] for start, stop in itertools.pairwise(boundaries)]


def _sum_node_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for nodes in map(_split_by_node, batches):
        sums = [
            directions.decode(members["code"])[0].sum(axis=0, dtype=np.float64)
            for members in nodes
        ]
        totals = to_list_array(
            np.concatenate(sums), lengths_to_offsets([len(total) for total in sums])
        )
        yield [members["node"][0].as_py() for members in nodes], [
            len(members) for members in nodes
        ], totals


def _compute_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        lengths = batch["total"].value_lengths().to_numpy()
        centroids = batch["total"].flatten().to_numpy() / np.repeat(
            batch["count"].to_numpy(), lengths
        )
        offsets = lengths_to_offsets(lengths)
        yield batch["node"], batch["count"], to_binary_array(
            centroids, offsets
        ), 1 - np.add.reduceat(centroids**2, offsets[:-1])


def _descend(
    forest: SpillForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for members in itertools.chain.from_iterable(map(_split_by_node, batches)):
        node, count, centroid = (
            members[name][0].as_py() for name in ("node", "count", "centre")
        )
        rows, paths, probs = forest.descend(
            node, count, np.frombuffer(centroid), directions.decode(members["code"])[0]
        )
        probs = (probs * members["chance"].to_numpy()[rows]).astype(np.float32)
        yield np.full(len(rows), node), paths, members["item"].take(rows), members[
            "code"
        ].take(rows), probs


def _search_subtree(forest: SpillForest, cell: pa.RecordBatch) -> Columns:
    """Build the subtree under one node and compare items within each leaf. A bucket's id is its smallest item id.

    Each item also gets a row with a null bucket, holding its probability of missing a neighbour in this cell.
    """
    cell = cell.sort_by("item")
    items, (unit_vectors, angular_errors) = cell["item"].to_numpy(), directions.decode(
        cell["code"]
    )
    members = []
    buckets = []
    hit_probs = np.zeros(len(cell))
    for rows, probs in forest.leaves(cell["node"][0].as_py(), unit_vectors):
        hit_probs[rows] += probs
        leaf = np.sort(rows)
        if len(leaf) > forest.leaf_size:
            roots = np.zeros(len(leaf), np.int64)
        else:
            roots = find_local_roots(
                len(leaf),
                *directions.find_candidate_pairs(
                    forest.threshold, unit_vectors[leaf], angular_errors[leaf]
                )
            )
        has_candidate = np.bincount(roots)[roots] > 1
        members.append(items[leaf[has_candidate]])
        buckets.append(items[leaf[roots[has_candidate]]])
    members = np.concatenate([items, *members])
    buckets = np.concatenate(buckets)
    miss_probs = np.append(
        1 - hit_probs * cell["chance"].to_numpy(), np.ones(len(buckets))
    ).astype(np.float32)
    return (
        members,
        pa.concat_arrays([pa.nulls(len(items), pa.int64()), pa.array(buckets)]),
        miss_probs,
    )


def _build_comparison(threshold: float) -> Comparison:
    half_angle_threshold = (
        math.cos(math.acos(threshold) / 2) + directions.ROUNDING_TOLERANCE
    )
    return Comparison(
        ("embedding",),
        partial(_verify_pairs, threshold),
        partial(_verify_pairs, half_angle_threshold),
    )


def _verify_pairs(
    threshold: float, tile: pa.RecordBatch, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vectors = directions.rescale_vectors(tile["embedding"])[0].reshape(len(tile), -1)
    dot_products = vectors @ vectors.T
    similarities = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    return np.nonzero(wanted & (similarities >= threshold))
