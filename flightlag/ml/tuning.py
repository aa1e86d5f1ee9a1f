"""Hyperparameter tuning for tree depth and the downsampling rate of on-time flights."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import build_examples
from flightlag.ml.metrics import confusion, label_counts
from flightlag.ml.sampling import Sampling, assign_fold
from flightlag.ml.training_set import TrainingSet, prepared
from flightlag.ml.tree import DelayTree, TreeSettings
from flightlag.session import map_concurrently, create_small_dataframe


def cross_validate_depths(
    flights: DataFrame,
    depths: Sequence[int] = (3, 6, 9),
    folds: int = 3,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Compute cross-validated accuracy per depth. ``chosen`` marks the best depth, preferring the shallowest on ties.

    Trees are grown level by level, so a shallower tree is a truncation of a deeper one. Only one tree
    is fitted per fold, at the maximum depth, and results for the other depths are derived from it.
    """
    with prepared(build_examples(flights), Dictionaries.build(flights)) as examples:

        def evaluate_fold(fold: int) -> Counter:
            is_held_out = assign_fold(folds, settings.seed) == fold
            tree = DelayTree.grow(
                examples.where(~is_held_out), replace(settings, max_depth=max(depths))
            )
            return _count_correct_by_depth(tree, examples.where(is_held_out), depths)

        counts = sum(
            map_concurrently(flights.sparkSession, evaluate_fold, range(folds)),
            Counter(),
        )

    best_depth = max(depths, key=lambda depth: (counts[depth], -depth))
    total = counts["examples"]
    rows = [
        (
            d,
            total,
            counts[d],
            100 * counts[d] / total if total else None,
            d == best_depth,
        )
        for d in depths
    ]
    schema = "max_depth int, examples bigint, correct bigint, correct_pct double, chosen boolean"
    return create_small_dataframe(flights.sparkSession, rows, schema)


def _count_correct_by_depth(
    tree: DelayTree, examples: TrainingSet, depths: Sequence[int]
) -> Counter:
    """Count correct predictions with the tree truncated at each depth. The 'examples' key holds the total row count."""
    nodes = tree.nodes()
    predictions = {node.node_id: node.prediction for node in nodes}
    leaf_ids = [node.node_id for node in nodes if node.feature is None]
    counts = Counter()
    for leaf, delayed, on_time in (
        tree.verdicts(examples.rows).groupBy("leaf").agg(*label_counts()).collect()
    ):
        counts["examples"] += delayed + on_time
        leaf_depth = leaf_ids[leaf].bit_length() - 1
        for depth in depths:
            ancestor_id = leaf_ids[leaf] >> max(leaf_depth - depth, 0)
            counts[depth] += delayed if predictions[ancestor_id] else on_time
    return counts


def compare_keep_rates(
    flights: DataFrame,
    keep_percents: Sequence[int] = (10, 50, 85, 100),
    sampling: Sampling = Sampling(),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a tree for each percentage of on-time training examples retained and return its test confusion matrix.

    The examples are split once and only the training set is downsampled, so every tree is evaluated
    on the same test set with the original class distribution.
    """
    with prepared(build_examples(flights), Dictionaries.build(flights)) as examples:

        def evaluate(keep_pct: int) -> Row:
            is_training = (
                sampling.is_for_training()
                & replace(sampling, keep_rate=keep_pct / 100).is_kept()
            )
            tree = DelayTree.grow(examples.where(is_training), settings)
            predictions = tree.verdicts(examples.rows, only=~sampling.is_for_training())
            return predictions.agg(
                F.lit(keep_pct), F.count("*"), F.count_if(is_training), *confusion()
            ).collect()[0]

        rows = map_concurrently(flights.sparkSession, evaluate, keep_percents)

    count_cols = (
        "examples",
        "train_rows",
        "true_pos",
        "false_pos",
        "false_neg",
        "true_neg",
    )
    return create_small_dataframe(
        flights.sparkSession,
        rows,
        ", ".join(["keep_pct int", *(f"{name} bigint" for name in count_cols)]),
    )
