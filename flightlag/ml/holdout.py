"""Holdout evaluation of the delay tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import FEATURES, build_examples
from flightlag.ml.metrics import accuracy, confusion
from flightlag.ml.sampling import TEST, TRAIN, Sampling
from flightlag.ml.tree import DelayTree, TreeSettings


def predict_held_out(
    flights: DataFrame,
    sampling: Sampling = Sampling(),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a tree on the training split and return every example with its ``side``, plus predictions for test rows.

    The dictionaries are built before the split, so every test example can be scored.
    """
    examples = build_examples(flights)
    training, _ = sampling.split(examples)
    tree = DelayTree.fit(training, Dictionaries.build(flights), settings)
    return tree.score(
        examples.withColumn("side", sampling.side()), only=F.col("side") == TEST
    )


def holdout_summary(predictions: DataFrame) -> DataFrame:
    """Summarize ``predict_held_out`` output as a single row of split sizes, label counts and test accuracy."""
    is_delayed = F.col("label") == 1
    is_test = F.col("side") == TEST
    return predictions.agg(
        F.count("*").alias("examples"),
        F.count_if(is_delayed).alias("delayed_examples"),
        F.count_if(F.col("side") == TRAIN).alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & is_delayed).alias("test_delayed"),
        *accuracy(),
    )


def evaluate_by(predictions: DataFrame, key: str) -> DataFrame:
    """Aggregate ``predict_held_out`` output by ``key``: example counts, test confusion matrix, precision and recall."""
    return (
        predictions.groupBy(key)
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col("label") == 1).alias("delayed_examples"),
            *confusion(),
        )
        .withColumn("precision", F.expr("try_divide(true_pos, true_pos + false_pos)"))
        .withColumn("recall", F.expr("try_divide(true_pos, true_pos + false_neg)"))
    )


def predict_later_days(
    flights: DataFrame,
    last_training_day: int = 21,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit on days through ``last_training_day`` and score the rest of the month, to simulate production use.

    Day of month is excluded from the features because none of the scored days appear in the training data.
    """
    examples = build_examples(flights)
    is_training_day = F.col("day_of_month") <= last_training_day
    selected_features = tuple(
        feature for feature in FEATURES if feature.source != "day_of_month"
    )
    tree = DelayTree.fit(
        examples.where(is_training_day),
        Dictionaries.build(flights),
        settings,
        selected_features,
    )
    return tree.score(examples.where(~is_training_day))
