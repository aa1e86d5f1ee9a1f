"""Classification metrics. Rows with a null ``prediction`` are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlag.functions.measures import percent
from flightlag.operators.windows import with_running_totals
from flightlag.storage.scratch import SizedTable


def accuracy() -> list[Column]:
    """Return aggregate expressions for ``wrong``, ``wrong_pct``, ``correct`` and ``correct_pct``."""
    wrong = F.expr("count_if(prediction != label)")
    correct = F.expr("count_if(prediction = label)")
    return [
        wrong.alias("wrong"),
        percent(wrong, wrong + correct).alias("wrong_pct"),
        correct.alias("correct"),
        percent(correct, wrong + correct).alias("correct_pct"),
    ]


def confusion() -> list[Column]:
    """Return aggregate expressions for the confusion matrix, with delayed as the positive class."""
    cells = {
        "true_pos": (1, 1),
        "false_pos": (1, 0),
        "false_neg": (0, 1),
        "true_neg": (0, 0),
    }
    return [
        F.expr(f"count_if(prediction = {predicted} AND label = {actual}) AS {name}")
        for name, (predicted, actual) in cells.items()
    ]


def label_counts() -> list[Column]:
    """Return aggregate expressions counting ``delayed`` and on-time (``punctual``) examples."""
    return [
        F.expr("count_if(label = 1) AS delayed"),
        F.expr("count_if(label = 0) AS punctual"),
    ]


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Return a single row with ``test_rows``, ``correct`` predictions at a 0.5 threshold, and the exact ``auc``.

    The area under the ROC curve is the chance that a delayed example has a higher ``probability``
    than an on-time one, with ties counted as half. It is null if either class is absent.
    """
    counts = SizedTable.store(predictions.groupBy("probability").agg(*label_counts()))
    return with_running_totals(counts, [], ["probability"], ["punctual"]).selectExpr(
        "coalesce(sum(delayed + punctual), 0) AS test_rows",
        "coalesce(sum(if(probability > 0.5, delayed, punctual)), 0) AS correct",
        "try_divide(sum(delayed * (punctual_before + punctual / 2)), double(sum(delayed)) * sum(punctual)) AS auc",
    )


def compute_threshold_curve(predictions: DataFrame, step: int = 5) -> DataFrame:
    """Compute the confusion matrix every ``step`` percent, predicting positive if leaf delay rate >= threshold.

    Each row is bucketed once, at the highest threshold it meets. The comparison uses the leaf's
    integer counts, so a leaf at exactly 35% is predicted positive at threshold 35.
    """
    highest_threshold = F.expr(
        f"int(100 * leaf_delayed DIV ({step} * leaf_examples)) * {step} AS cutoff_pct"
    )
    all_thresholds = predictions.sparkSession.range(0, 101, step, 1).selectExpr(
        "int(id) AS cutoff_pct"
    )
    counts = (
        predictions.where("leaf_examples > 0")
        .select(highest_threshold, "label")
        .unionByName(all_thresholds, allowMissingColumns=True)
        .groupBy("cutoff_pct")
        .agg(*label_counts())
    )
    threshold_window = Window.orderBy("cutoff_pct")
    positive_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    negative_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "cutoff_pct",
        F.sum("delayed").over(positive_window).alias("true_pos"),
        F.sum("punctual").over(positive_window).alias("false_pos"),
        F.coalesce(F.sum("delayed").over(negative_window), F.lit(0)).alias("false_neg"),
        F.coalesce(F.sum("punctual").over(negative_window), F.lit(0)).alias("true_neg"),
    )
