"""Tests for metrics on fixed predictions and for each model's quality on held-out flights."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlag.ml.alternatives import compare_classifiers, predict_delay_minutes
from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import build_examples
from flightlag.ml.holdout import predict_held_out, predict_later_days
from flightlag.ml.metrics import (
    accuracy,
    confusion,
    compute_threshold_curve,
    compute_ranking_metrics,
)
from flightlag.ml.sampling import Sampling, assign_fold
from flightlag.ml.tree import DelayTree, TreeSettings
from flightlag.ml.tuning import cross_validate_depths
from flightlag.plans import models
from flightlag.plans.features import EXAMPLES_SQL
from flightlag.session import map_concurrently, create_small_dataframe
from flightlag.sources.tables import read_flights
from tests.comparing import assert_rows, rows, run_sql


@pytest.fixture(scope="module")
def label_counts(medium_data):
    return Counter(run_sql(EXAMPLES_SQL, medium_data)["label"].to_pylist())


@pytest.fixture(scope="module")
def results(spark, medium_data):
    """Run the model queries concurrently and return their results keyed by query name."""
    queries = [
        models.predict_delays,
        models.prediction_accuracy,
        models.confusion_by_carrier,
        models.later_days_backtest,
        models.alert_cutoff_curve,
        models.tree_depth_selection,
        models.rebalance_rate_comparison,
        models.delay_model_comparison,
        models.delay_minutes_regression,
        models.delay_feature_importance,
    ]
    return dict(
        map_concurrently(
            spark, lambda query: (query.__name__, query(spark, medium_data)), queries
        )
    )


def test_accuracy_and_confusion_skip_unscored_rows(spark):
    label_prediction_pairs = (
        [(1.0, 1.0)] * 4
        + [(0.0, 1.0)] * 3
        + [(1.0, 0.0)] * 2
        + [(0.0, 0.0)] * 11
        + [(1.0, None)] * 9
    )
    scored_df = create_small_dataframe(
        spark, label_prediction_pairs, "label double, prediction double"
    )
    assert rows(scored_df.agg(*accuracy(), *confusion())) == [
        (5, 25.0, 15, 75.0, 4, 3, 2, 11)
    ]
    assert rows(scored_df.limit(0).agg(*accuracy())) == [(0, None, 0, None)]


def test_auc_gives_ties_half_credit(spark, either_size):
    rng = random.Random(0)
    scores = [
        (float(rng.random() < prob), prob)
        for prob in (rng.randrange(11) / 10 for _ in range(200))
    ]
    pairwise_scores = [
        (a > b) + (a == b) / 2
        for label_a, a in scores
        if label_a
        for label_b, b in scores
        if not label_b
    ]
    correct_count = sum(label == (prob > 0.5) for label, prob in scores)
    scored_df = create_small_dataframe(
        spark, scores, "label double, probability double"
    )
    assert_rows(
        compute_ranking_metrics(scored_df),
        [(200, correct_count, statistics.mean(pairwise_scores))],
    )
    assert compute_ranking_metrics(scored_df.where("label = 1")).first().auc is None


def test_threshold_curve_cutoff_is_inclusive(spark):
    leaves = [
        (1.0, 7, 20),
        (0.0, 7, 20),
        (0.0, 0, 9),
        (1.0, 3, 3),
        (0.0, 349, 1000),
        (1.0, 11, 20),
    ]
    scored_df = create_small_dataframe(
        spark,
        [*leaves, (1.0, None, None)],
        "label double, leaf_delayed bigint, leaf_examples bigint",
    )
    expected = []
    for cutoff in range(0, 101, 5):
        counts = Counter(
            (100 * delayed >= cutoff * size, label) for label, delayed, size in leaves
        )
        expected.append(
            (
                cutoff,
                counts[True, 1],
                counts[True, 0],
                counts[False, 1],
                counts[False, 0],
            )
        )
    assert_rows(compute_threshold_curve(scored_df), expected)


def test_held_out_predictions_beat_majority_baseline(results, label_counts):
    predictions = results["predict_delays"].collect()
    assert Counter(row.label for row in predictions) == label_counts
    assert all(
        (row.side == "test") == (row.prediction is not None) for row in predictions
    )
    confusion_counts = Counter(
        (row.prediction, row.label) for row in predictions if row.side == "test"
    )
    correct = confusion_counts[1, 1] + confusion_counts[0, 0]
    total = confusion_counts.total()
    assert (
        correct / total
        >= (confusion_counts[0, 0] + confusion_counts[1, 0]) / total + 0.02
    )

    expected_accuracy = [
        (
            total - correct,
            100 * (total - correct) / total,
            correct,
            100 * correct / total,
        )
    ]
    assert_rows(results["prediction_accuracy"], expected_accuracy)

    carrier_rows = results["confusion_by_carrier"].collect()
    totals = [
        sum(row[name] for row in carrier_rows)
        for name in ("examples", "true_pos", "false_pos", "false_neg")
    ]
    assert totals == [
        label_counts.total(),
        confusion_counts[1, 1],
        confusion_counts[1, 0],
        confusion_counts[0, 1],
    ]
    for row in carrier_rows:
        predicted_pos = row.true_pos + row.false_pos
        actual_pos = row.true_pos + row.false_neg
        assert row.precision == (
            row.true_pos / predicted_pos if predicted_pos else None
        )
        assert row.recall == (row.true_pos / actual_pos if actual_pos else None)


def test_held_out_labels_do_not_leak_into_training(spark, small_data):
    flights_df = read_flights(spark, small_data)
    sampling = Sampling(keep_rate=1.0)
    flipped_delay = F.when(sampling.is_for_training(), F.col("dep_delay")).otherwise(
        81 - F.col("dep_delay")
    )
    before_df, after_df = (
        predict_held_out(df, sampling)
        for df in (flights_df, flights_df.withColumn("dep_delay", flipped_delay))
    )
    assert rows(before_df, "flight_id", "probability") == rows(
        after_df, "flight_id", "probability"
    )


def test_future_labels_do_not_leak_into_backtest(spark, small_data):
    flights_df = read_flights(spark, small_data)
    flipped_df = flights_df.withColumn(
        "dep_delay", F.expr("if(day_of_month > 21, 81 - dep_delay, dep_delay)")
    )
    before, after = (
        rows(predict_later_days(df), "flight_id", "probability")
        for df in (flights_df, flipped_df)
    )
    assert before == after and all(probability is not None for _, probability in after)


def test_backtest_scores_later_flights_and_meets_minimum_auc(results, medium_data):
    predictions_df = results["later_days_backtest"]
    examples = run_sql(EXAMPLES_SQL, medium_data).to_pylist()
    expected = sorted(
        (e["flight_id"], e["day_of_month"], e["label"])
        for e in examples
        if e["day_of_month"] > 21
    )
    assert rows(predictions_df, "flight_id", "day_of_month", "label") == expected
    assert compute_ranking_metrics(predictions_df).first().auc >= 0.65


def test_fifty_percent_cutoff_meets_recall_and_false_positive_targets(results):
    curve = {row.cutoff_pct: row for row in results["alert_cutoff_curve"].collect()}
    assert curve[0].false_neg == curve[0].true_neg == 0
    assert curve[50].true_pos > 0.5 * curve[0].true_pos
    assert curve[50].false_pos < 0.15 * curve[0].false_pos


def test_truncating_deep_tree_matches_fitting_shallow_tree(spark, small_data):
    flights_df = read_flights(spark, small_data)
    examples_df = build_examples(flights_df)
    dictionaries = Dictionaries.build(flights_df)

    def evaluate_depth(depth):
        correct = 0
        for fold in range(2):
            tree = DelayTree.fit(
                examples_df.where(assign_fold(2) != fold),
                dictionaries,
                TreeSettings(max_depth=depth),
            )
            correct += (
                tree.score(examples_df.where(assign_fold(2) == fold))
                .where("prediction = label")
                .count()
            )
        return depth, correct

    correct_by_depth = dict(map_concurrently(spark, evaluate_depth, (1, 3, 5)))
    best_depth = max(correct_by_depth, key=correct_by_depth.get)
    total = examples_df.count()
    expected = [
        (depth, total, correct, 100 * correct / total, depth == best_depth)
        for depth, correct in correct_by_depth.items()
    ]
    assert_rows(cross_validate_depths(flights_df, depths=(1, 3, 5), folds=2), expected)


def test_selected_depth_beats_majority_baseline(results, label_counts):
    [selected] = results["tree_depth_selection"].where("chosen").collect()
    assert selected.examples == label_counts.total()
    assert selected.correct_pct >= 100 * label_counts[0] / label_counts.total() + 2


def test_downsampling_increases_true_and_false_positives(results, label_counts):
    by_rate = {
        row.keep_pct: row for row in results["rebalance_rate_comparison"].collect()
    }
    assert (
        len(
            {
                (row.true_pos + row.false_neg, row.false_pos + row.true_neg)
                for row in by_rate.values()
            }
        )
        == 1
    )
    for keep_pct, row in by_rate.items():
        assert row.train_rows == pytest.approx(
            0.7 * (label_counts[1] + label_counts[0] * keep_pct / 100), rel=0.06
        )
    assert (
        by_rate[10].true_pos > by_rate[100].true_pos
        and by_rate[10].false_pos > by_rate[100].false_pos
    )


def test_all_classifiers_beat_majority_baseline(results, label_counts):
    metrics_by_model = {
        row.model: row for row in results["delay_model_comparison"].collect()
    }
    baseline = metrics_by_model.pop("majority")
    assert (baseline.auc, baseline.examples) == (0.5, label_counts.total())
    assert sorted(metrics_by_model) == ["forest", "logistic", "tree"]
    for row in metrics_by_model.values():
        assert (
            row.test_rows == baseline.test_rows
            and row.correct > baseline.correct
            and row.auc >= 0.7
        )


def test_delay_regression_beats_mean_baseline(results):
    predictions = results["delay_minutes_regression"].collect()
    assert all(
        (row.side == "test") == (row.predicted_minutes is not None)
        for row in predictions
    )
    train_mean = statistics.mean(
        row.dep_delay for row in predictions if row.side == "train"
    )
    actual, predicted = zip(
        *(
            (row.dep_delay, row.predicted_minutes)
            for row in predictions
            if row.side == "test"
        )
    )
    assert sum(abs(a - p) for a, p in zip(actual, predicted)) <= 0.9 * sum(
        abs(a - train_mean) for a in actual
    )
    assert statistics.correlation(actual, predicted) > 0.3


def test_feature_importance_favors_day_hour_and_carrier(results):
    importances = dict(
        rows(results["delay_feature_importance"], "feature", "importance")
    )
    min_signal_importance = min(
        importances["day_of_month"],
        importances["sched_dep_time"],
        importances["carrier"],
    )
    assert min_signal_importance > max(
        importances["sched_elapsed"], importances["day_of_week"]
    )


@pytest.mark.parametrize("tables", ["awkward_data", "empty_data"])
def test_alternative_models_handle_edge_case_and_empty_input(spark, request, tables):
    flights_df = read_flights(spark, request.getfixturevalue(tables))
    assert compare_classifiers(flights_df).count() == 4
    test_rows = predict_delay_minutes(flights_df).where("side = 'test'").collect()
    assert all(math.isfinite(row.predicted_minutes) for row in test_rows)
