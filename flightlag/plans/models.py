"""Queries that train, apply and evaluate delay models. Models and tables are saved to the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.jobs.model_refresh import refresh_model, load_serving_tree
from flightlag.jobs.prediction import train_and_save, write_schedule_predictions
from flightlag.ml.alternatives import compare_classifiers, predict_delay_minutes
from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.explanations import explain_schedule
from flightlag.ml.features import build_examples
from flightlag.ml.holdout import evaluate_by, predict_held_out, predict_later_days
from flightlag.ml.metrics import accuracy, compute_threshold_curve
from flightlag.ml.sampling import Sampling
from flightlag.ml.tree import DelayTree
from flightlag.ml.tuning import compare_keep_rates, cross_validate_depths
from flightlag.sources.tables import read_feed, read_flights, read_schedule
from flightlag.storage.scratch import new_scratch_path


def train_delay_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the decision tree on all examples, save it, and return its nodes."""
    return train_and_save(
        read_flights(spark, data_dir), new_scratch_path(spark, "model")
    ).node_table()


def delay_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importances of the eight features for a tree trained on all examples."""
    flights = read_flights(spark, data_dir)
    return DelayTree.fit(
        build_examples(flights), Dictionaries.build(flights)
    ).importances()


def score_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which scheduled flights will depart over 40 minutes late, using a saved and reloaded tree."""
    output_dir = new_scratch_path(spark, "schedule-scores")
    train_and_save(read_flights(spark, data_dir), f"{output_dir}/model")
    return write_schedule_predictions(
        read_schedule(spark, data_dir),
        f"{output_dir}/model",
        f"{output_dir}/predictions",
    )


def explain_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to each scheduled flight's long-delay risk, using a saved and reloaded tree."""
    model_dir = train_and_save(
        read_flights(spark, data_dir), new_scratch_path(spark, "model")
    ).saved_at
    return explain_schedule(
        read_schedule(spark, data_dir), load_serving_tree(spark, model_dir)
    )


def delay_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a tree trained on the flights with a challenger also trained on the feed, and select one to serve."""
    return refresh_model(
        read_flights(spark, data_dir),
        read_feed(spark, data_dir),
        new_scratch_path(spark, "models"),
    )


def predict_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's split assignment, with holdout predictions from a tree fitted on the training set."""
    predictions = predict_held_out(read_flights(spark, data_dir))
    return predictions.select("flight_id", "label", "side", "probability", "prediction")


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and percentages of correct and incorrect predictions on the holdout set."""
    return predict_held_out(read_flights(spark, data_dir)).agg(*accuracy())


def confusion_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false negatives and false positives per carrier on the holdout set."""
    return evaluate_by(predict_held_out(read_flights(spark, data_dir)), "carrier")


def alert_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives across probability thresholds, without class rebalancing."""
    return compute_threshold_curve(
        predict_held_out(read_flights(spark, data_dir), Sampling(keep_rate=1.0))
    )


def later_days_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delays for days 22 to 31 using a tree trained on the first three weeks."""
    predictions = predict_later_days(read_flights(spark, data_dir))
    return predictions.select(
        "flight_id", "day_of_month", "label", "probability", "prediction"
    )


def tree_depth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate candidate tree depths with three-fold cross-validation."""
    return cross_validate_depths(read_flights(spark, data_dir))


def rebalance_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare negative-class downsampling rates, evaluating on a test set that is not downsampled."""
    return compare_keep_rates(read_flights(spark, data_dir))


def delay_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the decision tree with a majority-class baseline, a random forest and logistic regression."""
    return compare_classifiers(read_flights(spark, data_dir))


def delay_minutes_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the departure delay in minutes for each flight in the holdout set."""
    return predict_delay_minutes(read_flights(spark, data_dir))
