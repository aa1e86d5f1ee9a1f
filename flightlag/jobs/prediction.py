"""Prediction jobs: evaluate the tree on CSV extracts, train and save it, and score a schedule."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.functions.measures import days_in_range
from flightlag.jobs.ingest import Load, ingest_csv
from flightlag.jobs.model_refresh import load_serving_tree
from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import FEATURE_SOURCES, build_examples
from flightlag.ml.holdout import holdout_summary, predict_held_out
from flightlag.ml.sampling import DEFAULT_SEED, Sampling
from flightlag.ml.tree import DelayTree, TreeSettings
from flightlag.operators.copies import deduplicate_by_key
from flightlag.session import run_concurrently
from flightlag.storage.files import publish_once, publish_table, require_path_absent


def run_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
) -> DataFrame:
    """Load the extracts, rebalance and split them, fit the tree and return its holdout accuracy.

    Ingested and quarantined rows are written to ``<output_dir>/load``, and results to ``<output_dir>/evaluation``.
    """
    load_result = ingest_csv(spark, input_dir, output_dir, strict)
    path = f"{output_dir}/evaluation"
    publish_once(
        spark,
        path,
        lambda staging_dir: write_evaluation(load_result, staging_dir, seed),
        {"seed": seed},
    )
    return read_evaluation(spark, path)


def write_evaluation(load_result: Load, path: str, seed: int) -> None:
    """Write the holdout metrics to ``summary`` and the flights excluded for an out-of-range day to ``bad_days``."""

    def evaluate() -> None:
        predictions = predict_held_out(
            load_result.flights_by_line_number(),
            Sampling(seed),
            TreeSettings(seed=seed),
        )
        holdout_summary(predictions).write.parquet(f"{path}/summary")

    invalid_day_flights = load_result.flights().where(~days_in_range())
    run_concurrently(
        load_result.spark,
        evaluate,
        lambda: invalid_day_flights.write.parquet(f"{path}/bad_days"),
    )


def read_evaluation(spark: SparkSession, path: str) -> DataFrame:
    """Read the single-row summary written by ``write_evaluation``."""
    return spark.read.parquet(f"{path}/summary")


def train_and_save(
    flights: DataFrame, model_dir: str, settings: TreeSettings = TreeSettings()
) -> DelayTree:
    """Fit the tree on all examples and publish it with its dictionaries to ``model_dir``, which must not exist."""
    require_path_absent(flights.sparkSession, model_dir)
    return DelayTree.fit(
        build_examples(flights), Dictionaries.build(flights), settings
    ).save(model_dir)


def predict_schedule(schedule: DataFrame, tree: DelayTree) -> DataFrame:
    """Deduplicate the schedule and return one prediction per flight. Also supports streaming DataFrames."""
    deduplicated = deduplicate_by_key(
        schedule.select("schedule_id", *FEATURE_SOURCES), "schedule_id"
    )
    return tree.score(deduplicated).select(
        "schedule_id", "status", "probability", "prediction"
    )


def write_schedule_predictions(
    schedule: DataFrame, model_dir: str, path: str
) -> DataFrame:
    """Score a schedule with the saved tree, publish the predictions as a table and return them."""
    return publish_table(
        predict_schedule(schedule, load_serving_tree(schedule.sparkSession, model_dir)),
        path,
    )
