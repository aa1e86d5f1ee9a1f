"""Streaming inference with the saved decision tree: score scheduled flights and monitor accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlag.jobs.model_refresh import load_serving_tree
from flightlag.jobs.prediction import predict_schedule
from flightlag.ml.features import build_examples
from flightlag.ml.metrics import accuracy
from flightlag.ml.tree import SCORED, UNKNOWN
from flightlag.operators.messages import filter_initial_messages, deduplicate_messages
from flightlag.streaming.runtime import (
    get_versioned_output,
    start,
    start_versioned_query,
)

_PREDICTIONS_SCHEMA = (
    "schedule_id bigint, status string, probability double, prediction double"
)
_DAILY_METRICS_SCHEMA = (
    "day_of_month int, unknown_rows bigint, scored_rows bigint, delayed_rows bigint, "
    "correct bigint, wrong bigint, correct_pct double"
)


def start_delay_scoring(
    schedule: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append one verdict per planned flight to ``<output_dir>/predictions``, exactly as batch scoring gives it."""
    spark = schedule.sparkSession
    predictions_df = predict_schedule(schedule, load_serving_tree(spark, model_dir))
    writer = predictions_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/predictions"
    )
    return start(spark, writer, f"{output_dir}/checkpoint", every)


def read_delay_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far by ``start_delay_scoring``."""
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{output_dir}/predictions")


def start_prediction_accuracy(
    feed: DataFrame, model_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track the saved model's accuracy by day of month, using each flight's initial record."""
    examples_df = build_examples(filter_initial_messages(feed), keep=["message_id"])
    scored_df = load_serving_tree(feed.sparkSession, model_dir).score(examples_df)
    is_scored = F.col("status") == SCORED
    metrics_df = (
        deduplicate_messages(
            scored_df, ["day_of_month", "status", "label", "prediction"]
        )
        .groupBy("day_of_month")
        .agg(
            F.count_if(F.col("status") == UNKNOWN).alias("unknown_rows"),
            F.count_if(is_scored).alias("scored_rows"),
            F.count_if(is_scored & (F.col("label") == 1)).alias("delayed_rows"),
            *accuracy(),
        )
    )
    return start_versioned_query(
        metrics_df, "complete", lambda df, batch_id: {"days": df}, output_dir, every
    )


def read_prediction_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest daily metrics published by ``start_prediction_accuracy``."""
    return get_versioned_output(spark, output_dir).latest("days", _DAILY_METRICS_SCHEMA)
