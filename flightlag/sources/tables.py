"""Readers for the four Parquet tables in a data folder. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession

from flightlag import schema


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical flights, one row per ``flight_id``."""
    return spark.read.schema(schema.FLIGHTS_SCHEMA).parquet(
        f"{data_dir}/flights.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed messages with new flights and corrections. Rows with the same ``message_id`` are redeliveries."""
    return spark.read.schema(schema.FEED_SCHEMA).parquet(
        f"{data_dir}/flight_feed.parquet"
    )


def read_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scheduled flights. Rows with the same ``schedule_id`` are duplicates."""
    return spark.read.schema(schema.SCHEDULE_SCHEMA).parquet(
        f"{data_dir}/flight_schedule.parquet"
    )


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV extracts, one row per text line. ``line_id`` gives the order within a file."""
    return spark.read.schema(schema.LINES_SCHEMA).parquet(
        f"{data_dir}/flight_lines.parquet"
    )
