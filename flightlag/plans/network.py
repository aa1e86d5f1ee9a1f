"""Queries that analyze the entire route network."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.network import (
    compute_adjusted_delays,
    compute_airport_pagerank,
)
from flightlag.sources.tables import read_flights


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return compute_airport_pagerank(read_flights(spark, data_dir))


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean departure delays by carrier and by origin, each adjusted for the other's effect."""
    return compute_adjusted_delays(read_flights(spark, data_dir))
