"""Queries on correlations between flight metrics."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.functions.measures import speed
from flightlag.functions.moments import pearson
from flightlag.operators.correlations import pearson_matrix, spearman
from flightlag.plans.speed import FLIGHTS_WITH_SPEED_SQL
from flightlag.sources.tables import read_flights


def corr_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between distance and speed."""
    flights = read_flights(spark, data_dir).withColumn("speed", speed())
    return flights.agg(pearson("distance", "speed").alias("correlation"))


CORR_DISTANCE_SPEED_SQL = f"""
SELECT nullif(corr(distance, speed), 'NaN') AS correlation FROM ({FLIGHTS_WITH_SPEED_SQL})
"""


def corr_arr_dep_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between arrival and departure delay."""
    return read_flights(spark, data_dir).agg(
        pearson("arr_delay", "dep_delay").alias("correlation")
    )


CORR_ARR_DEP_DELAY_SQL = (
    "SELECT nullif(corr(arr_delay, dep_delay), 'NaN') AS correlation FROM flights"
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for both delays, distance, scheduled duration and speed."""
    return pearson_matrix(read_flights(spark, data_dir))


_MEASURES = ("arr_delay", "dep_delay", "distance", "sched_elapsed", "speed")
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS pairs,
               nullif(corr({a}, {b}), 'NaN') AS correlation FROM ({FLIGHTS_WITH_SPEED_SQL})"""
    for a in _MEASURES
    for b in _MEASURES
    if a < b
)


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust Spearman correlations for distance vs. speed and arrival vs. departure delay."""
    return spearman(read_flights(spark, data_dir))


RANK_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{pair}' AS pair, count(*) AS pairs, nullif(corr(x_rank, y_rank), 'NaN') AS correlation
        FROM (SELECT rank() OVER (ORDER BY {x}) + (count(*) OVER (PARTITION BY {x}) - 1) / 2 AS x_rank,
                     rank() OVER (ORDER BY {y}) + (count(*) OVER (PARTITION BY {y}) - 1) / 2 AS y_rank
              FROM ({FLIGHTS_WITH_SPEED_SQL}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"""
    for pair, x, y in (
        ("distance_speed", "distance", "speed"),
        ("arr_dep_delay", "arr_delay", "dep_delay"),
    )
)
