"""Queries on traffic volume."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.profiles import Profile
from flightlag.operators.selection import count_flights
from flightlag.operators.traffic import (
    count_distinct_aircraft,
    estimate_aircraft_by_origin,
)
from flightlag.sources.tables import read_flights


def total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all flights."""
    return count_flights(read_flights(spark, data_dir))


TOTAL_FLIGHTS_SQL = "SELECT count(*) AS flights FROM flights"


def top_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five origins by flight count."""
    return Profile.of(read_flights(spark, data_dir), "origin").busiest()


TOP_ORIGINS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, origin)::INT AS position, origin, count(*) AS flights
FROM flights GROUP BY origin QUALIFY position <= 5
"""


def top_dests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destinations by flight count."""
    return Profile.of(read_flights(spark, data_dir), "dest").busiest()


TOP_DESTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, dest)::INT AS position, dest, count(*) AS flights
FROM flights GROUP BY dest QUALIFY position <= 5
"""


def flights_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per ``day_of_week`` value. The counts sum to the total flight count."""
    return Profile.of(read_flights(spark, data_dir), "day_of_week").table


FLIGHTS_BY_WEEKDAY_SQL = (
    "SELECT day_of_week, count(*) AS flights FROM flights GROUP BY day_of_week"
)


def planes_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and exact distinct aircraft count per weekday."""
    return count_distinct_aircraft(read_flights(spark, data_dir), "day_of_week")


PLANES_BY_WEEKDAY_SQL = """
SELECT day_of_week, count(*) AS flights, count(DISTINCT tail_number) AS planes FROM flights GROUP BY day_of_week
"""


def approx_planes_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct aircraft count for each origin, per weekday and overall."""
    return estimate_aircraft_by_origin(read_flights(spark, data_dir))


# Exact distinct counts; the approximate counts above may differ slightly.
EXACT_PLANES_BY_AIRPORT_SQL = """
SELECT origin, day_of_week, count(*) AS flights, count(DISTINCT tail_number) AS planes
FROM flights WHERE origin IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY GROUPING SETS ((origin, day_of_week), (origin))
"""
