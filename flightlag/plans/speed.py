"""Queries on scheduled speed."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.functions.measures import speed
from flightlag.operators.speed import find_speed_outliers, compute_speed_by_aircraft
from flightlag.sources.tables import read_flights

FLIGHTS_WITH_SPEED_SQL = (
    "SELECT *, distance / nullif(sched_elapsed / 60, 0) AS speed FROM flights"
)


def flight_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's speed in miles per hour, based on its scheduled duration."""
    return read_flights(spark, data_dir).select(
        "flight_id", "tail_number", speed().alias("speed")
    )


FLIGHT_SPEED_SQL = (
    f"SELECT flight_id, tail_number, speed FROM ({FLIGHTS_WITH_SPEED_SQL})"
)


def speed_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flight count, mean speed and population standard deviation of speed per aircraft."""
    return compute_speed_by_aircraft(read_flights(spark, data_dir))


SPEED_BY_TAIL_SQL = f"""
SELECT tail_number, count(*) AS flights, count(speed) AS measured,
       avg(speed) AS avg_speed, stddev_pop(speed) AS speed_stddev
FROM ({FLIGHTS_WITH_SPEED_SQL}) GROUP BY tail_number
"""


def avg_speed_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean speed per aircraft."""
    return speed_by_tail(spark, data_dir).select("tail_number", "avg_speed")


AVG_SPEED_BY_TAIL_SQL = f"SELECT tail_number, avg_speed FROM ({SPEED_BY_TAIL_SQL})"


def speed_stddev_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of speed per aircraft."""
    return speed_by_tail(spark, data_dir).select("tail_number", "speed_stddev")


SPEED_STDDEV_BY_TAIL_SQL = (
    f"SELECT tail_number, speed_stddev FROM ({SPEED_BY_TAIL_SQL})"
)


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights whose speed is an outlier for their aircraft, suggesting an incorrect distance or duration."""
    return find_speed_outliers(read_flights(spark, data_dir))


SPEED_OUTLIERS_SQL = f"""
SELECT *, (speed - avg_speed) / speed_stddev AS z_score
FROM (SELECT flight_id, tail_number, speed,
             avg(speed) OVER aircraft AS avg_speed, stddev_pop(speed) OVER aircraft AS speed_stddev
      FROM ({FLIGHTS_WITH_SPEED_SQL}) WHERE speed IS NOT NULL AND tail_number <> ''
      WINDOW aircraft AS (PARTITION BY tail_number)
      QUALIFY min(speed) OVER aircraft < max(speed) OVER aircraft)
WHERE abs(speed - avg_speed) > (3 + 1e-12) * speed_stddev
"""
