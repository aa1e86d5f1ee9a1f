"""Scorecard queries that return one row per airport, carrier, aircraft or route."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.scorecards import (
    score_aircraft,
    score_airports,
    score_carriers,
    score_routes,
)
from flightlag.plans.speed import FLIGHTS_WITH_SPEED_SQL
from flightlag.sources.tables import read_flights


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, delay and on-time metrics per airport, for both departures and arrivals."""
    return score_airports(read_flights(spark, data_dir))


AIRPORT_SCORECARD_SQL = """
SELECT airport,
       count(*) FILTER (origin = airport) AS departures,
       avg(dep_delay) FILTER (origin = airport) AS avg_dep_delay,
       count(*) FILTER (origin = airport AND dep_delay > 0) AS dep_delayed,
       count(*) FILTER (origin = airport AND dep_delay = 0) AS dep_on_time,
       count(*) FILTER (dest = airport) AS arrivals,
       avg(arr_delay) FILTER (dest = airport) AS avg_arr_delay,
       count(*) FILTER (dest = airport AND arr_delay > 0) AS arr_delayed,
       count(*) FILTER (dest = airport AND arr_delay = 0) AS arr_on_time,
       count(DISTINCT tail_number) AS planes,
       rank() OVER (ORDER BY departures + arrivals DESC) AS traffic_rank
FROM (SELECT *, unnest(list_distinct([origin, dest])) AS airport FROM flights) GROUP BY airport
"""


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's size, delay rate, share of all delayed flights, mean speed and delay correlation."""
    return score_carriers(read_flights(spark, data_dir))


CARRIER_SCORECARD_SQL = f"""
SELECT carrier, count(*) AS flights, count(DISTINCT tail_number) AS planes,
       count(DISTINCT [origin, dest]) FILTER (origin IS NOT NULL AND dest IS NOT NULL) AS routes,
       count(*) FILTER (dep_delay > 20) AS delayed_flights,
       100 * delayed_flights / count(*) AS delay_pct,
       100 * delayed_flights / nullif(sum(delayed_flights) OVER (), 0) AS share_pct,
       avg(speed) AS avg_speed, nullif(corr(arr_delay, dep_delay), 'NaN') AS delay_corr
FROM ({FLIGHTS_WITH_SPEED_SQL}) GROUP BY carrier
"""


def aircraft_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's mean delays, mean scheduled duration and delay ranks across all aircraft."""
    return score_aircraft(read_flights(spark, data_dir))


AIRCRAFT_SCORECARD_SQL = """
SELECT tail_number, count(*) AS flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay, avg(sched_elapsed) AS avg_elapsed,
       CASE WHEN avg_dep_delay IS NOT NULL THEN rank() OVER (ORDER BY avg_dep_delay DESC) END AS dep_delay_rank,
       CASE WHEN avg_arr_delay IS NOT NULL THEN rank() OVER (ORDER BY avg_arr_delay DESC) END AS arr_delay_rank
FROM flights GROUP BY tail_number
"""


def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, mean speed, delay rate and mean delay recovered in flight per route."""
    return score_routes(read_flights(spark, data_dir))


ROUTE_SCORECARD_SQL = f"""
SELECT origin, dest, count(*) AS flights, count(DISTINCT carrier) AS carriers,
       100 * count(*) FILTER (dep_delay > 20) / count(*) AS delay_pct,
       avg(speed) AS avg_speed, avg(dep_delay - arr_delay) AS avg_recovered,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY origin) AS origin_share_pct
FROM ({FLIGHTS_WITH_SPEED_SQL}) WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
"""
