"""Airport and aircraft ranking queries. Ties are broken by code in ascending order, nulls last."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.delays import (
    rank_delayed_flights_at_top_origins,
    rank_delayed_aircraft_by_carrier,
)
from flightlag.operators.profiles import Profile
from flightlag.sources.tables import read_flights


def _top_three_airports_sql(
    airport_col: str, rank_by: str, count_condition: str, name: str
) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {rank_by} DESC, {airport_col})::INT AS position, {airport_col},
       count(*) AS total_flights, count(*) FILTER ({count_condition}) AS {name}
FROM flights GROUP BY {airport_col} QUALIFY position <= 3
"""


def _top_three_aircraft_sql(metric_col: str, direction: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY avg({metric_col}) {direction}, tail_number)::INT AS position, tail_number,
       avg({metric_col}) AS minutes
FROM flights GROUP BY tail_number QUALIFY position <= 3
"""


def top_origins_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origins by total departure delay, with total and delayed flight counts."""
    origin_profile = Profile.of(read_flights(spark, data_dir), "origin", "dep_delay")
    return origin_profile.largest_total("dep_delay").drop("on_time_flights")


TOP_ORIGINS_BY_DELAY_SQL = _top_three_airports_sql(
    "origin", "sum(dep_delay)", "dep_delay > 0", "delayed_flights"
)


def on_time_at_top_delay_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origins by total departure delay, with total and on-time flight counts."""
    origin_profile = Profile.of(read_flights(spark, data_dir), "origin", "dep_delay")
    return origin_profile.largest_total("dep_delay").drop("delayed_flights")


ON_TIME_AT_TOP_DELAY_ORIGINS_SQL = _top_three_airports_sql(
    "origin", "sum(dep_delay)", "dep_delay = 0", "on_time_flights"
)


def top_dests_by_arr_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by total arrival delay, with total and delayed flight counts."""
    dest_profile = Profile.of(read_flights(spark, data_dir), "dest", "arr_delay")
    return dest_profile.largest_total("arr_delay").drop("on_time_flights")


TOP_DESTS_BY_ARR_DELAY_SQL = _top_three_airports_sql(
    "dest", "sum(arr_delay)", "arr_delay > 0", "delayed_flights"
)


def top_dests_by_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by total scheduled duration, with total and positive-duration flight counts."""
    dest_profile = Profile.of(read_flights(spark, data_dir), "dest", "sched_elapsed")
    return dest_profile.largest_total("sched_elapsed").drop("on_time_flights")


TOP_DESTS_BY_ELAPSED_SQL = _top_three_airports_sql(
    "dest", "sum(sched_elapsed)", "sched_elapsed > 0", "delayed_flights"
)


def zero_elapsed_at_top_dests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by total scheduled duration, with total and zero-duration flight counts."""
    dest_profile = Profile.of(read_flights(spark, data_dir), "dest", "sched_elapsed")
    return dest_profile.largest_total("sched_elapsed").drop("delayed_flights")


ZERO_ELAPSED_AT_TOP_DESTS_SQL = _top_three_airports_sql(
    "dest", "sum(sched_elapsed)", "sched_elapsed = 0", "on_time_flights"
)


def top_origins_by_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origins by number of on-time departures."""
    origin_profile = Profile.of(read_flights(spark, data_dir), "origin", "dep_delay")
    return origin_profile.most_on_time("dep_delay").drop("delayed_flights")


TOP_ORIGINS_BY_ON_TIME_SQL = _top_three_airports_sql(
    "origin", "count(*) FILTER (dep_delay = 0)", "dep_delay = 0", "on_time_flights"
)


def top_dests_by_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations by number of on-time arrivals."""
    dest_profile = Profile.of(read_flights(spark, data_dir), "dest", "arr_delay")
    return dest_profile.most_on_time("arr_delay").drop("delayed_flights")


TOP_DESTS_BY_ON_TIME_SQL = _top_three_airports_sql(
    "dest", "count(*) FILTER (arr_delay = 0)", "arr_delay = 0", "on_time_flights"
)


def planes_highest_dep_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three aircraft with the highest mean departure delay."""
    return Profile.of(
        read_flights(spark, data_dir), "tail_number", "dep_delay"
    ).highest_mean("dep_delay")


PLANES_HIGHEST_DEP_DELAY_SQL = _top_three_aircraft_sql("dep_delay", "DESC")


def planes_lowest_dep_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three aircraft with the lowest mean departure delay."""
    return Profile.of(
        read_flights(spark, data_dir), "tail_number", "dep_delay"
    ).lowest_mean("dep_delay")


PLANES_LOWEST_DEP_DELAY_SQL = _top_three_aircraft_sql("dep_delay", "ASC")


def planes_highest_arr_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three aircraft with the highest mean arrival delay."""
    return Profile.of(
        read_flights(spark, data_dir), "tail_number", "arr_delay"
    ).highest_mean("arr_delay")


PLANES_HIGHEST_ARR_DELAY_SQL = _top_three_aircraft_sql("arr_delay", "DESC")


def planes_lowest_arr_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three aircraft with the lowest mean arrival delay."""
    return Profile.of(
        read_flights(spark, data_dir), "tail_number", "arr_delay"
    ).lowest_mean("arr_delay")


PLANES_LOWEST_ARR_DELAY_SQL = _top_three_aircraft_sql("arr_delay", "ASC")


def planes_highest_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three aircraft with the highest mean scheduled duration."""
    return Profile.of(
        read_flights(spark, data_dir), "tail_number", "sched_elapsed"
    ).highest_mean("sched_elapsed")


PLANES_HIGHEST_ELAPSED_SQL = _top_three_aircraft_sql("sched_elapsed", "DESC")


def planes_lowest_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three aircraft with the lowest mean scheduled duration."""
    return Profile.of(
        read_flights(spark, data_dir), "tail_number", "sched_elapsed"
    ).lowest_mean("sched_elapsed")


PLANES_LOWEST_ELAPSED_SQL = _top_three_aircraft_sql("sched_elapsed", "ASC")


def worst_planes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's top three aircraft by mean departure delay, among those with at least ten flights."""
    return rank_delayed_aircraft_by_carrier(read_flights(spark, data_dir))


WORST_PLANES_PER_CARRIER_SQL = """
SELECT carrier, row_number() OVER (PARTITION BY carrier ORDER BY avg(dep_delay) DESC, tail_number)::INT AS position,
       tail_number, count(*) AS flights, avg(dep_delay) AS avg_dep_delay
FROM flights WHERE carrier IS NOT NULL AND dep_delay IS NOT NULL AND tail_number <> ''
GROUP BY carrier, tail_number HAVING count(*) >= 10 QUALIFY position <= 3
"""


def worst_origin_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delayed flights from the top three origins by total delay, ranked within each airport."""
    return rank_delayed_flights_at_top_origins(read_flights(spark, data_dir))


WORST_ORIGIN_FLIGHTS_SQL = """
WITH worst AS (
    SELECT origin, row_number() OVER (ORDER BY sum(dep_delay) DESC, origin)::INT AS origin_position
    FROM flights WHERE origin IS NOT NULL GROUP BY origin QUALIFY origin_position <= 3
)
SELECT flight_id, origin_position, origin, dest, carrier, tail_number, dep_delay,
       rank() OVER (PARTITION BY origin ORDER BY dep_delay DESC) AS delay_rank
FROM flights JOIN worst USING (origin) WHERE dep_delay > 0
"""
