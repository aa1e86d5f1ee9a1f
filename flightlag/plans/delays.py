"""Queries on delay counts, means, rates and shares.

Queries with 'elapsed' in their name use the scheduled duration as the arrival metric, as the rankings
report does. Each has a counterpart that uses the actual arrival delay.
"""

from pyspark.sql import DataFrame, SparkSession

from flightlag.functions.measures import NOTABLE_DELAY
from flightlag.operators import delays
from flightlag.operators.profiles import Profile
from flightlag.operators.selection import count_flights
from flightlag.sources.tables import read_flights


def avg_dep_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean departure delay per origin airport."""
    return Profile.of(read_flights(spark, data_dir), "origin", "dep_delay").means(
        "dep_delay", "avg_dep_delay"
    )


AVG_DEP_DELAY_BY_ORIGIN_SQL = """
SELECT origin, count(*) AS flights, avg(dep_delay) AS avg_dep_delay FROM flights GROUP BY origin
"""


def avg_arr_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay per origin airport."""
    return Profile.of(read_flights(spark, data_dir), "origin", "arr_delay").means(
        "arr_delay", "avg_arr_delay"
    )


AVG_ARR_DELAY_BY_ORIGIN_SQL = """
SELECT origin, count(*) AS flights, avg(arr_delay) AS avg_arr_delay FROM flights GROUP BY origin
"""


def avg_elapsed_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean scheduled duration per origin airport."""
    return Profile.of(read_flights(spark, data_dir), "origin", "sched_elapsed").means(
        "sched_elapsed", "avg_elapsed"
    )


AVG_ELAPSED_BY_ORIGIN_SQL = """
SELECT origin, count(*) AS flights, avg(sched_elapsed) AS avg_elapsed FROM flights GROUP BY origin
"""


def delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights delayed at departure, arrival, either and both, and those on time at both."""
    return delays.count_delays(read_flights(spark, data_dir))


DELAY_COUNTS_SQL = """
SELECT count(*) AS flights,
       count(*) FILTER (dep_delay > 20) AS dep_delayed,
       count(*) FILTER (arr_delay > 20) AS arr_delayed,
       count(*) FILTER (dep_delay > 20 OR arr_delay > 20) AS delayed_either,
       count(*) FILTER (dep_delay > 20 AND arr_delay > 20) AS delayed_both,
       count(*) FILTER (dep_delay = 0 AND arr_delay = 0) AS on_time_both
FROM flights
"""


def dep_delayed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that departed over 20 minutes late."""
    return count_flights(
        read_flights(spark, data_dir), over={"dep_delay": NOTABLE_DELAY}
    )


DEP_DELAYED_COUNT_SQL = "SELECT count(*) AS flights FROM flights WHERE dep_delay > 20"


def arr_delayed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that arrived over 20 minutes late."""
    return count_flights(
        read_flights(spark, data_dir), over={"arr_delay": NOTABLE_DELAY}
    )


ARR_DELAYED_COUNT_SQL = "SELECT count(*) AS flights FROM flights WHERE arr_delay > 20"


def elapsed_over_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights with a scheduled duration over 20 minutes."""
    return count_flights(
        read_flights(spark, data_dir), over={"sched_elapsed": NOTABLE_DELAY}
    )


ELAPSED_OVER_COUNT_SQL = (
    "SELECT count(*) AS flights FROM flights WHERE sched_elapsed > 20"
)


def delayed_either_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that departed or arrived over 20 minutes late, counting each flight once."""
    return delay_counts(spark, data_dir).selectExpr("delayed_either AS flights")


DELAYED_EITHER_COUNT_SQL = (
    "SELECT count(*) AS flights FROM flights WHERE greatest(dep_delay, arr_delay) > 20"
)


def delay_event_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departure delays and scheduled durations over 20 minutes; a flight with both counts twice."""
    counts = delays.count_delays(read_flights(spark, data_dir), arrival="sched_elapsed")
    return counts.selectExpr("dep_delayed + arr_delayed AS events")


DELAY_EVENT_TOTAL_SQL = """
SELECT count(*) FILTER (dep_delay > 20) + count(*) FILTER (sched_elapsed > 20) AS events FROM flights
"""


def delayed_both_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that both departed and arrived over 20 minutes late."""
    return count_flights(
        read_flights(spark, data_dir),
        over={"dep_delay": NOTABLE_DELAY, "arr_delay": NOTABLE_DELAY},
    )


DELAYED_BOTH_COUNT_SQL = (
    "SELECT count(*) AS flights FROM flights WHERE dep_delay > 20 AND arr_delay > 20"
)


def dep_and_elapsed_over_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights whose departure delay and scheduled duration are both over 20 minutes."""
    thresholds = {"dep_delay": NOTABLE_DELAY, "sched_elapsed": NOTABLE_DELAY}
    return count_flights(read_flights(spark, data_dir), over=thresholds)


DEP_AND_ELAPSED_OVER_COUNT_SQL = "SELECT count(*) AS flights FROM flights WHERE dep_delay > 20 AND sched_elapsed > 20"


def on_time_both_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that both departed and arrived exactly on time."""
    return count_flights(
        read_flights(spark, data_dir), equal={"dep_delay": 0, "arr_delay": 0}
    )


ON_TIME_BOTH_COUNT_SQL = (
    "SELECT count(*) AS flights FROM flights WHERE dep_delay = 0 AND arr_delay = 0"
)


def on_time_elapsed_20_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights that departed on time with a scheduled duration of exactly 20 minutes."""
    return count_flights(
        read_flights(spark, data_dir),
        equal={"dep_delay": 0, "sched_elapsed": NOTABLE_DELAY},
    )


ON_TIME_ELAPSED_20_COUNT_SQL = (
    "SELECT count(*) AS flights FROM flights WHERE dep_delay = 0 AND sched_elapsed = 20"
)


def overall_delay_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of flights that departed over 20 minutes late."""
    return read_flights(spark, data_dir).agg(delays.delay_pct().alias("delay_pct"))


OVERALL_DELAY_PCT_SQL = "SELECT 100 * count(*) FILTER (dep_delay > 20) / nullif(count(*), 0) AS delay_pct FROM flights"


def delay_hours_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total departure delay in hours for each ``day_of_week`` value."""
    by_weekday = delays.delay_hours(read_flights(spark, data_dir))
    return by_weekday.selectExpr("day_of_week", "total_delay_hours AS delay_hours")


DELAY_HOURS_BY_WEEKDAY_SQL = "SELECT day_of_week, sum(dep_delay) / 60 AS delay_hours FROM flights GROUP BY day_of_week"


def avg_delay_hours_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and total departure delay in hours for each ``day_of_week`` value."""
    return delays.delay_hours(read_flights(spark, data_dir)).drop("flights")


AVG_DELAY_HOURS_BY_WEEKDAY_SQL = """
SELECT day_of_week, avg(dep_delay) / 60 AS avg_delay_hours, sum(dep_delay) / 60 AS total_delay_hours
FROM flights GROUP BY day_of_week
"""


def delay_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departure delays over 0, 20 and 40 minutes by weekday and scheduled departure hour."""
    return delays.count_delays_by_weekday_and_hour(read_flights(spark, data_dir))


DELAY_BY_WEEKDAY_AND_HOUR_SQL = """
SELECT day_of_week,
       CASE WHEN sched_dep_time = 2400 THEN 0
            WHEN sched_dep_time >= 0 AND sched_dep_time < 2400 THEN floor(sched_dep_time / 100)::INT END AS dep_hour,
       count(*) AS flights,
       count(*) FILTER (dep_delay > 0) AS over_0,
       count(*) FILTER (dep_delay > 20) AS over_20,
       count(*) FILTER (dep_delay > 40) AS over_40,
       avg(dep_delay) AS avg_dep_delay
FROM flights GROUP BY day_of_week, dep_hour
"""


def delay_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of flight and delay metrics by carrier, origin and weekday, including all subtotals."""
    return delays.build_delay_cube(read_flights(spark, data_dir))


DELAY_SUBTOTALS_SQL = """
SELECT grouping(carrier, origin, day_of_week)::INT AS level, carrier, origin, day_of_week, count(*) AS flights,
       count(*) FILTER (dep_delay > 20) AS delayed_flights, sum(dep_delay) / 60 AS delay_hours
FROM flights GROUP BY CUBE (carrier, origin, day_of_week) HAVING count(*) > 0
"""


def carrier_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten carriers by share of all delayed flights."""
    return delays.carriers_by_delay_share(read_flights(spark, data_dir))


CARRIER_DELAY_SHARE_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, carrier)::INT AS position, carrier,
       count(*) AS delayed_flights, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM flights WHERE dep_delay > 20 GROUP BY carrier QUALIFY position <= 10
"""


def carrier_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten carriers by delay rate (the percentage of their own flights delayed)."""
    return delays.rank_carriers_by_delay_rate(read_flights(spark, data_dir))


CARRIER_DELAY_RATE_SQL = """
SELECT row_number() OVER (ORDER BY delayed_flights / flights DESC, carrier)::INT AS position, *,
       100 * delayed_flights / flights AS delay_pct
FROM (SELECT carrier, count(*) AS flights, count(*) FILTER (dep_delay > 20) AS delayed_flights
      FROM flights GROUP BY carrier)
QUALIFY position <= 10
"""


def carrier_delay_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten carriers by share of delayed flights at each origin airport."""
    return delays.rank_carrier_shares_by_origin(read_flights(spark, data_dir))


CARRIER_DELAY_SHARE_BY_ORIGIN_SQL = """
SELECT origin, row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, carrier)::INT AS position, carrier,
       count(*) AS delayed_flights, 100 * count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share_pct
FROM flights WHERE dep_delay > 20 GROUP BY origin, carrier QUALIFY position <= 10
"""
