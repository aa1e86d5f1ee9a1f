"""Standard reports built from a typed flight table. ``jobs.reporting`` builds them from CSV extracts."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.reports import (
    TRAFFIC_SCHEMA,
    get_on_time_value,
    rankings_report,
    summary_report,
    build_traffic_report,
)
from flightlag.plans.correlations import CORR_ARR_DEP_DELAY_SQL, CORR_DISTANCE_SPEED_SQL
from flightlag.plans.delays import (
    CARRIER_DELAY_SHARE_SQL,
    DELAY_HOURS_BY_WEEKDAY_SQL,
    OVERALL_DELAY_PCT_SQL,
)
from flightlag.plans.speed import SPEED_BY_TAIL_SQL
from flightlag.plans.traffic import (
    FLIGHTS_BY_WEEKDAY_SQL,
    TOP_DESTS_SQL,
    TOP_ORIGINS_SQL,
)
from flightlag.sources.tables import read_flights, read_schedule
from flightlag.storage.report_history import append_report, read_history
from flightlag.storage.scratch import new_scratch_path


def flight_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 11-section summary report."""
    return summary_report(read_flights(spark, data_dir))


FLIGHT_TABLE_SUMMARY_SQL = f"""
WITH aircraft AS (
    SELECT row_number() OVER (ORDER BY tail_number)::INT AS position, * FROM ({SPEED_BY_TAIL_SQL}) QUALIFY position <= 5
)
SELECT 1 AS section_no, 1 AS position, NULL::VARCHAR AS item, count(*)::DOUBLE AS value FROM flights
UNION ALL SELECT 2, position, origin, flights FROM ({TOP_ORIGINS_SQL})
UNION ALL SELECT 3, position, dest, flights FROM ({TOP_DESTS_SQL})
UNION ALL SELECT 4, position, tail_number, avg_speed FROM aircraft
UNION ALL SELECT 5, position, tail_number, speed_stddev FROM aircraft
UNION ALL SELECT 6, 1, NULL, correlation FROM ({CORR_DISTANCE_SPEED_SQL})
UNION ALL SELECT 7, 1, NULL, correlation FROM ({CORR_ARR_DEP_DELAY_SQL})
UNION ALL SELECT 8, row_number() OVER (ORDER BY day_of_week)::INT AS place, day_of_week::VARCHAR, flights
          FROM ({FLIGHTS_BY_WEEKDAY_SQL}) QUALIFY place <= 7
UNION ALL SELECT 9, row_number() OVER (ORDER BY day_of_week)::INT AS place, day_of_week::VARCHAR, delay_hours
          FROM ({DELAY_HOURS_BY_WEEKDAY_SQL}) QUALIFY place <= 7
UNION ALL SELECT 10, 1, NULL, delay_pct FROM ({OVERALL_DELAY_PCT_SQL})
UNION ALL SELECT 11, position, carrier, share_pct FROM ({CARRIER_DELAY_SHARE_SQL})
"""


def _rankings_sql(arrival: str) -> str:
    return f"""
WITH measured AS (
    SELECT origin, dest, tail_number, dep_delay AS d, {arrival} AS a FROM flights
), origins AS (
    SELECT origin, count(*) AS n, avg(d) AS mean_d, avg(a) AS mean_a,
           count(*) FILTER (d > 0) AS positive, count(*) FILTER (d = 0) AS zero,
           row_number() OVER (ORDER BY origin)::INT AS by_name,
           row_number() OVER (ORDER BY sum(d) DESC, origin)::INT AS by_total
    FROM measured GROUP BY origin
), dests AS (
    SELECT dest, count(*) AS n, count(*) FILTER (a > 0) AS positive, count(*) FILTER (a = 0) AS zero,
           row_number() OVER (ORDER BY sum(a) DESC, dest)::INT AS by_total
    FROM measured GROUP BY dest
), planes AS (
    SELECT tail_number, avg(d) AS mean_d, avg(a) AS mean_a,
           row_number() OVER (ORDER BY avg(d) DESC, tail_number)::INT AS highest_d,
           row_number() OVER (ORDER BY avg(d), tail_number)::INT AS lowest_d,
           row_number() OVER (ORDER BY avg(a) DESC, tail_number)::INT AS highest_a,
           row_number() OVER (ORDER BY avg(a), tail_number)::INT AS lowest_a
    FROM measured GROUP BY tail_number
)
SELECT 1 AS section_no, 1 AS position, NULL::VARCHAR AS item, count(*)::DOUBLE AS value, NULL::BIGINT AS total_flights
FROM measured
UNION ALL SELECT 2, position, origin, flights, NULL FROM ({TOP_ORIGINS_SQL})
UNION ALL SELECT 3, position, dest, flights, NULL FROM ({TOP_DESTS_SQL})
UNION ALL SELECT 4, by_name, origin, mean_d, NULL FROM origins
UNION ALL SELECT 5, by_name, origin, mean_a, NULL FROM origins
UNION ALL SELECT 6, 1, NULL, count(*), NULL FROM measured WHERE d > 20
UNION ALL SELECT 7, 1, NULL, count(*), NULL FROM measured WHERE a > 20
UNION ALL SELECT 8, 1, NULL, count(*) FILTER (d > 20) + count(*) FILTER (a > 20), NULL FROM measured
UNION ALL SELECT 9, 1, NULL, count(*), NULL FROM measured WHERE d > 20 AND a > 20
UNION ALL SELECT 10, 1, NULL, count(*), NULL FROM measured WHERE d = 0 AND a = {get_on_time_value(arrival)}
UNION ALL SELECT 11, by_total, origin, positive, n FROM origins WHERE by_total <= 3
UNION ALL SELECT 12, by_total, dest, positive, n FROM dests WHERE by_total <= 3
UNION ALL SELECT 13, by_total, origin, zero, n FROM origins WHERE by_total <= 3
UNION ALL SELECT 14, by_total, dest, zero, n FROM dests WHERE by_total <= 3
UNION ALL SELECT 15, highest_d, tail_number, mean_d, NULL FROM planes WHERE highest_d <= 3
UNION ALL SELECT 16, lowest_d, tail_number, mean_d, NULL FROM planes WHERE lowest_d <= 3
UNION ALL SELECT 17, highest_a, tail_number, mean_a, NULL FROM planes WHERE highest_a <= 3
UNION ALL SELECT 18, lowest_a, tail_number, mean_a, NULL FROM planes WHERE lowest_a <= 3
"""


def flight_table_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 18-section rankings report, using scheduled duration as the arrival metric."""
    return rankings_report(read_flights(spark, data_dir))


FLIGHT_TABLE_RANKINGS_SQL = _rankings_sql("sched_elapsed")


def arrival_delay_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 18-section rankings report, using actual arrival delay as the arrival metric."""
    return rankings_report(read_flights(spark, data_dir), arrival="arr_delay")


ARRIVAL_DELAY_RANKINGS_SQL = _rankings_sql("arr_delay")


def report_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flight and schedule traffic reports to a new history table. Appends are idempotent per run ID."""
    history_path = new_scratch_path(spark, "report-history")
    flights_report = build_traffic_report(read_flights(spark, data_dir))
    schedule_report = build_traffic_report(read_schedule(spark, data_dir))
    for run_id, report in (
        ("flown", flights_report),
        ("planned", schedule_report),
        ("planned", schedule_report),
    ):
        append_report(report, history_path, run_id)
    return read_history(spark, history_path, TRAFFIC_SCHEMA)


REPORT_APPEND_SQL = " UNION ALL ".join(
    f"""SELECT '{run_id}' AS run_id, 1 AS section_no, 1 AS position, NULL::VARCHAR AS item, count(*) AS flights
        FROM {table}
        UNION ALL SELECT '{run_id}', 2, row_number() OVER (ORDER BY count(*) DESC, origin)::INT AS place,
                         origin, count(*) FROM {table} GROUP BY origin QUALIFY place <= 5
        UNION ALL SELECT '{run_id}', 3, row_number() OVER (ORDER BY count(*) DESC, dest)::INT AS place,
                         dest, count(*) FROM {table} GROUP BY dest QUALIFY place <= 5"""
    for run_id, table in (("flown", "flights"), ("planned", "flight_schedule"))
)
