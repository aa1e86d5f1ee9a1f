"""Queries on aircraft rotations (consecutive legs flown by the same aircraft)."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.rotations import find_delay_streaks, compute_delay_propagation
from flightlag.sources.tables import read_flights

LEGS_SQL = """
SELECT *, row_number() OVER (PARTITION BY tail_number, day_of_month ORDER BY sched_dep_time) AS leg
FROM flights WHERE flight_id IN (
    SELECT min(flight_id) FROM flights
    WHERE tail_number <> '' AND day_of_month IS NOT NULL AND sched_dep_time IS NOT NULL
    GROUP BY tail_number, day_of_month, sched_dep_time)
"""


def inbound_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay propagation from an aircraft's arrival to its next departure, per carrier."""
    return compute_delay_propagation(read_flights(spark, data_dir))


INBOUND_DELAY_EFFECT_SQL = f"""
WITH legs AS ({LEGS_SQL})
SELECT b.carrier, count(*) AS turns,
       count(*) FILTER (a.arr_delay > 20) AS late_inbound,
       count(*) FILTER (b.dep_delay > 20) AS late_outbound,
       count(*) FILTER (a.arr_delay > 20 AND b.dep_delay > 20) AS late_both,
       nullif(corr(a.arr_delay, b.dep_delay), 'NaN') AS correlation
FROM legs a JOIN legs b
  ON b.tail_number = a.tail_number AND b.day_of_month = a.day_of_month AND b.leg = a.leg + 1 AND b.origin = a.dest
WHERE a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL GROUP BY b.carrier
"""


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive delayed legs per aircraft, with the airport where each streak began."""
    return find_delay_streaks(read_flights(spark, data_dir))


DELAY_CHAINS_SQL = f"""
SELECT first(flight_id ORDER BY leg) AS first_flight_id, last(flight_id ORDER BY leg) AS last_flight_id,
       tail_number, day_of_month, first(origin ORDER BY leg) AS first_origin,
       count(*) AS legs, sum(dep_delay) AS total_dep_delay
FROM (SELECT *, leg - row_number() OVER (PARTITION BY tail_number, day_of_month ORDER BY leg) AS chain
      FROM ({LEGS_SQL}) WHERE dep_delay > 20)
GROUP BY tail_number, day_of_month, chain HAVING count(*) >= 2
"""
