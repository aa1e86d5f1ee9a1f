"""Queries on delay distributions."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.distributions import (
    compute_delay_percentiles,
    count_delays_by_quantile,
    compute_exceedance_curve,
)
from flightlag.sources.tables import read_flights


def delay_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's exceedance curve: the percentage of flights above each delay threshold."""
    return compute_exceedance_curve(read_flights(spark, data_dir))


DELAY_THRESHOLD_CURVE_SQL = """
SELECT DISTINCT carrier, dep_delay AS minutes, count(*) OVER (PARTITION BY carrier, dep_delay) AS flights_at,
       rank() OVER (PARTITION BY carrier ORDER BY dep_delay DESC) - 1 AS flights_over,
       100 * flights_over / count(*) OVER (PARTITION BY carrier) AS over_pct
FROM flights QUALIFY dep_delay IS NOT NULL
"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of departure delay per origin, which the mean does not capture."""
    return compute_delay_percentiles(read_flights(spark, data_dir))


APPROX_DELAY_PERCENTILES_SQL = """
SELECT origin, len(delays) AS measured,
       delays[(50 * measured + 99) // 100] AS p50,
       delays[(90 * measured + 99) // 100] AS p90,
       delays[(99 * measured + 99) // 100] AS p99,
       delays[measured] AS max_delay
FROM (SELECT origin, list(dep_delay ORDER BY dep_delay) AS delays
      FROM flights WHERE dep_delay IS NOT NULL GROUP BY origin)
"""


def delay_rate_by_feature_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and long delays by approximate decile of each continuous model feature."""
    return count_delays_by_quantile(read_flights(spark, data_dir))


DELAY_RATE_BY_FEATURE_DECILE_SQL = """
WITH observations AS (
    UNPIVOT (SELECT dep_delay, sched_dep_time, sched_arr_time, sched_elapsed FROM flights WHERE dep_delay IS NOT NULL)
    ON sched_dep_time, sched_arr_time, sched_elapsed INTO NAME feature VALUE amount
), edges AS (
    SELECT feature, bin::INT AS bin, amounts[(bin * len(amounts) + 9) // 10] AS upper_edge
    FROM (SELECT feature, list(amount ORDER BY amount) AS amounts, unnest(range(1, 11)) AS bin
          FROM observations GROUP BY feature)
), bins AS (
    SELECT *, lag(upper_edge, 1, '-infinity') OVER (PARTITION BY feature ORDER BY bin) AS lower_edge FROM edges
)
SELECT bins.feature, bin, upper_edge, count(amount) AS flights, count(*) FILTER (dep_delay > 40) AS delayed_flights
FROM bins LEFT JOIN observations
  ON observations.feature = bins.feature AND amount > lower_edge AND amount <= upper_edge
GROUP BY ALL
"""
