"""Queries that save an initial result from the flights to the shared directory, then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.jobs.dictionary_store import DictionaryStore
from flightlag.jobs.origin_stats import OriginStats
from flightlag.sources.tables import read_feed, read_flights, read_schedule
from flightlag.storage.scratch import new_scratch_path


def dictionary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the flight dictionaries with new carriers and airports from the schedule, preserving existing codes."""
    store = DictionaryStore.create(
        read_flights(spark, data_dir), new_scratch_path(spark, "dictionary-store")
    )
    store.refresh(read_schedule(spark, data_dir))
    return store.read()


DICTIONARY_REFRESH_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS feature, value, (row_number() OVER (ORDER BY min(planned), value) - 1)::INT AS code,
               min(planned) AS is_new
        FROM (SELECT {column} AS value, false AS planned FROM flights
              UNION ALL SELECT {column}, true FROM flight_schedule)
        WHERE value IS NOT NULL GROUP BY value"""
    for column in ("carrier", "origin", "dest")
)


def incremental_origin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save per-origin aggregates, then merge in new flights from the feed without rescanning the flight table."""
    stats = OriginStats.create(
        read_flights(spark, data_dir), new_scratch_path(spark, "origin-stats")
    )
    stats.add(read_feed(spark, data_dir))
    return stats.read()


INCREMENTAL_ORIGIN_STATS_SQL = """
SELECT origin, count(*) AS flights, avg(dep_delay) AS avg_dep_delay, avg(speed) AS avg_speed,
       stddev_pop(speed) AS speed_stddev, nullif(corr(arr_delay, dep_delay), 'NaN') AS delay_corr
FROM (SELECT *, distance / nullif(sched_elapsed / 60, 0) AS speed
      FROM (SELECT * FROM flights UNION ALL BY NAME SELECT DISTINCT * FROM flight_feed WHERE revision = 0))
GROUP BY origin
"""
