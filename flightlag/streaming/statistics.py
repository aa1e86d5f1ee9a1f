"""Streaming statistics per airport, aircraft and hour.

The aggregations do not use watermarks: a watermark would drop rows depending on read order, and
these results must match a batch computation over all received data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlag.functions.measures import is_delayed
from flightlag.operators.delays import delay_pct
from flightlag.operators.messages import (
    filter_initial_messages,
    is_within_allowed_lateness,
    deduplicate_messages,
)
from flightlag.operators.profiles import Profile
from flightlag.operators.ranking import rank_groups
from flightlag.operators.speed import compute_speed_by_aircraft
from flightlag.schema import FEED_SCHEMA
from flightlag.storage.change_log import ChangeLog
from flightlag.streaming.runtime import (
    get_versioned_output,
    start,
    start_change_log_query,
    start_versioned_query,
)

_AIRPORT_SCHEMA = (
    "origin string, total_flights bigint, delayed_flights bigint, on_time_flights bigint, "
    "total_dep_delay double, avg_dep_delay double, delay_rank bigint"
)
_AIRCRAFT_CHANGE_LOG = ChangeLog(
    "aircraft",
    "tail_number string, flights bigint, measured bigint, avg_speed double, speed_stddev double, batch_id bigint",
    keys=("tail_number",),
    newest_by=("batch_id",),
)
_HOURLY_CHANGE_LOG = ChangeLog(
    "hours",
    "origin string, hour_start timestamp, flights bigint, delayed_flights bigint, delay_pct double, batch_id bigint",
    keys=("hour_start", "origin"),
    newest_by=("batch_id",),
)


def start_airport_delays(
    flights: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each origin's flight counts, delay metrics and rank by total departure delay."""
    totals_df = Profile.of(flights, "origin", "dep_delay").table.selectExpr(
        "origin",
        "flights AS total_flights",
        "dep_delay_delayed AS delayed_flights",
        "dep_delay_on_time AS on_time_flights",
        "dep_delay_total AS total_dep_delay",
        "dep_delay_mean AS avg_dep_delay",
    )

    def rank_origins(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        return {"origins": rank_groups(batch_df, delay_rank="total_dep_delay")}

    # A delay at one airport can change every other airport's rank, so each batch writes the full result.
    return start_versioned_query(totals_df, "complete", rank_origins, output_dir, every)


def read_airport_delays(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest result of ``start_airport_delays``."""
    return get_versioned_output(spark, output_dir).latest("origins", _AIRPORT_SCHEMA)


def start_aircraft_speed(
    feed: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query for the mean and standard deviation of speed per aircraft, using each flight's initial message."""
    flights_df = deduplicate_messages(
        filter_initial_messages(feed), ["tail_number", "distance", "sched_elapsed"]
    )
    return start_change_log_query(
        compute_speed_by_aircraft(flights_df), _AIRCRAFT_CHANGE_LOG, output_dir, every
    )


def read_aircraft_speed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest result of ``start_aircraft_speed``."""
    return _AIRCRAFT_CHANGE_LOG.current(get_versioned_output(spark, output_dir)).drop(
        "batch_id"
    )


def start_hourly_delay_rate(
    feed: DataFrame,
    output_dir: str,
    allowed_hours: float = 24,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start tracking the delay percentage per origin and scheduled UTC hour, using each flight's initial message.

    Messages with no scheduled departure, or received more than ``allowed_hours`` after it, are
    excluded. The second of the two returned queries appends them to ``<output_dir>/set_aside``.
    """
    initial_df = filter_initial_messages(feed)
    is_timely = is_within_allowed_lateness(allowed_hours)
    hourly_df = (
        deduplicate_messages(
            initial_df.where(is_timely), ["origin", "sched_dep_at", "dep_delay"]
        )
        .groupBy("origin", F.window("sched_dep_at", "1 hour"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_delayed()).alias("delayed_flights"),
            delay_pct().alias("delay_pct"),
        )
        .selectExpr(
            "origin",
            "window.start AS hour_start",
            "flights",
            "delayed_flights",
            "delay_pct",
        )
    )
    payload_columns = [name for name in feed.columns if name != "message_id"]
    excluded_df = deduplicate_messages(initial_df.where(~is_timely), payload_columns)
    excluded_writer = excluded_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/set_aside"
    )
    return [
        start_change_log_query(hourly_df, _HOURLY_CHANGE_LOG, output_dir, every),
        start(
            feed.sparkSession,
            excluded_writer,
            f"{output_dir}/set_aside_checkpoint",
            every,
        ),
    ]


def read_hourly_delay_rate(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest result of ``start_hourly_delay_rate``, including the most recent hours."""
    return _HOURLY_CHANGE_LOG.current(get_versioned_output(spark, output_dir)).drop(
        "batch_id"
    )


def read_excluded_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated messages that ``start_hourly_delay_rate`` excluded as late or missing a timestamp."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{output_dir}/set_aside")
