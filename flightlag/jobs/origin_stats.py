"""Airport statistics that are updated incrementally, without rescanning earlier flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.functions.measures import speed
from flightlag.functions.moments import (
    correlation_from_moments,
    joint_moments,
    mean_from_moments,
    merge_joint_moments,
    merge_moments,
    moments,
    stddev_from_moments,
)
from flightlag.operators.lookups import filter_by_batch_ids
from flightlag.operators.messages import filter_initial_messages, deduplicate_messages
from flightlag.storage.change_log import ChangeLog
from flightlag.storage.scratch import checkpoint
from flightlag.storage.versions import VersionedFolder

_INPUT_COLUMNS = ("origin", "dep_delay", "arr_delay", "distance", "sched_elapsed")
_PROCESSED_MESSAGES_LOG = ChangeLog(
    "counted", "message_id bigint", keys=("message_id",), newest_by=("message_id",)
)


class OriginStats:
    """Mergeable aggregates per origin, committed together with the ids of the processed messages."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder.holding(spark, path, "summary")

    @classmethod
    def create(cls, flights: DataFrame, path: str) -> "OriginStats":
        """Initialize the statistics from a flight table."""
        VersionedFolder(flights.sparkSession, path).commit(
            0, summary=_aggregate_by_origin(flights)
        )
        return cls(flights.sparkSession, path)

    def add(self, messages: DataFrame) -> int:
        """Merge the new flights in a batch of feed messages into the statistics and return the number added.

        Corrections are ignored. Messages are deduplicated across batches, so each is counted once.
        """
        version = self._folder.next_version()
        initial_messages = filter_initial_messages(messages)
        processed_ids = filter_by_batch_ids(
            _PROCESSED_MESSAGES_LOG.entries(self._folder),
            initial_messages,
            "message_id",
        )
        new_messages = checkpoint(
            deduplicate_messages(initial_messages, _INPUT_COLUMNS).join(
                processed_ids, "message_id", "left_anti"
            )
        )
        num_added = new_messages.count()
        if num_added:
            summary = _merge_stats(
                self._folder.latest("summary"), _aggregate_by_origin(new_messages)
            )
            log_tables = _PROCESSED_MESSAGES_LOG.tables_to_commit(
                self._folder, version, new_messages.select("message_id")
            )
            self._folder.commit(version, summary=summary, **log_tables)
        return num_added

    def read(self) -> DataFrame:
        """Return the current statistics, equivalent to a full recomputation over all flights processed so far."""
        return self._folder.latest("summary").select(
            "origin",
            "flights",
            mean_from_moments("dep_delay").alias("avg_dep_delay"),
            mean_from_moments("speed").alias("avg_speed"),
            stddev_from_moments("speed").alias("speed_stddev"),
            correlation_from_moments("delays").alias("delay_corr"),
        )


def _aggregate_by_origin(flights: DataFrame) -> DataFrame:
    return (
        flights.withColumn("speed", speed())
        .groupBy("origin")
        .agg(
            F.count("*").alias("flights"),
            moments("dep_delay").alias("dep_delay"),
            moments("speed").alias("speed"),
            joint_moments("arr_delay", "dep_delay").alias("delays"),
        )
    )


def _merge_stats(old: DataFrame, new: DataFrame) -> DataFrame:
    joined = old.alias("old").join(
        new.alias("new"), F.expr("old.origin <=> new.origin"), "full"
    )
    return joined.select(
        F.expr("coalesce(old.origin, new.origin) AS origin"),
        F.expr("coalesce(old.flights, 0) + coalesce(new.flights, 0) AS flights"),
        merge_moments("old.dep_delay", "new.dep_delay").alias("dep_delay"),
        merge_moments("old.speed", "new.speed").alias("speed"),
        merge_joint_moments("old.delays", "new.delays").alias("delays"),
    )
