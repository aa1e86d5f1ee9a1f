"""A persistent flight table that supports upserts of new flights and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlag.operators.lookups import get_distinct_ids, join_ids
from flightlag.operators.messages import (
    PRECEDENCE_COLUMNS,
    get_superseding_messages,
    get_latest_messages,
)
from flightlag.schema import FEED_SCHEMA, RECORD_FIELDS
from flightlag.storage.buckets import get_bucket_count, read_bucketed, write_bucketed
from flightlag.storage.scratch import checkpoint
from flightlag.storage.versions import VersionedFolder

_COLUMNS = ("flight_id", *PRECEDENCE_COLUMNS, *RECORD_FIELDS)
_SCHEMA = StructType([FEED_SCHEMA[name] for name in _COLUMNS])

_ROWS_PER_BUCKET = 5_000_000
# Spark's default limit on the number of buckets.
_MAX_BUCKETS = 100_000


class FlightStore:
    """A merge-on-read table with one row per flight: its latest message, or its original record if it has none.

    A merge commits only the changed rows, and ``read`` applies them to the latest snapshot. The snapshot is
    bucketed by ``flight_id``, so merging, reading and compacting shuffle only the changes. Every
    ``merges_per_copy`` merges, the changes are compacted into a new snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, merges_per_copy: int = 20):
        self._folder = VersionedFolder.holding(spark, path, "full")
        self._merges_per_copy = merges_per_copy

    @classmethod
    def create(cls, flights: DataFrame, path: str) -> "FlightStore":
        """Create a store from a flight table."""
        initial_rows = flights.withColumns(
            {
                name: F.lit(None).cast(FEED_SCHEMA[name].dataType)
                for name in PRECEDENCE_COLUMNS
            }
        )
        num_buckets = _compute_num_buckets(flights)
        snapshot = initial_rows.select(*_COLUMNS).repartition(num_buckets, "flight_id")
        _commit_snapshot(
            VersionedFolder(flights.sparkSession, path), 0, snapshot, num_buckets
        )
        return cls(flights.sparkSession, path)

    def merge(self, messages: DataFrame) -> None:
        """Upsert a batch of feed messages, inserting new flights and replacing the full record of existing ones.

        A message is applied only if it supersedes the stored one, so stale messages are ignored and
        replaying a batch commits nothing.
        """
        version = self._folder.next_version()
        ids = get_distinct_ids(messages, "flight_id")
        snapshot_messages = join_ids(
            self._full().where(F.col("revision").isNotNull()), ids, "left_semi"
        )
        existing_messages = snapshot_messages.unionByName(
            join_ids(self._changes(), ids, "left_semi")
        )
        changes = checkpoint(
            get_superseding_messages(messages, existing_messages, RECORD_FIELDS)
        )
        if changes.isEmpty():
            return
        self._folder.commit(version, changes=changes)
        if self._folder.versions_after("full") >= self._merges_per_copy:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current table. ``revision`` and ``message_id`` are null for a flight without messages."""
        return DataFrame.unionByName(*self._unchanged_and_changed())

    def compact(self) -> None:
        """Write the current table as a new snapshot, rebucketing only once the required bucket count has doubled."""
        version, (unchanged, changed) = (
            self._folder.next_version(),
            self._unchanged_and_changed(),
        )
        num_buckets = get_bucket_count(
            self._folder.spark, self._folder.latest_path("full")
        )
        if (
            required_buckets := _compute_num_buckets(unchanged.unionByName(changed))
        ) >= 2 * num_buckets:
            num_buckets = required_buckets
            unchanged = unchanged.repartition(required_buckets, "flight_id")
        _commit_snapshot(
            self._folder,
            version,
            unchanged.unionByName(changed.repartition(num_buckets, "flight_id")),
            num_buckets,
        )

    def _unchanged_and_changed(self) -> tuple[DataFrame, DataFrame]:
        changes = self._changes()
        unchanged = join_ids(
            self._full(), get_distinct_ids(changes, "flight_id"), "left_anti"
        )
        return unchanged, get_latest_messages(changes, RECORD_FIELDS)

    def _full(self) -> DataFrame:
        return read_bucketed(self._folder.spark, self._folder.latest_path("full"))

    def _changes(self) -> DataFrame:
        return self._folder.history("changes", _SCHEMA, after="full")


def _compute_num_buckets(df: DataFrame) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(max(df.count() // _ROWS_PER_BUCKET, parallelism), _MAX_BUCKETS)


def _commit_snapshot(
    folder: VersionedFolder, version: int, df: DataFrame, num_buckets: int
) -> None:
    folder.commit_with(
        version,
        lambda staging_dir: write_bucketed(
            df, f"{staging_dir}/full", "flight_id", num_buckets
        ),
    )
