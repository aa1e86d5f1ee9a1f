"""Persistent category dictionaries whose existing codes never change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.ml.dictionaries import ENTRY_SCHEMA, Dictionaries
from flightlag.storage.scratch import SizedTable
from flightlag.storage.versions import VersionedFolder


class DictionaryStore:
    """An append-only dictionary store, so the codes used by a saved model stay valid."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder.holding(spark, path, "entries")

    @classmethod
    def create(cls, flights: DataFrame, path: str) -> "DictionaryStore":
        """Create a store with dictionaries built from ``flights``."""
        entries = Dictionaries.build(flights).entries.rows.withColumn(
            "is_new", F.lit(False)
        )
        VersionedFolder(flights.sparkSession, path).commit(0, entries=entries)
        return cls(flights.sparkSession, path)

    def refresh(self, flights: DataFrame) -> int:
        """Assign the next available codes to unseen values and return the number of entries added."""
        version = self._folder.next_version()
        new_entries = self.dictionaries().additions(flights)
        if new_entries.row_count:
            self._folder.commit(
                version, entries=new_entries.rows.withColumn("is_new", F.lit(True))
            )
        return new_entries.row_count

    def read(self) -> DataFrame:
        """Return all entries. ``is_new`` marks those added by a refresh."""
        return self._folder.history("entries", f"{ENTRY_SCHEMA}, is_new boolean")

    def dictionaries(self) -> Dictionaries:
        """Return the current dictionaries for encoding flights."""
        return Dictionaries(SizedTable.measure(self.read().drop("is_new")))
