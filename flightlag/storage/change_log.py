"""Change logs for keyed tables that are too large to rewrite on every batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlag.storage.scratch import checkpoint
from flightlag.storage.versions import VersionedFolder


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table in a ``VersionedFolder``, where each version stores only the changed rows.

    Among rows with the same ``keys``, the one with the highest ``newest_by`` values is current. The log
    is periodically compacted into a full snapshot to limit the number of folders a reader must open.
    Files are sorted by key, so lookups can skip most of them.
    """

    name: str
    schema: str
    keys: tuple[str, ...]
    newest_by: tuple[str, ...]
    versions_per_full_copy: int = 50

    def tables_to_commit(
        self, folder: VersionedFolder, version: int, changes_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Return the tables to commit for ``version``: the changes, or a full snapshot when compaction is due."""
        if (version + 1) % self.versions_per_full_copy:
            return {self.name: changes_df.sortWithinPartitions(*self.keys)}
        # Checkpoint because a global sort reads its input twice, and a micro-batch must be computed only once.
        combined_df = checkpoint(changes_df).unionByName(self.entries(folder))
        return {self._full_copy: self._newest(combined_df).orderBy(*self.keys)}

    def entries(self, folder: VersionedFolder) -> DataFrame:
        """Return the latest snapshot and all later changes. May include superseded rows."""
        changes_df = folder.history(self.name, self.schema, after=self._full_copy)
        return changes_df.unionByName(folder.latest(self._full_copy, self.schema))

    def current(self, folder: VersionedFolder) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.entries(folder))

    @property
    def _full_copy(self) -> str:
        return f"{self.name}_full"

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*map(F.desc, self.newest_by))
        )
        return df.withColumn("_age", row_number).where("_age = 1").drop("_age")
