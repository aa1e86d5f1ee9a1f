"""Versioned tables stored as numbered Parquet folders."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlag.session import map_concurrently, create_small_dataframe
from flightlag.storage.files import exists, is_published, find_last_glob_match, publish


class VersionedFolder:
    """A folder of versions, ``v0000000000/<table>/``, each containing tables that were committed together.

    Commits are atomic and versions are immutable, so readers are isolated from in-progress or interrupted
    commits. Only one writer at a time is supported. Old versions are retained. Readers scan backwards from
    the latest version only as far as needed, and anything older may be expired.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def holding(
        cls, spark: SparkSession, path: str, table_name: str
    ) -> "VersionedFolder":
        """Open a folder that must already contain the table, so a wrong path is not mistaken for an empty store."""
        folder = cls(spark, path)
        if not any(folder._copies(table_name, folder._newest_first())):
            raise FileNotFoundError(
                f"no version of '{table_name}' has been committed in {path}"
            )
        return folder

    def next_version(self) -> int:
        """Return the next version number, or 0 for an empty folder."""
        latest_name = find_last_glob_match(self.spark, f"{self.path}/v[0-9]*")
        return 0 if latest_name is None else int(latest_name.removeprefix("v")) + 1

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return is_published(self.spark, self._folder(version))

    def commit(self, version: int, **tables: DataFrame) -> None:
        """Commit the tables as one version. Raises ``FileExistsError`` if the version already exists."""

        def write(staging_dir: str) -> None:
            map_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{staging_dir}/{name}"),
                list(tables),
            )

        self.commit_with(version, write)

    def commit_with(self, version: int, write: Callable[[str], None]) -> None:
        """Call ``write`` to write tables to a staging folder, then commit that folder as ``version``."""
        publish(self.spark, self._folder(version), write)

    def latest_path(self, table_name: str) -> str:
        """Return the path of the table's latest version. The table must have been committed at least once."""
        return next(self._copies(table_name, self._newest_first()))

    def versions_after(self, table_name: str) -> int:
        """Count the versions newer than the latest one that contains the table."""
        return sum(1 for _ in self._newer_than(table_name))

    def latest(
        self, table_name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table's latest version. If there is none and ``schema`` is given, return an empty DataFrame."""
        return self._read(
            table_name,
            list(islice(self._copies(table_name, self._newest_first()), 1)),
            schema,
        )

    def history(
        self,
        table_name: str,
        schema: StructType | str | None = None,
        after: str | None = None,
    ) -> DataFrame:
        """Read all versions of the table, or only those newer than the latest commit of the table named ``after``."""
        version_dirs = (
            self._newest_first() if after is None else self._newer_than(after)
        )
        return self._read(
            table_name, list(self._copies(table_name, version_dirs)), schema
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _newest_first(self) -> Iterator[str]:
        return map(self._folder, reversed(range(self.next_version())))

    def _newer_than(self, table_name: str) -> Iterator[str]:
        return takewhile(
            lambda path: not exists(self.spark, f"{path}/{table_name}"),
            self._newest_first(),
        )

    def _copies(self, table_name: str, version_dirs: Iterable[str]) -> Iterator[str]:
        return (
            f"{path}/{table_name}"
            for path in version_dirs
            if exists(self.spark, f"{path}/{table_name}")
        )

    def _read(
        self, table_name: str, paths: list[str], schema: StructType | str | None
    ) -> DataFrame:
        if schema is not None:
            return (
                self.spark.read.schema(schema).parquet(*paths)
                if paths
                else create_small_dataframe(self.spark, [], schema)
            )
        if not paths:
            raise FileNotFoundError(
                f"no version of '{table_name}' has been committed in {self.path}"
            )
        return self.spark.read.parquet(*paths)
