"""Materialize an operator's intermediate DataFrames to shared storage so that they survive executor loss."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightlag.session import temporary_defaults
from flightlag.storage.scratch import new_scratch_path, temporary_folder

# Shuffle files are no longer needed once a DataFrame is written, so free their disk space immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Rows can be megabytes in size. Small row groups, with size checks from the first row, bound reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """A scratch directory for intermediate results that are needed only while an operator runs."""

    def __init__(self, directory: str):
        self._paths = (f"{directory}/step-{step}" for step in itertools.count())

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, so that it is computed only once.

        Materializing an aggregate before a join also lets Spark split the join's skewed keys across tasks,
        which it does not do when the join directly follows the aggregate.
        """
        return _write_and_reload(df, next(self._paths))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Create a temporary workspace that is deleted when the context exits."""
    with temporary_folder(spark, purpose) as directory:
        yield Workspace(directory)


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame that an operator's result still depends on after the operator returns."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, purpose))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
