"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from flightlag.storage.files import working_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A table up to this size may be broadcast, or sorted by a single task.
SMALL_TABLE_SETTING = "spark.flightlag.smallTableBytes"
DEFAULT_SMALL_TABLE_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 8


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without it gets one until it exits."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="flightlag-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a unique path in the shared folder that is deleted on exit."""
    return working_folder(spark, get_shared_folder(spark), prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_in_slices(df: DataFrame, path: str, rows_per_task: int) -> DataFrame:
    """Write a DataFrame as Parquet and read it back with at most ``rows_per_task`` rows per task, without a shuffle."""
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", rows_per_task).parquet(path)
    # Spark packs small files into one partition unless the file open cost reaches the maximum partition size.
    # This is a session-level setting, so apply it to a cloned session to avoid affecting concurrent queries.
    read_session = spark._jsparkSession.cloneSession()
    read_session.conf().set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    read_session.conf().unset("spark.sql.files.maxPartitionNum")
    return DataFrame(read_session.read().schema(df._jdf.schema()).parquet(path), spark)


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with a measured upper bound on its size, for safely choosing a query plan."""

    rows: DataFrame
    row_count: int
    byte_size: int

    @classmethod
    def store(cls, df: DataFrame) -> "SizedTable":
        """Checkpoint a DataFrame and measure its size."""
        return cls.measure(checkpoint(df))

    @classmethod
    def measure(cls, df: DataFrame) -> "SizedTable":
        """Measure the size of an already materialized DataFrame. Its columns must be numeric or string."""
        size_exprs = [str(_BYTES_PER_FIELD * (len(df.columns) + 1))]
        size_exprs += [
            f"coalesce(octet_length(`{name}`), 0L)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        [(row_count, byte_size)] = df.selectExpr(
            "count(*)", f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).collect()
        return cls(df, row_count, byte_size)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the small-table threshold, and so fits in a single task's memory."""
        max_bytes = self.rows.sparkSession.conf.get(
            SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE_BYTES)
        )
        return self.row_count == 0 or self.byte_size <= int(max_bytes)

    def derive(self, df: DataFrame) -> "SizedTable":
        """Return a ``SizedTable`` for a derived DataFrame with no more rows than this one and a similar row width.

        If this table is small, reuse its size bound without running a job. Otherwise checkpoint and measure ``df``.
        """
        return replace(self, rows=df) if self.is_small else self.store(df)
