"""Report history, stored as tab-separated files partitioned by run ID."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from flightlag.storage.files import is_published, publish

_CSV_OPTIONS = {"sep": "\t", "header": True, "escape": '"', "lineSep": "\n"}
_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def get_run_partition_path(base_dir: str, run_id: str) -> str:
    """Validate the run ID and return its Hive-style path, so Spark reads ``run_id`` as a partition column."""
    if not _RUN_ID_PATTERN.fullmatch(run_id):
        raise ValueError(
            f"a run id may hold only letters, digits, '.', '_' and '-', not {run_id!r}"
        )
    return f"{base_dir}/run_id={run_id}"


def append_report(report_df: DataFrame, history_dir: str, run_id: str) -> None:
    """Append a run's report unless it is already published. Existing partitions are never modified."""
    partition_path = get_run_partition_path(history_dir, run_id)
    if not is_published(report_df.sparkSession, partition_path):
        publish(
            report_df.sparkSession,
            partition_path,
            lambda staging_dir: write_report(report_df, staging_dir),
        )


def read_history(
    spark: SparkSession, history_dir: str, report_schema: str
) -> DataFrame:
    """Read the reports from all runs, with ``run_id`` as the first column."""
    schema = StructType(
        [StructField("run_id", StringType()), *StructType.fromDDL(report_schema).fields]
    )
    return read_report(spark, history_dir, schema).select(*schema.fieldNames())


def write_report(report_df: DataFrame, path: str) -> None:
    """Write a report as a single file unless it is too large. Each file is sorted by section and position."""
    sorted_df = report_df.hint("rebalance").sortWithinPartitions(
        "section_no", "position"
    )
    sorted_df.write.options(
        **_CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by ``write_report``, keeping nulls and empty strings distinct."""
    # Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
    # nullValue is overridden, so set it to a sentinel that does not occur in any report.
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .schema(schema)
        .csv(path)
    )
