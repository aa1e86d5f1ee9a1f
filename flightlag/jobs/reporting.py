"""The report jobs: from CSV extracts to a report that is appended to a history.

A report folder holds ``history/run_id=<id>/``, each run's report as tab-separated text, and
``quarantine/run_id=<id>/``, the lines that the run could not read, with the reasons.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flightlag.jobs.ingest import Load, run_arguments, write_load
from flightlag.operators.csv_lines import add_rejection_reasons
from flightlag.operators.reports import (
    RANKINGS_SCHEMA,
    REPORT_FIELDS,
    SUMMARY_SCHEMA,
    rankings_report,
    summary_report,
)
from flightlag.session import run_concurrently
from flightlag.storage.files import publish_once
from flightlag.storage.report_history import (
    read_report,
    get_run_partition_path,
    write_report,
)
from flightlag.storage.scratch import temporary_folder


def run_summary_report(
    spark: SparkSession,
    input_dir: str,
    report_dir: str,
    run_id: str,
    strict: bool = False,
) -> DataFrame:
    """Append the ``summary_report`` of the extracts and return it. With ``strict``, a malformed line fails the run."""
    return _run_report(
        spark, summary_report, SUMMARY_SCHEMA, input_dir, report_dir, run_id, strict
    )


def run_rankings_report(
    spark: SparkSession,
    input_dir: str,
    report_dir: str,
    run_id: str,
    strict: bool = False,
    arrival: str = "sched_elapsed",
) -> DataFrame:
    """Append the ``rankings_report`` of the extracts and return it. With ``strict``, a malformed line fails the run."""
    return _run_report(
        spark,
        rankings_report,
        RANKINGS_SCHEMA,
        input_dir,
        report_dir,
        run_id,
        strict,
        arrival=arrival,
    )


def _run_report(
    spark: SparkSession,
    make_report: Callable[..., DataFrame],
    schema: str,
    input_dir: str,
    report_dir: str,
    run_id: str,
    strict: bool,
    **options: Any,
) -> DataFrame:
    arguments = run_arguments(
        spark, input_dir, report=make_report.__name__, strict=strict, **options
    )
    path = get_run_partition_path(f"{report_dir}/history", run_id)
    quarantine = get_run_partition_path(f"{report_dir}/quarantine", run_id)

    def write(staging: str) -> None:
        # The text is parsed once. Each section then scans only its own Parquet columns.
        with temporary_folder(spark, "load") as folder:
            write_load(spark, input_dir, folder, strict, REPORT_FIELDS)
            load = Load(spark, folder)
            run_concurrently(
                spark,
                lambda: publish_once(
                    spark,
                    quarantine,
                    add_rejection_reasons(load.quarantine()).write.parquet,
                    arguments,
                ),
                lambda: write_report(make_report(load.flights(), **options), staging),
            )

    publish_once(spark, path, write, arguments)
    return read_report(spark, path, schema)
