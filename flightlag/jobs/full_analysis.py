"""A restartable end-to-end job that ingests CSV extracts, writes both reports and evaluates the classifier."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.jobs.ingest import REJECTS_SCHEMA, Load, run_arguments, write_load
from flightlag.jobs.prediction import read_evaluation, write_evaluation
from flightlag.ml.sampling import DEFAULT_SEED
from flightlag.operators.csv_lines import add_rejection_reasons
from flightlag.operators.reports import (
    RANKINGS_SCHEMA,
    SUMMARY_SCHEMA,
    rankings_report,
    summary_report,
)
from flightlag.session import map_concurrently, create_small_dataframe
from flightlag.storage.files import publish_once, read_publish_metadata
from flightlag.storage.report_history import (
    read_report,
    get_run_partition_path,
    write_report,
)
from flightlag.storage.versions import VersionedFolder

OUTPUT_NAMES = (
    "flight_csv_ingest",
    "flight_csv_rejects",
    "summary_report",
    "delay_rankings_report",
    "delay_classifier_run",
)


class _Output(NamedTuple):
    write: Callable[[str], None]
    read: Callable[[str], DataFrame]


def run_full_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str,
    seed: int = DEFAULT_SEED,
    strict: bool = False,
    stop_after: str = OUTPUT_NAMES[-1],
) -> DataFrame:
    """Write the outputs in order, through ``stop_after``, each to ``<output_dir>/<output name>/run_id=<id>``.

    Each invocation increments the run's attempt number and skips completed outputs. The returned
    DataFrame lists each output with its row count and the attempt that wrote it. Row counts are
    computed lazily by reading the outputs back when the DataFrame is evaluated.
    """
    output_paths = {
        name: get_run_partition_path(f"{output_dir}/{name}", run_id)
        for name in OUTPUT_NAMES
    }
    load_result = Load(spark, output_paths["flight_csv_ingest"])
    outputs = {
        "flight_csv_ingest": _Output(
            write=lambda path: write_load(spark, input_dir, path, strict),
            read=lambda path: Load(spark, path).flights(),
        ),
        "flight_csv_rejects": _Output(
            write=lambda path: add_rejection_reasons(
                load_result.quarantine()
            ).write.parquet(path),
            read=lambda path: spark.read.schema(REJECTS_SCHEMA).parquet(path),
        ),
        "summary_report": _Output(
            write=lambda path: write_report(
                summary_report(load_result.flights()), path
            ),
            read=lambda path: read_report(spark, path, SUMMARY_SCHEMA),
        ),
        "delay_rankings_report": _Output(
            write=lambda path: write_report(
                rankings_report(load_result.flights()), path
            ),
            read=lambda path: read_report(spark, path, RANKINGS_SCHEMA),
        ),
        "delay_classifier_run": _Output(
            write=lambda path: write_evaluation(load_result, path, seed),
            read=lambda path: read_evaluation(spark, path),
        ),
    }
    selected_names = OUTPUT_NAMES[: OUTPUT_NAMES.index(stop_after) + 1]

    attempt = _record_attempt(
        VersionedFolder(spark, get_run_partition_path(f"{output_dir}/starts", run_id))
    )
    arguments = run_arguments(spark, input_dir, seed=seed, strict=strict)
    for name in selected_names:
        publish_once(
            spark, output_paths[name], outputs[name].write, arguments, attempt=attempt
        )

    def count_rows(name: str) -> DataFrame:
        return (
            outputs[name]
            .read(output_paths[name])
            .agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        )

    attempt_rows = map_concurrently(
        spark,
        lambda name: (
            name,
            read_publish_metadata(spark, output_paths[name])["attempt"],
        ),
        selected_names,
    )
    attempts = create_small_dataframe(
        spark, attempt_rows, "output_name string, attempt int"
    )
    return reduce(DataFrame.unionByName, map(count_rows, selected_names)).join(
        F.broadcast(attempts), "output_name"
    )


def _record_attempt(attempt_log: VersionedFolder) -> int:
    previous_attempts = attempt_log.next_version()
    attempt_log.commit(previous_attempts)
    return previous_attempts + 1
