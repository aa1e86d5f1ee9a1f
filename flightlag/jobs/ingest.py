"""Ingest directories of CSV extracts into Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlag import schema
from flightlag.operators.csv_lines import (
    AREA,
    FLIGHTS,
    HEADERS,
    QUARANTINE,
    compute_file_stats,
    add_rejection_reasons,
    filter_malformed_lines,
    sort_lines,
    parse_well_formed_lines,
    remove_header_lines,
)
from flightlag.operators.lookups import join_lookup
from flightlag.operators.windows import with_running_totals
from flightlag.session import temporary_defaults
from flightlag.sources.extracts import (
    SPLIT_COLUMNS,
    compute_folder_digest,
    read_folder_header,
    read_lines,
)
from flightlag.storage.files import publish_once
from flightlag.storage.scratch import SizedTable

LOAD_SETTINGS = {
    # Keep one writer open per ``area`` partition so tasks do not have to sort by area before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Parsing costs far more than opening a file, so balance tasks by bytes rather than by file count.
    "spark.sql.files.openCostInBytes": "256k",
}

_LINE_SOURCE_SCHEMA = f"file_name string, part_name string, split_start bigint, line string, {AREA} string"
_FILE_REPORT_SCHEMA = (
    "file_name string, status string, lines bigint, header_lines bigint, bad_lines bigint, "
    "loaded_rows bigint, offending_line string"
)
REJECTS_SCHEMA = "file_name string, line string, field_count int, reason string, bad_field string, bad_value string"


@dataclass(frozen=True)
class Load:
    """Loaded extracts. Each line is in one of the Parquet folders ``area=flights``, ``=quarantine``, ``=headers``."""

    spark: SparkSession
    path: str

    def flights(self) -> DataFrame:
        """Return the typed flight table, including each flight's source ``file_name``."""
        return (
            self._lines()
            .where(F.col(AREA) == FLIGHTS)
            .select("flight_id", "file_name", *schema.RECORD_FIELDS)
        )

    def flights_by_line_number(self) -> DataFrame:
        """Return the flights of a batch load with the global line number as ``flight_id``.

        The stored IDs depend on how the input was split across tasks. Line numbers do not, so the same
        seed and files produce the same sample on any cluster.
        """
        split_keys = ["file_name", *SPLIT_COLUMNS]
        lines = self._lines()
        splits = SizedTable.store(
            lines.groupBy(*split_keys).agg(
                F.count("*").alias("n"), F.min("flight_id").alias("first")
            )
        )
        offsets = with_running_totals(splits, [], split_keys, ["n"]).selectExpr(
            *split_keys, "n_before - first + 1 AS shift"
        )
        flights = join_lookup(
            lines.where(F.col(AREA) == FLIGHTS),
            splits.derive(offsets),
            split_keys,
            "inner",
            hot_keys=0,
        )
        return flights.selectExpr(
            "flight_id + shift AS flight_id", "file_name", *schema.RECORD_FIELDS
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines as (file_name, line)."""
        return (
            self._lines().where(F.col(AREA) == QUARANTINE).select("file_name", "line")
        )

    def file_totals(self) -> DataFrame:
        """Return per-file line counts by area, with control totals for distance and departure delay."""
        areas = {
            "header_lines": HEADERS,
            "loaded_rows": FLIGHTS,
            "rejected_rows": QUARANTINE,
        }
        return (
            self._lines()
            .groupBy("file_name")
            .agg(
                *(
                    F.count_if(F.col(AREA) == area).alias(name)
                    for name, area in areas.items()
                ),
                F.expr("coalesce(sum(distance), 0) AS total_distance"),
                F.expr("coalesce(sum(dep_delay), 0) AS total_dep_delay"),
            )
        )

    def _lines(self) -> DataFrame:
        read_schema = StructType(
            [*schema.FLIGHTS_SCHEMA, *StructType.fromDDL(_LINE_SOURCE_SCHEMA)]
        )
        return self.spark.read.schema(read_schema).parquet(self.path)


def run_arguments(
    spark: SparkSession, input_dir: str, **options: Any
) -> dict[str, Any]:
    """Return the arguments and input file digest that determine a job's output. A restart fails if any have changed."""
    return {
        "input_dir": input_dir,
        "input_files": compute_folder_digest(spark, input_dir),
        **options,
    }


def write_load(
    spark: SparkSession,
    input_dir: str,
    path: str,
    strict: bool = False,
    fields: Sequence[str] = schema.RECORD_FIELDS,
) -> None:
    """Read the extracts once and write the three ``area`` partitions of a ``Load``, without a shuffle.

    All 17 fields are validated, even if ``fields`` selects only a subset.
    """
    lines = read_lines(spark, input_dir, with_splits=True)
    classified_lines = sort_lines(
        lines, read_folder_header(spark, input_dir), strict
    ).drop(*(set(schema.RECORD_FIELDS) - set(fields)))
    with temporary_defaults(spark, LOAD_SETTINGS):
        _with_flight_id(classified_lines).write.partitionBy(AREA).parquet(path)


def ingest_csv(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> Load:
    """Load the extracts to ``<output_dir>/load``, quarantining malformed lines.

    With ``strict``, a malformed line fails the run and nothing is published.
    """
    path = f"{output_dir}/load"
    arguments = run_arguments(spark, input_dir, strict=strict)
    publish_once(
        spark,
        path,
        lambda staging_dir: write_load(spark, input_dir, staging_dir, strict),
        arguments,
    )
    return Load(spark, path)


def load_whole_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load each extract atomically: a malformed line rejects its entire file without affecting the others.

    Flights are written to ``<output_dir>/whole_files/flights``. The returned report has one row per file,
    with an ``offending_line`` for each failed file, and is saved to ``<output_dir>/whole_files/report``.
    """

    def write(staging_dir: str) -> None:
        lines = read_lines(spark, input_dir)
        header = read_folder_header(spark, input_dir)
        file_stats = SizedTable.store(compute_file_stats(lines, header))
        valid_files = file_stats.derive(
            file_stats.rows.where("bad_lines = 0").select("file_name")
        )
        flights = _with_flight_id(
            parse_well_formed_lines(
                join_lookup(
                    remove_header_lines(lines, header),
                    valid_files,
                    ["file_name"],
                    "inner",
                )
            )
        )
        flights.write.parquet(f"{staging_dir}/flights")

        written_flights = spark.read.schema(flights.schema).parquet(
            f"{staging_dir}/flights"
        )
        loaded_counts = written_flights.groupBy("file_name").agg(
            F.count("*").alias("loaded_rows")
        )
        report = file_stats.rows.join(loaded_counts, "file_name", "left").fillna(
            {"loaded_rows": 0}
        )
        report.withColumn(
            "status", F.expr("if(bad_lines > 0, 'failed', 'loaded')")
        ).write.parquet(f"{staging_dir}/report")

    path = f"{output_dir}/whole_files"
    with temporary_defaults(spark, LOAD_SETTINGS):
        publish_once(spark, path, write, run_arguments(spark, input_dir))
    return spark.read.schema(_FILE_REPORT_SCHEMA).parquet(f"{path}/report")


def list_rejects(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write malformed lines and their rejection reasons to ``<output_dir>/rejects`` without loading any flights."""

    def write(staging_dir: str) -> None:
        lines = read_lines(spark, input_dir)
        add_rejection_reasons(
            filter_malformed_lines(lines, read_folder_header(spark, input_dir))
        ).write.parquet(staging_dir)

    path = f"{output_dir}/rejects"
    with temporary_defaults(spark, LOAD_SETTINGS):
        publish_once(spark, path, write, run_arguments(spark, input_dir))
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def _with_flight_id(df: DataFrame) -> DataFrame:
    """Add a unique ``flight_id``, consecutive within each input split. IDs are written to storage before use."""
    return df.withColumn("flight_id", F.monotonically_increasing_id())
