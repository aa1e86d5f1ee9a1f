"""Clean a flight table for reporting: normalize codes, deduplicate records and quarantine invalid rows."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlag.functions.measures import days_in_range
from flightlag.operators.lookups import join_lookup
from flightlag.schema import FLIGHTS_SCHEMA, RECORD_SCHEMA, RECORD_FIELDS
from flightlag.session import run_concurrently
from flightlag.storage.files import publish
from flightlag.storage.scratch import SizedTable, checkpoint

CLEAN = "clean"

_CODE_COLUMNS = ("carrier", "tail_number", "origin", "dest")
_VALIDATED_SCHEMA = StructType(
    [
        FLIGHTS_SCHEMA["flight_id"],
        *StructType().add("status", "string").add("repeat_of", "long"),
        *RECORD_SCHEMA,
    ]
)


def validate_flights(flights: DataFrame) -> DataFrame:
    """Normalize each flight's codes and add ``status`` and, for duplicates, the first flight's id as ``repeat_of``.

    Codes are trimmed of spaces and double quotes, and a-z is uppercased; empty codes become null.
    The status is the first that applies: 'repeat' for a duplicate of a record with a lower id; 'no_code' for a
    missing carrier, origin or destination; 'bad_day'; 'no_speed' without a positive distance and duration; or
    'clean'. Cancelled flights can be clean, since no rule requires a tail number, an actual time or a delay.
    """
    normalized = flights.select(*FLIGHTS_SCHEMA.names).withColumns(
        {name: _normalize_code(name) for name in _CODE_COLUMNS}
    )
    record_counts = normalized.groupBy(*RECORD_FIELDS).agg(
        F.min("flight_id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicates = SizedTable.store(
        record_counts.where(F.col("copies") > 1).drop("copies")
    )
    duplicate_of = F.when(F.col("first_id") < F.col("flight_id"), F.col("first_id"))
    status = (
        F.when(duplicate_of.isNotNull(), "repeat")
        .when(F.isnull("carrier") | F.isnull("origin") | F.isnull("dest"), "no_code")
        .when(~days_in_range().eqNullSafe(True), "bad_day")
        .when(
            ~F.expr("distance > 0 AND sched_elapsed > 0").eqNullSafe(True), "no_speed"
        )
        .otherwise(CLEAN)
    )
    validated = join_lookup(normalized, duplicates, RECORD_FIELDS).withColumns(
        {"status": status, "repeat_of": duplicate_of}
    )
    return validated.select(*_VALIDATED_SCHEMA.names)


def repair_flights(flights: DataFrame, output_dir: str) -> DataFrame:
    """Publish the flight table ``repaired/clean`` and, with their status, the other rows as ``repaired/quarantine``.

    Returns the rows of both as read back.
    """

    def write_outputs(staging_dir: str) -> None:
        validated = checkpoint(validate_flights(flights))
        is_clean = F.col("status") == CLEAN
        run_concurrently(
            flights.sparkSession,
            lambda: validated.where(is_clean)
            .select(*FLIGHTS_SCHEMA.names)
            .write.parquet(f"{staging_dir}/clean"),
            lambda: validated.where(~is_clean).write.parquet(
                f"{staging_dir}/quarantine"
            ),
        )

    publish(flights.sparkSession, f"{output_dir}/repaired", write_outputs)
    return _read_repaired(flights.sparkSession, f"{output_dir}/repaired")


def _read_repaired(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_VALIDATED_SCHEMA)
        .parquet(f"{path}/clean", f"{path}/quarantine")
        .fillna({"status": CLEAN})
    )


def _normalize_code(column_name: str) -> Column:
    uppercased = F.translate(
        F.btrim(column_name, F.lit(' "')),
        string.ascii_lowercase,
        string.ascii_uppercase,
    )
    return F.nullif(uppercased, F.lit(""))
