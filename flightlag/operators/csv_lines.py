"""Parse (file_name, line) rows into typed flights and rejected lines with rejection reasons.

Every line is exactly one of: a header (matching the header text, at any position in the file),
a well-formed flight, or malformed. Pass ``header=None`` for input without a header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.csv_fields import (
    FIELD_COUNT,
    field_count,
    first_bad_field,
    is_well_formed,
    split_fields,
    typed_fields,
)

AREA = "area"
HEADERS = "headers"
FLIGHTS = "flights"
QUARANTINE = "quarantine"


def remove_header_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Drop lines that match the header."""
    return lines.where(~_is_header(header))


def sort_lines(lines: DataFrame, header: str | None, strict: bool = False) -> DataFrame:
    """Classify each line by its destination ``area``. Supports batch and streaming input.

    Flights are parsed into 17 typed fields; headers and malformed lines keep their raw text in ``line``.
    With ``strict``, the first malformed line fails the job instead.
    """
    area = (
        F.when(_is_header(header), HEADERS)
        .when(_is_valid_flight_line(strict), FLIGHTS)
        .otherwise(QUARANTINE)
    )
    is_flight = F.col(AREA) == FLIGHTS
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return (
        lines.withColumn(AREA, area)
        .withColumn("fields", F.when(is_flight, split_fields()))
        .select(
            *passthrough_cols,
            *typed_fields("fields"),
            F.when(~is_flight, F.col("line")).alias("line"),
            AREA
        )
    )


def parse_flights(
    lines: DataFrame, header: str | None, strict: bool = False
) -> DataFrame:
    """Parse the well-formed lines into typed flights, keeping ``file_name``.

    Validation runs as a filter, so it covers all 17 fields regardless of which columns the caller selects.
    """
    return parse_well_formed_lines(
        lines.where(
            F.when(_is_header(header), False).otherwise(_is_valid_flight_line(strict))
        )
    )


def parse_well_formed_lines(valid_lines: DataFrame) -> DataFrame:
    """Parse already validated lines into typed flights, keeping ``file_name``."""
    return valid_lines.withColumn("fields", split_fields()).select(
        "file_name", *typed_fields("fields")
    )


def filter_malformed_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Return the lines that are neither a header nor a well-formed flight."""
    return remove_header_lines(lines, header).where(~is_well_formed())


def add_rejection_reasons(malformed_lines: DataFrame) -> DataFrame:
    """Add a rejection reason to each malformed line: 'short', or 'bad_number' with the invalid field and value."""
    has_too_few_fields = F.col("field_count") < FIELD_COUNT
    return (
        malformed_lines.withColumn("field_count", field_count())
        .withColumn("fault", F.when(~has_too_few_fields, first_bad_field()))
        .select(
            "file_name",
            "line",
            "field_count",
            F.when(has_too_few_fields, "short").otherwise("bad_number").alias("reason"),
            F.col("fault.name").alias("bad_field"),
            F.col("fault.text").alias("bad_value"),
        )
    )


def compute_file_stats(lines: DataFrame, header: str | None) -> DataFrame:
    """Count total, header and malformed lines per file, and include a sample ``offending_line``."""
    is_header = _is_header(header)
    bad_line = F.when(~is_header & ~is_well_formed(), F.col("line"))
    return (
        lines.select(
            "file_name", is_header.alias("is_header"), bad_line.alias("bad_line")
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_header").alias("header_lines"),
            F.count("bad_line").alias("bad_lines"),
            F.min("bad_line").alias("offending_line"),
        )
    )


def _is_header(header: str | None) -> Column:
    return F.lit(False) if header is None else F.col("line") == header


def _is_valid_flight_line(strict: bool) -> Column:
    if not strict:
        return is_well_formed()
    error_expr = F.raise_error(
        F.format_string("malformed line in %s: %s", "file_name", "line")
    )
    return F.when(is_well_formed(), True).otherwise(error_expr)
