"""Queries over CSV extracts archived as a table of raw lines."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.operators.csv_lines import parse_flights, remove_header_lines
from flightlag.schema import RECORD_SCHEMA
from flightlag.sources.extracts import read_archive_header
from flightlag.sources.tables import read_archived_lines


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived lines with every occurrence of the header removed."""
    lines = read_archived_lines(spark, data_dir)
    return remove_header_lines(lines, read_archive_header(lines))


DROP_HEADER_SQL = """
SELECT line_id, file_name, line FROM flight_lines
WHERE line <> (SELECT line FROM flight_lines ORDER BY file_name, line_id LIMIT 1)
"""


def typed_flights(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse valid archived lines into typed flight records. With ``strict``, a malformed line fails the query."""
    lines = read_archived_lines(spark, data_dir)
    return parse_flights(lines, read_archive_header(lines), strict)


_FIELDS = [
    (f"fields[{index}]", field.name, field.dataType.simpleString())
    for index, field in enumerate(RECORD_SCHEMA, 1)
]
_PATTERNS = {"int": r"[-+]?\d+", "double": r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *"}
_FAULTS = " ".join(
    f"""WHEN (regexp_full_match({expr}, '{_PATTERNS[dtype]}') AND isfinite(try_cast({expr} AS {dtype}))) IS NOT TRUE
        THEN ['{name}', {expr}]"""
    for expr, name, dtype in _FIELDS
    if dtype in _PATTERNS
)

# Each non-header line with its split fields, plus the name and raw value of its first invalid field, if any.
CHECKED_LINES_SQL = f"""
SELECT *, CASE {_FAULTS} END AS fault
FROM (SELECT file_name, line, string_split(line, ',') AS fields FROM ({DROP_HEADER_SQL}))
"""

TYPED_FLIGHTS_SQL = f"""
SELECT file_name, {", ".join(f"try_cast({expr} AS {dtype}) AS {name}" for expr, name, dtype in _FIELDS)}
FROM ({CHECKED_LINES_SQL}) WHERE fault IS NULL
"""
