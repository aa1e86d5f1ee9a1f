"""Expressions that parse and validate flight CSV records in a ``line`` column.

Lines are split on every comma, quotes are treated as literal characters, and fields after the 17th
are ignored. Spark's CSV reader cannot enforce this format: it skips blank lines, reads empty numeric
fields as null and does not validate pruned columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlag.schema import RECORD_SCHEMA

FIELD_COUNT = len(RECORD_SCHEMA.fields)

# Accepted formats for numeric fields. The value must also be within the type's range.
_NUMERIC_PATTERNS = {
    "int": "[+-]?[0-9]++",
    "double": " *+[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *+",
}

# Fast path: common formats that are too short to overflow. Matching lines skip per-field validation.
_SIMPLE_FIELD_PATTERNS = {
    "int": "[0-9]{1,9}+",
    "double": "-?+[0-9]{1,15}+[.]?+[0-9]{0,15}+",
    "string": "[^,]*+",
}

_FIELD_TYPES = {
    field.name: field.dataType.simpleString() for field in RECORD_SCHEMA.fields
}
_SIMPLE_LINE_PATTERN = (
    "^"
    + ",".join(_SIMPLE_FIELD_PATTERNS[dtype] for dtype in _FIELD_TYPES.values())
    + r"(?:,|\z)"
)
_SPLIT_LINE_SQL = f"split(line, ',', {FIELD_COUNT + 1})"


def split_fields() -> Column:
    """Split the line into its 17 fields, with any remaining text as one extra element."""
    return F.expr(_SPLIT_LINE_SQL)


def typed_fields(fields_col: str) -> list[Column]:
    """Cast the ``split_fields`` array of a well-formed line to the 17 typed record columns."""
    return [
        F.expr(f"try_cast(get({fields_col}, {index}) AS {dtype}) AS {name}")
        for index, (name, dtype) in enumerate(_FIELD_TYPES.items())
    ]


def field_count() -> Column:
    """Count the fields in the line as the number of commas plus one."""
    return F.expr("octet_length(line) - octet_length(replace(line, ',')) + 1")


def first_bad_field() -> Column:
    """Return the ``name`` and ``text`` of the first missing or invalid numeric field, or null if there is none.

    Uses higher-order functions to iterate over the fields. Unrolling the checks would make the
    generated method too large for the JVM to compile, and parsing would take nearly twice as long.
    """
    field_specs = ", ".join(
        f"struct('{name}' AS name, '{dtype}' AS kind)"
        for name, dtype in _FIELD_TYPES.items()
    )
    zip_lambda = (
        "(field, text) -> struct(field.name AS name, field.kind AS kind, text AS text)"
    )
    fields = f"zip_with(array({field_specs}), {_SPLIT_LINE_SQL}, {zip_lambda})"
    validation_cases = " ".join(
        rf"""WHEN '{dtype}' THEN field.text RLIKE r'^{pattern}\z'
                            AND abs(double(try_cast(field.text AS {dtype}))) < double('infinity')"""
        for dtype, pattern in _NUMERIC_PATTERNS.items()
    )
    return F.expr(
        f"get(filter({fields}, field -> CASE field.kind {validation_cases} ELSE true END IS NOT TRUE), 0)"
    )


def is_well_formed() -> Column:
    """Check that the line has all 17 fields and every numeric field is valid."""
    return F.col("line").rlike(_SIMPLE_LINE_PATTERN) | first_bad_field().isNull()
