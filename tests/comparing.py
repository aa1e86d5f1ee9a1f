"""Helpers for comparing results against expected rows and DuckDB queries."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.builders import TABLE_SCHEMAS


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql, data_dir):
    return _to_sorted_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's column names, types and rows match the SQL result."""
    expected = run_sql(sql, data_dir)
    assert df.dtypes == [
        (field.name, _to_spark_type(field.type)) for field in expected.schema
    ]
    assert_rows(df, _to_sorted_tuples(expected))


def get_file_mtimes(directory):
    """Return the modification time of every file under the directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _to_spark_type(arrow_type):
    if pa.types.is_list(arrow_type):
        return f"array<{_to_spark_type(arrow_type.value_type)}>"
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return {"int32": "int", "int64": "bigint", "bool": "boolean"}.get(
        str(arrow_type), str(arrow_type)
    )


def _to_sorted_tuples(table):
    columns = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def _row_sort_key(row):
    return [
        (value is None, float(f"{value:.8g}") if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
