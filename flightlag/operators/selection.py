"""Filter and count flights by predicate."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_flight_predicate(
    over: Mapping[str, float] | None = None,
    equal: Mapping[str, float] | None = None,
    origin: str | None = None,
    dest: str | None = None,
) -> Column:
    """Combine greater-than, numeric equality and airport filters with AND. Null values never match.

    Each filter compares a column with a literal, which allows Parquet predicate pushdown.
    """
    predicates = [F.col(name) > threshold for name, threshold in (over or {}).items()]
    predicates += [F.col(name) == value for name, value in (equal or {}).items()]
    predicates += [
        F.col(name) == code
        for name, code in (("origin", origin), ("dest", dest))
        if code is not None
    ]
    return reduce(and_, predicates, F.lit(True))


def select_flights(flights: DataFrame, **filters) -> DataFrame:
    """Return the flights matching ``filters`` (see ``build_flight_predicate``), with columns unchanged."""
    return flights.where(build_flight_predicate(**filters))


def count_flights(flights: DataFrame, **filters) -> DataFrame:
    """Return a single-row count of ``flights``, optionally filtered (see ``build_flight_predicate``)."""
    return select_flights(flights, **filters).agg(F.count("*").alias("flights"))
