"""Delay propagation within a rotation: the legs that one aircraft flies on one day, in scheduled order.

A leg is a flight with a tail number, a day and a scheduled departure time. Flights are deduplicated
on these three columns, keeping the lowest ``flight_id``.

A real rotation has only a few legs, so a window function handles it in one shuffle. A placeholder
tail number, however, can cause severe skew. Tail numbers with more than ``crowded_rows`` flights are
therefore identified first as hot keys, and their legs are sorted across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightlag.functions.measures import NOTABLE_DELAY, has_tail_number, is_delayed
from flightlag.functions.moments import pearson
from flightlag.operators.lookups import join_lookup
from flightlag.operators.windows import (
    build_lag_columns,
    with_lag_columns,
    with_running_totals,
)
from flightlag.storage.scratch import SizedTable

SKEW_THRESHOLD_ROWS = 50_000

_ROTATION_KEYS = ["tail_number", "day_of_month"]
_TIME_COLUMN = "sched_dep_time"
_ORDER_COLUMNS = [_TIME_COLUMN, "flight_id"]


def compute_delay_propagation(
    flights: DataFrame,
    threshold: float = NOTABLE_DELAY,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Measure how often and how strongly arrival delays propagate to the next departure, per carrier.

    A turn is a pair of consecutive legs where the second departs from the first's destination and both
    delays are non-null. It is attributed to the carrier of the second leg.
    """
    regular_legs, skewed_legs = _split_legs_by_skew(
        flights, ["carrier", "origin", "dest", "dep_delay", "arr_delay"], crowded_rows
    )
    arrival_columns = ["dest", "arr_delay"]
    legs = regular_legs.withColumns(
        build_lag_columns(_ROTATION_KEYS, _ORDER_COLUMNS, arrival_columns)
    )
    if skewed_legs is not None:
        legs = legs.unionByName(
            with_lag_columns(skewed_legs, _ROTATION_KEYS, _TIME_COLUMN, arrival_columns)
        )

    inbound_delayed = is_delayed("previous_arr_delay", threshold)
    outbound_delayed = is_delayed("dep_delay", threshold)
    return (
        legs.where(
            "previous_dest = origin AND previous_arr_delay IS NOT NULL AND dep_delay IS NOT NULL"
        )
        .groupBy("carrier")
        .agg(
            F.count("*").alias("turns"),
            F.count_if(inbound_delayed).alias("late_inbound"),
            F.count_if(outbound_delayed).alias("late_outbound"),
            F.count_if(inbound_delayed & outbound_delayed).alias("late_both"),
            pearson("previous_arr_delay", "dep_delay").alias("correlation"),
        )
    )


def find_delay_streaks(
    flights: DataFrame,
    threshold: float = NOTABLE_DELAY,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Find each maximal streak of two or more consecutive delayed departures, with its starting airport.

    Uses gaps-and-islands grouping: legs in a streak share the same running count of non-delayed legs.
    """
    flights = flights.withColumn(
        "punctual", F.when(is_delayed(threshold=threshold), 0).otherwise(1)
    )
    regular_legs, skewed_legs = _split_legs_by_skew(
        flights, ["origin", "dep_delay", "punctual"], crowded_rows
    )
    cumulative_window = _rotation_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    streaks = _aggregate_streaks(
        regular_legs.withColumn(
            "punctual_before", F.sum("punctual").over(cumulative_window)
        )
    )
    if skewed_legs is not None:
        streaks = streaks.unionByName(
            _aggregate_streaks(
                with_running_totals(
                    skewed_legs, _ROTATION_KEYS, [_TIME_COLUMN], ["punctual"]
                )
            )
        )
    return streaks


def _aggregate_streaks(legs: DataFrame) -> DataFrame:
    return (
        legs.where(F.col("punctual") == 0)
        .groupBy(*_ROTATION_KEYS, "punctual_before")
        .agg(
            F.min_by("flight_id", _TIME_COLUMN).alias("first_flight_id"),
            F.max_by("flight_id", _TIME_COLUMN).alias("last_flight_id"),
            F.min_by("origin", _TIME_COLUMN).alias("first_origin"),
            F.count("*").alias("legs"),
            F.sum("dep_delay").alias("total_dep_delay"),
        )
        .where(F.col("legs") >= 2)
        .select(
            "first_flight_id",
            "last_flight_id",
            *_ROTATION_KEYS,
            "first_origin",
            "legs",
            "total_dep_delay",
        )
    )


def _split_legs_by_skew(
    flights: DataFrame, columns: Sequence[str], crowded_rows: int
) -> tuple[DataFrame, SizedTable | None]:
    """Return deduplicated legs as ``(regular, skewed)``; ``skewed`` is None if no tail number is a hot key."""
    legs = flights.where(
        has_tail_number()
        & F.expr(f"day_of_month IS NOT NULL AND {_TIME_COLUMN} IS NOT NULL")
    )
    legs = legs.select(*_ROTATION_KEYS, _TIME_COLUMN, "flight_id", *columns)
    hot_keys = SizedTable.store(
        legs.groupBy("tail_number")
        .count()
        .where(F.col("count") > crowded_rows)
        .drop("count")
    )

    skewed_legs = None
    if hot_keys.row_count:
        skewed_legs = SizedTable.store(
            join_lookup(legs, hot_keys, ["tail_number"], "left_semi")
            .groupBy(*_ROTATION_KEYS, _TIME_COLUMN)
            .agg(F.min_by(F.struct("flight_id", *columns), "flight_id").alias("first"))
            .select(*_ROTATION_KEYS, _TIME_COLUMN, "first.*")
        )
        legs = join_lookup(legs, hot_keys, ["tail_number"], "left_anti")

    is_duplicate = F.col(_TIME_COLUMN).eqNullSafe(
        F.lag(_TIME_COLUMN).over(_rotation_window())
    )
    return (
        legs.withColumn("repeated", is_duplicate)
        .where(~F.col("repeated"))
        .drop("repeated"),
        skewed_legs,
    )


def _rotation_window() -> WindowSpec:
    return Window.partitionBy(*_ROTATION_KEYS).orderBy(*_ORDER_COLUMNS)
