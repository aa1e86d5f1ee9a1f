"""Tests for approximate distinct counts of aircraft."""

from flightlag.operators.traffic import estimate_aircraft_by_origin
from flightlag.plans.traffic import (
    EXACT_PLANES_BY_AIRPORT_SQL,
    approx_planes_by_airport,
)
from tests.comparing import assert_matches_sql, rows


def make_large_fleet_df(spark, num_partitions):
    """Build flights with 20,000 distinct aircraft per day of week and a 50% overlap between consecutive days."""
    return spark.range(0, 140_000, 1, num_partitions).selectExpr(
        "'AAA' AS origin",
        "int(id % 7) + 1 AS day_of_week",
        "'N' || (id DIV 7 + id % 7 * 10000) AS tail_number",
    )


def test_low_cardinality_estimates_are_exact(spark, awkward_data):
    assert_matches_sql(
        approx_planes_by_airport(spark, awkward_data),
        EXACT_PLANES_BY_AIRPORT_SQL,
        awkward_data,
    )


def test_high_cardinality_estimates_are_within_five_percent(spark):
    estimates = rows(
        estimate_aircraft_by_origin(make_large_fleet_df(spark, 4)),
        "day_of_week",
        "planes",
    )
    assert len(estimates) == 8
    for day_of_week, estimate in estimates:
        exact_count = 80_000 if day_of_week is None else 20_000
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_estimates_are_independent_of_duplicates_and_partitioning(spark):
    unique_df = make_large_fleet_df(spark, 1)
    duplicated_df = make_large_fleet_df(spark, 3).union(make_large_fleet_df(spark, 50))
    columns = ("day_of_week", "planes")
    assert rows(estimate_aircraft_by_origin(unique_df), *columns) == rows(
        estimate_aircraft_by_origin(duplicated_df), *columns
    )
