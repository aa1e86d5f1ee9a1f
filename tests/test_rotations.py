"""Tests for delay streaks and delay propagation in aircraft rotations, with and without data skew."""

import pytest

from flightlag.operators.rotations import (
    SKEW_THRESHOLD_ROWS,
    find_delay_streaks,
    compute_delay_propagation,
)
from flightlag.plans.rotations import DELAY_CHAINS_SQL, INBOUND_DELAY_EFFECT_SQL
from flightlag.sources.tables import read_flights
from tests.builders import make_flight, make_flights_df
from tests.comparing import assert_matches_sql, assert_rows


@pytest.mark.parametrize("crowded_rows", [SKEW_THRESHOLD_ROWS, 1])
def test_delay_streak_boundaries(spark, crowded_rows):
    legs = [
        make_flight(sched_dep_time=600.0, dep_delay=30.0, origin=None),
        make_flight(sched_dep_time=700.0, dep_delay=25.0),
        make_flight(sched_dep_time=700.0, dep_delay=0.0),
        make_flight(sched_dep_time=800.0, dep_delay=21.0),
        make_flight(sched_dep_time=900.0, dep_delay=None),
        make_flight(sched_dep_time=1000.0, dep_delay=50.0),
        make_flight(sched_dep_time=1100.0, dep_delay=20.0),
        make_flight(sched_dep_time=1300.0, dep_delay=60.0),
        make_flight(sched_dep_time=1200.0, dep_delay=70.0, origin="CCC"),
        make_flight(sched_dep_time=100.0, dep_delay=80.0, day_of_month=2),
        make_flight(sched_dep_time=100.0, dep_delay=80.0, tail_number=""),
        make_flight(sched_dep_time=200.0, dep_delay=80.0, tail_number=""),
    ]
    streaks_df = find_delay_streaks(
        make_flights_df(spark, legs), crowded_rows=crowded_rows
    )
    assert_rows(
        streaks_df, [(1, 4, "N1", 1, None, 3, 76), (9, 8, "N1", 1, "CCC", 2, 130)]
    )


def test_mixed_skewed_and_regular_rotations_match_reference_sql(
    spark, awkward_data, either_size
):
    flights_df = read_flights(spark, awkward_data)
    assert_matches_sql(
        find_delay_streaks(flights_df, crowded_rows=100), DELAY_CHAINS_SQL, awkward_data
    )
    assert_matches_sql(
        compute_delay_propagation(flights_df, crowded_rows=100),
        INBOUND_DELAY_EFFECT_SQL,
        awkward_data,
    )
