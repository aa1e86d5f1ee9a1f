"""Tests for the airport scorecard on flights with a missing airport, tail number or delay."""

from flightlag.operators.scorecards import score_airports
from tests.builders import make_flight, make_flights_df, assign_ids
from tests.comparing import assert_rows


def test_delays_and_aircraft_are_aggregated_independently_even_with_duplicate_ids(
    spark, either_size
):
    fields = ("origin", "dest", "tail_number", "dep_delay", "arr_delay")
    legs = [
        ("AAA", "AAA", "N1", 10.0, 0.0),
        ("AAA", "BBB", None, 0.0, -4.0),
        ("AAA", None, "", None, 99.0),
        (None, "AAA", "n1", 99.0, 3.0),
        ("", None, "N1", None, None),
        (None, None, "N2", 1.0, 1.0),
    ]
    flights_df = make_flights_df(
        spark, assign_ids([make_flight(**dict(zip(fields, leg))) for leg in legs]) * 2
    )
    assert_rows(
        score_airports(flights_df.repartition(3)),
        [
            ("AAA", 6, 5.0, 2, 2, 4, 1.5, 2, 2, 3, 1),
            ("BBB", 0, None, 0, 0, 2, -4.0, 0, 0, 0, 2),
            ("", 2, None, 0, 0, 0, None, 0, 0, 1, 2),
        ],
    )


def test_empty_input_returns_empty_scorecard(spark):
    assert_rows(score_airports(make_flights_df(spark, [])), [])
