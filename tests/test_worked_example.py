"""Tests against hand-computed results for eight sample flights."""

import pytest

from flightlag.operators.speed import find_speed_outliers
from flightlag.plans.catalog import get_named_queries
from flightlag.plans.quality import filter_flights
from tests.builders import (
    SAMPLE_LINES,
    make_flight,
    make_flights_df,
    assign_ids,
    record_of,
    write_tables,
)
from tests.comparing import assert_rows, rows
from tests.worked_reports import EXPECTED_RANKINGS, EXPECTED_SUMMARY


def add_positions(*entries):
    return [(position, *entry) for position, entry in enumerate(entries, 1)]


EXPECTED = {
    "flight_speed": add_positions(
        ("N1", 300),
        ("N1", 500),
        ("N2", 400),
        ("N2", 400),
        ("N3", 300),
        ("N3", 500),
        ("N4", 180),
        ("N5", None),
    ),
    "delay_label": list(enumerate([0, 0, 0, 0, 1, 1, 0, 0], 1)),
    "total_flights": [(8,)],
    "dep_delayed_count": [(4,)],
    "elapsed_over_count": [(6,)],
    "delay_event_total": [(10,)],
    "dep_and_elapsed_over_count": [(4,)],
    "on_time_elapsed_20_count": [(1,)],
    "on_time_both_count": [(2,)],
    "delay_counts": [(8, 4, 4, 5, 3, 2)],
    "avg_dep_delay_by_origin": [
        ("AAA", 3, 62 / 3),
        ("BBB", 2, 31),
        ("CCC", 2, 20),
        ("DDD", 1, 0),
    ],
    "avg_elapsed_by_origin": [
        ("AAA", 3, 90),
        ("BBB", 2, 75),
        ("CCC", 2, 60),
        ("DDD", 1, 20),
    ],
    "avg_arr_delay_by_origin": [
        ("AAA", 3, 70 / 3),
        ("BBB", 2, 32.5),
        ("CCC", 2, 17.5),
        ("DDD", 1, 5),
    ],
    "avg_speed_by_tail": [
        ("N1", 400),
        ("N2", 400),
        ("N3", 400),
        ("N4", 180),
        ("N5", None),
    ],
    "speed_stddev_by_tail": [
        ("N1", 100),
        ("N2", 0),
        ("N3", 100),
        ("N4", 0),
        ("N5", None),
    ],
    "corr_distance_speed": [(0.771777,)],
    "corr_arr_dep_delay": [(0.971243,)],
    "overall_delay_pct": [(50,)],
    "flights_by_weekday": [(1, 2), (2, 2), (3, 1), (7, 3)],
    "delay_hours_by_weekday": [(1, 20 / 60), (2, 61 / 60), (3, 41 / 60), (7, 42 / 60)],
    "planes_by_weekday": [(1, 2, 1), (2, 2, 1), (3, 1, 1), (7, 3, 3)],
    "carrier_delay_share": add_positions(("XB", 3, 75), ("XA", 1, 25)),
    "carrier_delay_rate": add_positions(
        ("XB", 3, 3, 100), ("XA", 3, 1, 100 / 3), ("XC", 2, 0, 0)
    ),
    "top_origins": add_positions(("AAA", 3), ("BBB", 2), ("CCC", 2), ("DDD", 1)),
    "top_dests": add_positions(("BBB", 3), ("AAA", 2), ("CCC", 2), ("DDD", 1)),
    "top_origins_by_delay": add_positions(("AAA", 3, 2), ("BBB", 2, 2), ("CCC", 2, 1)),
    "top_dests_by_elapsed": add_positions(("AAA", 2, 2), ("BBB", 3, 2), ("CCC", 2, 2)),
    "on_time_at_top_delay_origins": add_positions(
        ("AAA", 3, 1), ("BBB", 2, 0), ("CCC", 2, 1)
    ),
    "zero_elapsed_at_top_dests": add_positions(
        ("AAA", 2, 0), ("BBB", 3, 1), ("CCC", 2, 0)
    ),
    "top_dests_by_arr_delay": add_positions(
        ("AAA", 2, 2), ("BBB", 3, 1), ("DDD", 1, 1)
    ),
    "top_origins_by_on_time": add_positions(
        ("AAA", 3, 1), ("CCC", 2, 1), ("DDD", 1, 1)
    ),
    "top_dests_by_on_time": add_positions(("BBB", 3, 2), ("AAA", 2, 0), ("CCC", 2, 0)),
    "planes_highest_dep_delay": add_positions(("N3", 41.5), ("N2", 30.5), ("N1", 10)),
    "planes_lowest_dep_delay": add_positions(("N4", 0), ("N5", 0), ("N1", 10)),
    "planes_highest_elapsed": add_positions(("N2", 120), ("N3", 90), ("N1", 60)),
    "planes_lowest_elapsed": add_positions(("N5", 0), ("N4", 20), ("N1", 60)),
    "planes_highest_arr_delay": add_positions(("N3", 45), ("N2", 27.5), ("N1", 12.5)),
    "planes_lowest_arr_delay": add_positions(("N5", 0), ("N4", 5), ("N1", 12.5)),
    "carrier_dictionary": [("XA", 0), ("XB", 1), ("XC", 2)],
    "inbound_delay_effect": [("XA", 1, 0, 0, 0, None), ("XB", 1, 0, 1, 0, None)],
    "delay_chains": [(3, 4, "N2", 2, "AAA", 2, 61)],
    "flight_table_summary": EXPECTED_SUMMARY,
    "flight_table_rankings": EXPECTED_RANKINGS["sched_elapsed"],
    "arrival_delay_rankings": EXPECTED_RANKINGS["arr_delay"],
}


@pytest.fixture(scope="module")
def eight_flights(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("eight"),
        flights=assign_ids(map(record_of, SAMPLE_LINES)),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, eight_flights, name):
    assert_rows(
        get_named_queries()[name](spark, eight_flights), EXPECTED[name], tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("condition", "flight_ids"),
    [
        ({}, [3, 4, 5, 6]),
        ({"over": {"dep_delay": 40}}, [5, 6]),
        ({"equal": {"dep_delay": 0, "sched_elapsed": 20}}, [7]),
        ({"dest": "BBB"}, [1, 5, 8]),
        ({"origin": "AAA", "over": {"dep_delay": 0}}, [3, 5]),
        ({"origin": "aaa"}, []),
    ],
)
def test_filter_conditions(spark, eight_flights, condition, flight_ids):
    assert rows(filter_flights(spark, eight_flights, **condition), "flight_id") == [
        (n,) for n in flight_ids
    ]


def test_speed_at_exactly_three_stddevs_is_not_an_outlier(spark):
    def make_fleet_df(baseline_count):
        records = []
        for distance in range(301, 360):
            baseline_flight = make_flight(
                tail_number=f"N{distance}", sched_elapsed=70.0
            )
            records += [
                *[baseline_flight] * baseline_count,
                baseline_flight | {"distance": distance},
            ]
        return make_flights_df(spark, records)

    assert find_speed_outliers(make_fleet_df(9)).isEmpty()
    assert_rows(
        find_speed_outliers(make_fleet_df(10)).select("z_score"), [(10**0.5,)] * 59
    )
