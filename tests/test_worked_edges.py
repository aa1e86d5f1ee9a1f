"""Tests against hand-computed results for synthetic flights with null keys, ties and a value at each threshold."""

import itertools
from math import sqrt
from statistics import correlation

import pytest

from flightlag.plans.catalog import get_named_queries
from tests.builders import make_flight, assign_ids, write_tables
from tests.comparing import assert_rows, rows

FIELDS = "carrier tail_number origin dest day_of_week sched_dep_time dep_delay arr_delay sched_elapsed distance".split()
FLIGHTS = [
    ("XA", "N1", "AAA", "BBB", 1, 800.0, 0.0, 0.0, 60.0, 300),
    ("XA", "N1", "AAA", "BBB", 1, 859.0, 20.0, 20.0, 60.0, 500),
    ("XA", "N2", "AAA", "CCC", 1, 2400.0, 21.0, 10.0, 120.0, 800),
    ("XB", "N2", "AAA", "BBB", 7, 0.0, 40.0, 40.0, 120.0, 800),
    ("XB", "", "BBB", "AAA", 7, 2401.0, 41.0, 50.0, 60.0, 400),
    (None, None, "BBB", "BBB", 0, None, 40.0, None, 0.0, 100),
    ("XB", "N3", None, "DDD", 8, 800.0, None, None, 60.0, 200),
    ("XA", "N3", "CCC", "AAA", None, -1.0, -5.0, 10.0, 60.0, 600),
]
SPEEDS = [300, 500, 400, 400, 400, None, 200, 600]


def expected_bins(feature, edges, flight_counts, delayed_bin):
    return [
        (feature, n, edge, count, int(n == delayed_bin))
        for n, (edge, count) in enumerate(zip(edges, flight_counts), 1)
    ]


def expected_correlations():
    columns = dict(zip(FIELDS, zip(*FLIGHTS))) | {"speed": SPEEDS}
    for col_a, col_b in itertools.combinations(
        ["arr_delay", "dep_delay", "distance", "sched_elapsed", "speed"], 2
    ):
        pairs = [
            pair for pair in zip(columns[col_a], columns[col_b]) if None not in pair
        ]
        yield col_a, col_b, len(pairs), correlation(*zip(*pairs))


EXPECTED = {
    "delay_label": list(enumerate([0, 0, 0, 0, 1, 0, 0, 0], 1)),
    "airport_scorecard": [
        ("AAA", 4, 20.25, 3, 1, 2, 30, 2, 0, 4, 1),
        ("BBB", 2, 40.5, 2, 0, 4, 20, 2, 1, 3, 1),
        ("CCC", 1, -5, 0, 0, 1, 10, 1, 0, 2, 3),
        ("DDD", 0, None, 0, 0, 1, None, 0, 0, 1, 4),
    ],
    "carrier_scorecard": [
        ("XA", 4, 3, 3, 1, 25, 25, 450, 200 / sqrt(542 * 200)),
        ("XB", 3, 3, 2, 2, 200 / 3, 50, 1000 / 3, 1),
        (None, 1, 0, 1, 1, 100, 25, None, None),
    ],
    "aircraft_scorecard": [
        ("", 1, 41, 50, 60, 1, 1),
        (None, 1, 40, None, 0, 2, None),
        ("N2", 2, 30.5, 25, 120, 3, 2),
        ("N1", 2, 10, 10, 60, 4, 3),
        ("N3", 2, -5, 10, 60, 5, 3),
    ],
    "route_scorecard": [
        ("AAA", "BBB", 3, 2, 100 / 3, 400, 0, 75),
        ("AAA", "CCC", 1, 1, 100, 400, 11, 25),
        ("BBB", "AAA", 1, 1, 100, 400, -9, 50),
        ("BBB", "BBB", 1, 0, 100, None, None, 50),
        ("CCC", "AAA", 1, 1, 0, 600, -15, 100),
    ],
    "delay_by_weekday_and_hour": [
        (1, 8, 2, 1, 0, 0, 10),
        (1, 0, 1, 1, 1, 0, 21),
        (7, 0, 1, 1, 1, 0, 40),
        (7, None, 1, 1, 1, 1, 41),
        (0, None, 1, 1, 1, 0, 40),
        (8, 8, 1, 0, 0, 0, None),
        (None, None, 1, 0, 0, 0, -5),
    ],
    "carrier_delay_share_by_origin": [
        ("AAA", 1, "XA", 1, 50),
        ("AAA", 2, "XB", 1, 50),
        ("BBB", 1, "XB", 1, 50),
        ("BBB", 2, None, 1, 50),
    ],
    "worst_origin_flights": [
        (2, 1, "AAA", "BBB", "XA", "N1", 20, 3),
        (3, 1, "AAA", "CCC", "XA", "N2", 21, 2),
        (4, 1, "AAA", "BBB", "XB", "N2", 40, 1),
        (5, 2, "BBB", "AAA", "XB", "", 41, 1),
        (6, 2, "BBB", "BBB", None, None, 40, 2),
    ],
    "delay_threshold_curve": [
        ("XA", -5, 1, 3, 75),
        ("XA", 0, 1, 2, 50),
        ("XA", 20, 1, 1, 25),
        ("XA", 21, 1, 0, 0),
        ("XB", 40, 1, 1, 100 / 3),
        ("XB", 41, 1, 0, 0),
        (None, 40, 1, 0, 0),
    ],
    "approx_delay_percentiles": [
        ("AAA", 4, 20, 40, 40, 40),
        ("BBB", 2, 40, 41, 41, 41),
        ("CCC", 1, -5, -5, -5, -5),
    ],
    "delay_rate_by_feature_decile": [
        *expected_bins(
            "sched_dep_time",
            [-1, 0, 0, 800, 800, 859, 2400, 2400, 2401, 2401],
            [1, 1, 0, 1, 0, 1, 1, 0, 1, 0],
            9,
        ),
        *expected_bins("sched_arr_time", [900] * 10, [7] + [0] * 9, 1),
        *expected_bins(
            "sched_elapsed",
            [0] + [60] * 6 + [120] * 3,
            [1, 4, 0, 0, 0, 0, 0, 2, 0, 0],
            2,
        ),
    ],
    "correlation_matrix": list(expected_correlations()),
    "rank_correlations": [
        ("distance_speed", 7, 16 / sqrt(27.5 * 26)),
        ("arr_dep_delay", 6, 14 / sqrt(17.5 * 17)),
    ],
    "flight_quality_audit": [
        ("null_field", 3, 37.5),
        ("day_out_of_range", 2, 25),
        ("no_duration", 1, 12.5),
        ("negative_delay", 1, 12.5),
        ("empty_tail", 1, 12.5),
        ("repeated_record", 0, 0),
    ],
}


@pytest.fixture(scope="module")
def edge_flights(tmp_path_factory):
    records = [make_flight(**dict(zip(FIELDS, values))) for values in FLIGHTS]
    return write_tables(tmp_path_factory.mktemp("edges"), flights=assign_ids(records))


@pytest.fixture
def queries_over(spark, tmp_path):
    def make_query_runner(records):
        data_dir = write_tables(tmp_path, flights=assign_ids(records))
        return lambda name: get_named_queries()[name](spark, data_dir)

    return make_query_runner


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, edge_flights, name):
    assert_rows(get_named_queries()[name](spark, edge_flights), EXPECTED[name])


def test_subtotals_distinguish_null_carrier_from_all_carriers(queries_over):
    run_query = queries_over(
        [make_flight(dep_delay=20.0), *[make_flight(carrier=None, dep_delay=50.0)] * 2]
    )
    expected = []
    for level, origin, day in [
        (0, "AAA", 1),
        (1, "AAA", None),
        (2, None, 1),
        (3, None, None),
    ]:
        expected += [
            (level, "XA", origin, day, 1, 0, 1 / 3),
            (level, None, origin, day, 2, 2, 5 / 3),
        ]
        expected += [(level + 4, None, origin, day, 3, 2, 2)]
    assert_rows(run_query("delay_subtotals"), expected)
    assert ("repeated_record", 1) in rows(
        run_query("flight_quality_audit"), "rule", "failed_rows"
    )


def test_worst_planes_ranking_requires_ten_non_null_delays(queries_over):
    fleet = [
        ("XA", "N2", 10, 30.0),
        ("XA", "N1", 11, 30.0),
        ("XA", "N3", 10, 5.0),
        ("XA", "N4", 10, 5.0),
    ]
    fleet += [("XA", "N5", 9, 99.0), ("XA", "N5", 1, None), ("XB", "N5", 10, -1.0)]
    fleet += [("XA", "", 10, 99.0), ("XA", None, 10, 99.0), (None, "N6", 10, 99.0)]
    records = [
        make_flight(carrier=c, tail_number=t, dep_delay=delay)
        for c, t, count, delay in fleet
        for _ in range(count)
    ]
    expected = [
        ("XA", 1, "N1", 11, 30),
        ("XA", 2, "N2", 10, 30),
        ("XA", 3, "N3", 10, 5),
        ("XB", 1, "N5", 10, -1),
    ]
    assert_rows(queries_over(records)("worst_planes_per_carrier"), expected)


def test_invalid_weekdays_displace_sunday_only_in_summary(queries_over):
    days = [*range(9), None]
    run_query = queries_over(
        [make_flight(day_of_week=day, dep_delay=30.0) for day in days]
    )
    assert_rows(run_query("flights_by_weekday"), [(day, 1) for day in days])
    assert_rows(run_query("delay_hours_by_weekday"), [(day, 0.5) for day in days])
    assert rows(run_query("total_flights")) == [(len(days),)]
    assert rows(run_query("flight_table_summary").where("section_no = 8"), "item") == [
        (str(day),) for day in range(7)
    ]
