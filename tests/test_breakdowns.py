"""Tests that report sections share scans of the flight data and return the same results as separate scans."""

import pytest

from flightlag.operators.breakdowns import Breakdowns
from flightlag.operators.delays import (
    carriers_by_delay_share,
    delay_hours,
    delay_hours_aggregates,
    delay_share_aggregates,
)
from flightlag.operators.profiles import Profile
from flightlag.operators.reports import rankings_report, summary_report
from flightlag.sources.tables import read_flights
from tests.builders import (
    make_edge_case_records,
    make_flight,
    make_flights_df,
    assign_ids,
)
from tests.comparing import assert_rows, rows

RECORDS_BY_CASE = {
    "odd rows under repeated ids": assign_ids(
        make_edge_case_records(300, seed=6, null_rate=0.2)
    )
    * 2,
    "nothing delayed": [
        make_flight(),
        make_flight(carrier=None, origin=None, dep_delay=None),
    ],
    "empty": [],
}


@pytest.mark.parametrize(
    ("report", "passes"), [(summary_report, 3), (rankings_report, 2)]
)
def test_report_sections_share_scans(spark, awkward_data, report, passes):
    flights = read_flights(spark, awkward_data)
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report(flights.mapInArrow(track_rows_read, flights.schema)).collect()
    assert rows_read.value == passes * flights.count()


@pytest.mark.parametrize("case", RECORDS_BY_CASE)
def test_operators_return_same_results_for_breakdowns_and_raw_flights(spark, case):
    flights = make_flights_df(spark, RECORDS_BY_CASE[case])
    aggregates = (
        Profile.aggregates("arr_delay")
        | delay_hours_aggregates()
        | delay_share_aggregates()
    )
    breakdowns = Breakdowns.of(
        flights, ["origin", "dest", "day_of_week", "carrier"], aggregates
    )
    for operator in (
        lambda source: Profile.of(source, "origin").table,
        lambda source: Profile.of(source, "dest", "arr_delay").table,
        delay_hours,
        carriers_by_delay_share,
    ):
        assert operator(breakdowns).dtypes == operator(flights).dtypes
        assert_rows(operator(breakdowns), rows(operator(flights)))


def test_rejects_breakdowns_computed_with_different_threshold(spark):
    breakdowns = Breakdowns.of(
        make_flights_df(spark, [make_flight(dep_delay=30.0)]),
        ["carrier"],
        delay_share_aggregates(20),
    )
    with pytest.raises(ValueError, match="delayed_flights"):
        carriers_by_delay_share(breakdowns, threshold=40)
