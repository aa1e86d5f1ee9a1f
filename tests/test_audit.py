"""Tests for duplicate detection in the data quality audit. The corrupted codes and numbers are synthetic."""

import math

from pyspark.sql import functions as F

from flightlag.operators.quality import audit_flights
from flightlag.schema import RECORD_FIELDS
from tests.builders import make_flight, make_flights_df, assign_ids
from tests.comparing import assert_rows, rows


def count_duplicate_records(flights):
    return dict(rows(audit_flights(flights), "rule", "failed_rows"))["repeated_record"]


def test_near_identical_records_are_not_duplicates(spark):
    records = [
        make_flight(),
        *(make_flight(**{name: None}) for name in RECORD_FIELDS),
        *(
            make_flight(**{name: value + (" " if isinstance(value, str) else 1)})
            for name, value in make_flight().items()
        ),
        *(
            make_flight(tail_number=text)
            for text in ("", "n1", "null", "0:", "\0", "é", "é")
        ),
        *(
            make_flight(carrier=a, tail_number=b)
            for a, b in [("A,B", "C"), ("A", "B,C"), ("A,1:B", "C"), ("A", "B,1:C")]
        ),
        *(
            make_flight(carrier=a, tail_number=b)
            for a, b in [("A", None), (None, "A"), ("A", ""), ("", "A")]
        ),
        *(make_flight(day_of_month=a, day_of_week=b) for a, b in [(11, 1), (1, 11)]),
        *(
            make_flight(dep_time=time)
            for time in (
                math.nextafter(800, 801),
                5e-324,
                0.0,
                math.inf,
                -math.inf,
                math.nan,
            )
        ),
        make_flight(distance=2**31 - 1),
    ]
    assert count_duplicate_records(make_flights_df(spark, records)) == 0
    assert count_duplicate_records(
        make_flights_df(spark, records * 3).repartition(5)
    ) == 2 * len(records)


def test_duplicate_detection_ignores_sign_of_zero_and_nan(spark):
    assert (
        count_duplicate_records(
            make_flights_df(
                spark,
                [
                    make_flight(dep_delay=delay)
                    for delay in (0.0, -0.0, math.nan, -math.nan)
                ],
            )
        )
        == 2
    )


def test_invalid_utf8_is_compared_bytewise(spark):
    flights = make_flights_df(
        spark, [make_flight(carrier=hex_digits) for hex_digits in ("FE", "FF", "FF")]
    )
    assert (
        count_duplicate_records(
            flights.withColumn("carrier", F.unhex("carrier").cast("string"))
        )
        == 1
    )


def test_counts_violations_for_every_duplicate_even_with_same_id(spark):
    invalid_record = make_flight(
        day_of_month=None,
        day_of_week=8,
        sched_elapsed=0.0,
        arr_delay=-1.0,
        tail_number="",
    )
    flights = make_flights_df(
        spark, assign_ids([invalid_record, dict.fromkeys(RECORD_FIELDS)]) * 2
    )
    other_rules = (
        "day_out_of_range",
        "no_duration",
        "negative_delay",
        "empty_tail",
        "repeated_record",
    )
    assert_rows(
        audit_flights(flights),
        [("null_field", 4, 100.0), *((rule, 2, 50.0) for rule in other_rules)],
    )
    assert_rows(
        audit_flights(make_flights_df(spark, [])),
        [(rule, 0, None) for rule in ("null_field", *other_rules)],
    )
