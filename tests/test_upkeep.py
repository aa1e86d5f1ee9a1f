"""Tests for flight table repair, feature drift detection and model refresh. The malformed codes are synthetic."""

import pytest

from flightlag.jobs import model_refresh
from flightlag.jobs.model_refresh import refresh_model, load_serving_tree
from flightlag.jobs.repair import validate_flights, repair_flights
from flightlag.ml.drift import compute_feature_drift
from flightlag.ml.features import build_examples
from flightlag.schema import FLIGHTS_SCHEMA
from tests.builders import (
    make_feed_df,
    make_flight,
    make_flights_df,
    make_message,
    make_schedule_df,
)
from tests.comparing import assert_rows, rows


def test_repair_assigns_first_matching_status(spark, tmp_path, either_size):
    cases = [
        (make_flight(tail_number=None, dep_delay=None), "clean", None, "XA"),
        (
            make_flight(carrier=' "xa" ', tail_number='""', dep_delay=None),
            "repeat",
            1,
            "XA",
        ),
        (make_flight(carrier='é x"b\t'), "clean", None, 'é X"B\t'),
        (make_flight(origin=" ", day_of_week=8), "no_code", None, "XA"),
        (make_flight(origin=None, day_of_week=8), "repeat", 4, "XA"),
        (make_flight(day_of_month=None, distance=0), "bad_day", None, "XA"),
        (make_flight(sched_elapsed=0.0), "no_speed", None, "XA"),
        (make_flight(distance=None), "no_speed", None, "XA"),
    ]
    result_df = repair_flights(
        make_flights_df(spark, [case[0] for case in cases]), str(tmp_path)
    )
    expected = [(flight_id, *case[1:]) for flight_id, case in enumerate(cases, 1)]
    assert rows(result_df, "flight_id", "status", "repeat_of", "carrier") == expected

    clean_df = spark.read.parquet(f"{tmp_path}/repaired/clean")
    assert clean_df.schema == FLIGHTS_SCHEMA
    assert rows(validate_flights(clean_df)) == rows(result_df.where("status = 'clean'"))


def test_drift_of_categorical_and_numeric_features(spark, either_size):
    training_flights = [
        make_flight(carrier=c, sched_elapsed=m)
        for c, m in [("XA", 60.0), ("XA", 60.0), ("XA", 80.0), ("XB", 100.0)]
    ]
    scheduled_flights = [
        make_flight(schedule_id=1, sched_elapsed=70.0, sched_dep_time=800.9, dest=None),
        make_flight(
            schedule_id=2,
            sched_elapsed=120.0,
            carrier="xa",
            day_of_week=9,
            origin=None,
            dest=None,
        ),
    ]
    assert_rows(
        compute_feature_drift(
            build_examples(make_flights_df(spark, training_flights)),
            make_schedule_df(spark, [*scheduled_flights, scheduled_flights[0]]),
        ),
        [
            ("day_of_month", 4, 2, 0, 0, 0),
            ("day_of_week", 4, 2, 0, 1, 0.5),
            ("carrier", 4, 2, 0, 1, 0.5),
            ("origin", 4, 1, 1, 0, 0),
            ("dest", 4, 0, 2, 0, None),
            ("sched_dep_time", 4, 2, 0, 0, 0),
            ("sched_arr_time", 4, 2, 0, 0, 0),
            ("sched_elapsed", 4, 2, 0, 1, 0.5),
        ],
    )


def test_new_version_is_promoted_only_if_it_outperforms_serving_model(
    spark, tmp_path, monkeypatch
):
    def fail_evaluation(*args):
        raise RuntimeError("stopped")

    model_dir = str(tmp_path)
    flights_df = make_flights_df(spark, [make_flight()] * 20)
    new_messages = [
        make_message(n, 100 + n, carrier="NEW", dep_delay=41.0) for n in range(100)
    ]
    feed_df = make_feed_df(
        spark,
        [
            *new_messages,
            *new_messages[:5],
            make_message(200, 1, revision=1, dep_delay=None),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(model_refresh, "_evaluate", fail_evaluation)
        refresh_model(flights_df, feed_df, model_dir)
    assert load_serving_tree(spark, model_dir).saved_at.endswith("version=1")

    champion, challenger = rows(refresh_model(flights_df, feed_df, model_dir))
    holdout_count = champion[4]
    assert holdout_count == pytest.approx(30, abs=15)
    assert (champion, challenger) == (
        (1, 20, 0, 20, holdout_count, holdout_count, 0, False),
        (3, 119, 100, 119 - holdout_count, *[holdout_count] * 3, True),
    )
    assert rows(
        refresh_model(flights_df, feed_df, model_dir), "version", "serving"
    ) == [(3, True), (4, False)]
    assert load_serving_tree(spark, model_dir).saved_at.endswith("version=3")
