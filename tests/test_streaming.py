"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from collections import Counter
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from flightlag import schema
from flightlag.jobs.prediction import predict_schedule, train_and_save
from flightlag.ml.features import build_examples
from flightlag.operators.copies import deduplicate_by_key
from flightlag.operators.speed import compute_speed_by_aircraft
from flightlag.sources.tables import read_feed, read_flights, read_schedule
from flightlag.storage.change_log import ChangeLog
from flightlag.streaming import carrier_share, ingest, predictions, runtime, statistics
from flightlag.streaming.runtime import (
    await_all,
    get_versioned_output,
    start_change_log_query,
    read_extract_stream,
    read_table_stream,
)
from tests.builders import (
    SAMPLE_LINES,
    HEADER,
    MONTH_START,
    make_arrow_table,
    make_edge_case_tables,
    make_flight,
    make_message,
    write_extracts,
)
from tests.comparing import assert_rows, rows


class StreamingJobHarness:
    """Writes input batches for a streaming job and restarts the job on each ``deliver`` call."""

    def __init__(self, spark, base_dir, table_schema, start):
        self.spark = spark
        self.table_schema = table_schema
        self.start = start
        self.input = base_dir / "input"
        self.output = base_dir / "output"
        self.input.mkdir()

    def deliver(self, *batches):
        for batch in batches:
            file_name = f"batch-{len(list(self.input.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(batch, self.table_schema), self.input / file_name
            )
        stream_df = read_table_stream(
            self.spark, str(self.input), self.table_schema, files_per_batch=1
        )
        await_all(self.start(stream_df, output_dir=str(self.output)))
        return str(self.output)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.fixture(scope="module", autouse=True)
def few_state_partitions(spark):
    """Use two shuffle partitions, since each needs a state store and several files per batch regardless of size."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="module")
def tree(spark, awkward_data, tmp_path_factory):
    return train_and_save(
        read_flights(spark, awkward_data), f"{tmp_path_factory.mktemp('tree')}/model"
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    def run_ingest():
        lines_df = read_extract_stream(spark, f"{tmp_path}/input", files_per_batch=1)
        await_all(ingest.start_csv_ingest(lines_df, HEADER, f"{tmp_path}/output"))

    # The malformed lines are synthetic test data.
    write_extracts(
        tmp_path / "input",
        {"b.csv": [HEADER, *SAMPLE_LINES[:2], "", "cut"], "c.csv": [HEADER, "cut"]},
    )
    run_ingest()
    delete_last_commit(tmp_path / "output")
    write_extracts(tmp_path / "input", {"a.csv": [*SAMPLE_LINES[2:], HEADER]})
    os.utime(
        tmp_path / "input" / "a.csv", (MONTH_START.timestamp(), MONTH_START.timestamp())
    )
    run_ingest()
    load = ingest.get_streamed_load(spark, f"{tmp_path}/output")
    expected_totals = [
        ("a.csv", 1, 6, 0, 2960, 144),
        ("b.csv", 1, 2, 2, 800, 20),
        ("c.csv", 1, 0, 1, 0, 0),
    ]
    assert_rows(load.file_totals(), expected_totals)
    assert len(set(rows(load.flights(), "flight_id"))) == 8
    assert [name for _, name in rows(load.flights(), "flight_id", "file_name")] == [
        "b.csv"
    ] * 2 + ["a.csv"] * 6


def test_airport_ranking_updates_after_each_batch(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, schema.FLIGHTS_SCHEMA, statistics.start_airport_delays
    )
    assert statistics.read_airport_delays(spark, job.deliver()).isEmpty()

    output_dir = job.deliver(
        [
            make_flight(dep_delay=10.0),
            make_flight(origin=None),
            make_flight(origin="NVR", dep_delay=None),
        ]
    )
    null_delay_row = ("NVR", 1, 0, 0, None, None, None)
    expected_initial = [
        ("AAA", 1, 1, 0, 10, 10, 1),
        (None, 1, 0, 1, 0, 0, 2),
        null_delay_row,
    ]
    assert_rows(statistics.read_airport_delays(spark, output_dir), expected_initial)

    delete_last_commit(job.output)
    job.deliver(
        [
            make_flight(dep_delay=-4.0),
            make_flight(origin=None, dep_delay=30.0),
            make_flight(origin="", dep_delay=30.0),
        ]
    )
    expected_updated = [
        ("", 1, 1, 0, 30, 30, 1),
        (None, 2, 1, 1, 30, 15, 1),
        ("AAA", 2, 1, 0, 6, 3, 3),
        null_delay_row,
    ]
    assert_rows(statistics.read_airport_delays(spark, output_dir), expected_updated)


def test_resuming_output_without_checkpoint_raises(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, schema.FLIGHTS_SCHEMA, statistics.start_airport_delays
    )
    get_versioned_output(spark, str(job.output)).commit(0)
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        job.deliver([make_flight()])


def test_aircraft_speed_deduplicates_messages(spark, awkward_data, tmp_path):
    messages = make_edge_case_tables()["flight_feed"]
    job = StreamingJobHarness(
        spark, tmp_path, schema.FEED_SCHEMA, statistics.start_aircraft_speed
    )
    job.deliver(messages[:150], messages[150:300])
    delete_last_commit(job.output)
    output_dir = job.deliver(messages[250:])
    expected_df = compute_speed_by_aircraft(
        read_feed(spark, awkward_data).where("revision = 0").distinct()
    )
    assert_rows(statistics.read_aircraft_speed(spark, output_dir), rows(expected_df))


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    pq.write_table(
        make_arrow_table(
            [make_message(1, 1)] * 5000 + [make_message(2, 2)], schema.FEED_SCHEMA
        ),
        tmp_path / "flood.parquet",
    )
    deduplicated_df = deduplicate_by_key(
        read_table_stream(spark, str(tmp_path), schema.FEED_SCHEMA), "message_id"
    )
    query = runtime.start(
        spark,
        deduplicated_df.writeStream.format("noop"),
        f"{tmp_path}/_checkpoint",
        every=None,
    )
    await_all(query)
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_late_data_handling_is_independent_of_processing_order(spark, tmp_path):
    next_week = MONTH_START + timedelta(days=7)
    latest = make_message(
        1, 1, sched_dep_at=next_week, received_at=next_week, dep_delay=None
    )
    at_cutoff = make_message(
        2, 2, received_at=MONTH_START + timedelta(hours=24), dep_delay=21.0
    )
    after_cutoff = make_message(
        3, 3, received_at=MONTH_START + timedelta(hours=24, microseconds=1)
    )
    null_event_time = make_message(4, 4, sched_dep_at=None)
    end_of_hour = make_message(
        5, 5, sched_dep_at=MONTH_START + timedelta(minutes=59), dep_delay=20.0
    )
    correction = make_message(6, 5, revision=1, dep_delay=99.0)

    job = StreamingJobHarness(
        spark, tmp_path, schema.FEED_SCHEMA, statistics.start_hourly_delay_rate
    )
    job.deliver([latest, after_cutoff, end_of_hour])
    output_dir = job.deliver(
        [at_cutoff, at_cutoff, after_cutoff, null_event_time, end_of_hour, correction]
    )

    first_hour = MONTH_START.replace(tzinfo=None)
    last_hour = next_week.replace(tzinfo=None)
    expected = [("AAA", first_hour, 2, 1, 50), ("AAA", last_hour, 1, 0, 0)]
    assert_rows(statistics.read_hourly_delay_rate(spark, output_dir), expected)
    assert rows(
        statistics.read_excluded_messages(spark, output_dir), "message_id", "origin"
    ) == [(3, "AAA"), (4, "AAA")]


def test_corrections_retract_counted_delays(spark, tmp_path):
    delayed = {"dep_delay": 21.0}
    job = StreamingJobHarness(
        spark, tmp_path, schema.FEED_SCHEMA, carrier_share.start_carrier_delay_share
    )
    first_batch = [
        make_message(1, 1, **delayed),
        make_message(2, 2, carrier="XB", **delayed),
        make_message(3, 3),
        make_message(9, 4, 2, **delayed),
    ]
    output_dir = job.deliver(first_batch)
    assert_rows(
        carrier_share.read_carrier_delay_share(spark, output_dir),
        [(1, "XA", 2, 200 / 3), (2, "XB", 1, 100 / 3)],
    )

    carrier_change = make_message(11, 1, 1, carrier=None, **delayed)
    retraction = make_message(12, 2, 0, dep_delay=None)
    new_delay = make_message(13, 3, 1, carrier="XC", **delayed)
    stale_revision = make_message(14, 4, 1)
    job.deliver([carrier_change, retraction, new_delay, stale_revision])
    delete_last_commit(job.output)
    job.deliver([*first_batch, carrier_change])
    expected = [(1, "XA", 1, 100 / 3), (2, "XC", 1, 100 / 3), (3, None, 1, 100 / 3)]
    assert_rows(carrier_share.read_carrier_delay_share(spark, output_dir), expected)


def test_state_access_per_batch_stays_bounded_as_history_grows(spark, tmp_path):
    block_size = carrier_share.FLIGHTS_PER_BLOCK
    queries = []

    def start(feed_df, output_dir):
        queries.append(carrier_share.start_carrier_delay_share(feed_df, output_dir))
        return queries[-1]

    def make_batch(batch_id):
        new_flights = [
            make_message(n, n, dep_delay=21.0)
            for n in range(batch_id * block_size, batch_id * block_size + 20)
        ]
        late_correction = make_message(
            -batch_id - 1, batch_id, revision=1, carrier="XB", dep_delay=21.0
        )
        return [*new_flights, *[late_correction] * 50]

    output_dir = StreamingJobHarness(
        spark, tmp_path, schema.FEED_SCHEMA, start
    ).deliver(*map(make_batch, range(20)))
    states = [progress.stateOperators[0] for progress in queries[0].recentProgress]
    assert len(states) == states[-1].numRowsTotal == 20
    assert max(state.numRowsUpdated for state in states) == 2
    assert max(state.customMetrics["rocksdbGetCount"] for state in states) <= 4
    assert_rows(
        carrier_share.read_carrier_delay_share(spark, output_dir),
        [(1, "XA", 380, 95), (2, "XB", 20, 5)],
    )


def test_snapshots_supersede_earlier_changes(spark, tmp_path):
    change_log = ChangeLog(
        "counts",
        "origin string, count bigint, batch_id bigint",
        ("origin",),
        ("batch_id",),
        2,
    )

    def start(flights_df, output_dir):
        return start_change_log_query(
            flights_df.groupBy("origin").count(), change_log, output_dir, every=None
        )

    job = StreamingJobHarness(spark, tmp_path, schema.FLIGHTS_SCHEMA, start)
    output_dir = job.deliver(
        [make_flight(), make_flight(origin=None)],
        [make_flight(), make_flight(origin="BBB")],
        [make_flight(origin="BBB")],
    )
    assert [path.name for path in sorted(job.output.glob("results/v*/[a-z]*"))] == [
        "counts",
        "counts_full",
        "counts",
    ]
    assert_rows(
        change_log.current(get_versioned_output(spark, output_dir)),
        [("AAA", 2, 1), ("BBB", 2, 2), (None, 1, 0)],
    )


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, schema.FLIGHTS_SCHEMA, start=None)
    stream_df = read_table_stream(spark, str(job.input), schema.FLIGHTS_SCHEMA)
    query = statistics.start_airport_delays(
        stream_df, str(job.output), every="100 milliseconds"
    )
    try:
        pq.write_table(
            make_arrow_table([make_flight()], schema.FLIGHTS_SCHEMA),
            tmp_path / "batch.parquet",
        )
        (tmp_path / "batch.parquet").rename(job.input / "batch.parquet")
        # Wait twice: the first call may return after a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert rows(
            statistics.read_airport_delays(spark, str(job.output)), "total_flights"
        ) == [(1,)]
        assert query.isActive
    finally:
        query.stop()


def test_streaming_scores_match_batch_scores(spark, awkward_data, tree, tmp_path):
    start = partial(predictions.start_delay_scoring, model_dir=tree.saved_at)
    scheduled_flights = make_edge_case_tables()["flight_schedule"]
    job = StreamingJobHarness(spark, tmp_path, schema.SCHEDULE_SCHEMA, start)
    job.deliver(scheduled_flights[:120])
    delete_last_commit(job.output)
    output_dir = job.deliver(scheduled_flights[100:])
    expected_df = predict_schedule(read_schedule(spark, awkward_data), tree)
    assert rows(predictions.read_delay_scores(spark, output_dir)) == rows(expected_df)


def test_streaming_daily_accuracy_matches_batch_accuracy(
    spark, awkward_data, tree, tmp_path
):
    start = partial(predictions.start_prediction_accuracy, model_dir=tree.saved_at)
    messages = make_edge_case_tables()["flight_feed"]
    job = StreamingJobHarness(spark, tmp_path, schema.FEED_SCHEMA, start)
    job.deliver(messages[:250])
    output_dir = job.deliver(
        [*messages[200:], make_message(9999, 9999, day_of_month=15, carrier="NEW")]
    )

    examples_df = build_examples(
        read_feed(spark, awkward_data).where("revision = 0").distinct()
    )
    confusion = Counter(
        rows(tree.score(examples_df), "day_of_month", "label", "prediction")
    )
    expected = [(15, 1, 0, 0, 0, 0, None)]
    for day in {day for day, _, _ in confusion}:
        correct = confusion[day, 0, 0] + confusion[day, 1, 1]
        incorrect = confusion[day, 0, 1] + confusion[day, 1, 0]
        delayed = confusion[day, 1, 0] + confusion[day, 1, 1]
        expected.append(
            (
                day,
                0,
                correct + incorrect,
                delayed,
                correct,
                incorrect,
                100 * correct / (correct + incorrect),
            )
        )
    assert_rows(predictions.read_prediction_accuracy(spark, output_dir), expected)
