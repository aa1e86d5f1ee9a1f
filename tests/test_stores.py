"""Tests for the stores that are updated incrementally in batches."""

import pytest
from pyspark.sql import functions as F

from flightlag.jobs.corrections import FlightStore
from flightlag.jobs.dictionary_store import DictionaryStore
from flightlag.jobs.origin_stats import OriginStats
from flightlag.plans.updates import INCREMENTAL_ORIGIN_STATS_SQL
from flightlag.schema import RECORD_FIELDS
from flightlag.sources.tables import read_flights
from flightlag.storage import files
from tests.builders import (
    make_edge_case_tables,
    make_feed_df,
    make_flight,
    make_flights_df,
    make_message,
)
from tests.comparing import assert_matches_sql, assert_rows, get_file_mtimes, rows


def read_carrier_rows(store):
    return rows(store.read(), "flight_id", "revision", "message_id", "carrier")


def test_merge_keeps_latest_message_by_revision_then_message_id(spark, tmp_path):
    store = FlightStore.create(
        make_flights_df(spark, [make_flight(), make_flight(), make_flight()]),
        str(tmp_path),
    )
    store.merge(
        make_feed_df(
            spark,
            [
                make_message(10, 1, 2, carrier=None),
                make_message(11, 2, 1),
                make_message(12, 9, 3),
            ],
        )
    )
    store.compact()
    late_batch_df = make_feed_df(
        spark,
        [
            make_message(20, 1, 1, carrier="OLD"),
            make_message(21, 2, 1, carrier="NEW"),
            make_message(22, 9, 0),
        ],
    )
    for _ in range(2):
        store.merge(late_batch_df)
        assert read_carrier_rows(store) == [
            (1, 2, 10, None),
            (2, 1, 21, "NEW"),
            (3, None, None, "XA"),
            (9, 3, 12, "XA"),
        ]


def test_merge_result_is_independent_of_batch_order(spark, tmp_path, either_size):
    tables = make_edge_case_tables()
    expected = {record["flight_id"]: record for record in tables["flights"]}
    for record in sorted(
        tables["flight_feed"], key=lambda m: (m["revision"], m["message_id"])
    ):
        expected[record["flight_id"]] = record

    store = FlightStore.create(make_flights_df(spark, tables["flights"]), str(tmp_path))
    for offset in (2, 0, 1):
        store.merge(make_feed_df(spark, tables["flight_feed"][offset::3]))
    columns = ("flight_id", "revision", "message_id", *RECORD_FIELDS)
    assert_rows(
        store.read(),
        [[record.get(name) for name in columns] for record in expected.values()],
    )


def test_merge_skips_replayed_batches_and_compacts_changes(spark, tmp_path):
    store_path = tmp_path / "it's a store"
    FlightStore.create(
        make_flights_df(spark, [make_flight(), make_flight()]), str(store_path)
    )
    store = FlightStore(spark, str(store_path), merges_per_copy=2)
    first_batch_df = make_feed_df(spark, [make_message(5, 1, 1)])
    for batch_df in (
        first_batch_df,
        first_batch_df,
        make_feed_df(spark, [make_message(6, 3)]),
        first_batch_df,
    ):
        store.merge(batch_df)
    assert [path.name for path in sorted(store_path.glob("v*/[a-z]*"))] == [
        "full",
        "changes",
        "changes",
        "full",
    ]
    assert read_carrier_rows(store) == [
        (1, 1, 5, "XA"),
        (2, None, None, "XA"),
        (3, 0, 6, "XA"),
    ]
    assert spark.catalog.listTables() == []


def test_read_does_not_shuffle_bucketed_snapshot(spark, tmp_path, nothing_is_small):
    def find_bucketed_scan_ancestors(node):
        if node.nodeName().startswith("Scan") and "Bucketed: true" in node.toString():
            return []
        child_paths = (
            find_bucketed_scan_ancestors(node.children().apply(i))
            for i in range(node.children().size())
        )
        return next(
            ([*path, node.nodeName()] for path in child_paths if path is not None), None
        )

    store = FlightStore.create(
        make_flights_df(spark, [make_flight()] * 50), str(tmp_path)
    )
    store.merge(make_feed_df(spark, [make_message(1, 1, 1), make_message(2, 50, 1)]))
    operators = find_bucketed_scan_ancestors(
        store.read()._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert "SortMergeJoin" in operators and "Exchange" not in operators


def test_interrupted_merge_preserves_previous_version(spark, tmp_path, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    store = FlightStore.create(make_flights_df(spark, [make_flight()]), str(tmp_path))
    correction_df = make_feed_df(spark, [make_message(5, 1, 1, carrier="NEW")])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "rename", raise_interrupt)
        store.merge(correction_df)
    assert read_carrier_rows(store) == [(1, None, None, "XA")]

    FlightStore(spark, str(tmp_path)).merge(correction_df)
    assert read_carrier_rows(store) == [(1, 1, 5, "NEW")]


def test_refresh_appends_new_values_to_dictionaries(spark, tmp_path):
    store = DictionaryStore.create(
        make_flights_df(spark, [make_flight(carrier="M", dest=None)]), str(tmp_path)
    )
    assert (
        store.refresh(
            make_flights_df(
                spark,
                [
                    make_flight(carrier="Z"),
                    make_flight(carrier=""),
                    make_flight(carrier=None),
                ],
            )
        )
        == 3
    )
    new_carrier_df = make_flights_df(spark, [make_flight(carrier="A")])
    assert store.refresh(new_carrier_df) == 1
    mtimes_before = get_file_mtimes(tmp_path)
    assert store.refresh(new_carrier_df) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before

    assert_rows(
        store.read(),
        [
            ("carrier", "M", 0, False),
            ("carrier", "", 1, True),
            ("carrier", "Z", 2, True),
            ("carrier", "A", 3, True),
            ("origin", "AAA", 0, False),
            ("dest", "BBB", 0, True),
        ],
    )
    assert rows(
        store.dictionaries().encode(new_carrier_df), "carrier_code", "known"
    ) == [(3, True)]


def test_overlapping_batches_match_full_recomputation(
    spark, awkward_data, tmp_path, either_size
):
    feed = make_edge_case_tables()["flight_feed"]
    stats = OriginStats.create(read_flights(spark, awkward_data), str(tmp_path))
    added_counts = [
        stats.add(make_feed_df(spark, batch))
        for batch in (feed[200:], feed[:250], feed[:250])
    ]
    assert added_counts[-1] == 0 and sum(added_counts) == len(
        {m["message_id"] for m in feed if m["revision"] == 0}
    )
    assert_matches_sql(stats.read(), INCREMENTAL_ORIGIN_STATS_SQL, awkward_data)


def test_merged_stats_handle_constant_and_null_values(spark, tmp_path):
    constant_fields = {"sched_elapsed": 70.0, "distance": 101, "dep_delay": 0.1}
    initial_flights = [
        *[make_flight(**constant_fields)] * 3,
        make_flight(origin="LATER", dep_delay=None, sched_elapsed=0.0),
    ]
    new_messages = [
        make_message(1, 11, **constant_fields, arr_delay=9.0),
        make_message(2, 12, origin="LATER"),
        make_message(3, 13, origin=None),
    ]
    stats = OriginStats.create(make_flights_df(spark, initial_flights), str(tmp_path))
    stats.add(make_feed_df(spark, new_messages))
    assert_rows(
        stats.read(),
        [
            ("AAA", 4, 0.1, 101 * 6 / 7, 0, None),
            ("LATER", 2, 0, 300, 0, None),
            (None, 1, 0, 300, 0, None),
        ],
    )
    assert stats.read().where(F.col("speed_stddev") != 0).isEmpty()


@pytest.mark.parametrize("store_class", [FlightStore, DictionaryStore, OriginStats])
def test_opening_missing_store_raises(spark, tmp_path, store_class):
    with pytest.raises(FileNotFoundError):
        store_class(spark, f"{tmp_path}/mistyped")
