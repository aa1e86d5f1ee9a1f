"""Tests for atomic publishing, versioned folders, report history and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from flightlag.operators.reports import (
    SUMMARY_SCHEMA,
    TRAFFIC_SCHEMA,
    build_traffic_report,
)
from flightlag.session import overriding, temporary_defaults, create_small_dataframe
from flightlag.storage.files import publish, publish_once, read_publish_metadata
from flightlag.storage.report_history import append_report, read_history
from flightlag.storage.scratch import (
    SizedTable,
    get_shared_folder,
    materialize_in_slices,
)
from flightlag.storage.versions import VersionedFolder
from tests.builders import make_flight, make_schedule_df
from tests.comparing import assert_rows, get_file_mtimes, rows


def write_a_file(folder):
    local_path = Path(urlparse(str(folder)).path)
    local_path.mkdir()
    (local_path / "part").write_text("x")


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def write_then_fail(folder):
        write_a_file(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        publish(spark, f"{tmp_path}/out", write_then_fail)
    assert list(tmp_path.iterdir()) == []


def test_existing_folder_is_not_overwritten(spark, tmp_path):
    write_a_file(tmp_path / "out")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        publish_once(spark, f"{tmp_path}/out", write_a_file, {})
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_concurrent_publish_rejects_slower_writer(spark, tmp_path):
    def write_after_competing_publish(folder):
        publish(spark, f"{tmp_path}/out", write_a_file, {"writer": "fast"})
        write_a_file(folder)

    with pytest.raises(FileExistsError):
        publish(
            spark, f"{tmp_path}/out", write_after_competing_publish, {"writer": "slow"}
        )
    assert read_publish_metadata(spark, f"{tmp_path}/out") == {"writer": "fast"}


def test_published_output_is_reused_only_for_same_arguments(spark, tmp_path):
    publish_once(spark, f"{tmp_path}/out", write_a_file, {"seed": 1})
    assert (tmp_path / "out" / "part").read_text() == "x"
    publish_once(spark, f"{tmp_path}/out", pytest.fail, {"seed": 1})
    with pytest.raises(FileExistsError, match="seed"):
        publish_once(spark, f"{tmp_path}/out", pytest.fail, {"seed": 2})


def test_versioned_folder_commits_and_reads_versions(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.latest("full", "id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        folder.latest("full")

    for table in ("full", "changes", "full", "changes", "changes"):
        version = folder.next_version()
        folder.commit(version, **{table: spark.range(version, version + 1)})
    spark.range(99).write.parquet(f"{tmp_path}/_staging-of-a-killed-run/changes")

    assert rows(folder.latest("full")) == [(2,)]
    assert rows(folder.history("changes")) == [(1,), (3,), (4,)]
    assert rows(folder.history("changes", after="full")) == [(3,), (4,)]
    with pytest.raises(FileExistsError):
        folder.commit(4, changes=spark.range(1))


def test_report_history_round_trips_special_strings_and_floats(spark, tmp_path):
    items = [
        None,
        "",
        " ",
        '""',
        '"XA"',
        "a\tb",
        "a\r\nb",
        " padded ",
        "\\N",
        "back\\",
        "#1",
        "整備",
        "item",
    ]
    report_rows = [
        (1, position, item, 0.1 * position if position else None)
        for position, item in enumerate(items)
    ]
    append_report(
        create_small_dataframe(spark, report_rows, SUMMARY_SCHEMA), str(tmp_path), "007"
    )
    assert rows(read_history(spark, str(tmp_path), SUMMARY_SCHEMA)) == [
        ("007", *row) for row in report_rows
    ]


def test_append_report_preserves_earlier_runs(spark, tmp_path):
    schedule_df = make_schedule_df(
        spark,
        [
            make_flight(origin=None),
            make_flight(origin=""),
            make_flight(),
            make_flight(),
        ],
    )
    append_report(build_traffic_report(schedule_df), str(tmp_path), "first")
    first_run_mtimes = get_file_mtimes(tmp_path)
    for _ in range(2):
        append_report(
            build_traffic_report(schedule_df.limit(0)), str(tmp_path), "second"
        )

    assert get_file_mtimes(tmp_path).items() >= first_run_mtimes.items()
    [csv_path] = (tmp_path / "run_id=first").glob("*.csv")
    assert csv_path.read_text().startswith(
        "section_no\tposition\titem\tflights\n1\t1\t\t4\n2\t1\tAAA\t2\n"
    )
    assert_rows(
        read_history(spark, str(tmp_path), TRAFFIC_SCHEMA),
        [
            ("first", 1, 1, None, 4),
            ("first", 2, 1, "AAA", 2),
            ("first", 2, 2, "", 1),
            ("first", 2, 3, None, 1),
            ("first", 3, 1, "BBB", 4),
            ("second", 1, 1, None, 0),
        ],
    )


@pytest.mark.parametrize("run_id", ["", "../elsewhere", "a/b", "a b", "*"])
def test_append_report_rejects_invalid_run_id(spark, tmp_path, run_id):
    with pytest.raises(ValueError):
        append_report(
            create_small_dataframe(spark, [], SUMMARY_SCHEMA), str(tmp_path), run_id
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_table_size_accounts_for_string_length(spark):
    long_strings_table = SizedTable.measure(
        spark.range(40).selectExpr("repeat('x', 1000000) AS text")
    )
    assert long_strings_table.row_count == 40 and not long_strings_table.is_small
    assert SizedTable.measure(spark.range(40_000)).is_small


def test_materialize_in_slices_preserves_rows_and_session_conf(spark, tmp_path):
    file_packing_conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.maxPartitionNum": "2",
    }
    with overriding(spark, file_packing_conf):
        materialized_df = materialize_in_slices(
            spark.range(395, numPartitions=1), f"{tmp_path}/slices", rows_per_task=10
        )
        ids, partition_ids = zip(
            *materialized_df.selectExpr("id", "spark_partition_id()").collect()
        )
        assert {
            key: spark.conf.get(key) for key in file_packing_conf
        } == file_packing_conf
    assert sorted(ids) == list(range(395))
    assert (
        sorted(partition_ids.count(partition_id) for partition_id in set(partition_ids))
        == [5] + [10] * 39
    )


def test_temporary_defaults_do_not_override_explicit_session_conf(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with temporary_defaults(spark, {configured_key: "3", unset_key: "4"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "4")
    assert spark.conf.get(unset_key, None) is None
