"""Tests for jobs that read a directory of CSV extracts. The malformed lines are synthetic."""

import pytest

from flightlag.jobs import full_analysis
from flightlag.jobs.full_analysis import OUTPUT_NAMES, run_full_analysis
from flightlag.jobs.ingest import ingest_csv, list_rejects, load_whole_files
from flightlag.jobs.prediction import run_classifier
from flightlag.jobs.reporting import run_rankings_report, run_summary_report
from flightlag.operators.reports import SUMMARY_SCHEMA
from flightlag.schema import RECORD_FIELDS
from flightlag.session import temporary_defaults
from flightlag.storage.report_history import read_history
from tests.builders import SAMPLE_LINES, HEADER, line, record_of, write_extracts
from tests.comparing import assert_rows, get_file_mtimes, rows
from tests.worked_reports import EXPECTED_RANKINGS, EXPECTED_SUMMARY

MALFORMED_LINE = line(flight_number="zz")


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    files = {
        "clean.csv": [HEADER, *SAMPLE_LINES[:3], HEADER, *SAMPLE_LINES[3:5]],
        "dirty.csv": [HEADER, MALFORMED_LINE, *SAMPLE_LINES[5:], "cut", "cut"],
        "header_only.csv": [HEADER],
    }
    return write_extracts(tmp_path_factory.mktemp("extracts"), files)


def test_every_line_is_accounted_for(spark, extracts, tmp_path):
    load = ingest_csv(spark, extracts, str(tmp_path))
    assert_rows(
        load.flights().select(*RECORD_FIELDS),
        [record_of(text).values() for text in SAMPLE_LINES],
    )
    assert len(set(rows(load.flights(), "flight_id"))) == 8
    assert_rows(
        load.quarantine(),
        [("dirty.csv", text) for text in (MALFORMED_LINE, "cut", "cut")],
    )
    assert_rows(
        load.file_totals(),
        [
            ("clean.csv", 2, 5, 0, 2850, 122),
            ("dirty.csv", 1, 3, 3, 910, 42),
            ("header_only.csv", 1, 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize("split_bytes", ["128m", "150"])
def test_line_numbers_are_independent_of_input_split_size(
    spark, extracts, tmp_path, split_bytes
):
    with temporary_defaults(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        load = ingest_csv(spark, extracts, str(tmp_path))
    expected = [
        (2, 101),
        (3, 102),
        (4, 103),
        (6, 201),
        (7, 202),
        (10, 203),
        (11, 301),
        (12, 302),
    ]
    assert rows(load.flights_by_line_number(), "flight_id", "flight_number") == expected


def test_ingest_is_idempotent(spark, extracts, tmp_path):
    ingest_csv(spark, extracts, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert ingest_csv(spark, extracts, str(tmp_path)).flights().count() == 8
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("job", [ingest_csv, load_whole_files, list_rejects])
def test_rerun_fails_after_new_input_file_is_added(spark, tmp_path, job):
    input_dir = write_extracts(tmp_path / "in", {"a.csv": [HEADER, *SAMPLE_LINES]})
    job(spark, input_dir, f"{tmp_path}/out")
    write_extracts(input_dir, {"b.csv": [HEADER, *SAMPLE_LINES]})
    with pytest.raises(FileExistsError, match="1 files.*2 files"):
        job(spark, input_dir, f"{tmp_path}/out")


def test_empty_directory_loads_as_empty_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        ingest_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)
        .flights()
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (ingest_csv, {}),
        (run_classifier, {}),
        (run_summary_report, {"run_id": "june"}),
        (run_rankings_report, {"run_id": "june"}),
    ],
)
def test_strict_mode_fails_without_publishing_output(
    spark, extracts, tmp_path, job, arguments
):
    with pytest.raises(Exception, match="malformed line in dirty.csv"):
        job(spark, extracts, str(tmp_path), strict=True, **arguments)
    assert [path.name for path in tmp_path.rglob("_PUBLISHED.json")] == []


def test_failed_file_does_not_affect_other_files(spark, extracts, tmp_path):
    assert_rows(
        load_whole_files(spark, extracts, str(tmp_path)),
        [
            ("clean.csv", "loaded", 7, 2, 0, 5, None),
            ("dirty.csv", "failed", 7, 1, 3, 0, MALFORMED_LINE),
            ("header_only.csv", "loaded", 1, 1, 0, 0, None),
        ],
    )
    loaded_flights = spark.read.parquet(f"{tmp_path}/whole_files/flights").select(
        *RECORD_FIELDS
    )
    assert_rows(loaded_flights, [record_of(text).values() for text in SAMPLE_LINES[:5]])


def test_same_named_files_in_different_subdirectories_are_validated_separately(
    spark, tmp_path
):
    input_dir = write_extracts(
        tmp_path / "in",
        {"jan/x.csv": [HEADER, *SAMPLE_LINES], "feb/x.csv": [HEADER, MALFORMED_LINE]},
    )
    report = load_whole_files(spark, input_dir, f"{tmp_path}/out")
    assert_rows(
        report,
        [
            ("feb/x.csv", "failed", 2, 1, 1, 0, MALFORMED_LINE),
            ("jan/x.csv", "loaded", 9, 1, 0, 8, None),
        ],
    )


def test_rejects_are_listed_with_their_reasons(spark, extracts, tmp_path):
    short_line_reject = ("dirty.csv", "cut", 1, "short", None, None)
    expected = [
        ("dirty.csv", MALFORMED_LINE, 17, "bad_number", "flight_number", "zz"),
        short_line_reject,
        short_line_reject,
    ]
    assert_rows(list_rejects(spark, extracts, str(tmp_path)), expected)


def test_summary_appends_to_history_once_per_run_id(spark, extracts, tmp_path):
    for run_id in ("june", "july", "july"):
        assert_rows(
            run_summary_report(spark, extracts, str(tmp_path), run_id),
            EXPECTED_SUMMARY,
            tolerance=1e-6,
        )
    history = read_history(spark, f"{tmp_path}/history", SUMMARY_SCHEMA)
    assert_rows(
        history,
        [(run_id, *entry) for run_id in ("june", "july") for entry in EXPECTED_SUMMARY],
        tolerance=1e-6,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("run_id").count(),
        [("june", 3), ("july", 3)],
    )


@pytest.mark.parametrize("arrival", EXPECTED_RANKINGS)
def test_rankings_report_supports_each_arrival_metric(
    spark, extracts, tmp_path, arrival
):
    assert_rows(
        run_rankings_report(spark, extracts, str(tmp_path), "june", arrival=arrival),
        EXPECTED_RANKINGS[arrival],
    )


def test_classifier_learns_simple_rule_and_quarantines_invalid_days(spark, tmp_path):
    delayed_line = line(carrier="XB", dep_delay="41")
    on_time_line = line(dep_delay="40")
    lines = [
        HEADER,
        *[delayed_line] * 300,
        *[on_time_line] * 700,
        line(day_of_month="32"),
        line(day_of_week="0"),
        MALFORMED_LINE,
    ]
    [result] = run_classifier(
        spark, write_extracts(tmp_path / "in", {"a.csv": lines}), f"{tmp_path}/out"
    ).collect()

    assert (result.examples, result.delayed_examples) == (1000, 300)
    assert result.train_rows + result.test_rows == pytest.approx(
        300 + 0.85 * 700, abs=40
    )
    assert result.test_delayed == pytest.approx(0.3 * 300, abs=35)
    assert (result.wrong, result.wrong_pct, result.correct, result.correct_pct) == (
        0,
        0,
        result.test_rows,
        100,
    )
    bad_days = spark.read.parquet(f"{tmp_path}/out/evaluation/bad_days")
    assert rows(bad_days, "day_of_month", "day_of_week") == [(1, 0), (32, 1)]


def test_full_analysis_resumes_after_a_crash(spark, extracts, tmp_path, monkeypatch):
    def simulate_crash(flights):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(full_analysis, "rankings_report", simulate_crash)
        run_full_analysis(spark, extracts, str(tmp_path), "june")
    mtimes_before_resume = get_file_mtimes(tmp_path)

    row_counts = [
        8,
        3,
        len(EXPECTED_SUMMARY),
        len(EXPECTED_RANKINGS["sched_elapsed"]),
        1,
    ]
    assert_rows(
        run_full_analysis(spark, extracts, str(tmp_path), "june"),
        zip(OUTPUT_NAMES, row_counts, [1, 1, 1, 2, 2]),
    )
    assert get_file_mtimes(tmp_path).items() >= mtimes_before_resume.items()

    with pytest.raises(FileExistsError, match="seed"):
        run_full_analysis(spark, extracts, str(tmp_path), "june", seed=7)


def test_manifest_counts_rows_from_output_files_and_preserves_order(spark, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in", {"a.csv": [HEADER, *SAMPLE_LINES, *SAMPLE_LINES]}
    )
    manifest = run_full_analysis(
        spark, input_dir, f"{tmp_path}/out", "june", stop_after="flight_csv_rejects"
    )
    assert manifest.dtypes == [
        ("output_name", "string"),
        ("row_count", "bigint"),
        ("attempt", "int"),
    ]
    assert manifest.collect() == [
        ("flight_csv_ingest", 16, 1),
        ("flight_csv_rejects", 0, 1),
    ]
    assert any("area=flights" in path for path in manifest.inputFiles())
