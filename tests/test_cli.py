"""End-to-end tests for the CLI, from argument parsing to saved output."""

import pytest

from flightlag.cli import main
from flightlag.operators.reports import RANKINGS_SECTIONS, SUMMARY_SECTIONS
from flightlag.plans.catalog import get_named_queries
from flightlag.sources.tables import read_flights
from tests.builders import SAMPLE_LINES, HEADER, write_extracts
from tests.comparing import rows


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_and_read_result(*arguments):
        path = f"{tmp_path_factory.mktemp('cli')}/result"
        main([*map(str, arguments), "--save-to", path], spark)
        return spark.read.parquet(path)

    return run_and_read_result


@pytest.fixture
def extracts(tmp_path):
    return write_extracts(tmp_path / "extracts", {"june.csv": [HEADER, *SAMPLE_LINES]})


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_named_queries().keys()


def test_query_prints_its_result(spark, small_data, capsys):
    main(["query", "top_origins", small_data], spark)
    assert "|position|origin|flights|" in capsys.readouterr().out


def test_filter_applies_all_conditions(spark, run, awkward_data):
    result = run(
        "filter",
        awkward_data,
        "--over",
        "dep_delay=0",
        "--equal",
        "day_of_week=3",
        "--origin",
        "",
    )
    expected = read_flights(spark, awkward_data).where(
        "dep_delay > 0 AND day_of_week = 3 AND origin = ''"
    )
    assert rows(result) == rows(expected) != []


@pytest.mark.parametrize(
    "arguments",
    [["query", "nonsense", "."], ["filter", ".", "--over", "speed=1"], ["summary"]],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_ingest_train_and_score_end_to_end(run, extracts, awkward_data, tmp_path):
    assert rows(run("ingest", extracts, tmp_path, "--strict"), "loaded_rows") == [(8,)]
    assert (
        run(
            "train",
            tmp_path / "load/area=flights",
            tmp_path / "model",
            "--max-depth",
            2,
        ).count()
        == 8
    )

    schedule_path = f"{awkward_data}/flight_schedule.parquet"
    batch_scores = run("score", schedule_path, tmp_path / "model", tmp_path)
    streaming_scores = run(
        "stream-model", "scoring", tmp_path / "model", schedule_path, tmp_path / "live"
    )
    assert rows(streaming_scores) == rows(batch_scores)


def test_reports_include_section_titles(run, extracts, tmp_path):
    summary = run("summary", extracts, tmp_path / "summaries", "--run-id", "june")
    assert rows(summary.select("section_no", "section").distinct()) == list(
        SUMMARY_SECTIONS.items()
    )
    rankings = run(
        "rankings",
        extracts,
        tmp_path / "rankings",
        "--run-id",
        "june",
        "--arrival",
        "arr_delay",
    )
    assert rows(rankings.select("section_no").distinct()) == [
        (section_no,) for section_no in RANKINGS_SECTIONS
    ]
    assert rows(rankings.where("section_no = 7"), "section", "value") == [
        ("flights with arr_delay over 20", 4)
    ]


def test_analysis_can_stop_early(run, extracts, tmp_path):
    manifest = run(
        "analyse",
        extracts,
        tmp_path / "out",
        "--run-id",
        "june",
        "--stop-after",
        "flight_csv_rejects",
    )
    assert rows(manifest) == [("flight_csv_ingest", 8, 1), ("flight_csv_rejects", 0, 1)]


def test_streaming_ingest_defaults_to_standard_header(run, extracts, tmp_path):
    assert rows(
        run("stream-csv", extracts, tmp_path / "out"), "header_lines", "loaded_rows"
    ) == [(1, 8)]


def test_creates_and_updates_store(run, awkward_data, tmp_path):
    run("create-store", "dictionaries", f"{awkward_data}/flights.parquet", tmp_path)
    entries = run(
        "update-store",
        "dictionaries",
        f"{awkward_data}/flight_schedule.parquet",
        tmp_path,
    )
    assert rows(entries.where("is_new"), "feature", "value") == [
        ("carrier", "NEW"),
        ("origin", "ZZZ"),
    ]
    with pytest.raises(SystemExit, match="no version of 'full'"):
        run("update-store", "flights", f"{awkward_data}/flight_feed.parquet", tmp_path)


def test_refreshed_model_explains_schedule_predictions(run, awkward_data, tmp_path):
    assert (
        dict(rows(run("repair", f"{awkward_data}/flights.parquet", tmp_path)))["clean"]
        > 0
    )
    versions = run(
        "refresh-model",
        tmp_path / "repaired/clean",
        f"{awkward_data}/flight_feed.parquet",
        tmp_path / "m",
    )
    assert rows(versions, "serving") == [(False,), (True,)]
    assert not run(
        "explain", f"{awkward_data}/flight_schedule.parquet", tmp_path / "m"
    ).isEmpty()


def test_rejects_table_with_wrong_schema(run, awkward_data, tmp_path):
    with pytest.raises(SystemExit, match="flight_id"):
        run("train", f"{awkward_data}/flight_schedule.parquet", tmp_path / "model")


def test_flight_store_compaction_preserves_rows(run, awkward_data, tmp_path):
    run("create-store", "flights", f"{awkward_data}/flights.parquet", tmp_path)
    merged = run(
        "update-store", "flights", f"{awkward_data}/flight_feed.parquet", tmp_path
    )
    assert rows(run("compact-store", tmp_path)) == rows(merged)


def test_validation_errors_exit_with_single_message(run, tmp_path):
    # The malformed line is synthetic.
    extracts = write_extracts(tmp_path / "extracts", {"june.csv": [HEADER, "cut"]})
    with pytest.raises(SystemExit, match="malformed line in june.csv: cut"):
        run("ingest", extracts, tmp_path / "out", "--strict")
    with pytest.raises(SystemExit, match="will not be overwritten"):
        run("train", extracts, extracts)
