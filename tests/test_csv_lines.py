"""Tests for CSV line parsing and validation. The malformed lines are synthetic."""

import math
import random
import re

import pytest

from flightlag.operators.csv_lines import (
    compute_file_stats,
    add_rejection_reasons,
    filter_malformed_lines,
    parse_flights,
    sort_lines,
)
from flightlag.schema import RECORD_SCHEMA, RECORD_FIELDS
from flightlag.session import create_small_dataframe
from flightlag.sources.extracts import read_folder_header, read_lines
from tests.builders import HEADER, make_flight, line, record_of, write_extracts
from tests.comparing import assert_rows, rows

VALID_LINE_CASES = [
    (line() + ",extra,,more", {}),
    (line() + ",", {}),
    (line(tail_number=""), {"tail_number": ""}),
    (line(carrier='"XA"'), {"carrier": '"XA"'}),
    (line(origin=" aaa "), {"origin": " aaa "}),
    (line(tail_number="N1 整備"), {"tail_number": "N1 整備"}),
    (line(dep_delay="-5"), {"dep_delay": -5.0}),
    (line(dep_delay="  +1.5E1 "), {"dep_delay": 15.0}),
    (line(dep_delay=".5", arr_delay="5."), {"dep_delay": 0.5, "arr_delay": 5.0}),
    (line(dep_time="0905", day_of_week="+09"), {"dep_time": 905.0, "day_of_week": 9}),
    (line(distance="-2147483648"), {"distance": -(2**31)}),
    (line(distance="0" * 30 + "2147483647"), {"distance": 2**31 - 1}),
]

BAD_NUMBER_CASES = [
    ("day_of_month", "Mon"),
    ("flight_number", "zz"),
    ("flight_number", "2147483648"),
    ("flight_number", "١٢"),
    *(
        ("distance", text)
        for text in ("", "300.00", " 300", "300 ", "3e2", "+", "300\u0085")
    ),
    *(
        ("dep_delay", text)
        for text in (
            "",
            " ",
            ".",
            "NaN",
            "Infinity",
            "1e999",
            "5d",
            "0x10",
            "1 2",
            "\t5",
            "12:05",
        )
    ),
]


def make_lines_df(spark, lines):
    return create_small_dataframe(
        spark, [("a.csv", text) for text in lines], "file_name string, line string"
    )


def test_parses_valid_line_formats(spark):
    parsed = parse_flights(
        make_lines_df(spark, [HEADER, *(text for text, _ in VALID_LINE_CASES), HEADER]),
        HEADER,
    )
    assert_rows(
        parsed.select(*RECORD_FIELDS),
        [make_flight(**overrides).values() for _, overrides in VALID_LINE_CASES],
    )


def test_invalid_numbers_are_reported_with_field_and_value(spark):
    lines = [line(**{field: text}) for field, text in BAD_NUMBER_CASES]
    expected = [
        ("a.csv", raw_line, 17, "bad_number", *field_and_value)
        for raw_line, field_and_value in zip(lines, BAD_NUMBER_CASES)
    ]
    assert_rows(
        add_rejection_reasons(
            filter_malformed_lines(make_lines_df(spark, lines), HEADER)
        ),
        expected,
    )


def test_rejects_lines_with_shifted_or_missing_fields(spark):
    cases = {
        "": (1, "short", None, None),
        line().replace(",", ";"): (1, "short", None, None),
        line(day_of_month="x").rsplit(",", 1)[0]: (16, "short", None, None),
        line(carrier='"X,A"'): (18, "bad_number", "flight_number", "N1"),
        line(dep_time="a", distance="b") + ",,,": (20, "bad_number", "dep_time", "a"),
        HEADER + " ": (17, "bad_number", "day_of_month", "day_of_month"),
    }
    rejects = add_rejection_reasons(
        filter_malformed_lines(make_lines_df(spark, [HEADER, line(), *cases]), HEADER)
    )
    assert_rows(
        rejects.drop("file_name"),
        [(text, *rejection) for text, rejection in cases.items()],
    )


def is_valid_flight_line(text):
    fields = text.split(",")
    for field, value in zip(RECORD_SCHEMA, fields):
        data_type = field.dataType.simpleString()
        if data_type == "int" and not (
            re.fullmatch("[+-]?[0-9]+", value) and -(2**31) <= int(value) < 2**31
        ):
            return False
        if data_type == "double":
            try:
                if set(value) - set("0123456789+-.eE ") or not math.isfinite(
                    float(value)
                ):
                    return False
            except ValueError:
                return False
    return len(fields) >= len(RECORD_SCHEMA)


def test_parsing_fuzzed_lines_matches_python_reference(spark):
    rng = random.Random(0)
    lines = []
    for _ in range(4000):
        text = line()
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            mutation = rng.choice(
                [*'0123456789,,..  eE+-x"\t', "", "", "999999", "e400"]
            )
            text = text[:position] + mutation + text[position + rng.randint(0, 1) :]
        lines.append(text)
    valid_lines = [text for text in lines if is_valid_flight_line(text)]
    invalid_lines = [text for text in lines if not is_valid_flight_line(text)]
    assert min(len(valid_lines), len(invalid_lines)) > 1000

    classified = sort_lines(make_lines_df(spark, lines), HEADER)
    assert_rows(
        classified.where("area = 'flights'").select(*RECORD_FIELDS),
        [record_of(text).values() for text in valid_lines],
    )
    assert_rows(
        classified.where("area = 'quarantine'").select("line"),
        [(text,) for text in invalid_lines],
    )


def test_strict_parse_validates_unselected_columns(spark):
    flights = parse_flights(
        make_lines_df(spark, [HEADER, line(), line(flight_number="zz")]),
        HEADER,
        strict=True,
    )
    with pytest.raises(Exception, match="malformed line in a.csv"):
        flights.select("origin").count()
    assert (
        parse_flights(
            make_lines_df(spark, [HEADER, line()]), HEADER, strict=True
        ).count()
        == 1
    )


def test_file_stats_count_every_line(spark):
    file_stats = compute_file_stats(
        make_lines_df(spark, [HEADER, line(), "cut", "cut", HEADER, line()]), HEADER
    )
    assert rows(file_stats) == [("a.csv", 6, 2, 2, "cut")]


def test_header_is_first_line_of_first_non_empty_file(spark, tmp_path):
    files = {
        "a.csv": [],
        "b [1]+%20é.csv": ["first", "", "second"],
        "c.csv": ["a much longer line"] * 50,
    }
    lines = read_lines(spark, write_extracts(tmp_path, files))
    assert read_folder_header(spark, str(tmp_path)) == "first"
    assert_rows(
        lines, [(name, text) for name, texts in files.items() for text in texts]
    )


def test_directory_of_part_files_is_read_as_one_extract(spark, tmp_path):
    files = {
        "b.csv/part-00001": ["second"],
        "b.csv/part-00000": ["first"],
        "b.csv.old.csv": ["other"],
    }
    lines = read_lines(spark, write_extracts(tmp_path, files))
    assert read_folder_header(spark, str(tmp_path)) == "first"
    assert_rows(
        lines, [("b.csv", "first"), ("b.csv", "second"), ("b.csv.old.csv", "other")]
    )


@pytest.mark.parametrize(
    ("chosen", "names"),
    [
        ("", ["feb/x.csv", "jan 1/x.csv", "jan 1/y.txt"]),
        ("/*/x.csv", ["feb/x.csv", "jan 1/x.csv"]),
        ("/jan 1/", ["x.csv", "y.txt"]),
        ("/jan 1/y.txt", ["y.txt"]),
        ("/feb/x.csv", ["x.csv"]),
    ],
)
def test_extract_name_is_relative_to_input_path(spark, tmp_path, chosen, names):
    input_dir = write_extracts(
        tmp_path / "in é",
        dict.fromkeys(["feb/x.csv/part-0", "jan 1/x.csv", "jan 1/y.txt"], ["a"]),
    )
    assert_rows(read_lines(spark, input_dir + chosen), [(name, "a") for name in names])


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, tmp_path):
    texts = [HEADER, line(), f"\ufeff{HEADER}"]
    input_dir = write_extracts(tmp_path, {"a.csv": [f"\ufeff{HEADER}", *texts[1:]]})
    assert read_folder_header(spark, input_dir) == HEADER
    for lines in (read_lines(spark, input_dir), make_lines_df(spark, texts)):
        assert rows(compute_file_stats(lines, HEADER)) == [
            ("a.csv", 3, 1, 1, f"\ufeff{HEADER}")
        ]


def test_empty_directory_has_no_header(spark, tmp_path):
    assert read_folder_header(spark, str(tmp_path)) is None
