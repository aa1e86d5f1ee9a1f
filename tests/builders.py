"""Test data builders. All flights, airports and malformed lines in this module are synthetic."""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightlag import schema

HEADER = ",".join(schema.RECORD_FIELDS)
MONTH_START = datetime(2025, 7, 1, tzinfo=timezone.utc)

TABLE_SCHEMAS = {
    "flights": schema.FLIGHTS_SCHEMA,
    "flight_feed": schema.FEED_SCHEMA,
    "flight_schedule": schema.SCHEDULE_SCHEMA,
    "flight_lines": schema.LINES_SCHEMA,
}

# Covers both sides of the 20 and 40 minute thresholds, tied ranks, single-flight aircraft, a carrier
# with no delays, and durations of 0 and 20.
SAMPLE_LINES = [
    "1,1,XA,N1,101,1,AAA,2,BBB,800,800,0,900,900,0,60,300",
    "1,1,XA,N1,102,2,BBB,1,AAA,1000,1020,20,1100,1125,25,60,500",
    "2,2,XA,N2,103,1,AAA,3,CCC,900,921,21,1100,1120,20,120,800",
    "2,2,XB,N2,201,3,CCC,1,AAA,1300,1340,40,1500,1535,35,120,800",
    "3,3,XB,N3,202,1,AAA,2,BBB,1700,1741,41,1830,1920,50,90,450",
    "31,7,XB,N3,203,2,BBB,4,DDD,2300,2342,42,30,110,40,90,750",
    "7,7,XC,N4,301,4,DDD,3,CCC,600,600,0,620,625,5,20,60",
    "7,7,XC,N5,302,3,CCC,2,BBB,700,700,0,700,700,0,0,100",
]

_PYTHON_TYPES = {"int": int, "double": float, "string": str}


def record_of(line):
    """Parse a well-formed CSV line into a dict of its 17 fields."""
    return {
        field.name: _PYTHON_TYPES[field.dataType.simpleString()](raw_value)
        for field, raw_value in zip(schema.RECORD_SCHEMA, line.split(","))
    }


def make_flight(**changes):
    """Build a default on-time flight record with the given field overrides."""
    return record_of(SAMPLE_LINES[0]) | changes


def line(**changes):
    """Build the CSV line for a default flight with the given raw field overrides."""
    return ",".join(
        (dict(zip(schema.RECORD_FIELDS, SAMPLE_LINES[0].split(","))) | changes).values()
    )


def make_message(message_id, flight_id, revision=0, **changes):
    """Build a feed message, by default received two hours after the scheduled departure."""
    timestamps = {
        "sched_dep_at": MONTH_START,
        "received_at": MONTH_START + timedelta(hours=2),
    }
    return (
        make_flight(
            message_id=message_id, flight_id=flight_id, revision=revision, **timestamps
        )
        | changes
    )


def assign_ids(records, id_column="flight_id"):
    """Assign sequential IDs starting at 1, preserving any existing IDs."""
    return [
        {id_column: record_id} | record for record_id, record in enumerate(records, 1)
    ]


def make_arrow_table(records, table_schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(table_schema))


def make_flights_df(spark, records):
    return spark.createDataFrame(
        make_arrow_table(assign_ids(records), schema.FLIGHTS_SCHEMA)
    )


def make_feed_df(spark, messages):
    return spark.createDataFrame(make_arrow_table(messages, schema.FEED_SCHEMA))


def make_schedule_df(spark, records):
    return spark.createDataFrame(
        make_arrow_table(assign_ids(records, "schedule_id"), schema.SCHEDULE_SCHEMA)
    )


def write_tables(data_dir, **records_by_table):
    """Write all four tables to a directory and return its path. Omitted tables are written empty.

    Each table is split round-robin across three files so that queries have to merge partial results.
    """
    for name, table_schema in TABLE_SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(records_by_table.get(name, [])[part::3], table_schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(data_dir)


def write_extracts(output_dir, lines_by_file):
    for name, lines in lines_by_file.items():
        path = Path(output_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(output_dir)


def make_edge_case_records(count, seed, null_rate=0.04):
    """Generate flights with ties, nulls, near-identical codes and invalid values. About a third share one aircraft."""
    rng = random.Random(seed)
    airports = ["AAA"] * 5 + [
        "BBB",
        "BBB",
        "CCC",
        "DDD",
        "aaa",
        "AAA ",
        '"AAA"',
        "",
        "Ａ",
        "\U0001d400",
    ]
    delays = [0.0] * 8 + [
        -5.0,
        0.5,
        7.0,
        20.0,
        20.5,
        21.0,
        30.0,
        40.0,
        41.0,
        90.0,
        90.0,
        1500.0,
    ]
    hhmm_times = [
        *range(0, 2400, 215),
        905,
        905.25,
        905.75,
        2400,
        2400.5,
        9999,
        -0.5,
        -30,
    ]
    choices = {
        "day_of_month": [1, 1, 1, 2, 2, 21, 22, 31, 0, 32],
        "day_of_week": [1, 2, 3, 4, 5, 6, 7] * 3 + [0, 10],
        "carrier": ["XA"] * 12
        + ["XB"] * 6
        + ["xa", "XA ", "", *(f"Y{n}" for n in range(8))],
        "tail_number": ["N1"] * 5
        + ["N2", "N2", "N3", "N4", "N5", "N6", "n1", "", "N7~dégivrage 整備"],
        "origin": airports,
        "dest": [*airports, "ZZZ"],
        "sched_dep_time": [float(hhmm) for hhmm in hhmm_times],
        "sched_arr_time": [float(hhmm) for hhmm in hhmm_times],
        "dep_delay": delays,
        "arr_delay": delays,
        "sched_elapsed": [60.0, 70.0, 90.5, 120.0] * 6 + [20.0, 0.0, -30.0],
        "distance": [300, 450, 500, 800] * 12 + [0, 80_000],
    }
    records = []
    for _ in range(count):
        record = make_flight(
            **{name: rng.choice(values) for name, values in choices.items()}
        )
        records.append(
            {
                name: None if rng.random() < null_rate else value
                for name, value in record.items()
            }
        )
    return records


def make_edge_case_tables():
    """Build all four tables with duplicate rows, redelivered messages, conflicting revisions and malformed lines."""
    rng = random.Random(1)
    flights = make_edge_case_records(900, seed=2)
    flights += [
        *flights[:40],
        *[flights[0]] * 30,
        *[dict.fromkeys(schema.RECORD_FIELDS)] * 2,
    ]
    flights += [
        make_flight(
            tail_number="STEADY",
            carrier="ST",
            origin="STD",
            sched_elapsed=70.0,
            distance=101,
        )
    ] * 25
    flights += [
        make_flight(
            tail_number="NEVER",
            carrier="NV",
            origin="NVR",
            dep_delay=None,
            arr_delay=None,
            distance=None,
        )
    ]

    feed = []
    for message_id, record in enumerate(make_edge_case_records(300, seed=3)):
        sched_dep_at = MONTH_START + timedelta(
            minutes=rng.choice([0, 59, 60, 61, 3000])
        )
        received_at = sched_dep_at + timedelta(
            hours=rng.choice([2, 2, 2, 24, 90]), seconds=rng.choice([0, 1])
        )
        timestamps = {
            "sched_dep_at": sched_dep_at if rng.random() > 0.05 else None,
            "received_at": received_at,
        }
        feed.append(
            make_message(
                message_id,
                rng.randrange(950, 1100),
                rng.choice([0, 0, 0, 1, 3]),
                **record,
                **timestamps,
            )
        )
    feed += [*feed[:30], *[feed[1]] * 100]
    rng.shuffle(feed)

    schedule = assign_ids(
        [
            *make_edge_case_records(200, seed=4),
            make_flight(carrier="NEW"),
            make_flight(origin="ZZZ"),
        ],
        "schedule_id",
    )

    well_formed = [
        ",".join(map(str, record.values()))
        for record in make_edge_case_records(400, seed=5, null_rate=0)
    ]
    malformed = [
        "",
        "1,2,3",
        HEADER.upper(),
        line(dep_delay=""),
        line(distance="3.0"),
        line(flight_number="9" * 11),
    ]
    lines_by_file = {
        "b.csv": [
            HEADER,
            *well_formed[:150],
            HEADER,
            *well_formed[:20],
            line(arr_delay=" 1e1 ") + ",extra",
        ],
        "a month+1.csv": [HEADER, *well_formed[150:], *malformed, *malformed[:2]],
        "empty.csv": [HEADER],
        "junk.csv": ["", line(sched_elapsed="1e999")],
    }
    lines = [
        {"file_name": name, "line": text}
        for name, texts in lines_by_file.items()
        for text in texts
    ]
    return {
        "flights": assign_ids(flights),
        "flight_feed": feed,
        "flight_schedule": [*schedule, *schedule[:15]],
        "flight_lines": assign_ids(lines, "line_id")[::-1],
    }
