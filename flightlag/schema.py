"""Schemas for the flight record and the tables that contain it."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 17 fields of a flight record, in CSV column order. Times use hhmm format, delays and durations are in minutes,
# distances are in miles, and day_of_week 1 is Monday.
RECORD_SCHEMA = StructType(
    [
        StructField("day_of_month", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("carrier", StringType()),
        StructField("tail_number", StringType()),
        StructField("flight_number", IntegerType()),
        StructField("origin_id", StringType()),
        StructField("origin", StringType()),
        StructField("dest_id", StringType()),
        StructField("dest", StringType()),
        StructField("sched_dep_time", DoubleType()),
        StructField("dep_time", DoubleType()),
        StructField("dep_delay", DoubleType()),
        StructField("sched_arr_time", DoubleType()),
        StructField("arr_time", DoubleType()),
        StructField("arr_delay", DoubleType()),
        StructField("sched_elapsed", DoubleType()),
        StructField("distance", IntegerType()),
    ]
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())

# Fields that are only available after the flight has taken place.
OUTCOME_FIELDS = ("dep_time", "dep_delay", "arr_time", "arr_delay")

FLIGHTS_SCHEMA = StructType(
    [StructField("flight_id", LongType()), *RECORD_SCHEMA.fields]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("flight_id", LongType()),
        StructField("revision", IntegerType()),
        StructField("sched_dep_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *RECORD_SCHEMA.fields,
    ]
)

SCHEDULE_SCHEMA = StructType(
    [
        StructField("schedule_id", LongType()),
        *(field for field in RECORD_SCHEMA.fields if field.name not in OUTCOME_FIELDS),
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)
