"""Standard reports. Each is one DataFrame of numbered sections, with ``position`` giving the row order in a section."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import NOTABLE_DELAY, is_delayed, is_on_time, speed
from flightlag.functions.moments import pearson
from flightlag.operators.breakdowns import Breakdowns
from flightlag.operators.delays import (
    carriers_by_delay_share,
    delay_hours,
    delay_hours_aggregates,
    delay_pct,
    delay_share_aggregates,
)
from flightlag.operators.profiles import Profile
from flightlag.operators.ranking import ascending_order, top_k
from flightlag.operators.speed import compute_speed_by_aircraft
from flightlag.operators.traffic import take_first_weekdays
from flightlag.operators.windows import with_row_index
from flightlag.session import map_concurrently
from flightlag.storage.scratch import SizedTable

# All flight columns used by the reports.
REPORT_FIELDS = (
    "day_of_week",
    "carrier",
    "tail_number",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "sched_elapsed",
    "distance",
)

TRAFFIC_SCHEMA = "section_no int, position int, item string, flights bigint"
SUMMARY_SCHEMA = "section_no int, position int, item string, value double"
RANKINGS_SCHEMA = f"{SUMMARY_SCHEMA}, total_flights bigint"

SUMMARY_SECTIONS = {
    1: "flights",
    2: "busiest origins: flights",
    3: "busiest destinations: flights",
    4: "first aircraft by tail number: mean speed",
    5: "first aircraft by tail number: standard deviation of speed",
    6: "correlation of distance and speed",
    7: "correlation of arrival and departure delay",
    8: "weekdays: flights",
    9: "weekdays: total hours of departure delay",
    10: "percentage of flights that left over 20 minutes late",
    11: "carriers with most of those flights: their percentage of them",
}

# Placeholders: {arrival} is the arrival metric column and {punctual} is its ``get_on_time_value``.
RANKINGS_SECTIONS = {
    1: "flights",
    2: "busiest origins: flights",
    3: "busiest destinations: flights",
    4: "every origin: mean dep_delay",
    5: "every origin: mean {arrival}",
    6: "flights with dep_delay over 20",
    7: "flights with {arrival} over 20",
    8: "those two counts added",
    9: "flights with both over 20",
    10: "flights with dep_delay of 0 and {arrival} of {punctual}",
    11: "origins with most total dep_delay: flights over 0",
    12: "destinations with most total {arrival}: flights over 0",
    13: "origins with most total dep_delay: flights at 0",
    14: "destinations with most total {arrival}: flights at 0",
    15: "aircraft with the highest mean dep_delay",
    16: "aircraft with the lowest mean dep_delay",
    17: "aircraft with the highest mean {arrival}",
    18: "aircraft with the lowest mean {arrival}",
}


def build_traffic_report(flights: DataFrame, airports: int = 5) -> DataFrame:
    """Build the traffic report: flight count (section 1) and busiest origins and destinations (2, 3).

    Actual times are not required, so this also works on schedule data.
    """
    return _union_by_name(
        _build_scalar_sections(flights, {1: F.count("*")}, "bigint"),
        _unpivot_to_sections(
            Profile.of(flights, "origin").busiest(airports),
            "origin",
            {2: "flights"},
            "bigint",
        ),
        _unpivot_to_sections(
            Profile.of(flights, "dest").busiest(airports),
            "dest",
            {3: "flights"},
            "bigint",
        ),
    ).withColumnRenamed("value", "flights")


def summary_report(
    flights: DataFrame, airports: int = 5, aircraft: int = 5, carriers: int = 10
) -> DataFrame:
    """Build the report of traffic, speed, correlation, weekday and carrier metrics (see ``SUMMARY_SECTIONS``).

    Runs three column-pruned scans of the flights: one for global metrics, one for aircraft, and one
    shared by airports, weekdays and carriers.
    """
    keys = ["origin", "dest", "day_of_week", "carrier"]
    breakdowns = Breakdowns.of(
        flights,
        keys,
        Profile.aggregates() | delay_hours_aggregates() | delay_share_aggregates(),
    )
    scalar_metrics = {
        1: F.count("*"),
        6: pearson("distance", "speed"),
        7: pearson("arr_delay", "dep_delay"),
        10: delay_pct(),
    }
    first_aircraft = top_k(
        compute_speed_by_aircraft(flights), ascending_order("tail_number"), aircraft
    )
    return _union_by_name(
        _build_scalar_sections(flights.withColumn("speed", speed()), scalar_metrics),
        _unpivot_to_sections(
            Profile.of(breakdowns, "origin").busiest(airports), "origin", {2: "flights"}
        ),
        _unpivot_to_sections(
            Profile.of(breakdowns, "dest").busiest(airports), "dest", {3: "flights"}
        ),
        _unpivot_to_sections(
            first_aircraft, "tail_number", {4: "avg_speed", 5: "speed_stddev"}
        ),
        _unpivot_to_sections(
            take_first_weekdays(delay_hours(breakdowns)),
            "day_of_week",
            {8: "flights", 9: "total_delay_hours"},
        ),
        _unpivot_to_sections(
            carriers_by_delay_share(breakdowns, k=carriers),
            "carrier",
            {11: "share_pct"},
        ),
    )


def rankings_report(
    flights: DataFrame, arrival: str = "sched_elapsed", airports: int = 5, k: int = 3
) -> DataFrame:
    """Build the report of airport and aircraft means, counts and rankings (see ``RANKINGS_SECTIONS``).

    The departure metric is ``dep_delay``. ``arrival`` names the arrival metric column: the scheduled
    duration by default, or ``arr_delay`` for the actual arrival delay. In sections 11 to 14,
    ``total_flights`` is the airport's total flight count.

    Scans the flights twice: once for aircraft and once for airports. Global counts are rolled up from airport counts.
    """
    dep_delayed = is_delayed("dep_delay")
    arr_delayed = is_delayed(arrival)
    count_aggs = {
        "flights": F.count("*"),
        "dep_over": F.count_if(dep_delayed),
        "arr_over": F.count_if(arr_delayed),
        "both_over": F.count_if(dep_delayed & arr_delayed),
        "punctual": F.count_if(
            is_on_time("dep_delay") & (F.col(arrival) == get_on_time_value(arrival))
        ),
    }
    breakdowns, aircraft_profile = map_concurrently(
        flights.sparkSession,
        lambda materialize: materialize(),
        [
            lambda: Breakdowns.of(
                flights,
                ["origin", "dest"],
                Profile.aggregates("dep_delay", arrival) | count_aggs,
            ),
            Profile.of(flights, "tail_number", "dep_delay", arrival).stored,
        ],
    )
    origin_profile = Profile.of(breakdowns, "origin", "dep_delay", arrival)
    dest_profile = Profile.of(breakdowns, "dest", arrival)
    totals = {name: F.coalesce(F.sum(name), F.lit(0)) for name in count_aggs}
    scalar_metrics = {
        1: totals["flights"],
        6: totals["dep_over"],
        7: totals["arr_over"],
        8: totals["dep_over"] + totals["arr_over"],
        9: totals["both_over"],
        10: totals["punctual"],
    }
    all_origins = with_row_index(
        SizedTable.measure(origin_profile.table), [], ascending_order("origin"), "index"
    )
    all_origins = all_origins.withColumn("position", (F.col("index") + 1).cast("int"))
    worst_origins = origin_profile.largest_total("dep_delay", k)
    worst_dests = dest_profile.largest_total(arrival, k)
    return _union_by_name(
        _build_scalar_sections(breakdowns.by("origin", count_aggs), scalar_metrics),
        _unpivot_to_sections(
            origin_profile.busiest(airports), "origin", {2: "flights"}
        ),
        _unpivot_to_sections(dest_profile.busiest(airports), "dest", {3: "flights"}),
        _unpivot_to_sections(
            all_origins, "origin", {4: "dep_delay_mean", 5: f"{arrival}_mean"}
        ),
        _unpivot_to_sections(
            worst_origins,
            "origin",
            {11: "delayed_flights", 13: "on_time_flights"},
            keep=["total_flights"],
        ),
        _unpivot_to_sections(
            worst_dests,
            "dest",
            {12: "delayed_flights", 14: "on_time_flights"},
            keep=["total_flights"],
        ),
        _unpivot_to_sections(
            aircraft_profile.highest_mean("dep_delay", k),
            "tail_number",
            {15: "minutes"},
        ),
        _unpivot_to_sections(
            aircraft_profile.lowest_mean("dep_delay", k), "tail_number", {16: "minutes"}
        ),
        _unpivot_to_sections(
            aircraft_profile.highest_mean(arrival, k), "tail_number", {17: "minutes"}
        ),
        _unpivot_to_sections(
            aircraft_profile.lowest_mean(arrival, k), "tail_number", {18: "minutes"}
        ),
    )


def get_on_time_value(arrival: str) -> int:
    """Return the arrival metric value that section 10 matches: zero delay, or a 20-minute scheduled duration."""
    return 0 if arrival == "arr_delay" else int(NOTABLE_DELAY)


def format_report(
    report: DataFrame, sections: dict[int, str], **title_params: object
) -> DataFrame:
    """Add section titles to a report and sort it by section number and position."""
    titles = F.lit(
        [title.format(**title_params) for _, title in sorted(sections.items())]
    )
    other_columns = [name for name in report.columns if name != "section_no"]
    titled_report = report.select(
        "section_no",
        F.element_at(titles, F.col("section_no")).alias("section"),
        *other_columns,
    )
    return titled_report.orderBy("section_no", "position")


def _unpivot_to_sections(
    df: DataFrame,
    item_expr: str,
    section_columns: dict[int, str],
    value_type: str = "double",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each column in ``section_columns`` into its own section. ``df`` must have a ``position`` column."""
    stack_args = ", ".join(
        f"{section_no}, {value_type}({column})"
        for section_no, column in section_columns.items()
    )
    stacked = df.selectExpr(
        f"stack({len(section_columns)}, {stack_args}) AS (section_no, value)",
        "position",
        f"string({item_expr}) AS item",
        *keep,
    )
    return stacked.select("section_no", "position", "item", "value", *keep)


def _build_scalar_sections(
    flights: DataFrame, aggregates: dict[int, Column], value_type: str = "double"
) -> DataFrame:
    """Build single-value sections from one global aggregation."""
    aliases = {section_no: f"figure_{section_no}" for section_no in aggregates}
    metrics = flights.agg(
        F.lit(1).alias("position"),
        *(aggregates[section_no].alias(name) for section_no, name in aliases.items()),
    )
    return _unpivot_to_sections(metrics, "NULL", aliases, value_type)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
