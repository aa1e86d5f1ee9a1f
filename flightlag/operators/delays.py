"""Delay counts, rates and shares, by carrier, airport, aircraft and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlag.functions.measures import (
    ANY_DELAY,
    LONG_DELAY,
    NOTABLE_DELAY,
    clock_hour,
    has_tail_number,
    is_delayed,
    is_on_time,
    percent,
)
from flightlag.operators.breakdowns import Breakdowns, aggregate_by
from flightlag.operators.profiles import Profile
from flightlag.operators.ranking import (
    descending_order,
    rank_rows,
    top_k,
    top_k_per_group,
)


def count_delays(
    flights: DataFrame, arrival: str = "arr_delay", threshold: float = NOTABLE_DELAY
) -> DataFrame:
    """Return one row of flight counts: total, delayed at departure, arrival, either or both, and on time at both.

    ``arrival`` is the name of the column used as the arrival measure.
    """
    is_dep_delayed = is_delayed("dep_delay", threshold)
    is_arr_delayed = is_delayed(arrival, threshold)
    return flights.agg(
        F.count("*").alias("flights"),
        F.count_if(is_dep_delayed).alias("dep_delayed"),
        F.count_if(is_arr_delayed).alias("arr_delayed"),
        F.count_if(is_dep_delayed | is_arr_delayed).alias("delayed_either"),
        F.count_if(is_dep_delayed & is_arr_delayed).alias("delayed_both"),
        F.count_if(is_on_time("dep_delay") & is_on_time(arrival)).alias("on_time_both"),
    )


def delay_pct(threshold: float = NOTABLE_DELAY) -> Column:
    """Return an aggregate expression for the percentage of delayed departures. Null delays count as not delayed."""
    return percent(F.count_if(is_delayed(threshold=threshold)), F.count("*"))


def delay_hours(flights: DataFrame | Breakdowns, key: str = "day_of_week") -> DataFrame:
    """Compute the flight count and the mean and total departure delay in hours, grouped by ``key``."""
    return aggregate_by(flights, key, delay_hours_aggregates())


def delay_hours_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used by ``delay_hours``."""
    return {
        "flights": F.count("*"),
        "avg_delay_hours": F.avg("dep_delay") / 60,
        "total_delay_hours": F.sum("dep_delay") / 60,
    }


def rank_carriers_by_delay_rate(
    flights: DataFrame, threshold: float = NOTABLE_DELAY, k: int = 10
) -> DataFrame:
    """Return the top ``k`` carriers by the percentage of their own flights that were delayed."""
    rates = flights.groupBy("carrier").agg(
        F.count("*").alias("flights"),
        F.count_if(is_delayed(threshold=threshold)).alias("delayed_flights"),
        delay_pct(threshold).alias("delay_pct"),
    )
    return top_k(rates, descending_order("delay_pct", "carrier"), k)


def carriers_by_delay_share(
    flights: DataFrame | Breakdowns, threshold: float = NOTABLE_DELAY, k: int = 10
) -> DataFrame:
    """Return the top ``k`` carriers by share of all delayed flights, excluding carriers with no delays."""
    if isinstance(flights, DataFrame):
        # No other aggregation shares this scan, so it can be filtered to delayed flights.
        flights = flights.where(is_delayed(threshold=threshold))
    carrier_counts = aggregate_by(flights, "carrier", delay_share_aggregates(threshold))
    return rank_delay_shares(carrier_counts.where(F.col("delayed_flights") > 0), k)


def delay_share_aggregates(threshold: float = NOTABLE_DELAY) -> dict[str, Column]:
    """Return the aggregate expressions used by ``carriers_by_delay_share``."""
    return {"delayed_flights": F.count_if(is_delayed(threshold=threshold))}


def rank_delay_shares(carrier_counts: DataFrame, k: int = 10) -> DataFrame:
    """Rank (carrier, delayed_flights) counts. Shares are relative to all carriers, not just the top ``k``."""
    top_carriers = top_k(
        carrier_counts, descending_order("delayed_flights", "carrier"), k
    )
    return top_carriers.withColumn(
        "share_pct", pct_of_total(carrier_counts, "delayed_flights")
    )


def pct_of_total(df: DataFrame, col_name: str) -> Column:
    """Express a column as a percentage of its sum over ``df``."""
    return percent(F.col(col_name), df.agg(F.sum(col_name)).scalar())


def rank_carrier_shares_by_origin(
    flights: DataFrame, threshold: float = NOTABLE_DELAY, k: int = 10
) -> DataFrame:
    """Return the top ``k`` carriers at each origin by share of its delayed flights."""
    delay_counts = (
        flights.where(is_delayed(threshold=threshold))
        .groupBy("origin", "carrier")
        .agg(F.count("*").alias("delayed_flights"))
        # Each window partition has one row per carrier, regardless of the origin's flight count.
        .withColumn(
            "origin_total", F.sum("delayed_flights").over(Window.partitionBy("origin"))
        )
    )
    return top_k_per_group(
        delay_counts, ["origin"], descending_order("delayed_flights", "carrier"), k
    ).select(
        "origin",
        "position",
        "carrier",
        "delayed_flights",
        percent(F.col("delayed_flights"), F.col("origin_total")).alias("share_pct"),
    )


def rank_delayed_aircraft_by_carrier(
    flights: DataFrame, min_flights: int = 10, k: int = 3
) -> DataFrame:
    """Return each carrier's top ``k`` aircraft by mean departure delay, among those with at least ``min_flights``."""
    eligible_aircraft = (
        flights.where(
            has_tail_number() & F.expr("carrier IS NOT NULL AND dep_delay IS NOT NULL")
        )
        .groupBy("carrier", "tail_number")
        .agg(F.count("*").alias("flights"), F.avg("dep_delay").alias("avg_dep_delay"))
        .where(F.col("flights") >= min_flights)
    )
    most_delayed = top_k_per_group(
        eligible_aircraft,
        ["carrier"],
        descending_order("avg_dep_delay", "tail_number"),
        k,
    )
    return most_delayed.select(
        "carrier", "position", "tail_number", "flights", "avg_dep_delay"
    )


def count_delays_by_weekday_and_hour(flights: DataFrame) -> DataFrame:
    """Count flights exceeding each of the three delay thresholds, by weekday and scheduled departure hour."""
    return flights.groupBy(
        "day_of_week", clock_hour("sched_dep_time").alias("dep_hour")
    ).agg(
        F.count("*").alias("flights"),
        *(
            F.count_if(is_delayed(threshold=threshold)).alias(f"over_{threshold}")
            for threshold in (ANY_DELAY, NOTABLE_DELAY, LONG_DELAY)
        ),
        F.avg("dep_delay").alias("avg_dep_delay"),
    )


def build_delay_cube(flights: DataFrame, threshold: float = NOTABLE_DELAY) -> DataFrame:
    """Build a cube of flight counts and delays over carrier, origin and weekday.

    ``level`` is the grouping ID bitmask: 4, 2 and 1 mean that carrier, origin and weekday are rolled up.
    Pre-aggregating to the finest grain means that raw flights are aggregated once instead of eight times.
    """
    dimensions = ["carrier", "origin", "day_of_week"]
    pre_aggregated = flights.groupBy(*dimensions).agg(
        F.count("*").alias("flights"),
        F.count_if(is_delayed(threshold=threshold)).alias("delayed_flights"),
        F.sum("dep_delay").alias("minutes"),
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("flights").alias("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        (F.sum("minutes") / 60).alias("delay_hours"),
    )
    return totals.select(
        "level", *dimensions, "flights", "delayed_flights", "delay_hours"
    )


def rank_delayed_flights_at_top_origins(flights: DataFrame, k: int = 3) -> DataFrame:
    """Rank delayed flights by departure delay within each of the ``k`` origins with the highest total delay."""
    profile = Profile.of(
        flights.where(F.col("origin").isNotNull()), "origin", "dep_delay"
    )
    # Collect the k codes as literals so that the filter can be pushed down to the scan.
    top_origins = [
        row.origin
        for row in sorted(
            profile.largest_total("dep_delay", k).select("position", "origin").collect()
        )
    ]
    delayed_flights = flights.where(
        F.col("origin").isin(top_origins) & is_delayed(threshold=ANY_DELAY)
    ).select(
        "flight_id",
        F.array_position(F.lit(top_origins).cast("array<string>"), F.col("origin"))
        .cast("int")
        .alias("origin_position"),
        "origin",
        "dest",
        "carrier",
        "tail_number",
        "dep_delay",
    )
    return rank_rows(delayed_flights, "dep_delay", "delay_rank", keys=["origin"])
