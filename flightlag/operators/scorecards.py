"""Airport, carrier, aircraft and route scorecards, each computed in a single scan of the flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlag.functions.measures import (
    ANY_DELAY,
    NOTABLE_DELAY,
    is_delayed,
    is_on_time,
    percent,
    speed,
)
from flightlag.functions.moments import pearson
from flightlag.operators.delays import delay_pct, pct_of_total
from flightlag.operators.ranking import rank_groups
from flightlag.session import reduced_coalesce_size
from flightlag.storage.scratch import checkpoint


def score_airports(flights: DataFrame) -> DataFrame:
    """Compute traffic, delay and on-time metrics for each airport's departures and arrivals.

    A flight's origin and destination each unpivot to a delay row and an aircraft row. Map-side aggregation
    then reduces delays to two rows per airport per task, instead of shuffling them for every aircraft.
    """
    unpivoted = flights.selectExpr(
        """stack(4,
            origin, true, dep_delay, NULL,
            dest, false, arr_delay, NULL,
            origin, NULL, NULL, tail_number,
            dest, NULL, NULL, tail_number) AS (airport, leaving, delay, tail_number)"""
    ).where(F.col("airport").isNotNull())
    preaggregated = unpivoted.groupBy("leaving", "airport", "tail_number").agg(
        F.count("leaving").alias("movements"),
        F.avg("delay").alias("avg_delay"),
        F.count_if(is_delayed("delay", ANY_DELAY)).alias("delayed"),
        F.count_if(is_on_time("delay")).alias("on_time"),
    )

    def build_direction_aggs(
        direction_filter: Column, count_alias: str, prefix: str
    ) -> list[Column]:
        def pivot_metric(name: str) -> Column:
            return F.max(F.when(direction_filter, F.col(name)))

        return [
            F.coalesce(pivot_metric("movements"), F.lit(0)).alias(count_alias),
            pivot_metric("avg_delay").alias(f"avg_{prefix}_delay"),
            F.coalesce(pivot_metric("delayed"), F.lit(0)).alias(f"{prefix}_delayed"),
            F.coalesce(pivot_metric("on_time"), F.lit(0)).alias(f"{prefix}_on_time"),
        ]

    airport_stats = preaggregated.groupBy("airport").agg(
        *build_direction_aggs(F.col("leaving"), "departures", "dep"),
        *build_direction_aggs(~F.col("leaving"), "arrivals", "arr"),
        F.count("tail_number").alias("planes"),
        F.sum("movements").alias("movements"),
    )
    # Aircraft rows compress very well, so a default-sized partition would hold several times more groups than usual.
    with reduced_coalesce_size(flights.sparkSession, factor=4):
        return rank_groups(airport_stats, traffic_rank="movements").drop("movements")


def score_carriers(flights: DataFrame, threshold: float = NOTABLE_DELAY) -> DataFrame:
    """Compute each carrier's size, delay rate, share of all delayed flights, mean speed and delay correlation."""
    carrier_stats = checkpoint(
        flights.groupBy("carrier").agg(
            F.count("*").alias("flights"),
            F.count_distinct("tail_number").alias("planes"),
            F.count_distinct("origin", "dest").alias("routes"),
            F.count_if(is_delayed(threshold=threshold)).alias("delayed_flights"),
            delay_pct(threshold).alias("delay_pct"),
            F.avg(speed()).alias("avg_speed"),
            pearson("arr_delay", "dep_delay").alias("delay_corr"),
        )
    )
    return carrier_stats.select(
        "carrier",
        "flights",
        "planes",
        "routes",
        "delayed_flights",
        "delay_pct",
        pct_of_total(carrier_stats, "delayed_flights").alias("share_pct"),
        "avg_speed",
        "delay_corr",
    )


def score_aircraft(flights: DataFrame) -> DataFrame:
    """Compute each aircraft's mean delays and duration, and its ranks by departure and arrival delay."""
    aircraft_stats = flights.groupBy("tail_number").agg(
        F.count("*").alias("flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.avg("sched_elapsed").alias("avg_elapsed"),
    )
    return rank_groups(
        aircraft_stats, dep_delay_rank="avg_dep_delay", arr_delay_rank="avg_arr_delay"
    )


def score_routes(flights: DataFrame, threshold: float = NOTABLE_DELAY) -> DataFrame:
    """Compute traffic, delay rate, mean speed and minutes recovered in flight for each directed route."""
    route_stats = (
        flights.where("origin IS NOT NULL AND dest IS NOT NULL")
        .groupBy("origin", "dest")
        .agg(
            F.count("*").alias("flights"),
            F.count_distinct("carrier").alias("carriers"),
            delay_pct(threshold).alias("delay_pct"),
            F.avg(speed()).alias("avg_speed"),
            F.avg(F.col("dep_delay") - F.col("arr_delay")).alias("avg_recovered"),
        )
    )
    # Each window partition has only one row per destination, regardless of the origin's flight count.
    origin_total = F.sum("flights").over(Window.partitionBy("origin"))
    return route_stats.withColumn(
        "origin_share_pct", percent(F.col("flights"), origin_total)
    )
