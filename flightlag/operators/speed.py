"""Scheduled speed of flights and aircraft."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import has_tail_number, speed
from flightlag.functions.moments import population_stddev
from flightlag.operators.lookups import join_lookup
from flightlag.storage.scratch import SizedTable

# If nine of ten speeds are equal, the tenth has |z| of exactly 3. Floating-point error must not make it an outlier.
_FLOAT_TOLERANCE = 1e-12


def compute_speed_by_aircraft(flights: DataFrame) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of speed per aircraft. Supports streaming."""
    return (
        flights.withColumn("speed", speed())
        .groupBy("tail_number")
        .agg(
            F.count("*").alias("flights"),
            F.count("speed").alias("measured"),
            F.avg("speed").alias("avg_speed"),
            population_stddev("speed").alias("speed_stddev"),
        )
    )


def find_speed_outliers(flights: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Find flights whose speed is more than ``z_threshold`` standard deviations from their aircraft's mean.

    The statistics are aggregated and joined back because a window would put all of an aircraft's flights
    in one task. Only aircraft whose minimum or maximum speed is an outlier are included in the join.
    """

    def is_outlier(column: str) -> Column:
        return F.abs(F.col(column) - F.col("avg_speed")) > (
            z_threshold + _FLOAT_TOLERANCE
        ) * F.col("speed_stddev")

    speeds = flights.select("flight_id", "tail_number", speed().alias("speed"))
    speeds = speeds.where(has_tail_number() & F.col("speed").isNotNull())
    aircraft_with_outliers = (
        speeds.groupBy("tail_number")
        .agg(
            F.avg("speed").alias("avg_speed"),
            population_stddev("speed").alias("speed_stddev"),
            F.min("speed").alias("slowest"),
            F.max("speed").alias("fastest"),
        )
        .where(
            (F.col("speed_stddev") > 0)
            & (is_outlier("slowest") | is_outlier("fastest"))
        )
        .drop("slowest", "fastest")
    )
    return (
        join_lookup(
            speeds, SizedTable.store(aircraft_with_outliers), ["tail_number"], "inner"
        )
        .where(is_outlier("speed"))
        .withColumn(
            "z_score", (F.col("speed") - F.col("avg_speed")) / F.col("speed_stddev")
        )
    )
