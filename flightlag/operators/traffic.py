"""Flight and aircraft counts by weekday and airport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import DAYS_IN_WEEK
from flightlag.operators.ranking import ascending_order, top_k
from flightlag.session import temporary_defaults
from flightlag.storage.scratch import checkpoint

# Each HyperLogLog sketch has 2**13 registers, for a standard error of about 1.1%.
SKETCH_PRECISION = 13

# By default a task falls back to sort-based aggregation above 128 sketches. 8192 sketches use at most 64 MB.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}


def take_first_weekdays(
    by_weekday: DataFrame, num_days: int = DAYS_IN_WEEK
) -> DataFrame:
    """Return the first ``num_days`` rows (seven by default) in ascending ``day_of_week`` order."""
    return top_k(by_weekday, ascending_order("day_of_week"), num_days)


def count_distinct_aircraft(flights: DataFrame, key: str) -> DataFrame:
    """Return the flight count and exact distinct tail number count for each value of ``key``.

    Spark first groups by both key and tail number, so even a low-cardinality key uses the whole cluster.
    """
    return flights.groupBy(key).agg(
        F.count("*").alias("flights"), F.count_distinct("tail_number").alias("planes")
    )


def estimate_aircraft_by_origin(
    flights: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate distinct aircraft per origin and weekday, plus a per-origin rollup row with a null weekday.

    Only HyperLogLog sketches are shuffled. Each origin's rollup is the union of its weekday sketches.
    """
    # Hash the tail number because sketches ignore empty strings.
    tail_number_hash = F.when(
        F.col("tail_number").isNotNull(), F.xxhash64("tail_number")
    )
    with temporary_defaults(flights.sparkSession, _SKETCH_AGGREGATION_SETTINGS):
        by_weekday = checkpoint(
            flights.where("origin IS NOT NULL AND day_of_week IS NOT NULL")
            .groupBy("origin", "day_of_week")
            .agg(
                F.count("*").alias("flights"),
                F.hll_sketch_agg(tail_number_hash, precision).alias("sketch"),
            )
        )
    with_rollup = (
        by_weekday.withColumn(
            "day_of_week", F.explode(F.array("day_of_week", F.lit(None)))
        )
        .groupBy("origin", "day_of_week")
        .agg(
            F.sum("flights").alias("flights"), F.hll_union_agg("sketch").alias("sketch")
        )
    )
    # An unmerged sketch's estimate depends on insertion order. Union each sketch with itself
    # so that the estimate depends only on the set of aircraft.
    return with_rollup.withColumn(
        "planes", F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    ).drop("sketch")
