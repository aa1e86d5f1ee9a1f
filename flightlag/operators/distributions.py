"""Delay distributions.

Each analysis counts flights per distinct value and then computes running totals. Delays and clock times
have low cardinality, so little data is shuffled, and unlike a quantile sketch the result is exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import LONG_DELAY, is_delayed, percent
from flightlag.operators.windows import with_running_totals
from flightlag.storage.scratch import SizedTable

SCHEDULE_MEASURES = ("sched_dep_time", "sched_arr_time", "sched_elapsed")


def compute_exceedance_curve(flights: DataFrame, key: str = "carrier") -> DataFrame:
    """Compute the count and percentage of each group's flights that exceed each of its distinct departure delays."""
    counts = flights.groupBy(key, F.col("dep_delay").alias("minutes")).agg(
        F.count("*").alias("flights")
    )
    cumulative_counts = with_running_totals(
        SizedTable.store(counts), [key], [F.desc_nulls_last("minutes")], ["flights"]
    )
    return cumulative_counts.where(F.col("minutes").isNotNull()).select(
        key,
        "minutes",
        F.col("flights").alias("flights_at"),
        F.col("flights_before").alias("flights_over"),
        percent(F.col("flights_before"), F.col("flights_total")).alias("over_pct"),
    )


def compute_delay_percentiles(
    flights: DataFrame, key: str = "origin", percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact departure delay percentiles per group, using the nearest-rank method."""
    counts = (
        flights.where(F.col("dep_delay").isNotNull())
        .groupBy(key, "dep_delay")
        .agg(F.count("*").alias("n"))
    )
    return (
        with_running_totals(SizedTable.store(counts), [key], ["dep_delay"], ["n"])
        .groupBy(key)
        .agg(
            F.sum("n").alias("measured"),
            *(
                F.expr(
                    f"min(dep_delay) FILTER (WHERE 100 * (n_before + n) >= {p} * n_total) AS p{p}"
                )
                for p in percentiles
            ),
            F.max("dep_delay").alias("max_delay"),
        )
    )


def count_delays_by_quantile(
    flights: DataFrame,
    features: Sequence[str] = SCHEDULE_MEASURES,
    num_bins: int = 10,
    threshold: float = LONG_DELAY,
) -> DataFrame:
    """Count flights and long delays in approximately equal-frequency bins of each feature.

    Flights with the same value are all assigned to the first bin that the value spans. If the value is
    frequent enough to fill later bins, it is also their upper edge and those bins are left empty.
    """
    counts = (
        flights.where(F.col("dep_delay").isNotNull())
        .unpivot("dep_delay", list(features), "feature", "value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_delayed(threshold=threshold)).alias("delayed"),
        )
    )
    return (
        with_running_totals(SizedTable.store(counts), ["feature"], ["value"], ["n"])
        .withColumn("own_bin", F.expr(f"int(n_before * {num_bins} DIV n_total) + 1"))
        .withColumn(
            "last_filled_bin", F.expr(f"int((n_before + n) * {num_bins} DIV n_total)")
        )
        .withColumn(
            "bin",
            F.explode(F.sequence("own_bin", F.greatest("own_bin", "last_filled_bin"))),
        )
        .groupBy("feature", "bin")
        .agg(
            F.max("value").alias("upper_edge"),
            F.expr("sum(if(bin = own_bin, n, 0)) AS flights"),
            F.expr("sum(if(bin = own_bin, delayed, 0)) AS delayed_flights"),
        )
    )
