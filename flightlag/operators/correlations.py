"""Pearson and Spearman correlations between flight measures."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import speed
from flightlag.functions.moments import pearson
from flightlag.operators.lookups import join_lookup
from flightlag.operators.windows import with_running_totals
from flightlag.session import create_small_dataframe
from flightlag.storage.scratch import SizedTable, checkpoint

MEASURES = ("arr_delay", "dep_delay", "distance", "sched_elapsed", "speed")
HEADLINE_PAIRS = {
    "distance_speed": ("distance", "speed"),
    "arr_dep_delay": ("arr_delay", "dep_delay"),
}


def pearson_matrix(flights: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the Pearson correlation for every pair of measures in one pass, excluding nulls pairwise."""
    pairs = list(combinations(sorted(measures), 2))
    results = _explode_measure_pairs(flights, pairs).groupBy("pair_no")
    results = results.agg(
        F.count("*").alias("pairs"), pearson("x", "y").alias("correlation")
    )
    return _join_pair_names(results, pairs, "measure_a string, measure_b string")


def spearman(
    flights: DataFrame, pairs: Mapping[str, tuple[str, str]] = HEADLINE_PAIRS
) -> DataFrame:
    """Compute the exact Spearman correlation for each named pair of measures, using average ranks for ties.

    Flights are counted per combination of the two values, and only distinct values are ranked. This
    avoids skew from frequent values, such as a delay of 0.
    """
    joint_counts = checkpoint(
        _explode_measure_pairs(flights, list(pairs.values()))
        .groupBy("pair_no", "x", "y")
        .count()
    )
    ranks = _compute_centred_ranks(joint_counts)
    for axis in ("x", "y"):
        axis_ranks = ranks.rows.where(f"axis = '{axis}'").selectExpr(
            "pair_no", f"value AS {axis}", f"rank AS {axis}_rank"
        )
        joint_counts = join_lookup(
            joint_counts, ranks.derive(axis_ranks), ["pair_no", axis], "inner"
        )
    denominator = "sqrt(sum(count * x_rank * x_rank) * sum(count * y_rank * y_rank))"
    results = joint_counts.groupBy("pair_no").agg(
        F.sum("count").alias("pairs"),
        F.expr(
            f"try_divide(sum(count * x_rank * y_rank), {denominator}) AS correlation"
        ),
    )
    return _join_pair_names(results, [(name,) for name in pairs], "pair string")


def _explode_measure_pairs(
    flights: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one (pair_no, x, y) row per flight and pair where both measures are non-null."""
    stack_args = ", ".join(
        f"{pair_no}, double({x}), double({y})" for pair_no, (x, y) in enumerate(pairs)
    )
    stacked = flights.withColumn("speed", speed()).selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair_no, x, y)"
    )
    return stacked.where("x IS NOT NULL AND y IS NOT NULL")


def _compute_centred_ranks(joint_counts: DataFrame) -> SizedTable:
    """Compute each value's average rank minus the overall mean rank. This is exactly 0 for a constant measure."""
    counts = SizedTable.store(
        joint_counts.unpivot(["pair_no", "count"], ["x", "y"], "axis", "value")
        .groupBy("pair_no", "axis", "value")
        .agg(F.sum("count").alias("n"))
    )
    ranks = with_running_totals(counts, ["pair_no", "axis"], ["value"], ["n"])
    return counts.derive(
        ranks.selectExpr(
            "pair_no", "axis", "value", "n_before + (n - n_total) / 2 AS rank"
        )
    )


def _join_pair_names(
    results: DataFrame, names: Sequence[tuple[str, ...]], name_schema: str
) -> DataFrame:
    """Replace ``pair_no`` with the pair names, including pairs that have no observations."""
    indexed_names = [(pair_no, *name) for pair_no, name in enumerate(names)]
    all_pairs = create_small_dataframe(
        results.sparkSession, indexed_names, f"pair_no int, {name_schema}"
    )
    return (
        all_pairs.join(results, "pair_no", "left").drop("pair_no").fillna({"pairs": 0})
    )
