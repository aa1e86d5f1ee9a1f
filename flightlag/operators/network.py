"""Network-wide analyses, in which each airport's result depends on all the others.

Flights are aggregated in one pass, by route or by carrier and origin. The linear systems built from
those aggregates are solved with distributed iterative methods.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.operators.linear_systems import (
    solve_conjugate_gradient,
    compute_stationary_distribution,
    total,
)
from flightlag.operators.lookups import join_lookup
from flightlag.session import create_small_dataframe
from flightlag.storage.scratch import SizedTable

# Teleportation goes through an auxiliary state, avoiding a sum over all airports in each iteration. The state
# has a self-loop with this probability to prevent oscillation. It does not affect the scores.
_SELF_LOOP_PROBABILITY = 0.5


def compute_airport_pagerank(
    flights: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_steps: int = 500,
) -> DataFrame:
    """Compute each airport's PageRank, treating every flight as an edge. The scores sum to 1.

    The random walk follows an outgoing flight with probability ``damping``, and otherwise teleports to a
    uniformly chosen airport. It always teleports from dangling nodes (airports with no departures).
    """
    routes = SizedTable.store(
        flights.where("origin IS NOT NULL AND dest IS NOT NULL")
        .groupBy("origin", "dest")
        .agg(F.count("*").alias("flights"))
    )
    airports = SizedTable.store(
        routes.rows.selectExpr(
            "stack(2, origin, flights, dest, 0L) AS (airport, flights)"
        )
        .groupBy("airport")
        .agg(F.sum("flights").alias("departures"))
    )
    origins = airports.derive(airports.rows.withColumnRenamed("airport", "origin"))
    # Prefix airport codes so that their state IDs cannot collide with the teleport state ('jump').
    route_edges = join_lookup(routes.rows, origins, ["origin"], "inner").selectExpr(
        "'at:' || dest AS id",
        "'at:' || origin AS other",
        f"{damping}D * flights / departures AS weight",
    )
    states = airports.rows.withColumns(
        {
            "id": F.expr("'at:' || airport"),
            "leave": F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0),
            "even": F.lit(1 / max(airports.row_count, 1)),
        }
    )
    stack_args = (
        "'jump', id, leave",
        f"id, 'jump', {1 - _SELF_LOOP_PROBABILITY}D * even",
        "id, id, 0D",
    )
    teleport_edges = states.selectExpr(
        f"stack(3, {', '.join(stack_args)}) AS (id, other, weight)"
    )
    self_loop = create_small_dataframe(
        flights.sparkSession,
        [("jump", "jump", _SELF_LOOP_PROBABILITY)],
        teleport_edges.schema,
    )
    transitions = SizedTable.store(
        route_edges.unionByName(teleport_edges).unionByName(self_loop)
    )
    initial_vector = states.selectExpr("id", "even AS value").unionByName(
        self_loop.selectExpr("id", "0D AS value")
    )
    raw_scores = states.join(
        compute_stationary_distribution(
            transitions, initial_vector, tolerance, max_steps
        ),
        "id",
    )
    return raw_scores.select(
        "airport",
        "departures",
        F.try_divide("value", F.lit(total(raw_scores, "value"))).alias("score"),
    )


def compute_adjusted_delays(flights: DataFrame, l2_penalty: float = 10.0) -> DataFrame:
    """Compute the mean departure delay for each carrier and each origin, controlling for the other factor.

    Delay is modelled as the overall mean plus a carrier effect plus an origin effect, fitted by ridge
    regression. ``l2_penalty`` shrinks the effects of levels with few observations towards 0.
    """
    pair_totals = SizedTable.store(
        flights.where(
            "carrier IS NOT NULL AND origin IS NOT NULL AND dep_delay IS NOT NULL"
        )
        .groupBy("carrier", "origin")
        .agg(F.count("*").alias("flights"), F.sum("dep_delay").alias("minutes"))
    )
    levels = SizedTable.store(
        pair_totals.rows.unpivot(
            ["flights", "minutes"], ["carrier", "origin"], "factor", "level"
        )
        .groupBy("factor", "level")
        .agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
        .withColumn("id", F.expr("factor || ':' || level"))
    )
    [(overall_mean,)] = pair_totals.rows.selectExpr(
        "coalesce(sum(minutes) / sum(flights), 0)"
    ).collect()

    # Normal equations: each level's flight count plus the penalty on the diagonal, carrier-origin counts off it.
    diagonal = levels.rows.select(
        "id",
        F.col("id").alias("other"),
        (F.col("flights") + float(l2_penalty)).alias("weight"),
    )
    off_diagonal = pair_totals.rows.selectExpr(
        "'carrier:' || carrier AS a", "'origin:' || origin AS b", "flights"
    ).selectExpr("stack(2, a, b, b, a) AS (id, other)", "double(flights) AS weight")
    rhs = levels.rows.select(
        "id", (F.col("minutes") - overall_mean * F.col("flights")).alias("value")
    )
    effects = solve_conjugate_gradient(
        SizedTable.store(diagonal.unionByName(off_diagonal)), rhs
    ).withColumnRenamed("value", "effect")

    return levels.rows.join(effects, "id").select(
        "factor",
        F.col("level").alias("value"),
        "flights",
        (F.col("minutes") / F.col("flights")).alias("avg_dep_delay"),
        (overall_mean + F.col("effect")).alias("adjusted_delay"),
    )
