"""Tests for airport PageRank and adjusted delays against brute-force, per-flight reference implementations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flightlag.operators.linear_systems import ConvergenceError
from flightlag.operators.network import (
    compute_adjusted_delays,
    compute_airport_pagerank,
)
from flightlag.plans.network import adjusted_delay_effects, airport_hub_rank
from tests.builders import (
    make_edge_case_records,
    make_edge_case_tables,
    make_flight,
    make_flights_df,
)
from tests.comparing import assert_rows


def reference_pagerank(records):
    edges = [
        (r["origin"], r["dest"])
        for r in records
        if r["origin"] is not None and r["dest"] is not None
    ]
    airports = {airport for edge in edges for airport in edge}
    out_degree = Counter(origin for origin, _ in edges)
    ranks = dict.fromkeys(airports, 1 / len(airports))
    for _ in range(300):
        teleport_mass = sum(
            rank * (0.15 if out_degree[airport] else 1)
            for airport, rank in ranks.items()
        )
        next_ranks = dict.fromkeys(airports, teleport_mass / len(airports))
        for origin, dest in edges:
            next_ranks[dest] += 0.85 * ranks[origin] / out_degree[origin]
        ranks = next_ranks
    return [(airport, out_degree[airport], ranks[airport]) for airport in airports]


def reference_adjusted_delays(records):
    valid_records = [
        r for r in records if None not in (r["carrier"], r["origin"], r["dep_delay"])
    ]
    levels = sorted(
        {(factor, r[factor]) for r in valid_records for factor in ("carrier", "origin")}
    )
    design_matrix = np.array(
        [[r[factor] == value for factor, value in levels] for r in valid_records]
    )
    delays = np.array([r["dep_delay"] for r in valid_records])
    ridge_matrix = np.vstack([design_matrix, np.sqrt(10) * np.eye(len(levels))])
    effects = np.linalg.lstsq(
        ridge_matrix, np.append(delays - delays.mean(), np.zeros(len(levels)))
    )[0]
    return [
        (*level, int(mask.sum()), delays[mask].mean(), delays.mean() + effect)
        for level, mask, effect in zip(levels, design_matrix.T, effects)
    ]


def test_pagerank_matches_reference(spark, either_size):
    records = make_edge_case_records(400, seed=11)
    assert_rows(
        compute_airport_pagerank(make_flights_df(spark, records)),
        reference_pagerank(records),
    )


@pytest.mark.parametrize("returning", [False, True])
def test_pagerank_converges_on_star_graph_prone_to_oscillation(spark, returning):
    records = [make_flight(origin="jump", dest=f"S{i}") for i in range(40)]
    records += [
        make_flight(origin=record["dest"], dest="jump")
        for record in records
        if returning
    ]
    assert_rows(
        compute_airport_pagerank(make_flights_df(spark, records)),
        reference_pagerank(records),
    )


def test_solver_leaves_session_unchanged_and_serializable(spark):
    conf_before = spark.conf.getAll
    compute_airport_pagerank(make_flights_df(spark, [make_flight()]))
    assert spark.conf.getAll == conf_before
    # A fitted linear model references the session, so both are serialized and sent to the executors.
    train_df = spark.range(4).select(
        (F.col("id") % 2).alias("label"),
        array_to_vector(F.array("id")).alias("features"),
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        compute_airport_pagerank(
            make_flights_df(spark, make_edge_case_records(50, seed=12)), max_steps=1
        )


def test_adjusted_delays_match_reference(spark):
    disconnected_records = [
        make_flight(carrier="ALONE", origin="ALONE", dep_delay=300.0)
    ] * 3
    records = make_edge_case_records(300, seed=13) + disconnected_records
    assert_rows(
        compute_adjusted_delays(make_flights_df(spark, records)),
        reference_adjusted_delays(records),
    )


def test_constant_delays_are_not_adjusted(spark):
    records = [make_flight(dep_delay=7.0), make_flight(dep_delay=7.0, origin="BBB")]
    assert_rows(
        compute_adjusted_delays(make_flights_df(spark, records)),
        reference_adjusted_delays(records),
    )


def test_named_queries_match_reference(spark, awkward_data):
    records = make_edge_case_tables()["flights"]
    assert_rows(airport_hub_rank(spark, awkward_data), reference_pagerank(records))
    assert_rows(
        adjusted_delay_effects(spark, awkward_data), reference_adjusted_delays(records)
    )


def test_results_are_empty_without_valid_flights(spark):
    invalid_df = make_flights_df(spark, [make_flight(origin=None)])
    assert compute_airport_pagerank(invalid_df).isEmpty()
    assert compute_adjusted_delays(invalid_df).isEmpty()
