"""Tests that each named query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightlag.plans.catalog import get_named_queries, get_query_sql
from flightlag.storage.scratch import SMALL_TABLE_SETTING
from tests.comparing import assert_matches_sql

QUERIES = {
    name: query for name, query in get_named_queries().items() if get_query_sql(query)
}

# These queries use a different plan for tables too large to broadcast or to sort in a single task.
SIZE_DEPENDENT_QUERIES = [
    "aircraft_scorecard",
    "airport_scorecard",
    "approx_delay_percentiles",
    "arrival_delay_rankings",
    "delay_rate_by_feature_decile",
    "delay_threshold_curve",
    "dictionary_refresh",
    "encode_categories",
    "feature_split_gains",
    "rank_correlations",
    "speed_outliers",
    "worst_origin_flights",
]

CASES = [
    (name, dataset, "usual")
    for name in QUERIES
    for dataset in ("small", "awkward", "empty")
]
CASES += [
    (name, dataset, "large")
    for name in SIZE_DEPENDENT_QUERIES
    for dataset in ("awkward", "empty")
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, awkward_data, empty_data):
    """Run the selected cases concurrently, since queries on so few rows spend most of their time waiting."""
    data_dirs = {"small": small_data, "awkward": awkward_data, "empty": empty_data}
    sessions = {"usual": spark, "large": spark.newSession()}
    sessions["large"].conf.set(SMALL_TABLE_SETTING, "0")

    def compare_with_sql(name, dataset, plan_variant):
        assert_matches_sql(
            QUERIES[name](sessions[plan_variant], data_dirs[dataset]),
            get_query_sql(QUERIES[name]),
            data_dirs[dataset],
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
