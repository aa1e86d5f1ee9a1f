"""Tests that compare lookups, running totals, ranks and moments with plain Python on skewed data."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from flightlag.functions.moments import pearson, population_stddev
from flightlag.operators.lookups import (
    get_distinct_ids,
    join_ids,
    join_lookup,
    filter_by_batch_ids,
)
from flightlag.operators.ranking import rank_groups, rank_rows
from flightlag.operators.windows import (
    with_lag_columns,
    with_row_index,
    with_running_totals,
)
from flightlag.session import temporary_defaults, create_small_dataframe
from flightlag.storage.scratch import SMALL_TABLE_SETTING, SizedTable
from tests.comparing import assert_rows, rows


def make_skewed_keys(count):
    rng = random.Random(0)
    return [
        rng.choice(["hot"] * 6 + [None, None, "", "a", "b", "c", "d"])
        for _ in range(count)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_keys", [0, 2, 8], ids=["unchecked", "none_hot", "some_hot"]
)
def test_join_lookup(spark, either_size, how, hot_keys):
    records = list(enumerate(make_skewed_keys(200)))
    values = {"hot": 1, "": 2, "a": 3, "unused": 4} | (
        {None: 5} if how == "left" else {}
    )
    lookup = SizedTable.store(
        create_small_dataframe(spark, values.items(), "key string, value int")
    )
    joined = join_lookup(
        create_small_dataframe(spark, records, "id int, key string"),
        lookup,
        ["key"],
        how,
        hot_keys,
    )
    expected = {
        "left": [(n, key, values.get(key)) for n, key in records],
        "inner": [(n, key, values[key]) for n, key in records if key in values],
        "left_semi": [(n, key) for n, key in records if key in values],
        "left_anti": [(n, key) for n, key in records if key not in values],
    }
    assert_rows(joined, expected[how])


@pytest.mark.parametrize("small_bytes", ["1000", "-1"])
@pytest.mark.parametrize("ids", [[], [3, 7, 7, 5], [9, 40]])
def test_batch_ids_split_table_into_matched_and_unmatched_rows(spark, small_bytes, ids):
    stored = spark.range(10)
    batch = create_small_dataframe(spark, [(n,) for n in ids], "id bigint")
    with temporary_defaults(spark, {SMALL_TABLE_SETTING: small_bytes}):
        assert rows(filter_by_batch_ids(stored, batch, "id")) == [
            (n,) for n in range(10) if n in ids
        ]
        unmatched = join_ids(stored, get_distinct_ids(batch, "id"), "left_anti")
        assert rows(unmatched) == [(n,) for n in range(10) if n not in ids]


def test_running_totals(spark, either_size):
    records = [
        (key, position, position % 7)
        for position, key in enumerate(make_skewed_keys(300))
    ]
    stored = SizedTable.store(
        create_small_dataframe(spark, records, "key string, place int, n bigint")
    )
    expected = [
        (
            key,
            position,
            n,
            sum(m for k, p, m in records if k == key and p > position),
            sum(m for k, _, m in records if k == key),
        )
        for key, position, n in records
    ]
    assert_rows(
        with_running_totals(stored, ["key"], [F.desc("place")], ["n"]), expected
    )


def test_lag_crosses_slice_boundaries_but_not_groups(spark, either_size):
    records = [
        (key, position, None if position % 3 == 0 else f"v{position}")
        for position, key in enumerate(make_skewed_keys(300))
    ]
    stored = SizedTable.store(
        create_small_dataframe(spark, records, "key string, place int, value string")
    )
    expected, last_value_by_key = [], {}
    for key, position, value in records:
        expected.append((key, position, value, last_value_by_key.get(key)))
        last_value_by_key[key] = value
    assert_rows(with_lag_columns(stored, ["key"], "place", ["value"]), expected)


def test_row_index_orders_strings_by_code_point(spark, either_size):
    texts = ["b", "", "B", " b", "é", "\U0001d400", "Ａ", "a"]
    stored = SizedTable.store(
        create_small_dataframe(spark, [(text,) for text in texts], "text string")
    )
    assert_rows(
        with_row_index(stored, [], ["text"], "index"),
        [(t, i) for i, t in enumerate(sorted(texts))],
    )


def test_ties_share_rank_and_nulls_have_null_rank(spark, either_size):
    rng = random.Random(1)
    records = [
        (key, rng.choice([0.0] * 5 + [-0.0, None, -1.5, 2.0, 7.0, rng.random()]))
        for key in make_skewed_keys(200)
    ]
    df = create_small_dataframe(spark, records, "key string, x double")

    def compute_rank(x, values):
        return (
            None
            if x is None
            else 1 + sum(other is not None and other > x for other in values)
        )

    expected_per_key = [
        (key, x, compute_rank(x, [other for k, other in records if k == key]))
        for key, x in records
    ]
    assert_rows(rank_rows(df, "x", "rank", ["key"]), expected_per_key)
    assert_rows(
        rank_groups(df, rank="x"),
        [
            (key, x, compute_rank(x, [other for _, other in records]))
            for key, x in records
        ],
    )


def test_constant_series_has_zero_stddev_across_partitions(spark):
    series = spark.range(0, 1000, 1, 7).selectExpr(
        "id % 10 AS key", "0.1D * (1 + id % 10) AS x", "double(id) AS y"
    )
    result = series.groupBy("key").agg(
        population_stddev("x"), pearson("x", "y"), pearson("y", "x")
    )
    assert rows(result) == [(key, 0.0, None, None) for key in range(10)]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], None),
        ([(1.0, 2.0)], None),
        ([(1.0, 2.0), (1.0, 3.0), (9.0, None)], None),
        ([(1.0, 5.0), (2.0, 3.0), (None, 0.0)], -1.0),
        (
            [(1e9 + 1, 1.0), (1e9 + 2, 3.0), (1e9 + 4, 2.0)],
            statistics.correlation([1, 2, 4], [1, 3, 2]),
        ),
    ],
)
def test_correlation_uses_complete_pairs(spark, pairs, expected):
    assert_rows(
        create_small_dataframe(spark, pairs, "x double, y double").agg(
            pearson("x", "y")
        ),
        [(expected,)],
        tolerance=1e-6,
    )
