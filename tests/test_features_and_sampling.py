"""Tests for dictionary encoding, feature vectors and random sampling."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import (
    FEATURES,
    categorical_slots,
    build_examples,
    feature_vector,
    with_features,
)
from flightlag.ml.sampling import Sampling, assign_fold
from flightlag.ml.screening import best_split_gains
from flightlag.plans import features as plans
from tests.builders import make_edge_case_records, make_flight, make_flights_df
from tests.comparing import assert_rows, rows


def assert_binomial(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def make_examples_df(spark, num_partitions=4):
    return spark.range(0, 100_000, 1, num_partitions).selectExpr(
        "id AS flight_id", "double(id % 5 = 0) AS label"
    )


def test_unknown_categories_are_flagged_or_raise_in_strict_mode(spark):
    dictionaries = Dictionaries.build(
        make_flights_df(spark, [make_flight(), make_flight(carrier="")])
    )
    flights_df = make_flights_df(
        spark, [make_flight(), make_flight(origin="BBB"), make_flight(carrier=None)]
    )
    encoded_df = dictionaries.encode(flights_df).select(
        "flight_id", "carrier_code", "origin_code", "known"
    )
    assert_rows(encoded_df, [(1, 1, 0, True), (2, 1, None, False), (3, None, 0, False)])

    assert (
        dictionaries.encode(flights_df.where("flight_id = 1"), strict=True).count() == 1
    )
    with pytest.raises(Exception, match="unknown code among carrier XA, origin BBB"):
        dictionaries.encode(flights_df.where("flight_id < 3"), strict=True).count()


def test_feature_vector_metadata_marks_categorical_slots(spark):
    flights_df = make_flights_df(
        spark,
        [
            make_flight(sched_dep_time=905.9, sched_arr_time=-1e300),
            make_flight(carrier="XB"),
        ],
    )
    dictionaries = Dictionaries.build(flights_df)
    vectors_df = (
        with_features(flights_df, dictionaries)
        .where("flight_id = 1")
        .select(feature_vector(dictionaries))
    )
    nominal_attrs = vectors_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert {slot["idx"]: slot["num_vals"] for slot in nominal_attrs} == {
        0: 31,
        1: 7,
        4: 2,
        6: 1,
        7: 1,
    }
    assert list(vectors_df.first().features) == [0, 0, 905, -1e300, 0, 60, 0, 0]


def test_categorical_slots_report_whether_cardinality_fits_max_bins(spark):
    slots_df = categorical_slots(make_flights_df(spark, [make_flight()]), max_bins=7)
    assert rows(slots_df, "slot", "fits_bins") == [
        (0, False),
        (1, True),
        (4, True),
        (6, True),
        (7, True),
    ]


@pytest.mark.parametrize(
    "sampling", [Sampling(), Sampling(seed=-3, keep_rate=0.2, train_rate=0.5)]
)
def test_split_sizes_match_configured_rates(spark, sampling):
    counts = Counter(rows(make_examples_df(spark).select("label", sampling.side())))
    assert counts[1, "dropped"] == 0
    assert_binomial(counts[1, "train"], 20_000, sampling.train_rate)
    assert_binomial(counts[0, "dropped"], 80_000, 1 - sampling.keep_rate)
    assert_binomial(
        counts[0, "train"], 80_000, sampling.keep_rate * sampling.train_rate
    )
    assert_binomial(
        counts[0, "test"], 80_000, sampling.keep_rate * (1 - sampling.train_rate)
    )


def test_split_depends_on_seed_and_not_on_partitioning(spark):
    def collect_splits(examples_df, seed):
        return rows(examples_df.select("flight_id", Sampling(seed).side()))

    shuffled_df = (
        make_examples_df(spark, 1)
        .repartition(7)
        .sortWithinPartitions(F.desc("flight_id"))
    )
    assert (
        collect_splits(make_examples_df(spark), 1)
        == collect_splits(shuffled_df, 1)
        != collect_splits(shuffled_df, 2)
    )


def test_folds_are_evenly_sized(spark):
    counts = dict(rows(make_examples_df(spark).groupBy(assign_fold(3)).count()))
    assert sorted(counts) == [0, 1, 2]
    for count in counts.values():
        assert_binomial(count, 100_000, 1 / 3)


def test_sampling_config_rejects_out_of_range_rate():
    with pytest.raises(ValueError):
        Sampling(keep_rate=85)


def test_sampling_queries_are_consistent(spark, awkward_data):
    all_rows = rows(plans.rebalance_and_split(spark, awkward_data))
    assert [row[:2] for row in all_rows] == rows(
        plans.feature_table(spark, awkward_data), "flight_id", "label"
    )
    sampled_rows = [row for row in all_rows if row[2] != "dropped"]
    assert (
        rows(plans.train_test_split(spark, awkward_data), "flight_id", "label", "side")
        == sampled_rows
    )
    assert rows(plans.rebalance_union(spark, awkward_data), "flight_id") == [
        row[:1] for row in sampled_rows
    ]
    assert rows(plans.downsample_on_time(spark, awkward_data), "flight_id") == [
        row[:1] for row in sampled_rows if not row[1]
    ]

    train_df, test_df = Sampling().split(plans.rebalance_and_split(spark, awkward_data))
    assert rows(train_df) == [row for row in sampled_rows if row[2] == "train"]
    assert rows(test_df) == [row for row in sampled_rows if row[2] == "test"]


def test_best_split_gains_match_exhaustive_search(spark):
    flights_df = make_flights_df(spark, make_edge_case_records(250, seed=21))
    examples = build_examples(flights_df).collect()

    def weighted_impurity(size, delayed):
        return 2 * delayed * (size - delayed) / size / len(examples)

    expected = []
    for feature in FEATURES:
        counts, delayed_counts = Counter(), Counter()
        for example in examples:
            value = (
                math.trunc(example[feature.source])
                if "clock" in feature.name
                else example[feature.source]
            )
            counts[value] += 1
            delayed_counts[value] += example.label
        values = sorted(counts)
        lengths = range(1, len(values))
        subsets = (left for length in lengths for left in combinations(values, length))
        gains = []
        for left in (
            subsets if feature.categorical else (values[:length] for length in lengths)
        ):
            size, delayed = sum(counts[value] for value in left), sum(
                delayed_counts[value] for value in left
            )
            split_impurity = weighted_impurity(size, delayed) + weighted_impurity(
                counts.total() - size, delayed_counts.total() - delayed
            )
            gains.append(
                weighted_impurity(counts.total(), delayed_counts.total())
                - split_impurity
            )
        expected.append((feature.source, len(values), max(gains)))
    assert_rows(best_split_gains(flights_df), expected)
