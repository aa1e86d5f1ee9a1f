"""Tests for the delay decision tree, verified by traversing its node table in plain Python."""

import math
from collections import Counter

import pytest
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import DecisionTree
from pyspark.sql import functions as F

from flightlag.jobs.prediction import (
    predict_schedule,
    train_and_save,
    write_schedule_predictions,
)
from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.explanations import explain_schedule
from flightlag.ml.features import FEATURE_SOURCES, FEATURES, build_examples
from flightlag.ml.training_set import prepared
from flightlag.ml.tree import DelayTree, TreeSettings
from flightlag.plans.features import CATEGORICAL_ARITY_SQL, LABELED_VECTORS_SQL
from flightlag.plans.models import score_schedule, train_delay_tree
from flightlag.session import map_concurrently
from flightlag.sources.tables import read_flights, read_schedule
from flightlag.storage.files import exists
from tests.builders import (
    make_edge_case_records,
    make_flight,
    make_flights_df,
    make_schedule_df,
)
from tests.comparing import assert_rows, rows, fetch_sql_rows


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tree(spark, data_dir, tmp_path_factory):
    return train_and_save(
        read_flights(spark, data_dir), f"{tmp_path_factory.mktemp('tree')}/model"
    )


def fit(spark, records, **settings):
    flights_df = make_flights_df(spark, records)
    return DelayTree.fit(
        build_examples(flights_df),
        Dictionaries.build(flights_df),
        TreeSettings(**settings),
    )


def get_decision_path(example, nodes):
    """Return the nodes on an example's decision path, from root to leaf."""
    path = [nodes[1]]
    while (node := path[-1]).feature is not None:
        value = example[node.feature]
        if node.left_values is not None:
            goes_left = str(value) in node.left_values
        else:
            goes_left = (
                math.trunc(value) if node.feature.endswith("_time") else value
            ) <= node.threshold
        path.append(nodes[2 * node.node_id + (not goes_left)])
    return path


def weighted_impurity(node):
    return (
        2
        * node.delayed_examples
        * (node.examples - node.delayed_examples)
        / node.examples
    )


def impurity_decreases(nodes):
    for node_id, node in nodes.items():
        if node.feature is not None:
            child_impurity = weighted_impurity(nodes[2 * node_id]) + weighted_impurity(
                nodes[2 * node_id + 1]
            )
            yield node.feature, weighted_impurity(node) - child_impurity


def test_node_counts_match_decision_paths(spark, data_dir, tree):
    nodes = {row.node_id: row for row in tree.node_table().collect()}
    example_counts = Counter()
    delayed_counts = Counter()
    for example in build_examples(read_flights(spark, data_dir)).collect():
        for node in get_decision_path(example, nodes):
            example_counts[node.node_id] += 1
            delayed_counts[node.node_id] += example.label

    assert 1 < len(nodes) and max(nodes) < 2**10
    for node_id, node in nodes.items():
        assert (node.examples, node.delayed_examples) == (
            example_counts[node_id],
            delayed_counts[node_id],
        )
        assert node.prediction == (
            2 * delayed_counts[node_id] > example_counts[node_id]
        )
    assert all(decrease > 0 for _, decrease in impurity_decreases(nodes))


def test_probability_equals_leaf_delay_rate(spark, data_dir, tree):
    nodes = {node.node_id: node for node in tree.nodes()}
    for example in tree.score(build_examples(read_flights(spark, data_dir))).collect():
        leaf = get_decision_path(example, nodes)[-1]
        assert (example.status, example.probability) == (
            "scored",
            leaf.delayed_examples / leaf.examples,
        )
        assert example.prediction == (example.probability > 0.5)


def test_predictions_match_rdd_based_mllib_tree(spark, data_dir, tree):
    flight_ids, labels, vectors = zip(*fetch_sql_rows(LABELED_VECTORS_SQL, data_dir))
    categorical_arities = {
        index: arity
        for index, _, arity, _ in fetch_sql_rows(CATEGORICAL_ARITY_SQL, data_dir)
    }
    training_rdd = spark.sparkContext.parallelize(map(LabeledPoint, labels, vectors), 2)
    mllib_model = DecisionTree.trainClassifier(
        training_rdd, 2, categorical_arities, impurity="gini", maxDepth=9, maxBins=7000
    )
    expected = mllib_model.predict(spark.sparkContext.parallelize(vectors, 2)).collect()
    scored_df = tree.score(build_examples(read_flights(spark, data_dir)))
    assert rows(scored_df, "flight_id", "prediction") == list(zip(flight_ids, expected))


def test_feature_importances_equal_normalized_impurity_decrease(tree):
    decreases = list(impurity_decreases({node.node_id: node for node in tree.nodes()}))
    total_decrease = sum(decrease for _, decrease in decreases)
    decreases_by_feature = {
        f.source: [decrease for name, decrease in decreases if name == f.source]
        for f in FEATURES
    }
    assert_rows(
        tree.importances(),
        [
            (name, len(values), sum(values) / total_decrease)
            for name, values in decreases_by_feature.items()
        ],
    )


def test_feature_contributions_sum_delay_rate_changes_along_decision_path(
    spark, data_dir, tree
):
    nodes = {node.node_id: node for node in tree.nodes()}
    schedule_df = read_schedule(spark, data_dir)
    expected = []
    for flight in (
        tree.score(schedule_df.distinct()).where("status = 'scored'").collect()
    ):
        path, contributions = get_decision_path(flight, nodes), dict.fromkeys(
            FEATURE_SOURCES, 0
        )
        rates = [node.delayed_examples / node.examples for node in path]
        for parent, parent_rate, child_rate in zip(path, rates, rates[1:]):
            contributions[parent.feature] += child_rate - parent_rate
        expected.append(
            (flight.schedule_id, rates[0], flight.probability, *contributions.values())
        )
    assert_rows(explain_schedule(schedule_df, tree), expected)


def test_reloaded_tree_produces_same_scores(spark, data_dir, tree, tmp_path):
    schedule_df = read_schedule(spark, data_dir)
    predictions_df = write_schedule_predictions(
        schedule_df, tree.saved_at, f"{tmp_path}/predictions"
    )
    assert rows(predictions_df) == rows(predict_schedule(schedule_df, tree))
    assert rows(predictions_df, "schedule_id") == rows(
        schedule_df.select("schedule_id").distinct()
    )


def test_named_queries_produce_same_tree_and_scores(spark, data_dir, tree):
    nodes_df, scores_df = map_concurrently(
        spark, lambda query: query(spark, data_dir), [train_delay_tree, score_schedule]
    )
    assert rows(nodes_df) == rows(tree.node_table())
    assert rows(scores_df) == rows(
        predict_schedule(read_schedule(spark, data_dir), tree)
    )


def test_unscorable_flights_report_reason_in_status(spark):
    unlabeled_flight = make_flight(origin="CCC", dep_delay=None)
    two_leaf_tree = fit(
        spark,
        [make_flight(), make_flight(carrier="XB", dep_delay=41.0), unlabeled_flight],
    )
    scheduled_flights = [
        make_flight(tail_number=None, distance=None),
        make_flight(carrier="XB", origin="CCC"),
        make_flight(carrier="xa"),
        make_flight(origin="BBB"),
        make_flight(carrier="NEW", day_of_week=8),
        make_flight(dest=None),
        make_flight(sched_elapsed=None),
    ]
    assert rows(
        predict_schedule(make_schedule_df(spark, scheduled_flights), two_leaf_tree)
    ) == [
        (1, "scored", 0.0, 0.0),
        (2, "scored", 1.0, 1.0),
        *((schedule_id, "unknown", None, None) for schedule_id in (3, 4)),
        *((schedule_id, "incomplete", None, None) for schedule_id in (5, 6, 7)),
    ]


def test_day_of_month_is_treated_as_categorical(spark):
    records = [
        make_flight(day_of_month=day, dep_delay=60.0 * (day in (3, 17, 31)))
        for day in range(1, 32)
    ]
    root, *leaves = fit(spark, records, max_depth=1).nodes()
    assert {str(day) for day in range(1, 32)} - set(root.left_values) == {
        "3",
        "17",
        "31",
    }
    assert [(leaf.examples, leaf.delayed_examples) for leaf in leaves] == [
        (28, 0),
        (3, 3),
    ]


def test_tree_is_invariant_to_input_replication_and_partitioning(spark):
    records = make_edge_case_records(300, seed=31)
    replicated_df = make_flights_df(spark, records * 8).repartition(
        3 * spark.sparkContext.defaultParallelism
    )
    nodes = DelayTree.fit(
        build_examples(replicated_df), Dictionaries.build(replicated_df)
    ).nodes()
    expected_nodes = [
        node._replace(
            examples=8 * node.examples, delayed_examples=8 * node.delayed_examples
        )
        for node in fit(spark, records).nodes()
    ]
    assert nodes == expected_nodes


def test_encoded_examples_are_materialized_once_and_deleted_on_exit(spark, capsys):
    flights_df = make_flights_df(spark, [make_flight()])
    with prepared(
        build_examples(flights_df), Dictionaries.build(flights_df)
    ) as training_set:
        training_set.weighted().explain()
        input_files = training_set.rows.inputFiles()
        assert "Join" not in capsys.readouterr().out and exists(spark, input_files[0])
    assert not exists(spark, input_files[0])


def test_skewed_input_is_split_into_bounded_training_partitions(spark):
    row_count = 1_100_000
    num_partitions = spark.sparkContext.defaultParallelism
    single_flight_df = make_flights_df(spark, [make_flight()])
    skewed_ids_df = (
        spark.range(row_count * num_partitions, numPartitions=num_partitions)
        .toDF("flight_id")
        .where(f"flight_id < {row_count}")
    )
    flights_df = skewed_ids_df.crossJoin(
        single_flight_df.drop("flight_id").hint("broadcast")
    )
    with prepared(
        build_examples(flights_df), Dictionaries.build(single_flight_df)
    ) as training_set:
        by_partition = (
            training_set.weighted().where("weight = 1").groupBy(F.spark_partition_id())
        )
        _, partition_sizes, id_sums = zip(
            *by_partition.agg(F.count("*"), F.sum("flight_id")).collect()
        )
    assert max(partition_sizes) <= 500_000
    assert (sum(partition_sizes), sum(id_sums)) == (row_count, sum(range(row_count)))


def test_max_bins_below_feature_cardinality_raises(spark):
    with pytest.raises(
        ValueError, match="40 bins do not cover a feature of 41 categories"
    ):
        fit(
            spark, [make_flight(origin=f"A{index}") for index in range(41)], max_bins=40
        )


def test_empty_training_set_produces_single_empty_leaf(spark):
    empty_tree = fit(spark, [make_flight(dep_delay=None)])
    assert rows(empty_tree.node_table()) == [(1, None, None, None, 0, 0, 0.0)]
    assert rows(empty_tree.importances(), "splits", "importance") == [(0, 0.0)] * 8
