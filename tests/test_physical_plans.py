"""Tests for the physical plan properties that determine whether a query scales to large data."""

import re

import pytest
from pyspark.sql import functions as F

from flightlag.operators.csv_lines import parse_flights, sort_lines
from flightlag.operators.lookups import join_lookup
from flightlag.operators.messages import get_latest_messages
from flightlag.operators.windows import with_running_totals
from flightlag.plans.catalog import get_named_queries
from flightlag.schema import RECORD_FIELDS
from flightlag.session import overriding
from flightlag.sources.tables import read_archived_lines, read_feed
from flightlag.storage.scratch import SizedTable
from tests.builders import HEADER

# The JVM never JIT-compiles methods whose bytecode exceeds this size; they are always interpreted.
JIT_METHOD_SIZE_LIMIT = 8000

ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, small_data, explain):
    return lambda name: explain(get_named_queries()[name](spark, small_data))


@pytest.fixture
def first_action(spark, small_data, explain, monkeypatch):
    """Return a function that runs a query and returns the plan and advisory partition size of its first action."""
    df_class = type(spark.range(0))
    recorded_actions = []

    def record_calls(action):
        def wrapper(df):
            recorded_actions.append(
                (explain(df), spark.conf.get(ADVISORY_SIZE_SETTING))
            )
            return action(df)

        return wrapper

    def capture_first_action(name):
        get_named_queries()[name](spark, small_data).collect()
        return recorded_actions[0]

    for method_name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            df_class, method_name, record_calls(getattr(df_class, method_name))
        )
    return capture_first_action


def parse_shuffled_columns(plan_text):
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    ]


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["top_origins_by_delay", "top_dests_by_on_time", "planes_lowest_arr_delay"]
)
def test_ranking_uses_one_two_column_scan_and_one_shuffle(plan, name):
    plan_text = plan(name)
    [columns] = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert len(columns.split(",")) == 2
    assert parse_plan_operators(plan_text).count(
        "Exchange"
    ) == 1 and "TakeOrderedAndProject" in parse_plan_operators(plan_text)


def test_predicates_are_pushed_down_to_scan(plan):
    assert "GreaterThan(dep_delay,20.0)" in plan("filter_flights")
    assert "In(origin, [" in plan("worst_origin_flights")


@pytest.mark.parametrize(
    "name", ["flight_speed", "rebalance_and_split", "labeled_vectors", "speed_outliers"]
)
def test_row_level_queries_avoid_shuffles_python_udfs_and_cross_joins(plan, name):
    assert not [
        op
        for op in parse_plan_operators(plan(name))
        if re.match("Exchange|.*Python|.*NestedLoop|Cartesian", op)
    ]


def test_window_group_limits_apply_before_shuffle(spark, small_data, plan, explain):
    latest_df = get_latest_messages(read_feed(spark, small_data), RECORD_FIELDS)
    for plan_text in (plan("worst_planes_per_carrier"), explain(latest_df)):
        assert re.search(r"row_number\(\), \d, Partial", plan_text)


def test_legs_are_deduplicated_ordered_and_chained_in_one_shuffle(plan):
    assert parse_plan_operators(plan("delay_chains")).count("Exchange") == 1


def test_quality_audit_scans_once_and_shuffles_no_record_fields(first_action):
    plan_text, _ = first_action("flight_quality_audit")
    shuffled_columns, _ = parse_shuffled_columns(plan_text)
    assert not set(shuffled_columns) & set(RECORD_FIELDS)
    assert parse_plan_operators(plan_text).count(
        "Scan"
    ) == 1 and "BroadcastExchange" not in parse_plan_operators(plan_text)


def test_airport_scorecard_scans_once_and_shuffles_narrow_aircraft_rows(first_action):
    plan_text, _ = first_action("airport_scorecard")
    [aircraft_columns] = [
        columns
        for columns in parse_shuffled_columns(plan_text)
        if "tail_number" in columns
    ]
    assert len(aircraft_columns) <= 8
    assert parse_plan_operators(plan_text).count(
        "Scan"
    ) == 1 and "BroadcastExchange" not in parse_plan_operators(plan_text)


@pytest.mark.parametrize("name", ["flight_quality_audit", "airport_scorecard"])
def test_advisory_partition_size_is_lowered_for_narrow_rows_then_restored(
    spark, first_action, name
):
    with overriding(spark, {ADVISORY_SIZE_SETTING: "8m"}):
        _, advisory_size = first_action(name)
        assert (advisory_size, spark.conf.get(ADVISORY_SIZE_SETTING)) == (
            str(2 * 2**20),
            "8m",
        )


def test_windows_over_large_tables_are_partitioned_by_slice(plan, nothing_is_small):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        plan("delay_threshold_curve"),
    )
    assert window_specs and all("_slice" in spec for spec in window_specs)


@pytest.mark.parametrize("name", ["aircraft_scorecard", "worst_origin_flights"])
def test_large_tables_are_ranked_by_lookup_instead_of_window(
    plan, nothing_is_small, name
):
    assert "Window" not in parse_plan_operators(plan(name))


@pytest.mark.parametrize("parse", [sort_lines, parse_flights])
def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, small_data, explain, parse
):
    generated_code = explain(
        parse(read_archived_lines(spark, small_data), HEADER), "codegen"
    )
    assert (
        max(
            int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
        )
        < JIT_METHOD_SIZE_LIMIT
    )


def test_lookup_join_keeps_skewed_key_spread_across_partitions(spark, nothing_is_small):
    skewed_df = spark.range(0, 90_000, 1, 6).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_table = SizedTable.store(
        spark.range(90_000).selectExpr("id AS key", "-id AS value")
    )
    joined_df = join_lookup(skewed_df, lookup_table, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert [
        row["count"]
        for row in joined_df.where("key = 0").groupBy("task").count().collect()
    ] == [5_000] * 6


def test_running_totals_spread_large_group_across_partitions(spark, nothing_is_small):
    single_key_table = SizedTable.store(
        spark.range(80_000).selectExpr("'hot' AS key", "id", "1 AS n")
    )
    totals_df = with_running_totals(
        single_key_table, ["key"], ["id"], ["n"]
    ).withColumn("task", F.spark_partition_id())
    partition_sizes = [
        row["count"]
        for row in totals_df.where("n_before = id").groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 80_000
        and max(partition_sizes) <= 2 * 80_000 / spark.sparkContext.defaultParallelism
    )
