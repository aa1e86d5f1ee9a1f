"""Univariate feature screening: how well each feature separates delayed from on-time flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.ml.dictionaries import ENCODED_COLUMNS
from flightlag.ml.features import FEATURES, build_examples, scheduled_clocks
from flightlag.operators.windows import with_running_totals
from flightlag.session import create_small_dataframe
from flightlag.storage.scratch import SizedTable


def best_split_gains(flights: DataFrame) -> DataFrame:
    """Return each feature's distinct value count and the largest Gini impurity decrease from a single split.

    For binary labels, the optimal categorical split is a prefix of the categories sorted by delay
    rate (Breiman et al., 1984), so one pass over each feature's value counts gives the exact result.
    """
    time_cols = scheduled_clocks()
    stack_args = []
    for index, feature in enumerate(FEATURES):
        col_name = feature.name if feature.name in time_cols else feature.source
        is_string = feature.source in ENCODED_COLUMNS
        stack_args.append(
            f"{index}, {col_name}, NULL"
            if is_string
            else f"{index}, NULL, double({col_name})"
        )

    is_categorical = F.col("slot").isin(
        [index for index, feature in enumerate(FEATURES) if feature.categorical]
    )
    counts = (
        build_examples(flights)
        .withColumns(time_cols)
        .selectExpr(
            "label",
            f"stack({len(FEATURES)}, {', '.join(stack_args)}) AS (slot, text, number)",
        )
        .groupBy("slot", "text", "number")
        .agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("delayed"))
        .withColumn(
            "place",
            F.when(is_categorical, F.col("delayed") / F.col("n")).otherwise(
                F.col("number")
            ),
        )
    )
    # Splitting just before a value reduces impurity by 2 w (1 - w) d^2, where w is the fraction of
    # examples in the left child and d is the difference between the two children's delay rates.
    left_fraction = "n_before / n_total"
    rate_diff = "try_divide(delayed_before, n_before) - (delayed_total - delayed_before) / (n_total - n_before)"
    gains = (
        with_running_totals(
            SizedTable.store(counts), ["slot"], ["place"], ["n", "delayed"]
        )
        .groupBy("slot")
        .agg(
            F.count("*").alias("distinct_values"),
            F.expr(
                f"max(2 * {left_fraction} * (1 - {left_fraction}) * pow({rate_diff}, 2)) AS gain"
            ),
        )
    )
    feature_names = create_small_dataframe(
        flights.sparkSession,
        enumerate(f.source for f in FEATURES),
        "slot int, feature string",
    )
    return feature_names.join(gains, "slot", "left").drop("slot").fillna(0)
