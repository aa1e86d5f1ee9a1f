"""Feature drift between a model's training examples and scheduled flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import truncate_double
from flightlag.ml.features import FEATURE_SOURCES, FEATURES, Feature
from flightlag.operators.copies import deduplicate_by_key
from flightlag.operators.windows import with_running_totals
from flightlag.session import create_small_dataframe
from flightlag.storage.scratch import SizedTable

_DATASETS = ("examples", "planned")


def compute_feature_drift(examples: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return per-feature drift, example counts, and scheduled flight counts for present, missing and ``unseen`` values.

    A categorical value is unseen if no example has it; a numeric value is unseen if it is outside the examples' range.
    Drift is the total variation distance for categorical features and the Kolmogorov-Smirnov distance for numeric
    ones. Both are computed exactly from value counts, and are null if either dataset is empty.
    """
    scheduled = deduplicate_by_key(
        schedule.select("schedule_id", *FEATURE_SOURCES), "schedule_id"
    )
    values = F.inline(F.array(*map(_feature_value, FEATURES)))
    combined = examples.select(values, F.lit(True).alias("known")).union(
        scheduled.select(values, F.lit(False))
    )
    has_value = F.isnotnull("category") | F.isnotnull("quantity")
    counts = combined.groupBy("feature", "category", "quantity").agg(
        F.count_if("known").alias("examples"),
        F.count_if(~F.col("known") & has_value).alias("planned"),
        F.count_if(~has_value).alias("missing"),
    )
    running_totals = with_running_totals(
        SizedTable.store(counts), ["feature"], ["quantity", "category"], _DATASETS
    )

    def abs_proportion_diff(count_template: str) -> Column:
        reference, current = (
            F.expr(f"try_divide({count_template.format(side=side)}, {side}_total)")
            for side in _DATASETS
        )
        return F.abs(reference - current)

    is_numeric = F.isnotnull("quantity")
    within_range = is_numeric & F.expr(
        "examples_before > 0 AND examples_before < examples_total"
    )
    total_variation = F.sum(F.when(~is_numeric, abs_proportion_diff("{side}"))) / 2
    drift_stats = running_totals.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in (*_DATASETS, "missing")),
        F.sum(F.when((F.col("examples") == 0) & ~within_range, F.col("planned"))).alias(
            "unseen"
        ),
        F.coalesce(
            F.max(F.when(is_numeric, abs_proportion_diff("{side}_before + {side}"))),
            total_variation,
        ).alias("drift"),
    )
    all_features = create_small_dataframe(
        examples.sparkSession, zip(FEATURE_SOURCES), "feature string"
    )
    return all_features.join(drift_stats, "feature", "left").fillna(
        0, [*_DATASETS, "missing", "unseen"]
    )


def _feature_value(feature: Feature) -> Column:
    """Return a struct with the feature's categorical or numeric value. Clock times are truncated, as in the model."""
    value = (
        truncate_double(feature.source)
        if feature.name.endswith("_clock")
        else F.col(feature.source)
    )
    categorical_value, numeric_value = (
        (value, F.lit(None)) if feature.categorical else (F.lit(None), value)
    )
    return F.struct(
        F.lit(feature.source).alias("feature"),
        categorical_value.cast("string").alias("category"),
        numeric_value.cast("double").alias("quantity"),
    )
