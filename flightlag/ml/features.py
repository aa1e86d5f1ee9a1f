"""Label and feature definitions. All eight features are known before departure, which avoids target leakage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import (
    DAYS_IN_MONTH,
    DAYS_IN_WEEK,
    LONG_DELAY,
    days_in_range,
    is_delayed,
    truncate_double,
)
from flightlag.ml.dictionaries import ENCODED_COLUMNS, Dictionaries, distinct_values
from flightlag.session import create_small_dataframe


@dataclass(frozen=True)
class Feature:
    """A model input: its source column, its feature column, and whether it is categorical."""

    source: str
    name: str
    categorical: bool


# Ordered by index in the feature vector.
FEATURES = (
    Feature("day_of_month", "dom_code", categorical=True),
    Feature("day_of_week", "dow_code", categorical=True),
    Feature("sched_dep_time", "dep_clock", categorical=False),
    Feature("sched_arr_time", "arr_clock", categorical=False),
    Feature("carrier", "carrier_code", categorical=True),
    Feature("sched_elapsed", "sched_elapsed", categorical=False),
    Feature("origin", "origin_code", categorical=True),
    Feature("dest", "dest_code", categorical=True),
)
FEATURE_SOURCES = tuple(feature.source for feature in FEATURES)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)


def label(threshold: float = LONG_DELAY) -> Column:
    """Return 1 if the departure delay is strictly above the threshold, 0 if not, and null if the delay is null."""
    return is_delayed(threshold=threshold).cast("double")


def calendar_codes() -> dict[str, Column]:
    """Return zero-based day-of-month and day-of-week columns."""
    return {
        "dom_code": F.col("day_of_month") - 1.0,
        "dow_code": F.col("day_of_week") - 1.0,
    }


def scheduled_clocks() -> dict[str, Column]:
    """Return the scheduled departure and arrival times, truncated to whole hhmm values."""
    return {
        "dep_clock": truncate_double("sched_dep_time"),
        "arr_clock": truncate_double("sched_arr_time"),
    }


def has_features() -> Column:
    """Return true where all eight features are non-null and both day columns are in range. Never returns null."""
    return (
        F.expr(" AND ".join(f"{source} IS NOT NULL" for source in FEATURE_SOURCES))
        & days_in_range()
    )


def build_examples(
    flights: DataFrame,
    threshold: float = LONG_DELAY,
    keep: Sequence[str] = ("flight_id",),
) -> DataFrame:
    """Filter to flights valid for training and select the ``keep`` columns, feature sources, delay and ``label``."""
    valid_flights = flights.where(has_features() & F.col("dep_delay").isNotNull())
    return valid_flights.select(
        *keep, *FEATURE_SOURCES, "dep_delay", label(threshold).alias("label")
    )


def with_features(flights: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add the eight features as doubles, plus ``known``. Values missing from the dictionaries get null codes."""
    codes = {f"{name}_code": F.expr(f"double({name}_code)") for name in ENCODED_COLUMNS}
    return dictionaries.encode(flights).withColumns(
        calendar_codes() | scheduled_clocks() | codes
    )


def labelled_features(flights: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return each example's ID, label and eight features, both as separate columns and as a ``features`` array."""
    return with_features(build_examples(flights), dictionaries).select(
        "flight_id", "label", *FEATURE_NAMES, F.array(*FEATURE_NAMES).alias("features")
    )


def get_cardinalities(dictionary_sizes: Mapping[str, int]) -> dict[str, int]:
    """Return the cardinality of each categorical feature. Day features use their full range, regardless of the data."""
    sizes_by_source = {
        "day_of_month": DAYS_IN_MONTH,
        "day_of_week": DAYS_IN_WEEK,
        **dictionary_sizes,
    }
    return {
        feature.name: sizes_by_source[feature.source]
        for feature in FEATURES
        if feature.categorical
    }


def category_metadata(cardinality: int) -> dict:
    """Build nominal column metadata with the given cardinality, so estimators can skip a pass to count categories."""
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}


def categorical_slots(flights: DataFrame, max_bins: int) -> DataFrame:
    """Return each categorical feature's index, its cardinality for these flights, and whether it fits ``max_bins``."""
    sizes = dict.fromkeys(ENCODED_COLUMNS, 0) | dict(
        distinct_values(flights).groupBy("feature").count().collect()
    )
    rows = [
        (FEATURE_NAMES.index(name), name, cardinality, cardinality <= max_bins)
        for name, cardinality in get_cardinalities(sizes).items()
    ]
    return create_small_dataframe(
        flights.sparkSession,
        rows,
        "slot int, feature string, arity int, fits_bins boolean",
    )


def feature_vector(
    dictionaries: Dictionaries, features: Sequence[Feature] = FEATURES
) -> Column:
    """Assemble the ``with_features`` columns into a ``features`` vector, filling nulls with 0.

    The vector's metadata marks the categorical features. Without it, a tree would treat their codes as continuous.
    """
    cardinalities = get_cardinalities(dictionaries.sizes)
    attrs_by_type = {"nominal": [], "numeric": []}
    for index, feature in enumerate(features):
        if feature.categorical:
            attrs_by_type["nominal"].append(
                {
                    "idx": index,
                    "name": feature.name,
                    "num_vals": max(cardinalities[feature.name], 1),
                }
            )
        else:
            attrs_by_type["numeric"].append({"idx": index, "name": feature.name})
    attribute_group = {
        "attrs": {kind: attrs for kind, attrs in attrs_by_type.items() if attrs},
        "num_attrs": len(features),
    }
    values = F.expr(
        f"array({', '.join(f'coalesce({feature.name}, 0)' for feature in features)})"
    )
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": attribute_group}
    )
