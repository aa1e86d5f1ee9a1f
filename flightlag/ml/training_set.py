"""Training data encoded for Spark ML estimators, materialized once and reused across fits."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import (
    FEATURES,
    Feature,
    get_cardinalities,
    category_metadata,
    feature_vector,
    with_features,
)
from flightlag.storage.scratch import materialize_in_slices, temporary_folder

# Inputs with few partitions (e.g. one or two files) are repartitioned to this many, capped at the default parallelism.
_MIN_TASKS = 16

# Estimators cache over 100 bytes per example, about ten times its Parquet size, and scan all examples on every pass.
# Partitions are therefore sized by row count rather than file size.
_EXAMPLES_PER_TASK = 500_000


@dataclass(frozen=True)
class TrainingSet:
    """Rows of (flight_id, label, dep_delay, features), with the dictionaries and definitions of those features."""

    rows: DataFrame
    dictionaries: Dictionaries
    features: tuple[Feature, ...]

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the examples by a condition on their ID or label."""
        return replace(self, rows=self.rows.where(condition))

    def bins_needed(self) -> int:
        """Return the minimum ``maxBins`` that covers the cardinality of every categorical feature."""
        cardinalities = get_cardinalities(self.dictionaries.sizes)
        return max(
            2, *(cardinalities.get(feature.name, 0) for feature in self.features)
        )

    def weighted(self) -> DataFrame:
        """Return the rows with a ``weight`` of 1, plus zero-weight padding rows for tree estimators.

        Spark caps a tree's bin count at the row count. Padding guarantees enough rows without affecting weighted counts.
        """
        zeros = dict.fromkeys(
            ["label", "dep_delay", "weight", *(f.name for f in self.features)],
            F.lit(0.0),
        )
        padding = (
            self.rows.sparkSession.range(self.bins_needed(), numPartitions=1)
            .toDF("flight_id")
            .withColumns(zeros)
        )
        padding = padding.select("*", feature_vector(self.dictionaries, self.features))
        weighted_rows = self.rows.withColumn("weight", F.lit(1.0))
        return weighted_rows.unionByName(padding.select(*weighted_rows.columns))


@contextmanager
def prepared(
    examples: DataFrame,
    dictionaries: Dictionaries,
    features: tuple[Feature, ...] = FEATURES,
) -> Iterator[TrainingSet]:
    """Encode ``build_examples`` output once and materialize it in shared storage until the context exits."""
    spark = examples.sparkSession
    feature_names = [feature.name for feature in features]
    min_partitions = min(spark.sparkContext.defaultParallelism, _MIN_TASKS)
    if examples.rdd.getNumPartitions() < min_partitions:
        examples = examples.repartition(min_partitions, "flight_id")
    encoded = with_features(examples, dictionaries).select(
        "flight_id", "label", "dep_delay", *feature_names
    )
    label = F.col("label").alias("label", metadata=category_metadata(2))
    with temporary_folder(spark, "examples") as temp_dir:
        materialized = materialize_in_slices(encoded, temp_dir, _EXAMPLES_PER_TASK)
        rows = materialized.select(
            "flight_id", label, "dep_delay", feature_vector(dictionaries, features)
        )
        yield TrainingSet(rows, dictionaries, features)
