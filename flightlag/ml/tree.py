"""Decision tree classifier for flight delays: training, scoring, persistence and node inspection."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flightlag.ml.dictionaries import ENCODED_COLUMNS, Dictionaries
from flightlag.ml.features import (
    FEATURES,
    Feature,
    feature_vector,
    has_features,
    with_features,
)
from flightlag.ml.sampling import DEFAULT_SEED
from flightlag.ml.training_set import TrainingSet, prepared
from flightlag.session import run_concurrently, create_small_dataframe
from flightlag.storage.files import publish, read_publish_metadata
from flightlag.storage.scratch import temporary_folder

SCORED = "scored"
UNKNOWN = "unknown"
INCOMPLETE = "incomplete"

_NODE_SCHEMA = (
    "node_id int, feature string, threshold double, left_values array<string>, "
    "examples bigint, delayed_examples bigint, prediction double"
)


@dataclass(frozen=True)
class TreeSettings:
    """Decision tree hyperparameters."""

    impurity: str = "gini"
    max_depth: int = 9
    max_bins: int = 7000
    seed: int = DEFAULT_SEED


class Node(NamedTuple):
    """A node of a fitted tree. The root is node 1, and node n has children 2n (left) and 2n + 1 (right).

    An example goes left if its ``feature`` value is at most ``threshold`` or, as a string, is in ``left_values``.
    Clock times are truncated before comparison.
    """

    node_id: int
    feature: str | None
    threshold: float | None
    left_values: list[str] | None
    examples: int
    delayed_examples: int
    prediction: float


@dataclass(frozen=True)
class DelayTree:
    """A fitted decision tree and the dictionaries used to encode its categorical features."""

    model: DecisionTreeClassificationModel
    dictionaries: Dictionaries
    features: tuple[Feature, ...]
    saved_at: str | None = None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        dictionaries: Dictionaries,
        settings: TreeSettings = TreeSettings(),
        features: tuple[Feature, ...] = FEATURES,
    ) -> "DelayTree":
        """Fit a tree on ``build_examples`` output. All carrier and airport codes must be in the dictionaries."""
        with prepared(examples, dictionaries, features) as training:
            return cls.grow(training, settings)

    @classmethod
    def grow(
        cls, training: TrainingSet, settings: TreeSettings = TreeSettings()
    ) -> "DelayTree":
        """Fit a tree on a training set already encoded by ``prepared``."""
        if training.bins_needed() > settings.max_bins:
            raise ValueError(
                f"{settings.max_bins} bins do not cover a feature of {training.bins_needed()} categories"
            )
        estimator = DecisionTreeClassifier(
            impurity=settings.impurity,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            seed=settings.seed,
            weightCol="weight",
            rawPredictionCol="leaf_counts",
            leafCol="leaf",
            probabilityCol="",
            predictionCol="",
        )
        return cls(
            estimator.fit(training.weighted()), training.dictionaries, training.features
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DelayTree":
        """Read a tree written by ``save``."""
        features_by_name = {feature.name: feature for feature in FEATURES}
        features = tuple(
            features_by_name[name]
            for name in read_publish_metadata(spark, path)["features"]
        )
        model = DecisionTreeClassificationModel.load(f"{path}/tree")
        return cls(
            model, Dictionaries.load(spark, f"{path}/dictionaries"), features, path
        )

    def save(self, path: str, **metadata: int) -> "DelayTree":
        """Publish the tree, dictionaries and ``metadata`` as one directory, so readers never see a partial model."""

        def write(staging_dir: str) -> None:
            run_concurrently(
                self._spark,
                lambda: self.model.save(f"{staging_dir}/tree"),
                lambda: self.dictionaries.save(f"{staging_dir}/dictionaries"),
            )

        publish(
            self._spark,
            path,
            write,
            {"features": [feature.name for feature in self.features], **metadata},
        )
        return replace(self, saved_at=path)

    def score(self, flights: DataFrame, only: Column | bool = True) -> DataFrame:
        """Add ``status`` and, for 'scored' flights, the predictions from ``verdicts``. Supports streaming DataFrames.

        A flight is 'incomplete' if a feature is missing or a day is out of range, and otherwise 'unknown'
        if any of its codes is not in the dictionaries. ``only`` further restricts which rows get predictions.
        """
        status = (
            F.when(~has_features(), INCOMPLETE)
            .when(F.col("known"), SCORED)
            .otherwise(UNKNOWN)
        )
        inputs = with_features(flights, self.dictionaries).select(
            *flights.columns,
            status.alias("status"),
            feature_vector(self.dictionaries, self.features),
        )
        return self.verdicts(inputs, (F.col("status") == SCORED) & only).drop(
            "features"
        )

    def verdicts(self, df: DataFrame, only: Column | bool = True) -> DataFrame:
        """Add prediction columns computed from ``features``. Rows that do not satisfy ``only`` get nulls.

        The columns are ``leaf`` (indexed left to right), the leaf's training counts ``leaf_examples`` and
        ``leaf_delayed``, its delay rate ``probability``, and ``prediction`` (1 if the rate exceeds 0.5, else 0).
        """
        predictions = self.model.transform(df).withColumns(
            {
                "leaf": F.when(F.lit(only), F.col("leaf")),
                "leaf_counts": F.when(F.lit(only), vector_to_array("leaf_counts")),
            }
        )
        return predictions.selectExpr(
            *(f"`{name}`" for name in df.columns),
            "int(leaf) AS leaf",
            "bigint(leaf_counts[0] + leaf_counts[1]) AS leaf_examples",
            "bigint(leaf_counts[1]) AS leaf_delayed",
            "try_divide(leaf_counts[1], leaf_counts[0] + leaf_counts[1]) AS probability",
            "double(leaf_counts[1] > leaf_counts[0]) AS prediction",
        )

    def nodes(self) -> list[Node]:
        """Return the tree's nodes in preorder. The node count is bounded by the tree depth."""
        saved_nodes = {row.id: row for row in self._saved_nodes()}
        # Safe to collect: fitting has verified that no dictionary is larger than the number of bins.
        values_by_code = {
            (row.feature, row.code): row.value for row in self._used_entries().collect()
        }

        def traverse(saved_id: int, node_id: int) -> list[Node]:
            row = saved_nodes[saved_id]
            on_time, delayed = (int(count) for count in row.impurityStats)
            node = Node(
                node_id,
                None,
                None,
                None,
                on_time + delayed,
                delayed,
                float(delayed > on_time),
            )
            if row.leftChild < 0:
                return [node]
            feature = self.features[row.split.featureIndex]
            split_values = row.split.leftCategoriesOrThreshold
            if feature.source in ENCODED_COLUMNS:
                node = node._replace(
                    left_values=[
                        values_by_code[feature.source, int(code)]
                        for code in split_values
                    ]
                )
            elif feature.categorical:
                node = node._replace(
                    left_values=[str(int(code) + 1) for code in split_values]
                )
            else:
                node = node._replace(threshold=split_values[0])
            node = node._replace(feature=feature.source)
            return [
                node,
                *traverse(row.leftChild, 2 * node_id),
                *traverse(row.rightChild, 2 * node_id + 1),
            ]

        return traverse(0, 1)

    def node_table(self) -> DataFrame:
        """Return ``nodes`` as a DataFrame."""
        return create_small_dataframe(self._spark, self.nodes(), _NODE_SCHEMA)

    def importances(self) -> DataFrame:
        """Return each feature's split count and importance (its fraction of the total impurity decrease)."""
        split_features = [node.feature for node in self.nodes()]
        scores = self.model.featureImportances.toArray().tolist()
        rows = [
            (feature.source, split_features.count(feature.source), score)
            for feature, score in zip(self.features, scores)
        ]
        return create_small_dataframe(
            self._spark, rows, "feature string, splits int, importance double"
        )

    @property
    def _spark(self) -> SparkSession:
        return self.dictionaries.entries.rows.sparkSession

    def _used_entries(self) -> DataFrame:
        return self.dictionaries.entries.rows.where(
            F.col("feature").isin([f.source for f in self.features])
        )

    def _saved_nodes(self) -> list[Row]:
        """Read the nodes from the saved model's Parquet data, since PySpark does not expose them directly."""
        if self.saved_at is not None:
            return self._spark.read.parquet(f"{self.saved_at}/tree/data").collect()
        with temporary_folder(self._spark, "tree") as temp_dir:
            self.model.save(temp_dir)
            return self._spark.read.parquet(f"{temp_dir}/data").collect()
