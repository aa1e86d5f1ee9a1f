"""Alternative models on the same eight features: benchmark classifiers and a delay regression."""

from collections.abc import Callable

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import percent
from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import (
    get_cardinalities,
    category_metadata,
    build_examples,
    feature_vector,
    with_features,
)
from flightlag.ml.metrics import label_counts, compute_ranking_metrics
from flightlag.ml.sampling import TEST, Sampling
from flightlag.ml.training_set import TrainingSet, prepared
from flightlag.ml.tree import DelayTree, TreeSettings
from flightlag.session import map_concurrently, create_small_dataframe

# A fitted classifier: maps ``TrainingSet`` rows to their ``label`` and the predicted ``probability`` of a long delay.
Scorer = Callable[[DataFrame], DataFrame]

FOREST_PARAMS = {"numTrees": 16, "maxDepth": 6, "minInstancesPerNode": 20}
LOGISTIC_PARAMS = {"regParam": 0.01, "maxIter": 50, "tol": 1e-4}
REGRESSION_TREE_PARAMS = {"maxDepth": 6, "minInstancesPerNode": 100}

# Delay is not linear in the time features, so logistic regression uses hourly buckets. These are the bucket widths.
_UNITS_PER_HOUR = {"dep_clock": 100, "arr_clock": 100, "sched_elapsed": 60}
_LAST_HOUR = 24


def compare_classifiers(
    flights: DataFrame, sampling: Sampling = Sampling()
) -> DataFrame:
    """Compare accuracy and AUC of a majority baseline, tree, random forest and logistic regression on one test set."""
    spark = flights.sparkSession
    examples = build_examples(flights)
    trainers = {
        "majority": _fit_majority,
        "tree": _fit_tree,
        "forest": _fit_forest,
        "logistic": _fit_logistic,
    }

    with prepared(sampling.rebalance(examples), Dictionaries.build(flights)) as sampled:
        training = sampled.where(sampling.is_for_training())
        test = sampled.where(~sampling.is_for_training())

        def evaluate(name: str) -> tuple:
            scorer = trainers[name](training, sampling.seed)
            return name, *compute_ranking_metrics(scorer(test.rows)).collect()[0]

        results = map_concurrently(spark, evaluate, list(trainers))

    return create_small_dataframe(
        spark, results, "model string, test_rows bigint, correct bigint, auc double"
    ).select(
        "model",
        F.lit(examples.count()).cast("bigint").alias("examples"),
        "test_rows",
        "correct",
        percent(F.col("correct"), F.col("test_rows")).alias("correct_pct"),
        "auc",
    )


def predict_delay_minutes(
    flights: DataFrame, sampling: Sampling = Sampling(keep_rate=1.0)
) -> DataFrame:
    """Return every example with its split (``side``) and, for test rows, the predicted departure delay in minutes.

    Uses a regression tree with a large minimum leaf size, so that a single outlier cannot
    dominate a leaf's mean.
    """
    examples = build_examples(flights)
    dictionaries = Dictionaries.build(flights)
    estimator = DecisionTreeRegressor(
        **REGRESSION_TREE_PARAMS,
        labelCol="dep_delay",
        weightCol="weight",
        seed=sampling.seed,
    )
    with prepared(sampling.split(examples)[0], dictionaries) as training:
        model = estimator.setMaxBins(training.bins_needed()).fit(training.weighted())
    inputs = with_features(examples, dictionaries).select(
        "flight_id",
        "dep_delay",
        sampling.side().alias("side"),
        feature_vector(dictionaries),
    )
    minutes = F.when(F.col("side") == TEST, F.col("prediction"))
    return model.transform(inputs).select(
        "flight_id", "dep_delay", "side", minutes.alias("predicted_minutes")
    )


def _fit_majority(training: TrainingSet, seed: int) -> Scorer:
    [(delayed, on_time)] = training.rows.agg(*label_counts()).collect()
    return lambda df: df.withColumn("probability", F.lit(float(delayed > on_time)))


def _fit_tree(training: TrainingSet, seed: int) -> Scorer:
    return DelayTree.grow(training, TreeSettings(seed=seed)).verdicts


def _fit_forest(training: TrainingSet, seed: int) -> Scorer:
    estimator = RandomForestClassifier(
        **FOREST_PARAMS, maxBins=training.bins_needed(), weightCol="weight", seed=seed
    )
    model = estimator.fit(training.weighted())
    return lambda df: _with_probability(model, df)


def _fit_logistic(training: TrainingSet, seed: int) -> Scorer:
    if training.rows.isEmpty():
        return _fit_majority(training, seed)
    category_cols = _levels(training)
    one_hot_cols = [f"{name}_indicators" for name in category_cols]
    stages = [
        OneHotEncoder(
            inputCols=list(category_cols), outputCols=one_hot_cols, dropLast=False
        ),
        VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        LogisticRegression(**LOGISTIC_PARAMS),
    ]

    def to_categorical(df: DataFrame) -> DataFrame:
        return df.withColumn("slots", vector_to_array("features")).select(
            "label", *category_cols.values()
        )

    model = Pipeline(stages=stages).fit(to_categorical(training.rows))
    return lambda df: _with_probability(model, to_categorical(df))


def _levels(training: TrainingSet) -> dict[str, Column]:
    """Return a categorical column for each element of the ``slots`` array, keyed by feature name."""
    cardinalities = get_cardinalities(training.dictionaries.sizes)
    category_cols = {}
    for index, feature in enumerate(training.features):
        if feature.categorical:
            category_expr = f"slots[{index}]"
            cardinality = max(cardinalities[feature.name], 2)
        else:
            category_expr = f"int(greatest(0, least({_LAST_HOUR}, slots[{index}] / {_UNITS_PER_HOUR[feature.name]})))"
            cardinality = _LAST_HOUR + 1
        category_cols[feature.name] = F.expr(category_expr).alias(
            feature.name, metadata=category_metadata(cardinality)
        )
    return category_cols


def _with_probability(model: Transformer, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn(
        "probability", vector_to_array("probability")[1]
    )
