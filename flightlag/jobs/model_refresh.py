"""Retrain the delay tree on new flights and corrections, and promote it only if it outperforms the serving version.

A model directory contains one saved tree per ``version=<n>/``, and the promotion history in ``serving/``.
"""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.functions.draws import uniform_draw
from flightlag.ml.dictionaries import Dictionaries
from flightlag.ml.features import FEATURE_SOURCES, build_examples
from flightlag.ml.sampling import DEFAULT_SEED
from flightlag.ml.tree import DelayTree, TreeSettings
from flightlag.operators.lookups import get_distinct_ids, join_ids
from flightlag.operators.messages import get_latest_messages
from flightlag.session import map_concurrently, create_small_dataframe
from flightlag.storage.files import exists, is_published, read_publish_metadata
from flightlag.storage.scratch import checkpoint
from flightlag.storage.versions import VersionedFolder

_FIELDS = (*FEATURE_SOURCES, "dep_delay")
_TRAINING_COUNTS = ("examples", "delayed_examples", "train_rows")
_COUNTS = (*_TRAINING_COUNTS, "test_rows", "test_delayed", "correct")


def refresh_model(
    flights: DataFrame,
    feed: DataFrame,
    model_dir: str,
    seed: int = DEFAULT_SEED,
    test_fraction: float = 0.3,
) -> DataFrame:
    """Train a candidate on the flights with the feed upserted, and compare it with the serving version.

    If no version is serving, an initial one is trained on ``flights`` alone. Both are evaluated on ``test_fraction``
    of the flights that appear only in the feed; use the same seed across refreshes so that these never leak into
    training. A flight with an unknown code is treated as predicted on time. The candidate is promoted only if it is
    strictly more accurate. Promotion is committed last, so an interrupted refresh does not affect scoring jobs.

    Returns a row for each of the two versions, with its training and test counts and whether it is ``serving``.
    """
    spark = flights.sparkSession
    settings = TreeSettings(seed=seed)
    base_flights = flights.select("flight_id", *_FIELDS, F.lit(False).alias("held_out"))
    if _serving_log(spark, model_dir).next_version() == 0:
        _promote_version(
            spark, model_dir, _add_version(base_flights, model_dir, settings)
        )

    feed_ids = get_distinct_ids(feed, "flight_id")
    corrected = join_ids(
        base_flights.select("flight_id", "held_out"), feed_ids, "left_semi"
    )
    held_out = F.coalesce(
        "held_out", uniform_draw("flight_id", seed, "refresh") < test_fraction
    ).alias("held_out")
    updates = get_latest_messages(feed, _FIELDS).join(corrected, "flight_id", "left")
    updates = checkpoint(updates.select("flight_id", *_FIELDS, held_out))
    serving_version = _get_serving_version(spark, model_dir)
    candidate_version = _add_version(
        join_ids(base_flights, feed_ids, "left_anti").unionByName(updates),
        model_dir,
        settings,
    )

    test_df = build_examples(updates.where("held_out"))
    old_metrics, new_metrics = map_concurrently(
        spark,
        lambda version: _evaluate(test_df, model_dir, version),
        [serving_version, candidate_version],
    )
    if promoted := new_metrics["correct"] > old_metrics["correct"]:
        _promote_version(spark, model_dir, candidate_version)
    rows = [
        (serving_version, *map(old_metrics.get, _COUNTS), not promoted),
        (candidate_version, *map(new_metrics.get, _COUNTS), promoted),
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"version int, {', '.join(f'{name} bigint' for name in _COUNTS)}, serving boolean",
    )


def load_serving_tree(spark: SparkSession, model_dir: str) -> DelayTree:
    """Load the tree saved in ``model_dir``, or the serving version if ``refresh_model`` manages that directory."""
    if is_published(spark, model_dir):
        return DelayTree.load(spark, model_dir)
    return DelayTree.load(
        spark, _folder(model_dir, _get_serving_version(spark, model_dir))
    )


def _add_version(flights: DataFrame, model_dir: str, settings: TreeSettings) -> int:
    spark = flights.sparkSession
    examples = build_examples(flights, keep=["flight_id", "held_out"])
    version = next(
        number
        for number in itertools.count(1)
        if not exists(spark, _folder(model_dir, number))
    )
    counts = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1), F.count_if(~F.col("held_out"))
    ).first()
    tree = DelayTree.fit(
        examples.where(~F.col("held_out")), Dictionaries.build(flights), settings
    )
    tree.save(_folder(model_dir, version), **dict(zip(_TRAINING_COUNTS, counts)))
    return version


def _evaluate(test_df: DataFrame, model_dir: str, version: int) -> dict[str, int]:
    spark = test_df.sparkSession
    path = _folder(model_dir, version)
    scored = DelayTree.load(spark, path).score(test_df).fillna({"prediction": 0.0})
    metrics = scored.selectExpr(
        "count(*) AS test_rows",
        "count_if(label = 1) AS test_delayed",
        "count_if(label = prediction) AS correct",
    )
    return read_publish_metadata(spark, path) | metrics.first().asDict()


def _folder(model_dir: str, version: int) -> str:
    return f"{model_dir}/version={version}"


def _serving_log(spark: SparkSession, model_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{model_dir}/serving")


def _get_serving_version(spark: SparkSession, model_dir: str) -> int:
    return _serving_log(spark, model_dir).latest("model").first().version


def _promote_version(spark: SparkSession, model_dir: str, version: int) -> None:
    log = _serving_log(spark, model_dir)
    log.commit(
        log.next_version(),
        model=create_small_dataframe(spark, [(version,)], "version int"),
    )
