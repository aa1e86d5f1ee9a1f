"""Feature engineering queries. Any tables they write are stored in the shared directory."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from flightlag.ml import features
from flightlag.ml.dictionaries import ENCODED_COLUMNS, Dictionaries
from flightlag.ml.drift import compute_feature_drift
from flightlag.ml.sampling import Sampling
from flightlag.ml.screening import best_split_gains
from flightlag.ml.tree import TreeSettings
from flightlag.sources.tables import read_flights, read_schedule
from flightlag.storage.files import publish_table
from flightlag.storage.scratch import new_scratch_path

EXAMPLES_SQL = """
SELECT *, CASE WHEN dep_delay > 40 THEN 1 ELSE 0 END::DOUBLE AS label FROM flights
WHERE day_of_month BETWEEN 1 AND 31 AND day_of_week BETWEEN 1 AND 7
  AND carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
  AND sched_dep_time IS NOT NULL AND sched_arr_time IS NOT NULL AND sched_elapsed IS NOT NULL AND dep_delay IS NOT NULL
"""


def _build_dictionary(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return Dictionaries.build(
        read_flights(spark, data_dir), [column]
    ).entries.rows.drop("feature")


def _dictionary_sql(column: str) -> str:
    return f"""
SELECT {column} AS value, (row_number() OVER (ORDER BY {column}) - 1)::INT AS code
FROM flights WHERE {column} IS NOT NULL GROUP BY {column}
"""


def carrier_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each carrier to an integer code."""
    return _build_dictionary(spark, data_dir, "carrier")


CARRIER_DICTIONARY_SQL = _dictionary_sql("carrier")


def origin_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each origin to an integer code."""
    return _build_dictionary(spark, data_dir, "origin")


ORIGIN_DICTIONARY_SQL = _dictionary_sql("origin")


def dest_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each destination to an integer code, assigned independently of the origin codes."""
    return _build_dictionary(spark, data_dir, "dest")


DEST_DICTIONARY_SQL = _dictionary_sql("dest")


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the carrier, origin and destination dictionaries."""
    return Dictionaries.build(read_flights(spark, data_dir)).save(
        new_scratch_path(spark, "dictionaries")
    )


CATEGORY_DICTIONARIES_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS feature, * FROM ({_dictionary_sql(column)})"
    for column in ("carrier", "origin", "dest")
)

_LOOK_UP_CODES = f"""
LEFT JOIN ({CARRIER_DICTIONARY_SQL}) c ON c.value = carrier
LEFT JOIN ({ORIGIN_DICTIONARY_SQL}) o ON o.value = origin
LEFT JOIN ({DEST_DICTIONARY_SQL}) d ON d.value = dest
"""


def encode_categories(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Encode the schedule with historical dictionaries. Flag unseen categories, or fail on them if ``strict``."""
    schedule = (
        read_schedule(spark, data_dir)
        .select("schedule_id", *ENCODED_COLUMNS)
        .distinct()
    )
    return (
        Dictionaries.build(read_flights(spark, data_dir))
        .encode(schedule, strict)
        .drop(*ENCODED_COLUMNS)
    )


ENCODE_CATEGORIES_SQL = f"""
SELECT DISTINCT schedule_id, c.code AS carrier_code, o.code AS origin_code, d.code AS dest_code,
       c.code + o.code + d.code IS NOT NULL AS known
FROM flight_schedule {_LOOK_UP_CODES}
"""


def delay_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each flight 1 if its departure delay exceeds 40 minutes, otherwise 0 (including null delays)."""
    return (
        read_flights(spark, data_dir)
        .select("flight_id", features.label().alias("label"))
        .fillna({"label": 0.0})
    )


DELAY_LABEL_SQL = (
    "SELECT flight_id, coalesce(dep_delay > 40, false)::DOUBLE AS label FROM flights"
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-based day of month and day of week for each flight."""
    flights = read_flights(spark, data_dir).withColumns(features.calendar_codes())
    return flights.select("flight_id", "dom_code", "dow_code")


CALENDAR_FEATURES_SQL = """
SELECT flight_id, day_of_month::DOUBLE - 1 AS dom_code, day_of_week::DOUBLE - 1 AS dow_code FROM flights
"""


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled times, truncated to whole numbers, and its scheduled duration."""
    flights = read_flights(spark, data_dir).withColumns(features.scheduled_clocks())
    return flights.select("flight_id", "dep_clock", "arr_clock", "sched_elapsed")


SCHEDULE_FEATURES_SQL = """
SELECT flight_id, trunc(sched_dep_time) AS dep_clock, trunc(sched_arr_time) AS arr_clock, sched_elapsed FROM flights
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the labelled feature table used for training."""
    flights = read_flights(spark, data_dir)
    examples = features.labelled_features(flights, Dictionaries.build(flights))
    return publish_table(examples, new_scratch_path(spark, "features"))


FEATURE_TABLE_SQL = f"""
SELECT flight_id, label, (day_of_month - 1)::DOUBLE AS dom_code, (day_of_week - 1)::DOUBLE AS dow_code,
       trunc(sched_dep_time) AS dep_clock, trunc(sched_arr_time) AS arr_clock, c.code::DOUBLE AS carrier_code,
       sched_elapsed, o.code::DOUBLE AS origin_code, d.code::DOUBLE AS dest_code,
       [dom_code, dow_code, dep_clock, arr_clock, carrier_code, sched_elapsed, origin_code, dest_code] AS features
FROM ({EXAMPLES_SQL}) {_LOOK_UP_CODES}
"""


def labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's label and its feature vector, converted to an array."""
    flights = read_flights(spark, data_dir)
    dictionaries = Dictionaries.build(flights)
    examples = features.with_features(features.build_examples(flights), dictionaries)
    vectors = examples.select(
        "flight_id", "label", features.feature_vector(dictionaries)
    )
    return vectors.withColumn("features", vector_to_array("features"))


LABELED_VECTORS_SQL = f"SELECT flight_id, label, features FROM ({FEATURE_TABLE_SQL})"


def categorical_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's vector index and cardinality, and whether it fits within ``max_bins``."""
    return features.categorical_slots(
        read_flights(spark, data_dir), TreeSettings().max_bins
    )


CATEGORICAL_ARITY_SQL = """
SELECT slot, feature, arity::INT AS arity, arity <= 7000 AS fits_bins
FROM (VALUES (0, 'dom_code', 31),
             (1, 'dow_code', 7),
             (4, 'carrier_code', (SELECT count(DISTINCT carrier) FROM flights)),
             (6, 'origin_code', (SELECT count(DISTINCT origin) FROM flights)),
             (7, 'dest_code', (SELECT count(DISTINCT dest) FROM flights))) slots(slot, feature, arity)
"""


def feature_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best single-split Gini gain on the delay label for each of the eight features."""
    return best_split_gains(read_flights(spark, data_dir))


_VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, {sort_key} AS place, count(*) AS n, sum(label) AS late FROM examples GROUP BY {value}"
    for name, value, sort_key in (
        *(
            (name, name, "avg(label)")
            for name in ("day_of_month", "day_of_week", "carrier", "origin", "dest")
        ),
        *(
            (name, f"trunc({name})", f"trunc({name})")
            for name in ("sched_dep_time", "sched_arr_time")
        ),
        ("sched_elapsed", "sched_elapsed", "sched_elapsed"),
    )
)
FEATURE_SPLIT_GAINS_SQL = f"""
WITH examples AS ({EXAMPLES_SQL}), cuts AS (
    SELECT feature, sum(n) OVER up_to AS left_n, sum(late) OVER up_to AS left_late,
           sum(n) OVER whole AS all_n, sum(late) OVER whole AS all_late
    FROM ({_VALUE_COUNTS})
    WINDOW up_to AS (PARTITION BY feature ORDER BY place), whole AS (PARTITION BY feature)
), rates AS (
    SELECT feature, left_n / all_n AS w, all_late / all_n AS p, left_late / left_n AS l,
           (all_late - left_late) / nullif(all_n - left_n, 0) AS r
    FROM cuts
)
SELECT feature, count(w) AS distinct_values,
       greatest(max(2 * p * (1 - p) - w * 2 * l * (1 - l) - (1 - w) * 2 * r * (1 - r)), 0) AS gain
FROM unnest(['day_of_month', 'day_of_week', 'sched_dep_time', 'sched_arr_time',
             'carrier', 'sched_elapsed', 'origin', 'dest']) names(feature)
LEFT JOIN rates USING (feature) GROUP BY feature
"""


def downsample_on_time(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Return the negative examples (no long delay) retained after downsampling, 85% by default."""
    return rebalance_union(spark, data_dir, sampling).where("label = 0")


def rebalance_union(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Return all positive examples (long delay) together with the downsampled negative examples."""
    return sampling.rebalance(features.build_examples(read_flights(spark, data_dir)))


def train_test_split(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Assign each rebalanced example to the training or test set, split 70/30 by default."""
    return rebalance_union(spark, data_dir, sampling).withColumn(
        "side", sampling.side()
    )


def rebalance_and_split(
    spark: SparkSession, data_dir: str, sampling: Sampling = Sampling()
) -> DataFrame:
    """Return each example's split assignment: training, test or dropped by downsampling."""
    examples = features.build_examples(read_flights(spark, data_dir))
    return examples.select("flight_id", "label", sampling.side().alias("side"))


def schedule_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature drift between the training examples and the scheduled flights."""
    return compute_feature_drift(
        features.build_examples(read_flights(spark, data_dir)),
        read_schedule(spark, data_dir),
    )


def _drift_sql(feature: features.Feature) -> str:
    value = (
        f"trunc({feature.source})"
        if feature.source.endswith("_time")
        else feature.source
    )
    is_seen = "e > 0"
    drift = "sum(abs(e / e_all - p / p_all)) / 2"
    if not feature.categorical:
        is_seen = "value BETWEEN lowest AND highest"
        drift = "max(abs(e_so_far / e_all - p_so_far / p_all))"
    return f"""
SELECT '{feature.source}' AS feature, coalesce(sum(e), 0)::BIGINT AS examples, coalesce(sum(p), 0)::BIGINT AS planned,
       (SELECT count(DISTINCT schedule_id) FROM flight_schedule WHERE {feature.source} IS NULL) AS missing,
       coalesce(sum(p) FILTER (({is_seen}) IS NOT TRUE), 0)::BIGINT AS unseen, {drift} AS drift
FROM (SELECT *, sum(e) OVER (ORDER BY value) AS e_so_far, sum(p) OVER (ORDER BY value) AS p_so_far,
             nullif(sum(e) OVER (), 0) AS e_all, nullif(sum(p) OVER (), 0) AS p_all,
             min(value) FILTER (e > 0) OVER () AS lowest, max(value) FILTER (e > 0) OVER () AS highest
      FROM (SELECT {value} AS value, count(label) AS e, count(*) - count(label) AS p
            FROM (({EXAMPLES_SQL}) UNION ALL BY NAME SELECT DISTINCT * FROM flight_schedule)
            WHERE value IS NOT NULL GROUP BY value))
"""


SCHEDULE_FEATURE_DRIFT_SQL = " UNION ALL ".join(map(_drift_sql, features.FEATURES))
