"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlag.storage.scratch import SizedTable, checkpoint

# A key is hot if it accounts for more than 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000

_BYTES_PER_ID = 16


def join_lookup(
    df: DataFrame,
    lookup: SizedTable,
    join_keys: Sequence[str],
    how: str = "left",
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``join_keys``, using null-safe equality.

    A small lookup is broadcast. For a large one, only the hot key entries are broadcast, to avoid
    skewed partitions; all other rows go through a sort-merge join.
    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Pass ``hot_keys=0`` to skip hot key detection
    when keys are known not to be skewed, such as IDs.
    """
    if lookup.is_small:
        return join_null_safe(df, F.broadcast(lookup.rows), join_keys, how)
    sort_merge_lookup = lookup.rows.hint("merge")
    hot_keys_df = (
        None
        if hot_keys == 0 or df.isStreaming
        else _find_hot_keys(df, join_keys, hot_keys)
    )
    if hot_keys_df is None:
        return join_null_safe(df, sort_merge_lookup, join_keys, how)

    hot_lookup = F.broadcast(
        join_null_safe(lookup.rows, hot_keys_df, join_keys, "left_semi")
    )
    broadcast_joined = join_null_safe(
        join_null_safe(df, hot_keys_df, join_keys, "left_semi"),
        hot_lookup,
        join_keys,
        how,
    )
    sort_merge_joined = join_null_safe(
        join_null_safe(df, hot_keys_df, join_keys, "left_anti"),
        sort_merge_lookup,
        join_keys,
        how,
    )
    return broadcast_joined.unionByName(sort_merge_joined)


def get_distinct_ids(batch_df: DataFrame, key: str) -> SizedTable:
    """Return a batch's distinct IDs for use with ``join_ids``. IDs are assumed to be non-null."""
    row_count = batch_df.count()
    return SizedTable(
        batch_df.select(key).distinct(), row_count, row_count * _BYTES_PER_ID
    )


def join_ids(stored_df: DataFrame, ids: SizedTable, how: str) -> DataFrame:
    """Run a 'left_semi' or 'left_anti' join, using plain equality to avoid shuffling a table bucketed by ID."""
    return stored_df.join(
        F.broadcast(ids.rows) if ids.is_small else ids.rows.hint("merge"),
        ids.rows.columns,
        how,
    )


def filter_by_batch_ids(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large stored table to the IDs present in a batch.

    IDs mostly increase over time, so filtering on the batch's ID range lets the scan skip most old Parquet files.
    """
    min_id, max_id = batch_df.agg(F.min(key), F.max(key)).first()
    return join_ids(
        stored_df.where(F.col(key).between(F.lit(min_id), F.lit(max_id))),
        get_distinct_ids(batch_df, key),
        "left_semi",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe equi-join, keeping the key columns from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[str], max_hot_keys: int
) -> DataFrame | None:
    """Return the keys found in more than ``1 / max_hot_keys`` of rows, with a broadcast hint; None if there are none."""
    frequencies = df.groupBy(*join_keys).agg(F.count("*").alias("_rows"))
    skew_threshold = frequencies.agg(F.sum("_rows") / max_hot_keys).scalar()
    hot_keys_df = checkpoint(
        frequencies.where(F.col("_rows") > skew_threshold).select(*join_keys)
    )
    return None if hot_keys_df.isEmpty() else F.broadcast(hot_keys_df)
