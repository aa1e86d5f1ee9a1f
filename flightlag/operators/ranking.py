"""Top-k selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlag.operators.lookups import join_lookup
from flightlag.operators.windows import with_running_totals
from flightlag.storage.scratch import SizedTable, checkpoint


def descending_order(measure: str, key: str) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``key`` ascending to break ties, both with nulls last."""
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def ascending_order(*col_names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in col_names]


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. Spark applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def rank_rows(
    df: DataFrame, measure: str, rank_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank rows within each group by descending measure, as SQL ``RANK`` does. Null measures get a null rank.

    Only distinct values are ranked and then joined back, so the input rows are never sorted by group.
    The input is read more than once, so the measure must be deterministic.
    """
    counts = (
        df.where(F.col(measure).isNotNull())
        .groupBy(*keys, measure)
        .agg(F.count("*").alias("_rows"))
    )
    stored_counts = SizedTable.store(counts)
    ranks = with_running_totals(stored_counts, keys, [F.desc(measure)], ["_rows"])
    ranks = ranks.select(*keys, measure, (F.col("_rows_before") + 1).alias(rank_col))
    return join_lookup(df, stored_counts.derive(ranks), [*keys, measure])


def rank_groups(aggregated_df: DataFrame, **measures: str) -> DataFrame:
    """Rank aggregated rows as ``rank_rows`` does. Keyword arguments map each rank column to its measure.

    The input is materialized first, because floating-point sums can differ slightly when recomputed.
    """
    stored = SizedTable.store(aggregated_df)
    ranked = stored.rows
    for rank_col, measure in measures.items():
        if stored.is_small:
            rank = (
                F.rank().over(Window.orderBy(F.desc_nulls_last(measure))).cast("bigint")
            )
            ranked = ranked.withColumn(
                rank_col, F.when(F.col(measure).isNotNull(), rank)
            )
        else:
            ranked = checkpoint(rank_rows(ranked, measure, rank_col))
    return ranked
