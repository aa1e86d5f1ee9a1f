"""Distributed prefix sums in two passes: within each partition, and over the partition totals."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlag.llm.arrays import lengths_to_offsets
from flightlag.llm.workspace import Workspace


def compute_partition_offsets(df: DataFrame, length_col: str) -> np.ndarray:
    """Return the start offset of each ``partition`` id: the sum of ``length_col`` over all lower ids.

    Collects one total per first-pass task to the driver. ``df`` must be materialised so that the partition ids
    assigned in that pass cannot change when a task is rerun.
    """
    totals = dict(df.groupBy("partition").agg(F.sum(length_col)).collect())
    return lengths_to_offsets(
        np.array(
            [
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0) + 1)
            ]
        )
    )


def with_preceding_weight(
    work: Workspace, df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``weight_before``, the exclusive prefix sum of ``weight`` within each group.

    Expects few groups and no ties in ``order_by``. Rows are range-partitioned evenly, so no task has to process a
    whole group. The broadcast table has at most one row per partition plus one per group.
    """
    partitioned = work.store(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    def sum_preceding(keys: Sequence[str], sort_cols: Sequence[Column | str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("weight").over(window), F.lit(0))

    totals = partitioned.groupBy(group_col, "slice").agg(
        F.sum("weight").alias("weight")
    )
    offsets = F.broadcast(
        totals.select(
            group_col,
            "slice",
            sum_preceding([group_col], ["slice"]).alias("slice_start"),
        )
    )
    weight_before = F.col("slice_start") + sum_preceding([group_col, "slice"], order_by)
    return partitioned.join(offsets, [group_col, "slice"]).select(
        *df.columns, weight_before.alias("weight_before")
    )
