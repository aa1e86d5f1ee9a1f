"""Exact window calculations over groups of any size.

A standard window processes each group in one task, so it is used only when the measured table size is
small. Large tables are range-partitioned on the sort order into evenly sized slices, one per task. The
window runs within each slice, using a joined summary row to carry over state from the preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlag.operators.lookups import join_lookup
from flightlag.storage.scratch import SizedTable, checkpoint

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_SLICE_BYTES = 128 * 2**20


def with_running_totals(
    table: SizedTable, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` (the sum over the group's preceding rows) and ``<column>_total`` (the group total)."""
    if table.is_small:
        return table.rows.withColumns(
            _build_prefix_sum_columns(keys, order_by, columns)
            | _build_total_columns(keys, columns)
        )

    def compute_slice_offsets(sliced: DataFrame) -> DataFrame:
        slice_sums = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        return slice_sums.withColumns(
            _build_prefix_sum_columns(keys, [_SLICE_COLUMN], columns)
            | _build_total_columns(keys, columns)
        ).drop(*columns)

    local_sums = _build_prefix_sum_columns([*keys, _SLICE_COLUMN], order_by, columns)
    with_offsets = _with_slice_context(table, keys, order_by, compute_slice_offsets)
    return with_offsets.withColumns(
        {name: F.col(name) + local_sum for name, local_sum in local_sums.items()}
    ).drop(_SLICE_COLUMN)


def with_row_index(
    table: SizedTable, keys: Sequence[str], order_by: SortOrder, index_column: str
) -> DataFrame:
    """Add a consecutive zero-based row index within each group. ``order_by`` must have no ties."""
    with_ones = SizedTable(
        table.rows.withColumn("_one", F.lit(1)), table.row_count, table.byte_size
    )
    indexed = with_running_totals(with_ones, keys, order_by, ["_one"])
    return indexed.select(*table.rows.columns, F.col("_one_before").alias(index_column))


def with_lag_columns(
    table: SizedTable, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>``, the value in the group's preceding row. ``order_by`` must have no ties."""
    if table.is_small:
        return table.rows.withColumns(build_lag_columns(keys, [order_by], columns))

    def compute_boundary_lags(sliced: DataFrame) -> DataFrame:
        last_rows = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
            *(F.max_by(name, order_by).alias(name) for name in columns)
        )
        return last_rows.withColumns(
            build_lag_columns(keys, [_SLICE_COLUMN], columns)
        ).drop(*columns)

    is_first_in_slice = (
        F.row_number().over(Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(order_by))
        == 1
    )
    local_lags = build_lag_columns([*keys, _SLICE_COLUMN], [order_by], columns)
    lag_columns = {
        name: F.when(is_first_in_slice, F.col(name)).otherwise(local_lag)
        for name, local_lag in local_lags.items()
    }
    return (
        _with_slice_context(table, keys, [order_by], compute_boundary_lags)
        .withColumns(lag_columns)
        .drop(_SLICE_COLUMN)
    )


def build_lag_columns(
    keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> dict[str, Column]:
    """Build the same columns as ``with_lag_columns`` using a standard window, for groups known to be small."""
    return {
        f"previous_{name}": F.lag(name).over(
            Window.partitionBy(*keys).orderBy(*order_by)
        )
        for name in columns
    }


def _with_slice_context(
    table: SizedTable,
    keys: Sequence[str],
    order_by: SortOrder,
    compute_context: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Range-partition the table into one slice per task and join the ``compute_context`` result on keys and slice."""
    num_slices = max(
        table.byte_size // _SLICE_BYTES,
        table.rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Range boundaries are sampled, so checkpoint to ensure both uses see the same slices.
    sliced = checkpoint(
        table.rows.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    slice_context = SizedTable.store(compute_context(sliced))
    return join_lookup(
        sliced, slice_context, [*keys, _SLICE_COLUMN], "inner", hot_keys=0
    ).repartitionById(num_slices, _SLICE_COLUMN)


def _build_prefix_sum_columns(
    keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in columns
    }


def _build_total_columns(
    keys: Sequence[str], columns: Sequence[str]
) -> dict[str, Column]:
    return {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*keys)) for name in columns
    }
