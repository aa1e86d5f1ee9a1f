"""Row deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are identical.

    Streaming state is retained indefinitely, so duplicates are dropped no matter how late they arrive.
    """
    return (
        pre_deduplicate(df, key).dropDuplicates([key])
        if df.isStreaming
        else df.distinct()
    )


def pre_deduplicate(
    stream: DataFrame, key: str, highest_in: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key in each Arrow batch: the highest by ``highest_in``, or an arbitrary row if unset.

    Spark partially aggregates batch data before a shuffle, but sends all streaming rows with the same key to one task.
    """
    sort_keys = [(name, "descending") for name in highest_in]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by(sort_keys) if sort_keys else batch
            yield batch.take(np.unique(batch.column(key), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema)
