"""Streaming ingestion of CSV extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlag.jobs.ingest import LOAD_SETTINGS, Load
from flightlag.operators.csv_lines import AREA, sort_lines
from flightlag.session import temporary_defaults
from flightlag.storage.files import (
    is_published,
    ensure_folder,
    publish,
    read_publish_metadata,
)
from flightlag.streaming.runtime import resolve_checkpoint_dir, start

# ``monotonically_increasing_id`` reserves this many IDs per partition.
_IDS_PER_TASK = 2**33


def start_csv_ingest(
    lines_df: DataFrame, header: str | None, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest lines from ``read_extract_stream``, committing each batch's flights and rejected rows atomically.

    Each batch assigns IDs from a range that starts where the previous batch's range ended, so ``flight_id`` is
    unique across batches.
    """
    spark = lines_df.sparkSession
    load_dir = ensure_folder(spark, f"{output_dir}/load")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_published(spark, f"{load_dir}/batch={batch_id}"):
            return
        first_id = (
            read_publish_metadata(spark, f"{load_dir}/batch={batch_id - 1}")["next_id"]
            if batch_id
            else 0
        )
        writer = batch_df.withColumn(
            "flight_id", F.monotonically_increasing_id() + first_id
        ).write.partitionBy(AREA)
        next_id = first_id + batch_df.rdd.getNumPartitions() * _IDS_PER_TASK
        publish(
            spark, f"{load_dir}/batch={batch_id}", writer.parquet, {"next_id": next_id}
        )

    checkpoint_dir = resolve_checkpoint_dir(
        spark, output_dir, has_results=is_published(spark, f"{load_dir}/batch=0")
    )
    with temporary_defaults(spark, LOAD_SETTINGS):
        return start(
            spark,
            sort_lines(lines_df, header).writeStream.foreachBatch(append_batch),
            checkpoint_dir,
            every,
        )


def get_streamed_load(spark: SparkSession, output_dir: str) -> Load:
    """Return a ``Load`` for the data ingested so far by ``start_csv_ingest``."""
    return Load(spark, f"{output_dir}/load")
