"""Source readers and query lifecycle helpers shared by all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flightlag.session import temporary_defaults
from flightlag.sources.extracts import add_file_name
from flightlag.storage.change_log import ChangeLog
from flightlag.storage.files import exists
from flightlag.storage.versions import VersionedFolder

# Deduplication state grows too large for the heap. RocksDB keeps it on disk and uploads only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or its subfolders."""
    return (
        _build_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(input_dir)
    )


def read_extract_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream (file_name, line) rows from CSV extracts as they arrive in a folder."""
    return add_file_name(
        _build_file_stream_reader(spark, files_per_batch).text(input_dir), input_dir
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``. If it is None, process all available data and stop."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with temporary_defaults(spark, _ROCKSDB_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def resolve_checkpoint_dir(
    spark: SparkSession, output_dir: str, has_results: bool
) -> str:
    """Return the checkpoint folder for a job whose output is keyed by batch ID. It must exist if there are results."""
    checkpoint_dir = f"{output_dir}/checkpoint"
    if has_results and not exists(spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so new batches could not be told from replayed ones"
        )
    return checkpoint_dir


def start_versioned_query(
    stream_df: DataFrame,
    output_mode: str,
    build_tables: Callable[[DataFrame, int], dict[str, DataFrame]],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that commits each batch's tables as one version of ``get_versioned_output(spark, output_dir)``.

    The batch ID is the version number, so commits are idempotent when a batch is replayed after a restart.
    """
    spark = stream_df.sparkSession
    versioned_output = get_versioned_output(spark, output_dir)
    checkpoint_dir = resolve_checkpoint_dir(
        spark, output_dir, has_results=versioned_output.next_version() > 0
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if versioned_output.has_version(batch_id):
            # Force evaluation: Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            versioned_output.commit(batch_id, **build_tables(batch_df, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(spark, writer, checkpoint_dir, every)


def start_change_log_query(
    agg_df: DataFrame, change_log: ChangeLog, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query that writes a streaming aggregation's updated rows to a change log, with their ``batch_id``."""

    def build_tables(batch_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        changes_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        return change_log.tables_to_commit(
            get_versioned_output(batch_df.sparkSession, output_dir),
            batch_id,
            changes_df,
        )

    return start_versioned_query(agg_df, "update", build_tables, output_dir, every)


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = queries if isinstance(queries, list) else [queries]
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def get_versioned_output(spark: SparkSession, output_dir: str) -> VersionedFolder:
    """Return the ``VersionedFolder`` containing the tables committed by ``start_versioned_query``."""
    return VersionedFolder(spark, f"{output_dir}/results")


def _build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Raise maxFileAge: by default, Spark skips files modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
