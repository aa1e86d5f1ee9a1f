"""Parquet folders bucketed by a join key to avoid shuffling them in joins.

Spark reads bucketing metadata only from its catalog, so a folder is registered under a unique temporary name
while it is written or opened. The bucket spec is stored with the data, so any session can read it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightlag.storage.files import publish, qualify_path, read_publish_metadata


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Publish a bucketed, sorted table. Each task writes one file per bucket it holds, so repartition first."""
    spark = df.sparkSession

    def write(staging_dir: str) -> None:
        with _temporary_table_name(spark) as table_name:
            writer = df.write.format("parquet").bucketBy(num_buckets, key).sortBy(key)
            writer.option("path", qualify_path(spark, staging_dir)).saveAsTable(
                table_name
            )

    publish(
        spark,
        path,
        write,
        {"key": key, "buckets": num_buckets, "columns": df.schema.toNullable().toDDL()},
    )


def get_bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets the table was written with."""
    return read_publish_metadata(spark, path)["buckets"]


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_bucketed``, preserving its bucketing."""
    metadata = read_publish_metadata(spark, path)
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({metadata['columns']}) USING parquet CLUSTERED BY ({metadata['key']}) "
            f"SORTED BY ({metadata['key']}) INTO {metadata['buckets']} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    table_name = f"flightlag_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
