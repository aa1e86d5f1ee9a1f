"""Hadoop file system helpers and atomic publishing of output folders.

Publishing relies on an atomic folder rename, as Structured Streaming's checkpoints do. HDFS, POSIX
mounts and object stores with a hierarchical namespace provide it.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_RECEIPT = "_PUBLISHED.json"

_log = logging.getLogger(__name__)


def publish(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    facts: Mapping[str, Any] | None = None,
) -> None:
    """Call ``write`` with a hidden staging folder, then atomically rename that folder to ``path``.

    Readers never see partial output, even if the run is interrupted. ``facts`` is stored as metadata with the
    output and returned by ``read_publish_metadata``. Raises ``FileExistsError`` if ``path`` already exists.
    """
    require_path_absent(spark, path)
    fs, target_path = resolve_hadoop_path(spark, path)
    with working_folder(
        spark, fs.makeQualified(target_path).getParent().toString(), "_staging"
    ) as staging_dir:
        write(staging_dir)
        _write_text(spark, f"{staging_dir}/{_RECEIPT}", json.dumps(dict(facts or {})))
        rename(spark, staging_dir, path)


def publish_once(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    arguments: Mapping[str, Any],
    **facts: Any,
) -> None:
    """Publish idempotently, skipping the write if a previous run already published ``path``.

    Raises ``FileExistsError`` if that run used different ``arguments``, so mismatched output is never reused.
    """
    if not is_published(spark, path):
        publish(spark, path, write, {"arguments": dict(arguments), **facts})
    elif (
        previous_arguments := read_publish_metadata(spark, path).get("arguments")
    ) != arguments:
        raise FileExistsError(
            f"{path} was made with {previous_arguments}, not with {arguments}"
        )
    else:
        _log.warning("%s was completed by an earlier start and is left as it is", path)


def publish_table(table: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as Parquet and return a DataFrame that reads the published files."""
    spark = table.sparkSession
    publish(spark, path, table.write.parquet)
    return spark.read.schema(table.schema).parquet(path)


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``publish`` completed for this folder."""
    return exists(spark, f"{path}/{_RECEIPT}")


def read_publish_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metadata recorded when the folder was published."""
    fs, marker_path = resolve_hadoop_path(spark, f"{path}/{_RECEIPT}")
    stream = fs.open(marker_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder if it does not exist, and return its path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sort order, or None if nothing matches."""
    fs, glob_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(glob_path)
    return matches[-1].getPath().getName() if matches else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def rename(spark: SparkSession, source: str, path: str) -> None:
    """Rename a file or folder to ``path``. The target must not exist, but its parent folder must."""
    require_path_absent(spark, path)
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, path)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {path}")
    # If a concurrent writer created the target folder first, Hadoop moves the source inside it.
    if fs.exists(target_path.suffix(f"/{source_path.getName()}")):
        raise FileExistsError(f"{path} was published by another writer")


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


@contextmanager
def working_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary folder path and delete the folder on exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Resolve a path to its Hadoop ``FileSystem`` and ``Path``, as Spark's readers and writers do."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
