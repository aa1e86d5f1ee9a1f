"""Helpers for running this package's NumPy code inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlag.llm.arrays import bounded_slices
from flightlag.storage.files import resolve_hadoop_path
from flightlag.storage.scratch import new_scratch_path

# The columns of an output batch, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays are tens of times larger than the input text, so text is processed in batches of this size.
MAX_BATCH_BYTES = 2 * 2**20

_PACKAGE = __name__.partition(".")[0]
_ARCHIVE = f"{_PACKAGE}.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each group as a single Arrow batch. The caller must ensure that group sizes are bounded."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        [batch] = group.combine_chunks().to_batches()
        return pa.Table.from_batches([_to_record_batch(func(batch), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` per batch, unless a single row exceeds that."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch[column]).to_numpy() + 1, max_bytes
        ):
            yield batch[row_slice]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless the application has already added its archive."""
    with _SHIP_PACKAGE_LOCK:
        if not any(
            path.endswith(f"/{_ARCHIVE}") for path in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_write_archive(spark))


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    file_system, archive_path = resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'library')}/{_ARCHIVE}"
    )
    with closing(file_system.create(archive_path, False)) as stream:
        stream.write(buffer.getvalue())
    return file_system.makeQualified(archive_path).toUri().toString()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
