"""SparkSession helpers. The rest of the library uses the session passed in by the caller."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_COALESCE_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def build_session(
    app_name: str = "flightlag", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Master and resources come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    # Suppress the unpartitioned window warning: we only use these on top-k results or tables measured to be small.
    configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    configurator.setLevel("org.apache.spark.sql.execution.window.WindowExec", "ERROR")
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    return overriding(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def reduced_coalesce_size(
    spark: SparkSession, factor: int
) -> AbstractContextManager[None]:
    """Temporarily divide AQE's compressed size targets for coalescing shuffle partitions by ``factor``."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    sizes = {key: parse_bytes(spark.conf.get(key)) for key in _COALESCE_SIZE_SETTINGS}
    return overriding(
        spark, {key: str(max(size // factor, 1)) for key, size in sizes.items()}
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, using Arrow to avoid Python workers on the executors."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, overlapping short stages to reduce executor idle time."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently and wait for all of them to finish."""
    map_concurrently(spark, lambda action: action(), actions)
