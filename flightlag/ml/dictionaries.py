"""Dictionary encoding of carrier and airport codes as contiguous integers for model input."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.operators.lookups import join_lookup
from flightlag.operators.windows import with_row_index
from flightlag.storage.files import publish_table
from flightlag.storage.scratch import SizedTable, checkpoint

ENCODED_COLUMNS = ("carrier", "origin", "dest")
ENTRY_SCHEMA = "feature string, value string, code int"


@dataclass(frozen=True)
class Dictionaries:
    """A lookup table of (feature, value, code). Codes are zero-based and contiguous within each feature."""

    entries: SizedTable

    @classmethod
    def build(
        cls, flights: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
    ) -> "Dictionaries":
        """Index each column's distinct non-null values in code-point order, in a single pass."""
        values = SizedTable.store(distinct_values(flights, columns))
        return cls(values.derive(checkpoint(_assign_codes(values))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dictionaries":
        """Read dictionaries written by ``save``."""
        return cls(SizedTable.measure(spark.read.schema(ENTRY_SCHEMA).parquet(path)))

    def save(self, path: str) -> DataFrame:
        """Publish the entries as a Parquet table and return a DataFrame that reads from it."""
        return publish_table(self.entries.rows, path)

    @cached_property
    def sizes(self) -> dict[str, int]:
        """The cardinality of each encoded column."""
        return dict.fromkeys(ENCODED_COLUMNS, 0) | dict(
            self.entries.rows.groupBy("feature").count().collect()
        )

    def encode(self, flights: DataFrame, strict: bool = False) -> DataFrame:
        """Add ``carrier_code``, ``origin_code``, ``dest_code`` and ``known`` (true if all three lookups matched).

        Null or unknown values get a null code, or fail the job if ``strict`` is set.
        """
        for name in ENCODED_COLUMNS:
            codes = self.entries.rows.where(f"feature = '{name}'").selectExpr(
                f"value {name}", f"code {name}_code"
            )
            flights = join_lookup(flights, self.entries.derive(codes), [name])
        is_known = F.expr(
            " AND ".join(f"{name}_code IS NOT NULL" for name in ENCODED_COLUMNS)
        )
        if strict:
            message = F.format_string(
                "unknown code among carrier %s, origin %s, dest %s", *ENCODED_COLUMNS
            )
            flights = flights.where(
                F.when(is_known, True).otherwise(F.raise_error(message))
            )
        return flights.withColumn("known", is_known)

    def additions(self, flights: DataFrame) -> SizedTable:
        """Return new entries for unseen values, starting at each feature's next available code."""
        unseen = SizedTable.store(
            distinct_values(flights).join(
                self.entries.rows, ["feature", "value"], "left_anti"
            )
        )
        code_offset = F.create_map(
            *(F.lit(part) for item in self.sizes.items() for part in item)
        )[F.col("feature")]
        return unseen.derive(
            _assign_codes(unseen).withColumn("code", F.col("code") + code_offset)
        )


def distinct_values(
    flights: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Return the distinct non-null (feature, value) pairs for the given columns."""
    return (
        flights.unpivot([], list(columns), "feature", "value")
        .where("value IS NOT NULL")
        .distinct()
    )


def _assign_codes(values: SizedTable) -> DataFrame:
    return with_row_index(values, ["feature"], ["value"], "code").selectExpr(
        "feature", "value", "int(code) AS code"
    )
