"""Counts, totals and means per airport, aircraft or any other key, and the rankings derived from them."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import ANY_DELAY, is_delayed, is_on_time
from flightlag.operators.breakdowns import Breakdowns, aggregate_by
from flightlag.operators.ranking import descending_order, ascending_order, top_k
from flightlag.storage.scratch import checkpoint


@dataclass(frozen=True)
class Profile:
    """Summary statistics for rankings, with one row per key value, computed in a single aggregation.

    The columns are ``flights`` and, for each measure, ``<measure>_total``, ``_mean``, ``_delayed``
    (count of values above 0) and ``_on_time`` (count of values equal to 0). Spark prunes unused columns.
    """

    key: str
    table: DataFrame

    @classmethod
    def of(cls, flights: DataFrame | Breakdowns, key: str, *measures: str) -> "Profile":
        """Build a profile of the flights grouped by ``key``. Null keys form a single group."""
        return cls(key, aggregate_by(flights, key, cls.aggregates(*measures)))

    @staticmethod
    def aggregates(*measures: str) -> dict[str, Column]:
        """Return the aggregate expressions for the given measures, keyed by output column name."""
        aggregates = {"flights": F.count("*")}
        for measure in measures:
            aggregates |= {
                f"{measure}_total": F.sum(measure),
                f"{measure}_mean": F.avg(measure),
                f"{measure}_delayed": F.count_if(is_delayed(measure, ANY_DELAY)),
                f"{measure}_on_time": F.count_if(is_on_time(measure)),
            }
        return aggregates

    def stored(self) -> "Profile":
        """Return a checkpointed copy of the profile, so that multiple rankings share one scan of the flights."""
        return replace(self, table=checkpoint(self.table))

    def means(self, measure: str, output_col: str) -> DataFrame:
        """Return each group's flight count, with the mean of the measure as ``output_col``."""
        return self.table.select(
            self.key, "flights", F.col(f"{measure}_mean").alias(output_col)
        )

    def busiest(self, k: int = 5) -> DataFrame:
        """Return the top ``k`` groups by flight count."""
        return top_k(
            self.table.select(self.key, "flights"),
            descending_order("flights", self.key),
            k,
        )

    def largest_total(self, measure: str, k: int = 3) -> DataFrame:
        """Return the top ``k`` groups by sum of the measure, with their punctuality counts."""
        return self._punctuality(measure, f"{measure}_total", k)

    def most_on_time(self, measure: str, k: int = 3) -> DataFrame:
        """Return the top ``k`` groups by on-time flights (measure exactly 0), with their punctuality counts."""
        return self._punctuality(measure, f"{measure}_on_time", k)

    def highest_mean(self, measure: str, k: int = 3) -> DataFrame:
        """Return the ``k`` groups with the highest mean, as ``minutes``, with no minimum flight count."""
        return top_k(
            self.means(measure, "minutes").drop("flights"),
            descending_order("minutes", self.key),
            k,
        )

    def lowest_mean(self, measure: str, k: int = 3) -> DataFrame:
        """Return the ``k`` groups with the lowest mean, as ``minutes``, with no minimum flight count."""
        return top_k(
            self.means(measure, "minutes").drop("flights"),
            ascending_order("minutes", self.key),
            k,
        )

    def _punctuality(self, measure: str, rank_by: str, k: int) -> DataFrame:
        return top_k(self.table, descending_order(rank_by, self.key), k).select(
            "position",
            self.key,
            F.col("flights").alias("total_flights"),
            F.col(f"{measure}_delayed").alias("delayed_flights"),
            F.col(f"{measure}_on_time").alias("on_time_flights"),
        )
