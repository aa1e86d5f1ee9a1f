"""Aggregate flights by several independent keys in a single pass using grouping sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.storage.scratch import checkpoint

_GROUPED_BY = "_grouped_by"


@dataclass(frozen=True)
class Breakdowns:
    """Named aggregates for each of several grouping keys, materialized for reuse across operators.

    Each task holds all aggregates for all keys at once, so this suits low-cardinality keys such as airport or weekday.
    """

    aggregates: Mapping[str, Column]
    table: DataFrame

    @classmethod
    def of(
        cls, flights: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> "Breakdowns":
        """Eagerly aggregate the flights by each key. Null key values form their own group."""
        grouped_by = F.coalesce(
            *(F.when(F.grouping(key) == 0, F.lit(key)) for key in keys)
        )
        groups = flights.groupingSets([[key] for key in keys], *keys)
        return cls(
            aggregates,
            checkpoint(
                groups.agg(
                    grouped_by.alias(_GROUPED_BY), *_alias_aggregates(aggregates)
                )
            ),
        )

    def by(self, key: str, aggregates: Mapping[str, Column]) -> DataFrame:
        """Return the requested precomputed aggregates for one grouping key."""
        if missing := [
            name
            for name, expr in aggregates.items()
            if str(self.aggregates.get(name)) != str(expr)
        ]:
            raise ValueError(f"the breakdowns lack {missing}, or define them otherwise")
        return self.table.where(F.col(_GROUPED_BY) == key).select(key, *aggregates)


def aggregate_by(
    flights: DataFrame | Breakdowns, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return the named aggregates grouped by ``key``. Passing ``Breakdowns`` avoids rescanning the flights."""
    if isinstance(flights, Breakdowns):
        return flights.by(key, aggregates)
    return flights.groupBy(key).agg(*_alias_aggregates(aggregates))


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]
