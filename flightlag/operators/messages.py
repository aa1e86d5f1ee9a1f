"""Handling of redelivered, late and corrected messages in the flight feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.operators.copies import deduplicate_by_key
from flightlag.operators.ranking import top_k_per_group

# A flight's latest message is the one with the highest values in these columns, compared in order.
PRECEDENCE_COLUMNS = ("revision", "message_id")

_MICROS_PER_HOUR = 3_600_000_000


def filter_initial_messages(feed: DataFrame) -> DataFrame:
    """Return the initial (revision 0) messages, excluding corrections."""
    return feed.where(F.col("revision") == 0)


def deduplicate_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``message_id`` with no lateness limit, selecting ``columns`` before the shuffle."""
    return deduplicate_by_key(messages.select("message_id", *columns), "message_id")


def get_latest_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest message for each flight. Each task reduces its own rows first, keeping the shuffle small."""
    latest_first = [F.desc(name) for name in PRECEDENCE_COLUMNS]
    candidates = messages.select("flight_id", *PRECEDENCE_COLUMNS, *columns)
    return top_k_per_group(candidates, ["flight_id"], latest_first, 1).drop("position")


def is_within_allowed_lateness(allowed_hours: float) -> Column:
    """Check that a message has a scheduled departure and was received at most ``allowed_hours`` after it."""
    lag_micros = F.unix_micros("received_at") - F.unix_micros("sched_dep_at")
    return F.coalesce(lag_micros <= int(allowed_hours * _MICROS_PER_HOUR), F.lit(False))


def get_superseding_messages(
    messages: DataFrame, applied_messages: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each flight's latest message in a batch, if it supersedes all of that flight's ``applied_messages``."""
    version_cols = ["flight_id", *PRECEDENCE_COLUMNS]
    applied_versions = applied_messages.select(
        *version_cols, F.lit(True).alias("applied")
    )
    candidates = messages.select(*version_cols, *columns, F.lit(False).alias("applied"))
    latest_first = [F.desc(name) for name in (*PRECEDENCE_COLUMNS, "applied")]
    latest_messages = top_k_per_group(
        candidates.unionByName(applied_versions, allowMissingColumns=True),
        ["flight_id"],
        latest_first,
        1,
    )
    return latest_messages.where(~F.col("applied")).drop("applied", "position")
