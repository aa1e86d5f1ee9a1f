"""Maintain each carrier's share of delayed flights as corrections update earlier records.

Streaming aggregations do not support retractions, so keyed state stores each flight's highest-precedence message.
A message that supersedes it emits count deltas: -1 for the old carrier if the flight was delayed, +1 for the new
carrier if it is now. A batch reads and writes state only for its own flights' blocks, regardless of history size.
"""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flightlag.functions.measures import NOTABLE_DELAY, is_delayed
from flightlag.operators.copies import pre_deduplicate
from flightlag.operators.delays import rank_delay_shares
from flightlag.operators.messages import PRECEDENCE_COLUMNS
from flightlag.storage.scratch import checkpoint
from flightlag.streaming.runtime import get_versioned_output, start_versioned_query

# Consecutive IDs share a state row, because each Python call costs as much as processing this many flights.
FLIGHTS_PER_BLOCK = 256

_STATE_SCHEMA = "winners array<struct<flight_id: bigint, revision: int, message_id: bigint, carrier: string, delayed: int>>"
_COUNTS_SCHEMA = "carrier string, delayed_flights bigint"
_RANKING_SCHEMA = f"position int, {_COUNTS_SCHEMA}, share_pct double"


def start_carrier_delay_share(
    feed: DataFrame,
    output_dir: str,
    threshold: float = NOTABLE_DELAY,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the top ``k`` carriers by delayed flights after each batch, using each flight's latest revision."""

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        counts_df = checkpoint(
            deltas_df.unionByName(
                get_versioned_output(deltas_df.sparkSession, output_dir).latest(
                    "counts", _COUNTS_SCHEMA
                )
            )
            .groupBy("carrier")
            .agg(F.sum("delayed_flights").alias("delayed_flights"))
            .where(F.col("delayed_flights") > 0)
        )
        return {"counts": counts_df, "ranking": rank_delay_shares(counts_df, k)}

    delayed_flag = (
        F.when(is_delayed(threshold=threshold), 1).otherwise(0).alias("delayed")
    )
    deltas_df = _compute_delay_count_deltas(
        feed.select("flight_id", *PRECEDENCE_COLUMNS, "carrier", delayed_flag)
    )
    return start_versioned_query(deltas_df, "append", apply_deltas, output_dir, every)


def read_carrier_delay_share(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest ranking published by ``start_carrier_delay_share``."""
    return get_versioned_output(spark, output_dir).latest("ranking", _RANKING_SCHEMA)


def _compute_delay_count_deltas(messages_df: DataFrame) -> DataFrame:
    """Compute each batch's deltas to the carriers' delayed flight counts, per block of flight IDs."""

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_flight = (
            {record[0]: tuple(record) for record in state.get[0]}
            if state.exists
            else {}
        )
        deltas = Counter()
        for batch in batches:
            for flight_id, revision, message_id, carrier, delayed, _ in batch.to_numpy(
                object, na_value=None
            ):
                if flight_id in latest_by_flight:
                    _, *previous_precedence, previous_carrier, was_delayed = (
                        latest_by_flight[flight_id]
                    )
                    if [revision, message_id] <= previous_precedence:
                        continue
                    deltas[previous_carrier] -= was_delayed
                deltas[carrier] += delayed
                latest_by_flight[flight_id] = (
                    flight_id,
                    revision,
                    message_id,
                    carrier,
                    delayed,
                )
        if deltas:
            state.update((list(latest_by_flight.values()),))
        if any(deltas.values()):
            yield pd.DataFrame(deltas.items(), columns=["carrier", "delayed_flights"])

    candidates_df = pre_deduplicate(
        messages_df, "flight_id", highest_in=PRECEDENCE_COLUMNS
    )
    blocks = candidates_df.withColumn(
        "block", F.expr(f"flight_id div {FLIGHTS_PER_BLOCK}")
    ).groupBy("block")
    return blocks.applyInPandasWithState(
        update_state,
        _COUNTS_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
