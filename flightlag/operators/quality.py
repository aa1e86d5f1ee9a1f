"""Data quality checks for the assumptions that the reports and the model rely on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlag.functions.measures import days_in_range, percent
from flightlag.schema import RECORD_FIELDS
from flightlag.session import reduced_coalesce_size, create_small_dataframe

# At this digest length, the probability of any collision among a trillion distinct records is below 1e-14.
_DIGEST_BYTES = 16


def audit_flights(flights: DataFrame) -> DataFrame:
    """Return one row per data quality rule, with the count and percentage of flights that violate it.

    All rules are evaluated in one pass. Row-level rules are checked during the scan, so duplicates
    can be grouped by digest without shuffling any record fields.
    """
    row_rules = {
        "null_field": F.expr(" OR ".join(f"{name} IS NULL" for name in RECORD_FIELDS)),
        "day_out_of_range": ~days_in_range(),
        "no_duration": F.col("sched_elapsed") <= 0,
        "negative_delay": F.least("dep_delay", "arr_delay") < 0,
        "empty_tail": F.col("tail_number") == "",
    }
    flagged_flights = flights.withColumns(
        {"digest": _record_digest(flights), **row_rules}
    )
    record_counts = flagged_flights.groupBy("digest", *row_rules).agg(
        F.count("*").alias("copies")
    )
    occurrences = F.col("copies")
    failure_counts = {rule: F.when(F.col(rule), occurrences) for rule in row_rules} | {
        "repeated_record": occurrences - 1
    }
    totals = record_counts.agg(
        F.sum(occurrences).alias("all_rows"),
        *(
            F.coalesce(F.sum(count_expr), F.lit(0)).alias(rule)
            for rule, count_expr in failure_counts.items()
        ),
    )
    # Digest rows are so narrow that a default-sized partition would hold several times the usual number of groups.
    with reduced_coalesce_size(flights.sparkSession, factor=4):
        totals = create_small_dataframe(
            flights.sparkSession, totals.collect(), totals.schema
        )
    return totals.unpivot(
        "all_rows", list(failure_counts), "rule", "failed_rows"
    ).select(
        "rule",
        "failed_rows",
        percent(F.col("failed_rows"), F.col("all_rows")).alias("failed_pct"),
    )


def _record_digest(flights: DataFrame) -> Column:
    """Return a truncated SHA-256 hash of an unambiguous serialization of the record's fields."""
    dtypes = dict(flights.dtypes)

    def serialize_field(name: str) -> Column:
        if dtypes[name] == "string":
            # The length prefix distinguishes embedded commas from delimiters, and empty strings from nulls.
            return F.concat(F.octet_length(name).cast("string"), F.lit(":"), name)
        # Adding 0 normalizes -0.0 to 0.0, so that both produce the same hash.
        return (F.col(name) + 0).cast("string")

    serialized = F.concat_ws(
        ",", *(F.coalesce(serialize_field(name), F.lit("")) for name in RECORD_FIELDS)
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 2 * _DIGEST_BYTES))
