"""Queries that filter, audit and clean flight records."""

from pyspark.sql import DataFrame, SparkSession

from flightlag.functions.measures import NOTABLE_DELAY
from flightlag.jobs.repair import repair_flights
from flightlag.operators.quality import audit_flights
from flightlag.operators.selection import select_flights
from flightlag.schema import RECORD_FIELDS
from flightlag.sources.tables import read_flights
from flightlag.storage.scratch import new_scratch_path


def filter_flights(spark: SparkSession, data_dir: str, **condition) -> DataFrame:
    """Filter flights using ``build_flight_predicate``. Defaults to departure delays over 20 minutes."""
    return select_flights(
        read_flights(spark, data_dir),
        **(condition or {"over": {"dep_delay": NOTABLE_DELAY}}),
    )


FILTER_FLIGHTS_SQL = "SELECT * FROM flights WHERE dep_delay > 20"


def flight_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that fail each data quality rule the reports and model depend on."""
    return audit_flights(read_flights(spark, data_dir))


FLIGHT_QUALITY_AUDIT_SQL = f"""
WITH failures(rule, failed_rows) AS (
    SELECT 'null_field', count(*) FROM flights WHERE {" OR ".join(f"{name} IS NULL" for name in RECORD_FIELDS)}
    UNION ALL SELECT 'day_out_of_range', count(*) FROM flights
        WHERE day_of_month < 1 OR day_of_month > 31 OR day_of_week < 1 OR day_of_week > 7
    UNION ALL SELECT 'no_duration', count(*) FROM flights WHERE sched_elapsed <= 0
    UNION ALL SELECT 'negative_delay', count(*) FROM flights WHERE dep_delay < 0 OR arr_delay < 0
    UNION ALL SELECT 'empty_tail', count(*) FROM flights WHERE tail_number = ''
    UNION ALL SELECT 'repeated_record', count(*) FROM (
        SELECT 1 FROM flights
        QUALIFY row_number() OVER (PARTITION BY {", ".join(RECORD_FIELDS)} ORDER BY flight_id) > 1)
)
SELECT rule, failed_rows, 100 * failed_rows / (SELECT nullif(count(*), 0) FROM flights) AS failed_pct FROM failures
"""


def flight_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with normalized codes and a status: clean, or the reason it was quarantined."""
    return repair_flights(
        read_flights(spark, data_dir), new_scratch_path(spark, "repair")
    )


_RESPELT_SQL = ", ".join(
    f"""nullif(translate(trim({column}, ' "'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
        AS {column}"""
    for column in ("carrier", "tail_number", "origin", "dest")
)
FLIGHT_TABLE_REPAIR_SQL = f"""
SELECT flight_id,
       CASE WHEN first_id < flight_id THEN 'repeat'
            WHEN carrier IS NULL OR origin IS NULL OR dest IS NULL THEN 'no_code'
            WHEN (day_of_month BETWEEN 1 AND 31 AND day_of_week BETWEEN 1 AND 7) IS NOT TRUE THEN 'bad_day'
            WHEN (distance > 0 AND sched_elapsed > 0) IS NOT TRUE THEN 'no_speed'
            ELSE 'clean' END AS status,
       nullif(first_id, flight_id) AS repeat_of, * EXCLUDE (flight_id, first_id)
FROM (SELECT *, min(flight_id) OVER (PARTITION BY {", ".join(RECORD_FIELDS)}) AS first_id
      FROM (SELECT * REPLACE ({_RESPELT_SQL}) FROM flights))
"""
