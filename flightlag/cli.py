"""Flight traffic and delay analytics, and delay prediction, on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from flightlag import schema
from flightlag.jobs.corrections import FlightStore
from flightlag.jobs.dictionary_store import DictionaryStore
from flightlag.jobs.full_analysis import OUTPUT_NAMES, run_full_analysis
from flightlag.jobs.ingest import ingest_csv, list_rejects, load_whole_files
from flightlag.jobs.model_refresh import refresh_model, load_serving_tree
from flightlag.jobs.origin_stats import OriginStats
from flightlag.jobs.prediction import (
    run_classifier,
    train_and_save,
    write_schedule_predictions,
)
from flightlag.jobs.repair import repair_flights
from flightlag.jobs.reporting import run_rankings_report, run_summary_report
from flightlag.ml.dictionaries import ENCODED_COLUMNS
from flightlag.ml.explanations import explain_schedule
from flightlag.ml.sampling import DEFAULT_SEED
from flightlag.ml.tree import TreeSettings
from flightlag.operators.reports import (
    RANKINGS_SECTIONS,
    SUMMARY_SECTIONS,
    format_report,
    get_on_time_value,
)
from flightlag.plans.catalog import get_named_queries
from flightlag.plans.quality import filter_flights
from flightlag.session import build_session
from flightlag.storage.files import publish_table, require_path_absent
from flightlag.streaming import carrier_share, ingest, predictions, statistics
from flightlag.streaming.runtime import (
    await_all,
    read_extract_stream,
    read_table_stream,
)

# Store kind -> (store class, method that applies a batch, required batch columns).
_STORES = {
    "flights": (FlightStore, FlightStore.merge, schema.FEED_SCHEMA.names),
    "dictionaries": (DictionaryStore, DictionaryStore.refresh, ENCODED_COLUMNS),
    "origin-stats": (OriginStats, OriginStats.add, schema.FEED_SCHEMA.names),
}

# Streaming job -> (input schema, function that starts the job, function that reads its result).
_STATISTICS_STREAMS = {
    "airport-delays": (
        schema.FLIGHTS_SCHEMA,
        statistics.start_airport_delays,
        statistics.read_airport_delays,
    ),
    "aircraft-speed": (
        schema.FEED_SCHEMA,
        statistics.start_aircraft_speed,
        statistics.read_aircraft_speed,
    ),
    "hourly-delay-rate": (
        schema.FEED_SCHEMA,
        statistics.start_hourly_delay_rate,
        statistics.read_hourly_delay_rate,
    ),
    "carrier-share": (
        schema.FEED_SCHEMA,
        carrier_share.start_carrier_delay_share,
        carrier_share.read_carrier_delay_share,
    ),
}
_MODEL_STREAMS = {
    "scoring": (
        schema.SCHEDULE_SCHEMA,
        predictions.start_delay_scoring,
        predictions.read_delay_scores,
    ),
    "accuracy": (
        schema.FEED_SCHEMA,
        predictions.start_prediction_accuracy,
        predictions.read_prediction_accuracy,
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    arguments = vars(_parser().parse_args(argv))
    if arguments.pop("command") == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    handler = arguments.pop("run")
    num_rows = arguments.pop("rows")
    save_to = arguments.pop("save_to")
    try:
        result = handler(spark or build_session(), **arguments)
        (result if save_to is None else publish_table(result, save_to)).show(
            num_rows, truncate=False
        )
    except (
        FileExistsError,
        FileNotFoundError,
        ValueError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        raise SystemExit(f"flightlag: {error}") from error


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    return get_named_queries()[name](spark, data_dir)


def _run_filter(
    spark: SparkSession, data_dir: str, over: list, equal: list, **airports: str | None
) -> DataFrame:
    filters = {"over": dict(over) or None, "equal": dict(equal) or None, **airports}
    return filter_flights(
        spark,
        data_dir,
        **{key: value for key, value in filters.items() if value is not None},
    )


def _run_ingest(spark: SparkSession, **arguments) -> DataFrame:
    return ingest_csv(spark, **arguments).file_totals()


def _run_summary(spark: SparkSession, **arguments) -> DataFrame:
    return format_report(run_summary_report(spark, **arguments), SUMMARY_SECTIONS)


def _run_rankings(spark: SparkSession, **arguments) -> DataFrame:
    report = run_rankings_report(spark, **arguments)
    arrival = arguments["arrival"]
    return format_report(
        report, RANKINGS_SECTIONS, arrival=arrival, punctual=get_on_time_value(arrival)
    )


def _run_train(
    spark: SparkSession, table: str, model_dir: str, **settings
) -> DataFrame:
    require_path_absent(spark, model_dir)
    flights = spark.read.parquet(table).select(*schema.FLIGHTS_SCHEMA.names)
    return train_and_save(flights, model_dir, TreeSettings(**settings)).importances()


def _score(
    spark: SparkSession, table: str, model_dir: str, output_dir: str
) -> DataFrame:
    schedule = spark.read.parquet(table).select(*schema.SCHEDULE_SCHEMA.names)
    return write_schedule_predictions(schedule, model_dir, f"{output_dir}/predictions")


def _run_explain(spark: SparkSession, table: str, model_dir: str) -> DataFrame:
    return explain_schedule(
        spark.read.parquet(table), load_serving_tree(spark, model_dir)
    )


def _refresh_model(
    spark: SparkSession, table: str, feed: str, model_dir: str, seed: int
) -> DataFrame:
    return refresh_model(
        spark.read.parquet(table), spark.read.parquet(feed), model_dir, seed
    )


def _run_repair(spark: SparkSession, table: str, output_dir: str) -> DataFrame:
    return (
        repair_flights(spark.read.parquet(table), output_dir).groupBy("status").count()
    )


def _create_store(
    spark: SparkSession, kind: str, table: str, store_dir: str
) -> DataFrame:
    store_class, _, _ = _STORES[kind]
    return store_class.create(
        spark.read.parquet(table).select(*schema.FLIGHTS_SCHEMA.names), store_dir
    ).read()


def _update_store(
    spark: SparkSession, kind: str, table: str, store_dir: str
) -> DataFrame:
    store_class, apply_batch, columns = _STORES[kind]
    store = store_class(spark, store_dir)
    apply_batch(store, spark.read.parquet(table).select(*columns))
    return store.read()


def _compact_store(spark: SparkSession, store_dir: str) -> DataFrame:
    store = FlightStore(spark, store_dir)
    store.compact()
    return store.read()


def _stream_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    header: str,
    files_per_batch: int | None,
    every: str | None,
) -> DataFrame:
    await_all(
        ingest.start_csv_ingest(
            read_extract_stream(spark, input_dir, files_per_batch),
            header,
            output_dir,
            every,
        )
    )
    return ingest.get_streamed_load(spark, output_dir).file_totals()


def _stream_table(
    spark: SparkSession,
    job: str,
    input_dir: str,
    output_dir: str,
    files_per_batch: int | None,
    **options,
) -> DataFrame:
    table_schema, start, read = (_STATISTICS_STREAMS | _MODEL_STREAMS)[job]
    await_all(
        start(
            read_table_stream(spark, input_dir, table_schema, files_per_batch),
            output_dir=output_dir,
            **options,
        )
    )
    return read(spark, output_dir)


def _parse_field_and_number(text: str) -> tuple[str, float]:
    field, _, number = text.partition("=")
    if field not in schema.RECORD_FIELDS or not isinstance(
        schema.RECORD_SCHEMA[field].dataType, NumericType
    ):
        raise argparse.ArgumentTypeError(
            f"{field!r} is not a numeric field of a flight"
        )
    return field, float(number)


_COMPARISON_ARG_OPTIONS = {
    "type": _parse_field_and_number,
    "action": "append",
    "default": [],
    "metavar": "FIELD=NUMBER",
}
_ARGUMENTS = {
    "data_dir": {"help": "folder that holds flights.parquet and the other tables"},
    "input_dir": {"help": "folder of the input files"},
    "output_dir": {"help": "folder for the job's outputs"},
    "report_dir": {"help": "folder that keeps the reports of all runs"},
    "model_dir": {"help": "folder of the saved tree"},
    "store_dir": {"help": "folder of the store"},
    "table": {"help": "path of a Parquet table"},
    "feed": {"help": "path of a Parquet table of feed messages"},
    "kind": {"choices": list(_STORES)},
    "--run-id": {
        "required": True,
        "help": "name of this run; repeating it resumes the run",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of setting it aside",
    },
    "--seed": {"type": int, "default": DEFAULT_SEED},
    "--max-depth": {"type": int, "default": TreeSettings.max_depth},
    "--max-bins": {"type": int, "default": TreeSettings.max_bins},
    "--arrival": {
        "choices": ["sched_elapsed", "arr_delay"],
        "default": "sched_elapsed",
        "help": "arrival measure",
    },
    "--stop-after": {
        "choices": OUTPUT_NAMES,
        "default": OUTPUT_NAMES[-1],
        "help": "last output to write",
    },
    "--over": {
        **_COMPARISON_ARG_OPTIONS,
        "help": "the field is strictly over the number",
    },
    "--equal": {**_COMPARISON_ARG_OPTIONS, "help": "the field equals the number"},
    "--origin": {},
    "--dest": {},
    "--header": {
        "default": ",".join(schema.RECORD_FIELDS),
        "help": "text of the header line",
    },
    "--files-per-batch": {"type": int, "help": "most files to take into one batch"},
    "--every": {
        "help": "interval between batches, such as '1 minute'; without it, catch up and end"
    },
    "--rows": {"type": int, "default": 60, "help": "number of result rows to print"},
    "--save-to": {"help": "also write the whole result to this new Parquet folder"},
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightlag", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[..., DataFrame],
        arg_names: str,
        help_text: str,
        /,
        **choices: Sequence,
    ) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for arg_name, values in choices.items():
            subparser.add_argument(
                arg_name, choices=list(values), metavar=arg_name, help=", ".join(values)
            )
        for arg_name in [*arg_names.split(), "--rows", "--save-to"]:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    io_args = "input_dir output_dir"
    report_args = "input_dir report_dir --run-id --strict"
    stream_args = f"{io_args} --files-per-batch --every"
    subparsers.add_parser("list", help="list the named queries")
    add_command(
        "query", _run_query, "data_dir", "run a named query", name=get_named_queries()
    )
    add_command(
        "filter",
        _run_filter,
        "data_dir --over --equal --origin --dest",
        "extract the flights that meet all conditions",
    )
    add_command(
        "ingest",
        _run_ingest,
        f"{io_args} --strict",
        "load CSV extracts, setting malformed lines aside",
    )
    add_command(
        "load-whole-files",
        load_whole_files,
        io_args,
        "load each CSV extract all or nothing",
    )
    add_command(
        "rejects",
        list_rejects,
        io_args,
        "list the lines that a load would refuse, and why",
    )
    add_command(
        "summary",
        _run_summary,
        report_args,
        "append the summary report of CSV extracts",
    )
    add_command(
        "rankings",
        _run_rankings,
        f"{report_args} --arrival",
        "append the airport and aircraft rankings",
    )
    add_command(
        "classify",
        run_classifier,
        f"{io_args} --seed --strict",
        "measure the delay tree's accuracy on CSV extracts",
    )
    add_command(
        "analyse",
        run_full_analysis,
        f"{io_args} --run-id --seed --strict --stop-after",
        "load, report and classify",
    )
    add_command(
        "train",
        _run_train,
        "table model_dir --max-depth --max-bins --seed",
        "fit the delay tree on flights and save it",
    )
    add_command(
        "score",
        _score,
        "table model_dir output_dir",
        "score a schedule with a saved tree",
    )
    add_command(
        "explain",
        _run_explain,
        "table model_dir",
        "divide each planned flight's delay risk among its features",
    )
    add_command(
        "refresh-model",
        _refresh_model,
        "table feed model_dir --seed",
        "retrain the tree and serve it if better",
    )
    add_command(
        "repair",
        _run_repair,
        "table output_dir",
        "write a clean flight table, and quarantine the other rows",
    )
    add_command(
        "create-store",
        _create_store,
        "kind table store_dir",
        "start a store from a flight table",
    )
    add_command(
        "update-store",
        _update_store,
        "kind table store_dir",
        "apply a batch to a store",
    )
    add_command(
        "compact-store",
        _compact_store,
        "store_dir",
        "rewrite a flight store as one full copy",
    )
    add_command(
        "stream-csv",
        _stream_csv,
        f"{stream_args} --header",
        "load CSV extracts as they land",
    )
    add_command(
        "stream-stats",
        _stream_table,
        stream_args,
        "keep statistics current",
        job=_STATISTICS_STREAMS,
    )
    add_command(
        "stream-model",
        _stream_table,
        f"model_dir {stream_args}",
        "apply a saved tree to a stream",
        job=_MODEL_STREAMS,
    )
    return parser
