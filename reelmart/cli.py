"""Load, build, check and update a catalogue warehouse.

Exit status: 0 success, 1 missing input, 2 export rejected, 3 a data check failed, 4 any other error.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from reelmart.incremental.new_titles import load_new_titles
from reelmart.incremental.star_update import apply_changes
from reelmart.models.lineage import LAYERS
from reelmart.plans.access import open_warehouse
from reelmart.plans.build import build_gated, check_warehouse
from reelmart.plans.ingest import ExitCode, ingest
from reelmart.plans.refresh import (
    RETRY_DELAY_SECONDS,
    RunResult,
    ScheduledRun,
    refresh_gated,
    refresh_incremental,
)
from reelmart.schema import CHANGE_SCHEMA, RAW_SCHEMA
from reelmart.session import create_session
from reelmart.sources.database import Database
from reelmart.sources.deliveries import Listing
from reelmart.sources.refusals import RejectionStore
from reelmart.sources.scratch import scratch_scope
from reelmart.sources.table import MissingTableError
from reelmart.sources.warehouse import ModelStore, Warehouse
from reelmart.streaming import changes
from reelmart.streaming.landing import load_landing_files
from reelmart.streaming.runner import read_parquet_stream
from reelmart.streaming.titles import keep_survivors

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], ExitCode]

CSV_STREAM_JOB = "csv-files"
PARQUET_STREAM_JOBS = {
    "validate-changes": (changes.validate_changes, CHANGE_SCHEMA),
    "latest-titles": (changes.keep_latest_titles, CHANGE_SCHEMA),
    "daily-changes": (changes.count_daily_changes, CHANGE_SCHEMA),
    "countries": (changes.assign_countries, CHANGE_SCHEMA),
    "content-mix": (changes.maintain_content_mix, CHANGE_SCHEMA),
    "dedup-titles": (keep_survivors, RAW_SCHEMA),
}


class _Parser(ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with ``ExitCode.ERROR`` on usage errors, since argparse's default of 2 means a rejected export here."""
        self.exit(
            ExitCode.ERROR, f"{self.format_usage()}{self.prog}: error: {message}\n"
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or create_session()
        with scratch_scope(spark):
            return args.command(spark, args)
    except MissingTableError as error:
        log.error("%s", error)
        return ExitCode.NO_SOURCE
    except Exception:
        log.exception("The command failed")
        return ExitCode.ERROR


def _ingest(spark: SparkSession, args: Namespace) -> ExitCode:
    """Validate a CSV export and replace the raw table with it."""
    store = _create_model_store(spark, args)
    rejection_store = (
        RejectionStore(spark, args.refusals)
        if args.refusals
        else getattr(store, "refusals", None)
    )
    return ingest(
        spark, args.source, store.table("raw_titles"), rejection_store
    ).exit_code


def _build(spark: SparkSession, args: Namespace) -> ExitCode:
    """Build and check models from the raw table, skipping models downstream of a failed check."""
    return _report_run(
        RunResult.of_models(
            build_gated(_create_model_store(spark, args), args.layers, args.today)
        )
    )


def _check(spark: SparkSession, args: Namespace) -> ExitCode:
    """Run all data checks without changing anything."""
    return _report_run(
        RunResult.of_checks(
            check_warehouse(_create_model_store(spark, args), args.today)
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> ExitCode:
    """Ingest an export, then build and check every model."""
    return _report_run(
        refresh_gated(args.source, _create_warehouse(spark, args), args.today)
    )


def _run_scheduled(spark: SparkSession, args: Namespace) -> ExitCode:
    """Ingest, build and check all models, with retries. Reusing a run ID with the same files resumes that run."""
    run = ScheduledRun(
        _create_warehouse(spark, args),
        args.run_id,
        args.retry_delay,
        Listing.of(spark, args.source).digest(),
    )
    return _report_run(run.run(partial(ingest, spark, args.source), args.today))


def _update(spark: SparkSession, args: Namespace) -> ExitCode:
    """Merge unprocessed changes from an extract, refresh the star schema and analyses, then run data checks."""
    extract = spark.read.schema(CHANGE_SCHEMA).parquet(args.changes)
    return _report_run(
        refresh_incremental(
            extract, args.before, _create_warehouse(spark, args), args.today
        )
    )


def _merge(spark: SparkSession, args: Namespace) -> ExitCode:
    """Apply inserts, updates and deletes to the raw table and the star schema."""
    apply_changes(
        _create_warehouse(spark, args),
        spark.read.schema(CHANGE_SCHEMA).parquet(args.changes),
    )
    return ExitCode.OK


def _append(spark: SparkSession, args: Namespace) -> ExitCode:
    """Append only the new titles from a change extract to the star schema."""
    load_new_titles(
        _create_warehouse(spark, args),
        spark.read.schema(CHANGE_SCHEMA).parquet(args.changes),
    )
    return ExitCode.OK


def _stream(spark: SparkSession, args: Namespace) -> ExitCode:
    """Run a streaming job on files arriving in a folder, resuming from its last checkpoint."""
    warehouse = _create_warehouse(spark, args)
    if args.job == CSV_STREAM_JOB:
        query = load_landing_files(args.folder, warehouse, args.every)
    else:
        job, schema = PARQUET_STREAM_JOBS[args.job]
        query = job(
            read_parquet_stream(spark, args.folder, schema), warehouse, args.every
        )
    query.awaitTermination()
    return ExitCode.OK


def _compact(spark: SparkSession, args: Namespace) -> ExitCode:
    """Compact each table's increments into one snapshot and list the superseded folders that can be deleted."""
    for table in _create_warehouse(spark, args).stored_tables():
        table.compact()
        for folder in table.superseded():
            print(folder)
    return ExitCode.OK


def _sql(spark: SparkSession, args: Namespace) -> ExitCode:
    """Run a SQL query on a warehouse's tables and views, then show the first rows or write the full result."""
    open_warehouse(spark, args.warehouse, args.prefix)
    return _show_or_write(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> ExitCode:
    """Run a named query on a data folder, then show the first rows or write the full result."""
    return _show_or_write(args.query(spark, args.data_dir), args.output)


def _show_or_write(df: DataFrame, output_path: str | None) -> ExitCode:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
    return ExitCode.OK


def _create_model_store(spark: SparkSession, args: Namespace) -> ModelStore:
    store_cls = Database if args.target.startswith("jdbc:") else Warehouse
    return store_cls(spark, args.target, args.prefix)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix)


def _report_run(result: RunResult) -> ExitCode:
    for model in result.models:
        print(
            f"{model.status:<8} {model.table_name:<24} {'' if model.n_rows is None else model.n_rows}"
        )
    for check in result.checks:
        print(f"{'ok' if check.passed else 'failed':<8} {check}")
    return result.exit_code


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"reelmart.{package}.queries"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"there is no query {name}") from None


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "source": {"help": "a CSV file, or a folder with the files of one export"},
        "target": {"help": "a warehouse folder, or the JDBC URL of a database"},
        "warehouse": {"help": "the warehouse folder"},
        "changes": {"help": "Parquet files of title changes"},
        "job": {"choices": [CSV_STREAM_JOB, *PARQUET_STREAM_JOBS]},
        "folder": {"help": "the folder to watch"},
        "query": {
            "type": _resolve_query,
            "help": "package and name, like models.top_comedy_country",
        },
        "data_dir": {"help": "a folder with the Parquet input tables"},
        "statement": {"help": "a query in Spark SQL"},
        "--refusals": {
            "help": "a folder for the offending records; defaults to one in the warehouse"
        },
        "--before": {
            "type": datetime.fromisoformat,
            "help": "leave the changes extracted from this time on",
        },
        "--layers": {"nargs": "+", "choices": LAYERS, "default": LAYERS},
        "--today": {
            "type": date.fromisoformat,
            "help": "the day that checks take for today",
        },
        "--run-id": {
            "default": date.today().isoformat(),
            "help": "defaults to the current date",
        },
        "--retry-delay": {
            "type": float,
            "default": RETRY_DELAY_SECONDS,
            "help": "seconds between attempts",
        },
        "--every": {"help": "keep running at this interval, like '1 minute'"},
        "--output": {"help": "a new folder for the result as Parquet"},
    }
    commands: dict[str, tuple[Command, list[str]]] = {
        "ingest": (_ingest, ["source", "target", "--refusals"]),
        "build": (_build, ["target", "--layers", "--today"]),
        "check": (_check, ["target", "--today"]),
        "refresh": (_refresh, ["source", "warehouse", "--today"]),
        "scheduled": (
            _run_scheduled,
            ["source", "warehouse", "--run-id", "--today", "--retry-delay"],
        ),
        "update": (_update, ["changes", "warehouse", "--before", "--today"]),
        "merge": (_merge, ["changes", "warehouse"]),
        "append": (_append, ["changes", "warehouse"]),
        "stream": (_stream, ["job", "folder", "warehouse", "--every"]),
        "compact": (_compact, ["warehouse"]),
        "sql": (_sql, ["warehouse", "statement", "--output"]),
        "query": (_query, ["query", "data_dir", "--output"]),
    }
    parser = _Parser(prog="reelmart", description=__doc__)
    parser.add_argument(
        "--prefix",
        default="",
        help="a prefix for the warehouse's names in the Spark catalog",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser
