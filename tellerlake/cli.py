"""Command-line interface for schedulers and operators, with one subcommand per job.

The exit code is 0 on success and 1 if any file, table or statement failed.
"""

import inspect
import logging
import sys
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from tellerlake.catalog import get_all_queries
from tellerlake.concurrency import run_concurrently
from tellerlake.errors import JobError
from tellerlake.learning.suspicion import score_daily_batch
from tellerlake.model.dates import FIRST_RUN_DATE, ONE_DAY
from tellerlake.model.feeds import Feed
from tellerlake.model.gold import GOLD_TABLES
from tellerlake.model.rules import DEFAULT_RULES, Rules
from tellerlake.monitoring.casework import take_reviews
from tellerlake.operations.logs import build_run_log
from tellerlake.plans import (
    bronze,
    daily,
    delivery,
    gold,
    inventory,
    maintenance,
    silver,
)
from tellerlake.session import build_session
from tellerlake.sources.archive import REVIEWS_SCHEMA, Archive
from tellerlake.sources.feed_registry import COLUMN_LIST_FIELDS
from tellerlake.sources.landing import LandingArea
from tellerlake.sources.logs import SILVER, SUCCESS, WATERMARKED_LAYERS
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.layers import ingest_landing
from tellerlake.streaming.transactions import run_landing_streams

MAX_DISPLAY_ROWS = 20

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "DATE"}
_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "files": {"nargs": "+", "help": "paths named <table>_<yyyyMMdd>.parquet"},
    "feed": {"help": "the name with which the feed's files begin"},
    "layer": {"choices": WATERMARKED_LAYERS},
    "statement": {"help": "one SQL statement"},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "one of those that 'queries' lists",
    },
    "data_dir": {"help": "the folder of an archive or a warehouse"},
    "--landing": {"required": True, "help": "the landing area's folder"},
    "--archive": {
        "required": True,
        "help": "the folder of the raw_<feed>.parquet tables",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "--store-in": {
        "help": "the warehouse that keeps the query's report or model; by default a temporary one"
    },
    "--run-id": {
        "default": uuid.uuid4().hex,
        "help": "this run's name in the logs; by default a random one",
    },
    "--run-date": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "the day of the drop",
    },
    "--today": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "the day as of which reports are drawn up",
    },
    "--through": {
        **_DATE_ARG_OPTIONS,
        "required": True,
        "help": "the day of the last drop to take",
    },
    "--start": {
        **_DATE_ARG_OPTIONS,
        "default": FIRST_RUN_DATE,
        "help": "the first day to process (%(default)s)",
    },
    "--first": {
        **_DATE_ARG_OPTIONS,
        "default": date.min,
        "help": "the first day to rebuild",
    },
    "--last": {
        **_DATE_ARG_OPTIONS,
        "default": date.max,
        "help": "the last day to rebuild",
    },
    "--feed": {"action": "append", "help": "only this feed"},
    "--reviews": {
        "required": True,
        "help": "a Parquet table of investigators' reviews",
    },
    "--check": {
        "action": "store_true",
        "help": "check the drops and keep bad transactions out of silver",
    },
    "--compact": {
        "action": "store_true",
        "help": "afterwards, merge the folders that the runs have added",
    },
    "--columns": {
        "required": True,
        "help": "the columns of its files, such as 'id bigint, amount double'",
    },
    "--key": {"nargs": "+", "default": [], "help": "the columns that identify a row"},
    "--amounts": {"nargs": "+", "default": [], "help": "the numbers to keep as cents"},
    "--dates": {"nargs": "+", "default": [], "help": "the texts to read as dates"},
    "--times": {"nargs": "+", "default": [], "help": "the texts to read as timestamps"},
    "--ignored": {
        "nargs": "+",
        "default": [],
        "help": "the attributes whose changes open no version",
    },
    "--booked-on": {"help": "the date by whose month its history is partitioned"},
    "--table": {
        "action": "append",
        "choices": [table.name for table in GOLD_TABLES],
        "help": "only this table",
    },
    "--backfill": {
        "action": "store_true",
        "help": "fit in a drop that is older than the history",
    },
    "--unique-keys": {
        "action": "store_true",
        "help": "fail a table whose drop holds a key twice",
    },
    "--high-value": {
        "type": int,
        "default": DEFAULT_RULES.high_value,
        "help": "(%(default)s)",
    },
    "--very-high-value": {
        "type": int,
        "default": DEFAULT_RULES.very_high_value,
        "help": "(%(default)s)",
    },
    "--high-risk-score": {
        "type": int,
        "default": DEFAULT_RULES.high_risk_score,
        "help": "(%(default)s)",
    },
}
_RUN_ARGS = ("warehouse", "--run-id")
_THRESHOLD_ARGS = ("--high-value", "--very-high-value", "--high-risk-score")

Command = Callable[[SparkSession, Namespace], None]
_COMMAND_REGISTRY: dict[str, tuple[Command, dict[str, dict]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in get_all_queries().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except JobError as error:
        print(f"tellerlake {options.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tellerlake", description="Run the warehouse's jobs and queries."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arg_specs) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        for arg_name, kwargs in arg_specs.items():
            subparser.add_argument(arg_name, **kwargs)
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")


def _command(
    name: str, *arg_names: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a subcommand. Arguments in ``optional`` are not required here, even if other subcommands require them."""
    arg_specs = {arg_name: _ARGUMENTS[arg_name] for arg_name in arg_names}
    arg_specs |= {
        arg_name: _ARGUMENTS[arg_name] | {"required": False} for arg_name in optional
    }

    def register(handler: Command) -> Command:
        _COMMAND_REGISTRY[name] = (handler, arg_specs)
        return handler

    return register


def _build_rules(options: Namespace) -> Rules:
    return Rules(options.high_value, options.very_high_value, options.high_risk_score)


def _filter_by_name(items: Sequence, names: Sequence[str] | None) -> list:
    return [item for item in items if not names or item.name in names]


def _select_feeds(warehouse: Warehouse, options: Namespace) -> list[Feed]:
    feeds = _filter_by_name(warehouse.feeds(), options.feed)
    if unknown_feeds := set(options.feed or ()) - {feed.name for feed in feeds}:
        raise JobError(f"the warehouse has no feed {', '.join(sorted(unknown_feeds))}")
    return feeds


def _print_findings(findings: Sequence[str]) -> None:
    for finding in findings:
        print(f"finding: {finding}")


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


@_command("init", "warehouse", "--start")
def _cmd_init(spark: SparkSession, options: Namespace) -> None:
    """Create any missing warehouse tables, logs and watermarks."""
    Warehouse(spark, options.warehouse).create(first_run_date=options.start)


@_command("import", *_RUN_ARGS, "--archive", "--through")
def _cmd_import(spark: SparkSession, options: Namespace) -> None:
    """Bootstrap bronze and silver from an archive so daily runs can start the following day."""
    warehouse = Warehouse(spark, options.warehouse)
    archive = Archive(spark, options.archive)
    daily.import_history(warehouse, archive, options.run_id, options.through)


@_command("deliver", *_RUN_ARGS, "--landing", "--archive")
def _cmd_deliver(spark: SparkSession, options: Namespace) -> None:
    """Publish the next day's batches from the archive to the landing area."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingArea(spark, options.landing)
    delivery.deliver_next_day(
        warehouse, landing, Archive(spark, options.archive), options.run_id
    )


@_command(
    "register",
    "warehouse",
    "feed",
    "--columns",
    *[f"--{name}" for name in COLUMN_LIST_FIELDS],
    "--booked-on",
)
def _cmd_register(spark: SparkSession, options: Namespace) -> None:
    """Register a feed in the warehouse so the other commands process its files."""
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(options.columns)
    }
    column_lists = {name: tuple(getattr(options, name)) for name in COLUMN_LIST_FIELDS}
    Warehouse(spark, options.warehouse).register(
        Feed(options.feed, column_types, **column_lists, booked_on=options.booked_on)
    )


@_command(
    "daily",
    *_RUN_ARGS,
    "--landing",
    "--run-date",
    "--check",
    *_THRESHOLD_ARGS,
    optional=("--reviews",),
)
def _cmd_daily(spark: SparkSession, options: Namespace) -> None:
    """Run the daily pipeline from the landing area to gold and the alert queue. Rerun to resume after a failure."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingArea(spark, options.landing)
    reviews = (
        spark.read.schema(REVIEWS_SCHEMA).parquet(options.reviews)
        if options.reviews
        else None
    )
    run_kwargs = {
        "rules": _build_rules(options),
        "check": options.check,
        "reviews": reviews,
    }
    _print_findings(
        daily.run_day(
            warehouse, landing, options.run_id, options.run_date, **run_kwargs
        )
    )


@_command("backfill", *_RUN_ARGS, "--landing", "--first", "--last", *_THRESHOLD_ARGS)
def _cmd_backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill files that were never loaded for an already processed date range, then refresh gold."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingArea(spark, options.landing)
    _print_findings(
        daily.backfill(
            warehouse,
            landing,
            options.run_id,
            options.first,
            options.last,
            _build_rules(options),
        )
    )


@_command("reviews", "warehouse", "--reviews")
def _cmd_reviews(spark: SparkSession, options: Namespace) -> None:
    """Ingest investigator reviews, skipping duplicates. The next daily run applies their statuses to the alerts."""
    take_reviews(
        Warehouse(spark, options.warehouse),
        spark.read.schema(REVIEWS_SCHEMA).parquet(options.reviews),
    )


@_command("bronze", *_RUN_ARGS, "--landing", "--through")
def _cmd_bronze(spark: SparkSession, options: Namespace) -> None:
    """Load pending landing files dated on or after the bronze watermark."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingArea(spark, options.landing)
    bronze.run_bronze(warehouse, landing, options.run_id, options.through)


@_command("load", *_RUN_ARGS, "files")
def _cmd_load(spark: SparkSession, options: Namespace) -> None:
    """Load the given files into bronze, replacing any previously loaded files with the same names."""
    bronze.load_files(
        Warehouse(spark, options.warehouse), options.run_id, options.files
    )


@_command("ingest", *_RUN_ARGS, "--landing", "--feed")
def _cmd_ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream landing files added since the last run into bronze, regardless of file date."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingArea(spark, options.landing)
    ingest = partial(ingest_landing, warehouse, landing, run_id=options.run_id)
    run_concurrently(
        spark,
        {
            feed.name: partial(ingest, feed)
            for feed in _select_feeds(warehouse, options)
        },
    )


@_command("silver", *_RUN_ARGS)
def _cmd_silver(spark: SparkSession, options: Namespace) -> None:
    """Merge all dates that are complete in bronze but pending in silver into the history tables."""
    silver.catch_up(Warehouse(spark, options.warehouse), options.run_id)


@_command("merge", *_RUN_ARGS, "--run-date", "--feed", "--backfill", "--unique-keys")
def _cmd_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge one day of bronze data into the history tables, even if it was already merged."""
    warehouse = Warehouse(spark, options.warehouse)
    silver.merge_feeds(
        warehouse,
        options.run_id,
        options.run_date,
        _select_feeds(warehouse, options),
        backfill=options.backfill,
        unique_keys=options.unique_keys,
    )


@_command("rebuild", *_RUN_ARGS, "--feed")
def _cmd_rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild history tables from bronze up to the silver watermark, e.g. after a feed configuration change."""
    warehouse = Warehouse(spark, options.warehouse)
    if next_run_date := warehouse.control.watermark(SILVER):
        silver.rebuild_silver(
            warehouse,
            options.run_id,
            next_run_date - ONE_DAY,
            _select_feeds(warehouse, options),
        )


@_command("gold", *_RUN_ARGS, "--today", "--table", *_THRESHOLD_ARGS)
def _cmd_gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the gold tables from the active versions in silver."""
    warehouse = Warehouse(spark, options.warehouse)
    tables = _filter_by_name(GOLD_TABLES, options.table)
    gold.refresh_gold(
        warehouse, options.run_id, options.today, tables, rules=_build_rules(options)
    )


@_command("summaries", *_RUN_ARGS, "--first", "--last", *_THRESHOLD_ARGS)
def _cmd_summaries(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the daily account summaries for a date range (all dates by default)."""
    warehouse = Warehouse(spark, options.warehouse)
    gold.backfill_daily_summaries(
        warehouse,
        options.run_id,
        options.first,
        options.last,
        rules=_build_rules(options),
    )


@_command("status", "warehouse", "--output", optional=("--landing",))
def _cmd_status(spark: SparkSession, options: Namespace) -> None:
    """Show watermarks, pending files, table row counts, and failed or incomplete steps."""
    warehouse = Warehouse(spark, options.warehouse)
    for layer in WATERMARKED_LAYERS:
        print(f"next day of {layer}: {warehouse.control.watermark(layer)}")
    if options.landing:
        for file in bronze.pending(
            warehouse, LandingArea(spark, options.landing).files()
        ):
            print(f"not loaded: {file.path}")
    inventory.table_counts(warehouse).show(len(warehouse.tables()), truncate=False)
    unsuccessful_steps = build_run_log(warehouse.run_log.events()).filter(
        ~col("comments").eqNullSafe(SUCCESS)
    )
    sorted_steps = unsuccessful_steps.orderBy(desc("event_id")).drop("event_id")
    if options.output:
        sorted_steps.write.parquet(options.output)
    else:
        for step in sorted_steps.toLocalIterator():
            print(
                "not successful:",
                *(
                    f"{name}={value}"
                    for name, value in step.asDict().items()
                    if value is not None
                ),
            )


@_command("watermark", "warehouse", "layer", "--run-date")
def _cmd_watermark(spark: SparkSession, options: Namespace) -> None:
    """Set a layer's watermark (the next date to process)."""
    Warehouse(spark, options.warehouse).control.move({options.layer: options.run_date})


@_command("sql", "warehouse", "statement")
def _cmd_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL maintenance statement. Reference warehouse tables as <layer>_<table>."""
    maintenance.run_on_warehouse(Warehouse(spark, options.warehouse), options.statement)


@_command("watch", "warehouse", "--landing", "--compact", *_THRESHOLD_ARGS)
def _cmd_watch(spark: SparkSession, options: Namespace) -> None:
    """Stream new transaction files into live alerts, velocity windows and daily account totals."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = LandingArea(spark, options.landing)
    run_landing_streams(warehouse, landing, _build_rules(options), options.compact)


@_command("score", "warehouse", "--run-date", "--output")
def _cmd_score(spark: SparkSession, options: Namespace) -> None:
    """Score a day's new and corrected transactions with the warehouse's stored suspicion model."""
    _write_or_show(
        score_daily_batch(Warehouse(spark, options.warehouse), options.run_date),
        options.output,
    )


@_command(
    "query",
    "name",
    "data_dir",
    "--output",
    "--store-in",
    optional=("--today", "--run-date"),
)
def _cmd_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query."""
    query = get_all_queries()[options.name]
    query_kwargs = {
        name: value
        for name in ("today", "run_date", "store_in")
        if (value := getattr(options, name))
    }
    if (
        unsupported_args := query_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise JobError(
            f"{options.name} takes no {' and no '.join(sorted(unsupported_args))}"
        )
    _write_or_show(query(spark, options.data_dir, **query_kwargs), options.output)
