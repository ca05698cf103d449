"""The command line: one subcommand per job. Reports go to standard output as JSON, and failures set the exit status."""

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from sensorframe.catalog import STREAM_JOBS, Query, all_queries
from sensorframe.measures import FEED_TABLES
from sensorframe.plans.lake.export import export_feed
from sensorframe.plans.lake.inferred import ingest_inferred
from sensorframe.plans.lake.ingest import ingest_feed
from sensorframe.plans.warehouse.daily import backfill, run_daily_refresh
from sensorframe.plans.warehouse.load import (
    STAGING_TABLE,
    TARGET_TABLE,
    LoadReport,
    Warehouse,
)
from sensorframe.plans.warehouse.refresh import (
    MAX_RETRIES,
    RETRY_DELAY_SECONDS,
    Refresh,
    transform,
)
from sensorframe.session import build_session
from sensorframe.sources.lake import land_deliveries
from sensorframe.sources.tables import read_feeds, read_table

EXIT_LOAD_REJECTED = 3

_DATE_OPTION = {
    "type": dt.date.fromisoformat,
    "metavar": "YYYY-MM-DD",
    "required": True,
}
_OPTIONS = {
    "data": {"required": True, "help": "folder of the input tables"},
    "lake": {"required": True, "help": "root of the raw lake"},
    "curated": {"required": True, "help": "folder of the curated dataset"},
    "cache": {
        "help": "folder in which to keep hourly totals, so that only changed date folders are parsed"
    },
    "warehouse": {"required": True, "help": "root of the warehouse tables"},
    "target-table": {"default": TARGET_TABLE, "help": "default: %(default)s"},
    "staging-table": {"default": STAGING_TABLE, "help": "default: %(default)s"},
    "publish": {
        "action": "store_true",
        "help": "let SQL users read both tables by their names from now on",
    },
    "view": {
        "help": "a further name for SQL users, which shows the target table with flat window columns"
    },
    "feed": {"required": True, "choices": list(FEED_TABLES)},
    "compress": {
        "action": "store_true",
        "help": "write gzip files instead of plain text",
    },
    "output": {"required": True, "help": "folder to write to"},
    "run-id": {
        "required": True,
        "help": "names the run, such as its date; the same id resumes it",
    },
    "retries": {
        "type": int,
        "default": MAX_RETRIES,
        "help": "further attempts per stage (default: %(default)s)",
    },
    "retry-delay": {
        "type": float,
        "default": RETRY_DELAY_SECONDS,
        "help": "in seconds (default: %(default)s)",
    },
    "run-date": _DATE_OPTION,
    "first": _DATE_OPTION,
    "last": _DATE_OPTION,
}
_WAREHOUSE_OPTIONS = ("warehouse", "target-table", "staging-table", "publish", "view")


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.target_table, args.staging_table)
    if args.publish:
        warehouse.publish_names()
    if args.view:
        warehouse.target.publish_view(args.view)
    return warehouse


def _transform(spark, args):
    """Replace the curated dataset with the hourly features of the raw lake."""
    transform(spark, args.lake, args.curated, args.cache)


def _load(spark, args):
    """Stage the curated dataset, check its keys and upsert it into the target table."""
    return _build_warehouse(spark, args).load(args.curated)


def _refresh(spark, args):
    """The daily job: transform, then load, retrying a failed stage and skipping finished ones."""
    refresh = Refresh(
        args.lake,
        args.curated,
        _build_warehouse(spark, args),
        args.run_id,
        args.retries,
        args.cache,
    )
    return refresh.run(args.retry_delay)


def _daily(spark, args):
    """Upsert the features of the feed rows that had arrived when a date began."""
    return run_daily_refresh(
        *read_feeds(spark, args.data), _build_warehouse(spark, args), args.run_date
    )


def _backfill(spark, args):
    """Repair a range of dates in the target table from the feeds."""
    backfill(
        *read_feeds(spark, args.data),
        _build_warehouse(spark, args).target,
        args.first,
        args.last,
    )


def _land(spark, args):
    """Lay the current delivered files out as a new raw lake."""
    land_deliveries(read_table(spark, args.data, "lake_files"), args.lake)


def _ingest(spark, args):
    """Parse a feed's delivered files into a Parquet table, with bad lines in quarantine."""
    ingest_feed(read_table(spark, args.data, "lake_files"), args.feed, args.output)


def _infer(spark, args):
    """Turn a feed of the raw lake into a Parquet table with whatever fields and types its files hold."""
    ingest_inferred(spark, args.lake, args.feed, args.output)


def _export(spark, args):
    """Replace a feed's files in a raw lake with the rows of its table."""
    export_feed(
        read_table(spark, args.data, FEED_TABLES[args.feed]),
        args.feed,
        args.lake,
        args.compress,
    )


def _stream(spark, args):
    """Start or resume a streaming job, which keeps its tables and checkpoint in the output folder."""
    job = STREAM_JOBS[args.job](spark, args.output)
    limits = {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}
    job.follow(args.data, args.every, **limits).awaitTermination()


def _query(spark, args):
    """Run a query, and write its result to a new Parquet folder or show its first rows."""
    rows = all_queries()[args.query](spark, args.data, **args.parameters)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _parse_parameters(query: Query, assignments: Sequence[str]) -> dict:
    """Read texts like ``first=2026-03-01``, each as the type of that parameter's default."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
    readers = {dt.date: dt.date.fromisoformat, bool: json.loads, int: int, float: float}
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}"
            )
        parameters[name] = readers.get(type(defaults[name]), str)(text)
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sensorframe", description="Spark jobs for machine sensor feeds."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the launcher decides"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *options: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    command(
        _refresh,
        "lake",
        "curated",
        "cache",
        *_WAREHOUSE_OPTIONS,
        "run-id",
        "retries",
        "retry-delay",
    )
    command(_transform, "lake", "curated", "cache")
    command(_load, "curated", *_WAREHOUSE_OPTIONS)
    command(_daily, "data", *_WAREHOUSE_OPTIONS, "run-date")
    command(_backfill, "data", *_WAREHOUSE_OPTIONS, "first", "last")
    command(_land, "data", "lake")
    command(_ingest, "data", "feed", "output")
    command(_infer, "lake", "feed", "output")
    command(_export, "data", "feed", "lake", "compress")

    stream = command(_stream, "data", "output")
    stream.add_argument("job", choices=list(STREAM_JOBS))
    stream.add_argument(
        "--every",
        help='keep running at an interval like "5 minutes"; by default stop when caught up',
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="input per micro-batch; by default all that has arrived",
    )

    query = command(_query, "data")
    query.add_argument(
        "query",
        choices=list(all_queries()),
        metavar="QUERY",
        help="a name from the list command",
    )
    query.add_argument("--output", help="new folder to write to")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    commands.add_parser("list", help="Name the queries and say what each returns.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "query":
        try:
            args.parameters = _parse_parameters(all_queries()[args.query], args.set)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("sensorframe").setLevel(logging.INFO)
    spark = build_session(args.master)
    report = args.run(spark, args)
    if report is not None:
        print(json.dumps(dataclasses.asdict(report), default=str))
    return (
        EXIT_LOAD_REJECTED
        if isinstance(report, LoadReport) and not report.accepted
        else 0
    )
