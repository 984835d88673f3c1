"""Load sales feeds into a star schema warehouse, and run checks and reports.

Exits with status 1 if a delivery or batch was not loaded, so schedulers can detect the failure.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from starflow.jobs import inputs
from starflow.jobs.catalog import JOBS
from starflow.plans.backfill import backfill
from starflow.plans.cleaning import clean_rows
from starflow.plans.extract import extract
from starflow.plans.load import load_feeds, publish_batch
from starflow.plans.restore import restore_backups
from starflow.plans.star import prepare_batch
from starflow.plans.upkeep import compact, find_unused_paths
from starflow.plans.validation import ConstraintError
from starflow.plans.weekly_run import RunResult, run_deliveries, run_landing
from starflow.runtime.scratch import materialize
from starflow.runtime.session import build_session
from starflow.sinks.database import Database
from starflow.sinks.warehouse import Warehouse
from starflow.sources.feeds import MissingColumnsError, read_feeds, stream_feeds
from starflow.sources.landing import read_delivery
from starflow.streaming.load import load_stream
from starflow.streaming.runner import StreamJob

_OPTIONS = {
    "landing": {"required": True, "help": "folder of <yyyy-MM-dd>/<feed>/<file>"},
    "mon": {"required": True, "help": "path of the monitors feed"},
    "mob": {"required": True, "help": "path of the mobile devices feed"},
    "day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "day of delivery, yyyy-MM-dd",
    },
    "data": {"required": True, "help": "folder of <table>.parquet, or a warehouse"},
    "warehouse": {"required": True, "help": "folder of the Parquet warehouse"},
    "backups": {"required": True, "help": "folder for the batch's backups"},
    "load-id": {"required": True, "help": "name of the load; use it again to restart"},
    "url": {"required": True, "help": "JDBC URL of the database"},
    "login": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "names": {
        "type": Path,
        "help": "JSON file of the database's own name for each column",
    },
    "per-commit": {
        "type": int,
        "help": "deliveries to load in each commit (default: all)",
    },
    "state": {"required": True, "help": "folder for the stream's checkpoint"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "version": {
        "required": True,
        "type": int,
        "help": "the last version that was right",
    },
    "keep": {
        "default": 10,
        "type": int,
        "help": "versions that must stay readable (default: 10)",
    },
    "file-mb": {
        "default": 128,
        "type": int,
        "help": "size of a merged file (default: 128)",
    },
    "output": {
        "help": "folder for the job's tables and its result (default: show the result)"
    },
}


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the weekly load for all new deliveries in a landing directory."""
    return _report(run_landing(spark, args.landing, args.warehouse, args.backups))


def _run_files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one delivery from its two semicolon-delimited files."""
    records = read_delivery(spark, _get_feed_paths(args), args.day)
    return _report(
        run_deliveries(records, Warehouse(spark, args.warehouse), args.backups)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load one delivery from its two semicolon-delimited files into a database."""
    raw_df, checks_df = extract(read_delivery(spark, _get_feed_paths(args), args.day))
    if checks_df.first().status != "ok":
        return 1
    jdbc_properties, column_names = (
        json.loads(f.read_text()) if f else {} for f in (args.login, args.names)
    )
    database = Database(spark, args.url, jdbc_properties, column_names=column_names)
    publish_batch(
        prepare_batch(materialize(clean_rows(raw_df))), database, args.backups
    )
    return 0


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from six existing star schema tables."""
    Warehouse(spark, args.warehouse).import_tables(
        inputs.read_stored_tables(spark, args.data)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load two Parquet feed tables, quarantining invalid rows."""
    raw_df = read_feeds(spark, _get_feed_paths(args))
    load_feeds(raw_df, Warehouse(spark, args.warehouse), args.load_id, args.backups)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill deliveries from two Parquet feed tables, skipping those already in the ledger."""
    raw_df = read_feeds(spark, _get_feed_paths(args))
    ledger_df = backfill(raw_df, Warehouse(spark, args.warehouse), args.per_commit)
    ledger_df.orderBy("delivered_on", ascending=False).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files added to two Parquet feed tables since the last run."""
    raw_df = stream_feeds(spark, _get_feed_paths(args))
    load_stream(
        raw_df, Warehouse(spark, args.warehouse), StreamJob(args.state, args.every)
    )


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all loads after the given warehouse version."""
    Warehouse(spark, args.warehouse).roll_back(args.version)


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the directories and files no longer referenced by the latest warehouse versions."""
    for path in find_unused_paths(Warehouse(spark, args.warehouse), args.keep):
        print(path)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by loads without changing the data."""
    compact(Warehouse(spark, args.warehouse), args.file_mb * 2**20)


def _restore(spark: SparkSession, args: argparse.Namespace) -> int:
    """Restore the weekly run's backups into a warehouse, skipping invalid ones."""
    _, skipped = restore_backups(args.backups, Warehouse(spark, args.warehouse))
    return 1 if skipped else 0


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = JOBS[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data, output_dir=args.output)
        if accepts_output_dir
        else job(spark, args.data)
    )
    if args.output:
        result_df.write.mode("overwrite").parquet(f"{args.output}/{args.name}")
    else:
        result_df.show(truncate=False)


_COMMANDS = {
    "run": (_run, ["landing", "warehouse", "backups"]),
    "run-files": (_run_files, ["mon", "mob", "day", "warehouse", "backups"]),
    "publish": (_publish, ["mon", "mob", "day", "url", "login", "names", "backups"]),
    "import": (_import, ["data", "warehouse"]),
    "load": (_load, ["mon", "mob", "warehouse", "backups", "load-id"]),
    "backfill": (_backfill, ["mon", "mob", "warehouse", "per-commit"]),
    "stream": (_stream, ["mon", "mob", "warehouse", "state", "every"]),
    "roll-back": (_roll_back, ["warehouse", "version"]),
    "unused": (_list_unused, ["warehouse", "keep"]),
    "compact": (_compact, ["warehouse", "file-mb"]),
    "restore": (_restore, ["backups", "warehouse"]),
}


def _get_feed_paths(args: argparse.Namespace) -> dict[str, str]:
    return {"MON": args.mon, "MOB": args.mob}


def _report(result: RunResult) -> int:
    for delivery_date, reason in result.failures.items():
        print(f"{delivery_date} was not loaded, {reason}", file=sys.stderr)
    return 1 if result.failures else 0


def _add_command(
    subparsers, name: str, description: str, handler, options: Sequence[str]
) -> None:
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(handler=handler)
    for option in options:
        parser.add_argument(f"--{option}", **_OPTIONS[option])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        _add_command(subparsers, name, handler.__doc__, handler, options)
    job_parser = subparsers.add_parser("job", help=_job.__doc__)
    job_subparsers = job_parser.add_subparsers(
        required=True, dest="name", metavar="name"
    )
    for name, job in JOBS.items():
        _add_command(job_subparsers, name, job.__doc__, _job, ["data", "output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starflow").setLevel(logging.INFO)
    try:
        return args.handler(build_session(), args) or 0
    except (ConstraintError, MissingColumnsError) as error:
        print(error, file=sys.stderr)
        return 1
