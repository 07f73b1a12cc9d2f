"""The command line. A job that fails raises, so a scheduler sees a non-zero exit status."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dialbook import jobs, models, plans, streaming
from dialbook.config import Campaign, period_range
from dialbook.jobs.dashboard import (
    get_dashboard_publication,
    publish_daily_dashboard,
    refresh_dashboard,
)
from dialbook.jobs.export import export_worked_leads
from dialbook.jobs.masters import best_call_table, merge_loaded_calls
from dialbook.jobs.purge import purge_snapshot, superseded_folders
from dialbook.jobs.snapshot import extract_month, extract_snapshot, load_snapshot
from dialbook.session import session_builder
from dialbook.sources.database import ISOLATION_LEVELS, Database
from dialbook.sources.schemas import SCHEMAS
from dialbook.sources.spreadsheet import write_csv
from dialbook.sources.stored import StoredTable
from dialbook.sources.tables import open_tables

Arguments = argparse.Namespace

STREAMS = {
    "dialer-ingest": streaming.DialerIngest,
    "dial-rate-windows": streaming.DialRateWindows,
    "redial-bursts": streaming.RedialBursts,
    "contact-funnel": streaming.ContactFunnel,
    "long-effective-contacts": streaming.LongEffectiveContacts,
    "sales-attribution": streaming.SalesAttribution,
    "sale-confirmation": streaming.SaleConfirmation,
}
_PREVIEW_ROWS = 50


def report(spark: SparkSession, args: Arguments) -> None:
    """Compute a report, and preview it or write it to a new folder."""
    rows = _call_with_options(getattr(plans, args.name), spark, args)
    if args.output is None:
        rows.show(_PREVIEW_ROWS, truncate=80)
    elif args.format == "csv":
        write_csv(rows, args.output)
    else:
        rows.write.option("ignoreNullFields", False).save(args.output, args.format)


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a batch job or a model, and store the rows it returns beside its other output."""
    job = getattr(jobs, args.name, None) or getattr(models, args.name)
    results = StoredTable(spark, f"{args.output}/results/{args.name}/{args.period}")
    results.replace(_call_with_options(job, spark, args))
    results.read().show(_PREVIEW_ROWS, truncate=80)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the month's dashboard document."""
    moment = args.refreshed_at or datetime.now()
    print(
        refresh_dashboard(
            spark, args.input, args.output, _campaign_from_args(args), moment
        ).path
    )


def daily_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish one day's version of the dashboard; repeating a day changes nothing."""
    publication = get_dashboard_publication(spark, args.output, args.period)
    print(
        publish_daily_dashboard(
            spark, args.input, publication, _campaign_from_args(args), args.as_of
        ).path
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the month's worked leads as CSV for spreadsheets."""
    release = export_worked_leads(
        spark, args.input, args.output, _campaign_from_args(args)
    )
    print(json.dumps({"folder": release.path, **release.details["totals"]}))


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Store every campaign's metrics from --since to --period, skipping finished months."""
    periods = period_range(args.since, args.period)
    jobs.kpi_backfill_all_cohorts(
        spark,
        args.input,
        args.output,
        _campaign_from_args(args),
        periods,
        args.recompute,
    )


def merge_calls(spark: SparkSession, args: Arguments) -> None:
    """Fold the calls loaded in a time range into the table of best calls."""
    calls = open_tables(spark, args.input).calls()
    merge_loaded_calls(
        best_call_table(spark, args.output), calls, args.since, args.until
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Load Parquet sources into a snapshot split by month, or reload one month of it."""
    locations = dict(table.split("=", 1) for table in args.tables)
    sizes = load_snapshot(spark, locations, args.output, args.column_map, args.period)
    sizes.orderBy("source", "data_month").show(_PREVIEW_ROWS)


def extract(spark: SparkSession, args: Arguments) -> None:
    """Copy a database table, or one month of it, into a snapshot."""
    database = _database_from_args(args)
    column_map = (args.column_map or {}).get(args.name)
    extract_month(
        spark,
        database,
        args.table,
        args.name,
        args.period,
        args.output,
        column_map,
        args.readers,
    )


def extract_all(spark: SparkSession, args: Arguments) -> None:
    """Replace a snapshot, in one step, by whole copies of several database tables."""
    tables = dict(table.split("=", 1) for table in args.tables)
    database = _database_from_args(args)
    extract_snapshot(
        spark, database, tables, args.output, args.column_map, args.readers
    ).show()


def purge(spark: SparkSession, args: Arguments) -> None:
    """Erase inactive customers' personal data in a snapshot, and list the folders to clear."""
    purge_snapshot(spark, args.snapshot, args.before).show()
    print(*superseded_folders(spark, args.snapshot), sep="\n")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the files that land in <landing>/<source name>."""
    job = STREAMS[args.name](spark, args.output, args.input, _campaign_from_args(args))
    feeds = [
        streaming.arriving_files(
            spark, f"{args.landing}/{name}", name, args.files_per_batch
        )
        for name in job.streams
    ]
    job.start(*feeds, every=args.every).awaitTermination()


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge a stored table's small files, and list the folders that it no longer uses."""
    table = StoredTable(spark, args.table)
    if not table.exists:
        raise FileNotFoundError(f"{args.table} is not a stored table")
    table.compact()
    for folder in table.unused_folders():
        print(folder)


def format_catalogue() -> str:
    """Every report, job, model and stream with the first line of its description."""
    sections = {
        f"{title} ({command} NAME)": {
            name: getattr(package, name) for name in package.__all__
        }
        for title, command, package in (
            ("Reports", "report", plans),
            ("Jobs", "run", jobs),
            ("Models", "run", models),
        )
    }
    lines = []
    for title, entries in (sections | {"Streams (stream NAME)": STREAMS}).items():
        lines.append(title)
        lines += [
            f"  {name:36}{one.__doc__.splitlines()[0]}" for name, one in entries.items()
        ]
    return "\n".join(lines)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dialbook", description="Outbound sales campaign analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    moment = {"type": datetime.fromisoformat, "metavar": "TIME"}
    settings = {"type": _json_file, "metavar": "JSON_FILE"}
    shared = {
        "input": {"required": True, "help": "folder of source tables, or a snapshot"},
        "output": {"required": True, "help": "folder to write under"},
        "period": {"required": True, "help": "month as yyyyMM"},
        "campaign": {"help": "campaign codes and rules", **settings},
        "column-map": {
            "help": "per source, its column names and the standard ones",
            **settings,
        },
        "connection": {"required": True, "help": "url and JDBC options", **settings},
        "isolation": {"choices": ISOLATION_LEVELS, "default": ISOLATION_LEVELS[0]},
        "readers": {"type": int, "default": 8, "help": "parallel connections"},
    }
    from_database = ("output", "column-map", "connection", "isolation", "readers")
    monthly = ("input", "output", "period", "campaign")

    def command(action: Callable, *options: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for option in options:
            sub.add_argument(f"--{option}", **shared[option])
        return sub

    sub = command(report, "input", "period", "campaign")
    sub.add_argument("name", choices=plans.__all__, metavar="NAME", help="%(choices)s")
    sub.add_argument("--output", help="a folder that does not exist yet")
    sub.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")

    sub = command(run, *monthly)
    names = jobs.__all__ + models.__all__
    sub.add_argument("name", choices=names, metavar="NAME", help="%(choices)s")

    command(dashboard, *monthly).add_argument(
        "--refreshed-at", help="default: now", **moment
    )
    command(daily_dashboard, *monthly).add_argument("--as-of", required=True, **moment)
    command(export, *monthly)

    sub = command(backfill, *monthly)
    sub.add_argument("--since", required=True, help="first month as yyyyMM")
    sub.add_argument(
        "--recompute", action="store_true", help="replace finished months too"
    )

    sub = command(merge_calls, "input", "output")
    sub.add_argument("--since", required=True, help="included", **moment)
    sub.add_argument("--until", required=True, help="excluded", **moment)

    sub = command(load, "output", "column-map")
    sub.add_argument("tables", nargs="+", metavar="SOURCE=PATH")
    sub.add_argument("--period", help="replace only this month")

    sub = command(extract, *from_database)
    sub.add_argument("name", choices=SCHEMAS, help="which source the table is")
    sub.add_argument("--table", required=True, help="its name in the database")
    sub.add_argument("--period", help="copy only this month")

    command(extract_all, *from_database).add_argument(
        "tables", nargs="+", metavar="SOURCE=TABLE"
    )

    sub = command(purge)
    sub.add_argument("snapshot", help="its folder; no other job may be writing to it")
    sub.add_argument(
        "--before", required=True, help="the first month to keep, as yyyyMM"
    )

    sub = command(stream, *monthly)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )
    sub.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    sub.add_argument("--files-per-batch", type=int)

    command(compact).add_argument(
        "table", help="its folder; no job may be writing to it"
    )
    commands.add_parser("list", help="Say what each name is for.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.action is None:
        print(format_catalogue())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dialbook").setLevel(logging.INFO)
    args.action(session_builder().getOrCreate(), args)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _database_from_args(args: Arguments) -> Database:
    options = dict(args.connection)
    return Database(options.pop("url"), options, args.isolation)


def _campaign_from_args(args: Arguments) -> Campaign:
    return Campaign.from_dict({**(args.campaign or {}), "period": args.period})


def _call_with_options(
    function: Callable[..., DataFrame], spark: SparkSession, args: Arguments
) -> DataFrame:
    """Call a report or job with those of the common options that it takes."""
    takes = inspect.signature(function).parameters
    options = {"campaign": _campaign_from_args(args), "output": args.output}
    return function(
        spark, args.input, **{name: options[name] for name in options if name in takes}
    )
