"""Load, build and query a warehouse of short-stay listings."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.catalog import QUERIES
from stayledger.ingest.listings import MONTHLY_LOAD, load_listings
from stayledger.models.histories import backfill_host_history
from stayledger.operators.snapshot import DuplicateKeys
from stayledger.plans import (
    build,
    incremental,
    initial_load,
    monthly,
    publish,
    report,
    snapshots,
)
from stayledger.quality.checks import RESULTS_TABLE, run_checks
from stayledger.session import build_session, local_session
from stayledger.settings import REPORT_PERIOD, Period
from stayledger.sources.warehouse import Warehouse, publish_view
from stayledger.streaming import listings
from stayledger.streaming.drops import watch_drop_folder
from stayledger.streaming.runner import read_listing_stream

Command = Callable[[Warehouse, Namespace], DataFrame | None]

_STREAMS = {
    "gold-fact": listings.append_gold_fact,
    "area-totals": listings.keep_area_totals,
    "current-listings": listings.keep_current_listings,
    "superhost-history": listings.keep_superhost_history,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and display or write its result. Return exit code 1 if ``test`` finds failures."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0
    spark = local_session(args.cores) if args.cores else build_session()
    result_df = args.run(Warehouse(spark, args.warehouse), args)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=False)
    return int(
        args.command == "test"
        and not result_df.filter(F.col("status") == "fail").isEmpty()
    )


def _initial_load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the listing, census and geography files into an empty warehouse."""
    return initial_load.load_bronze(warehouse, args.drop_root)


def _load_monthly(warehouse: Warehouse, args: Namespace) -> None:
    """Load pending monthly files. A redelivered file overwrites its previously loaded rows."""
    load_listings(
        warehouse, args.drop_root, replace(MONTHLY_LOAD, day_first=not args.month_first)
    )


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Poll the drop folder and load monthly files as they arrive."""
    watch_drop_folder(warehouse, args.drop_root, args.poll_seconds)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Update a table by streaming raw listing rows from a folder of Parquet files."""
    stream_df = read_listing_stream(warehouse.spark, args.feed)
    _call_with_supported_kwargs(
        _STREAMS[args.table],
        warehouse,
        stream_df,
        as_of=args.as_of,
        interval=args.interval,
    ).awaitTermination()


def _refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run the monthly pipeline: load, clean, test, snapshot, update the star schema and publish it."""
    monthly.refresh_warehouse(warehouse, args.drop_root, args.as_of)
    return warehouse.read(RESULTS_TABLE)


def _snapshot(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Merge the current state of the four dimensions into their history tables."""
    return snapshots.snapshot_all(warehouse, args.duplicate_keys)


def _backfill_hosts(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild and overwrite the host history as if a snapshot had been taken at each month end."""
    backfill_host_history(warehouse)


def _build(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Refresh all bronze, silver and gold models and publish them to the Spark catalog."""
    return build.build_warehouse(warehouse, args.as_of)


def _test(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run data quality checks on the built silver tables."""
    return run_checks(warehouse)


def _update_mart(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally refresh the stored area mart from the latest loads."""
    incremental.refresh_area_mart(warehouse, args.as_of)


def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write the eight business report tables."""
    return report.write_report(
        warehouse, Period(args.first_day, args.last_day), args.as_of
    )


def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a named query (see 'list') without modifying the warehouse."""
    period = Period(args.first_day, args.last_day)
    return _call_with_supported_kwargs(
        QUERIES[args.name],
        warehouse.spark,
        warehouse.root,
        as_of=args.as_of,
        period=period,
    )


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL against the tables and marts, using names such as silver.dim_hosts or quality_results."""
    table_names = warehouse.table_names()
    for name in table_names:
        publish_view(name, warehouse.read(name))
    if build.GOLD_FACT in table_names:
        build.publish_marts(warehouse)
        publish.publish_warehouse(warehouse)
    return warehouse.spark.sql(args.statement)


def _unused(warehouse: Warehouse, args: Namespace) -> None:
    """List data folders that are no longer referenced by any table, without deleting them."""
    for name in warehouse.table_names():
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _call_with_supported_kwargs(function: Callable, *args: Any, **kwargs: Any) -> Any:
    """Call ``function``, dropping any ``kwargs`` that are not in its signature."""
    parameters = inspect.signature(function).parameters
    return function(
        *args, **{name: value for name, value in kwargs.items() if name in parameters}
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser("stayledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the available queries.")

    def add_command(
        name: str,
        handler: Command,
        drop_root: bool = False,
        as_of: bool = False,
        period: bool = False,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("warehouse", help="the warehouse's folder")
        subparser.add_argument(
            "--cores", type=int, help="run on this many cores of this machine"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to show"
        )
        subparser.add_argument(
            "--output", help="a new folder to write the whole result to, as Parquet"
        )
        if drop_root:
            subparser.add_argument(
                "drop_root", help="the folder that holds data/listings and data/census"
            )
        if as_of:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="date of undated rows",
            )
        if period:
            subparser.add_argument(
                "--first-day", type=date.fromisoformat, default=REPORT_PERIOD.first_day
            )
            subparser.add_argument(
                "--last-day", type=date.fromisoformat, default=REPORT_PERIOD.last_day
            )
        return subparser

    add_command("initial-load", _initial_load, drop_root=True)
    add_command("load-monthly", _load_monthly, drop_root=True).add_argument(
        "--month-first", action="store_true"
    )
    add_command("watch", _watch, drop_root=True).add_argument(
        "--poll-seconds", type=float, default=60
    )
    stream_parser = add_command("stream", _stream, as_of=True)
    stream_parser.add_argument("feed", help="the folder in which the files arrive")
    stream_parser.add_argument("table", choices=_STREAMS)
    stream_parser.add_argument(
        "--interval",
        help="keep running, with a batch every so often, such as '5 minutes'",
    )
    add_command("refresh", _refresh, drop_root=True, as_of=True)
    add_command("snapshot", _snapshot).add_argument(
        "--duplicate-keys", choices=get_args(DuplicateKeys), default="keep_all"
    )
    add_command("backfill-hosts", _backfill_hosts)
    add_command("build", _build, as_of=True)
    add_command("test", _test)
    add_command("update-mart", _update_mart, as_of=True)
    add_command("report", _report, as_of=True, period=True)
    add_command("query", _query, as_of=True, period=True).add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    add_command("sql", _sql).add_argument("statement")
    add_command("unused", _unused)
    return parser
