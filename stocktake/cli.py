"""Storage accounting over daily replica snapshots."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktake.jobs.report import output_report, run_report
from stocktake.jobs.requests import RequestRunner
from stocktake.jobs.warehouse import Warehouse
from stocktake.plans.options import ACCEPTED_AGGREGATIONS, Options
from stocktake.plans.period import ALL_TIME, Period
from stocktake.plans.request import (
    DEFAULT_AGGREGATION,
    DEFAULT_KEYS,
    DEFAULT_MEASURES,
    InvalidRequest,
)
from stocktake.queries.catalog import (
    parse_settings,
    discover_reports,
    get_report_settings,
)
from stocktake.schema import KEYS, MEASURES
from stocktake.session import build_session
from stocktake.sources.lookups import Lookups
from stocktake.sources.snapshots import watch_snapshots
from stocktake.sources.tables import Tables
from stocktake.streaming.aggregates import (
    DailyOccupancy,
    ReportingPeriods,
    TransferLoad,
    TransferTracker,
)
from stocktake.streaming.base import StreamingTable
from stocktake.streaming.delta import NodeDelta
from stocktake.streaming.rows import DistinctRows, IngestedRows

USAGE_ERROR = 2

_VIEWS: dict[str, Callable[[SparkSession, Namespace], StreamingTable]] = {
    "rows": lambda spark, arguments: IngestedRows(spark, arguments.table),
    "distinct-rows": lambda spark, arguments: DistinctRows(spark, arguments.table),
    "occupancy": lambda spark, arguments: DailyOccupancy(
        spark, arguments.table, _lookups(spark, arguments)
    ),
    "delta": lambda spark, arguments: NodeDelta(spark, arguments.table, arguments.days),
    "transfer-load": lambda spark, arguments: TransferLoad(spark, arguments.table),
    "transfers": lambda spark, arguments: TransferTracker(spark, arguments.table),
    "reporting": lambda spark, arguments: ReportingPeriods(spark, arguments.table),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except (InvalidRequest, FileNotFoundError) as refusal:
        print(f"stocktake: {refusal}", file=sys.stderr)
        return USAGE_ERROR
    return 0


def report(arguments: Namespace) -> None:
    """Aggregate snapshots by chosen keys, or show what each node gained and lost."""
    spark = _create_spark_session(arguments)
    run = run_report(
        spark,
        Options(
            **{
                option.name: getattr(arguments, option.name)
                for option in fields(Options)
            }
        ),
        path=arguments.fname,
        base_dir=arguments.basedir,
        history=Warehouse(spark, arguments.data).history if arguments.data else None,
        output_dir=arguments.fout,
        lookups=_lookups(spark, arguments),
        verbose=arguments.verbose,
    )
    if run.folder:
        print(run.folder)


def load(arguments: Namespace) -> None:
    """The nightly run: store new CSV snapshots as a typed history, with daily occupancy and node deltas."""
    spark = _create_spark_session(arguments)
    warehouse = Warehouse(spark, arguments.data, _lookups(spark, arguments))
    base_dir, days = arguments.basedir, arguments.days
    _print_days(
        warehouse.load(base_dir, days) if days else warehouse.load_new(base_dir)
    )


def merge(arguments: Namespace) -> None:
    """Apply late or re-exported snapshots, and correct the days that they touch."""
    spark = _create_spark_session(arguments)
    warehouse = Warehouse(spark, arguments.data, _lookups(spark, arguments))
    _print_days(warehouse.merge(Tables(spark, arguments.data).deliveries))


def watch(arguments: Namespace) -> None:
    """Keep a table current from the CSV files that appear in the snapshot folder, counting each once."""
    spark = _create_spark_session(arguments)
    table = _VIEWS[arguments.view](spark, arguments)
    table.start(
        watch_snapshots(spark, arguments.basedir), arguments.every
    ).awaitTermination()
    _output_rows(table.read(), arguments)


def requests(arguments: Namespace) -> None:
    """Run a table of report calls against the stored history, each to its own run folder."""
    tables = Tables(_create_spark_session(arguments), arguments.data)
    for call, run in RequestRunner(tables.history, tables.lookups, arguments.fout).run(
        tables.requests
    ):
        print(call.request_id, run.folder)


def query(arguments: Namespace) -> None:
    """Run a ready-made report on a data folder."""
    ready_made = discover_reports()[arguments.name]
    settings = parse_settings(ready_made, arguments.settings)
    _output_rows(
        ready_made(_create_spark_session(arguments), arguments.data, **settings),
        arguments,
    )


def queries(_: Namespace) -> None:
    """List the ready-made reports and their settings."""
    for name, ready_made in discover_reports().items():
        print(
            f"{name:34}{_get_doc_summary(ready_made)}", *get_report_settings(ready_made)
        )


def _create_spark_session(arguments: Namespace) -> SparkSession:
    spark = build_session(arguments.master)
    spark.sparkContext.setLogLevel(arguments.log_level)
    return spark


def _lookups(spark: SparkSession, arguments: Namespace) -> Lookups:
    """The lists that are named, or else those of the data folder."""
    if arguments.data and not (arguments.groups or arguments.nodes):
        return replace(Tables(spark, arguments.data).lookups, strict=arguments.strict)
    return Lookups.from_csv(spark, arguments.groups, arguments.nodes, arguments.strict)


def _output_rows(rows: DataFrame, arguments: Namespace) -> None:
    if folder := output_report(rows, arguments.fout, arguments.header).folder:
        print(folder)


def _print_days(days: Sequence[date]) -> None:
    print(f"{len(days)} days brought up to date:", *days)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stocktake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[Namespace], None], *shared: ArgumentParser) -> Callable:
        subparser = commands.add_parser(
            run.__name__,
            help=_get_doc_summary(run),
            description=_get_doc_summary(run),
            parents=shared,
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    output = _build_output_parser()
    lists = _build_lookup_parser()
    spark = _build_spark_parser()
    base_dir = "the folder of dated snapshot directories"
    data_dir = "the data folder, with the tables and lists"

    option = command(report, _build_report_parser(), output, lists, spark)
    option("--fname", help="one snapshot file or directory; wins over --basedir")
    option("--basedir", help=f"{base_dir}; wins over the history in --data")
    option("--data", help=data_dir)
    option(
        "--verbose",
        action="store_true",
        help="print the schema and the first enriched rows",
    )

    option = command(load, lists, spark)
    option("--basedir", required=True, help=base_dir)
    option("--data", required=True, help=data_dir)
    option(
        "--days",
        type=Period.parse,
        metavar="FIRST..LAST",
        help="days to load, also again (default: all new)",
    )

    option = command(merge, lists, spark)
    option(
        "--data",
        required=True,
        help=f"{data_dir}; the deliveries are its late_replicas",
    )

    option = command(watch, output, lists, spark)
    option("view", choices=_VIEWS, help="what to keep current")
    option("--basedir", required=True, help=base_dir)
    option("--table", required=True, help="the folder of the table and its checkpoint")
    option(
        "--every",
        help='how often to look, such as "10 minutes" (default: catch up, deliver the table and stop)',
    )
    option(
        "--days",
        type=Period.parse,
        metavar="FIRST..LAST",
        default=ALL_TIME,
        help="the days of the delta view",
    )
    option("--data", help="a data folder to take the lists from")

    option = command(requests, spark)
    option(
        "--data", required=True, help=f"{data_dir}; the calls are its report_requests"
    )
    option("--fout", required=True, help="where the run folders are made")

    option = command(query, output, spark)
    option(
        "name",
        choices=discover_reports(),
        metavar="name",
        help="one of those that the queries command lists",
    )
    option(
        "settings",
        nargs="*",
        metavar="setting=value",
        help="settings other than the listed defaults",
    )
    option("--data", required=True, help=data_dir)

    command(queries)
    return parser


def _build_report_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    option = parser.add_argument_group("what to compute").add_argument
    option(
        "--fromdate",
        help="the first day, as yyyy-mm-dd; unless both ends are given, both are today",
    )
    option("--todate", help="the last day, included")
    option(
        "--keys", help=f"any of {', '.join(KEYS)} (default: {','.join(DEFAULT_KEYS)})"
    )
    option(
        "--results",
        help=f"any of {', '.join(MEASURES)} (default: {','.join(DEFAULT_MEASURES)})",
    )
    option(
        "--aggregations",
        help=f"per result: {', '.join(ACCEPTED_AGGREGATIONS)} (default: {DEFAULT_AGGREGATION})",
    )
    option("--order", help="keys and results to sort by")
    option("--asc", help="1 (ascending) or 0 for each name in --order")
    option("--interval", help="days in a delta interval (default: 1)")
    option(
        "--filt",
        metavar="KEY:VALUE",
        help="use only the rows in which the key has this value",
    )
    option(
        "--drop-empty-keys",
        action="store_true",
        help="leave out the groups that have an empty key",
    )
    option(
        "--latest-per-day",
        action="store_true",
        help="use only the last snapshot of each day",
    )
    return parser


def _build_output_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    option = parser.add_argument_group("output").add_argument
    option(
        "--fout",
        help="where a new CSV run folder is made (default: print the first rows)",
    )
    option(
        "--header",
        action="store_true",
        help="start each CSV file with the column names",
    )
    return parser


def _build_lookup_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    option = parser.add_argument_group("hand-kept lists").add_argument
    option("--groups", help="CSV of id,name; needed for br_user_group")
    option("--nodes", help="CSV of id,name,kind,technology; needed for node_kind")
    option(
        "--strict",
        action="store_true",
        help='fail on an unlisted id instead of labelling it "unknown"',
    )
    return parser


def _build_spark_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    option = parser.add_argument_group("Spark").add_argument
    option(
        "--master",
        help="where to run (default: as spark-submit says, else on this machine)",
    )
    option(
        "--yarn",
        dest="master",
        action="store_const",
        const="yarn",
        help="short for --master yarn",
    )
    option(
        "--log-level", default="ERROR", help="Spark's log level (default: %(default)s)"
    )
    return parser
