"""Load, warehouse, audit and report on retail sales.

A SOURCE is a folder of <table>.parquet tables, or a TARGET that earlier jobs have published into.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import RefusedError
from orderloom.modeling import (
    feed,
    normalized,
    price_history,
    refresh,
    repair,
    star,
    surrogate,
)
from orderloom.modeling.normalized import Warehouse
from orderloom.named_queries import QUERIES
from orderloom.plans import end_to_end, report_packs
from orderloom.reports.revenue import REPORT_YEAR
from orderloom.runtime import session_builder
from orderloom.sources import csv_loads
from orderloom.sources.namespace import Namespace
from orderloom.sources.tables import copy_tables, read_table
from orderloom.streaming import checks, loads, returns, revenue
from orderloom.streaming.runner import StreamJob, stream_table

LOADS = {
    "sales": csv_loads.SALES_LOAD,
    "multiline-sales": csv_loads.MULTILINE_SALES_LOAD,
    "raw-sales": csv_loads.RAW_SALES_LOAD,
    "returns": csv_loads.RETURNS_LOAD,
}
MODELS = ("star", "normalized", "surrogate")
STREAMS = (
    "sales-files",
    "dimensions",
    "monthly-revenue",
    "order-values",
    "category-returns",
    "feed-checks",
)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV files in a folder that are not loaded yet."""
    Namespace(spark, args.target).publish(
        LOADS[args.kind].write_folder, args.folder, args.strict
    )


def _read_source_lines(
    spark: SparkSession, args: argparse.Namespace, default: str = "staged_sales"
) -> DataFrame:
    return (
        Namespace(spark, args.source).read(args.table)
        if args.table
        else read_table(spark, args.source, default)
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a warehouse, or the price history, from the staging table."""
    if args.kind == "star":
        star.build_star(_read_source_lines(spark, args), args.target, args.strict)
    elif args.kind == "normalized":
        normalized.build_normalized(_read_source_lines(spark, args), args.target)
    elif args.kind == "price-history":
        price_history.build_price_history(_read_source_lines(spark, args), args.target)
    else:
        surrogate.build_surrogate_star(
            _read_source_lines(spark, args, "raw_sales"), args.target, args.strict
        )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Relink misspelled product ids in the normalized fact, and set aside doubled and orphaned lines."""
    repair.repair_warehouse(Warehouse.at(spark, args.source), args.target)


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into the staging table, build the star from the result and publish its reports."""
    inputs = [
        read_table(spark, args.source, name) for name in ("sales_feed", "order_returns")
    ]
    end_to_end.run_correction_job(
        _read_source_lines(spark, args), *inputs, args.target, args.year
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the normalized warehouse from the staging table and publish its reports."""
    order_returns = read_table(spark, args.source, "order_returns")
    end_to_end.run_warehouse_job(
        _read_source_lines(spark, args),
        order_returns,
        args.target,
        args.collated,
        args.year,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the feed to the target's normalized warehouse, which starts as a copy of the source's."""
    copy_tables(
        spark, args.source, [normalized.FACT, *normalized.DIMENSIONS], args.target
    )
    refresh.refresh_warehouse(read_table(spark, args.source, "sales_feed"), args.target)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed into the target's merged lines, which start as the source's staging table."""
    target = Namespace(spark, args.target)
    staged = (
        target.read(feed.MERGED)
        if feed.MERGED in target
        else read_table(spark, args.source, "staged_sales")
    )
    feed.merge_feed(staged, read_table(spark, args.source, "sales_feed"), args.target)


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all business reports, from the staging table, a built star or the normalized warehouse."""
    if args.kind == "star":
        publish = partial(
            report_packs.publish_star_reports, _read_source_lines(spark, args)
        )
    elif args.kind == "built-star":
        publish = partial(
            report_packs.publish_built_star_reports, Namespace(spark, args.source)
        )
    else:
        publish = partial(
            report_packs.publish_normalized_reports, Warehouse.at(spark, args.source)
        )
    publish(
        read_table(spark, args.source, "order_returns"), args.target, args.year
    ).show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go the whole way from CSV files to a warehouse and its reports, resuming where a run stopped."""
    if args.kind == "surrogate":
        end_to_end.run_surrogate_job(spark, args.folder, args.target)
    else:
        job = (
            end_to_end.run_star_job
            if args.kind == "star"
            else end_to_end.run_normalized_job
        )
        job(spark, args.folder, args.returns, args.target, args.year)


def _create_stream_job(
    spark: SparkSession, kind: str, source: str, target: str
) -> StreamJob:
    if kind == "sales-files":
        return loads.sales_load_job(spark, source, target)
    if kind == "category-returns":
        sales = read_table(spark, source, "staged_sales")
        return returns.category_returns_job(
            stream_table(spark, source, "order_returns"), sales, target
        )

    messages = stream_table(spark, source, "sales_feed")
    if kind == "monthly-revenue":
        return revenue.monthly_revenue_job(messages, target)
    if kind == "order-values":
        return revenue.order_values_job(messages, target)
    if kind == "feed-checks":
        return checks.feed_checks_job(
            messages, read_table(spark, source, normalized.PRODUCT), target
        )
    return loads.dimension_refresh_job(
        messages, copy_tables(spark, source, normalized.DIMENSIONS, target).root
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current as files arrive: in the source itself for sales-files, else in its table folders."""
    _create_stream_job(spark, args.kind, args.source, args.target).start(
        args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made query, and show its first rows or write all of them."""
    result = QUERIES[args.name](spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the tables published in a target, or run a SQL statement on them."""
    namespace = Namespace(spark, args.target)
    if args.sql:
        namespace.create_views()
        spark.sql(args.sql).show(args.rows, truncate=False)
    else:
        for table in namespace:
            print(f"{table}({namespace.schema(table).toDDL()})")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        handler: Callable, kinds: Sequence[str], *paths: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.set_defaults(handler=handler)
        if kinds:
            added.add_argument("kind", choices=kinds)
        for path in paths:
            added.add_argument(path, metavar=path.upper())
        return added

    load = command(_load, list(LOADS), "folder", "target")
    load.add_argument(
        "--strict", action="store_true", help="fail on the first bad record"
    )
    build = command(_build, (*MODELS, "price-history"), "source", "target")
    build.add_argument(
        "--strict",
        action="store_true",
        help="fail if a key of a star's dimension has several values",
    )
    command(_refresh, (), "source", "target")
    command(_merge, (), "source", "target")
    command(_repair, (), "source", "target")
    correct = command(_correct, (), "source", "target")
    warehouse = command(_warehouse, (), "source", "target")
    warehouse.add_argument(
        "--collated",
        action="store_true",
        help="match text regardless of case and accents",
    )
    reports = command(
        _reports, ("star", "built-star", "normalized"), "source", "target"
    )
    run = command(_run, MODELS, "folder", "target")
    run.add_argument(
        "--returns",
        metavar="FOLDER",
        help="the returns files; not used by the surrogate job",
    )
    stream = command(_stream, STREAMS, "source", "target")
    stream.add_argument(
        "--interval", help='keep running, with a batch every so often, like "1 minute"'
    )

    query = command(_query, ())
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:32}{ready.__doc__.splitlines()[0]}" for name, ready in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument("source", metavar="SOURCE")
    query.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder to write the result to, as Parquet",
    )
    show = command(_show, (), "target")
    show.add_argument("--sql", metavar="STATEMENT")

    for reading in (build, reports, correct, warehouse):
        reading.add_argument(
            "--table",
            help="a published table to take for the staging table, like merged_sales",
        )
    for reporting in (reports, run, correct, warehouse):
        reporting.add_argument(
            "--year",
            type=int,
            default=REPORT_YEAR,
            help="the year of the monthly report",
        )
    for showing in (query, show):
        showing.add_argument(
            "--rows", type=int, default=30, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if its job refused to publish."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.handler is _run and args.kind != "surrogate" and not args.returns:
        parser.error(f"the {args.kind} job needs --returns")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        args.handler(session_builder().getOrCreate(), args)
    except RefusedError as error:
        print(f"Refused: {error}", file=sys.stderr)
        return 1
    return 0
