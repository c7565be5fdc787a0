"""Command-line interface for running scheduled jobs and previewing results."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalog import ENTRY_POINTS
from tallyhouse.config import (
    DELAY_THRESHOLD_DAYS,
    DEFAULT_REPORT_CONFIG,
    RateReportConfig,
)
from tallyhouse.functions.dates import is_before_day
from tallyhouse.plans.daily.jobs import InsufficientDataError, run_daily_report
from tallyhouse.plans.daily.render import console_lines, console_pages
from tallyhouse.plans.layout import optimize_table_layout
from tallyhouse.plans.models.classifier import load_classifier
from tallyhouse.plans.models.delay_risk import score_orders
from tallyhouse.plans.sales.load import compute_control_totals, load_sales_tables
from tallyhouse.plans.sales.report import call_sales_report, register_sales_report
from tallyhouse.session import build_session
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.tables import SALES_TABLES, SCHEMAS, read_table, read_tables

log = logging.getLogger("tallyhouse")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 1 if a daily report is incomplete, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s | %(levelname)-8s | %(message)s",
        datefmt="%Y-%m-%d %H:%M:%S",
    )
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except InsufficientDataError as error:
        log.error("%s", error)
        return 1
    return 0


def _run_sales_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report revenue by category, top customers and delayed orders."""
    register_sales_report(*read_tables(spark, args.data, *SALES_TABLES))
    for name, df in call_sales_report(spark, args.threshold_days)._asdict().items():
        _write_or_show(df, args, f"/{name}")


def _run_currency_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and log one day's exchange-rate reports. Exits with 1 if a feed aborted."""
    responses = read_table(spark, args.data, "rate_responses")
    result = run_daily_report(
        responses, args.run_date, args.output_dir, _build_config(args)
    )
    if args.print_feed:
        selected_df = result.report.filter(F.col("feed_id").isin(args.print_feed))
        for row in sorted(console_pages(console_lines(selected_df)).collect()):
            print(f"Feed {row.feed_id}\n{row.page}\n")
    result.raise_if_incomplete()
    log.info("%s", result.describe())


def _load_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV extracts from the data directory and report their control totals."""
    _write_or_show(
        compute_control_totals(load_sales_tables(spark, args.data, args.output_dir)),
        args,
    )


def _bucket_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy tables into a bucketed layout so reports can avoid their main shuffles."""
    optimize_table_layout(spark, args.data, args.output_dir, args.buckets, args.tables)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the stored table at the given path and list its superseded directories."""
    table = StoredTable.at(spark, args.data)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def _score_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score new orders with a saved delay model."""
    orders, lines = read_tables(spark, args.data, "order_headers", "order_details")
    new_orders = orders.filter(~is_before_day("order_date", args.since))
    _write_or_show(
        score_orders(load_classifier(spark, args.model), new_orders, lines), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    entry_point = ENTRY_POINTS[args.name]
    options = {
        option.name: (
            _build_config(args)
            if option.name == "config"
            else getattr(args, option.name)
        )
        for option in _get_entry_point_options(entry_point)
    }
    _write_or_show(entry_point(spark, args.data, **options), args)


def _write_or_show(
    df: DataFrame, args: argparse.Namespace, subfolder: str = ""
) -> None:
    if args.save:
        df.write.parquet(args.save + subfolder)
    else:
        df.show(args.preview, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Sales and exchange-rate reports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    sales = _add_command(subparsers, "sales-report", _run_sales_report)
    sales.add_argument("--threshold-days", type=int, default=DELAY_THRESHOLD_DAYS)
    _add_save_option(sales)

    daily = _add_command(subparsers, "currency-report", _run_currency_report)
    daily.add_argument("--run-date", type=date.fromisoformat, required=True)
    daily.add_argument(
        "--output-dir", required=True, help="where reports, pages and log are kept"
    )
    daily.add_argument(
        "--print-feed", type=int, action="append", help="also print its table"
    )
    _add_config_options(daily)

    load = _add_command(subparsers, "load-sales", _load_sales)
    load.add_argument(
        "--output-dir", required=True, help="the data folder to load into"
    )
    _add_save_option(load)

    arrange = _add_command(subparsers, "arrange", _bucket_tables)
    arrange.add_argument("--output-dir", required=True, help="the new data folder")
    arrange.add_argument(
        "--buckets", type=int, required=True, help="one per task of a report"
    )
    arrange.add_argument("--tables", nargs="+", choices=SCHEMAS, default=list(SCHEMAS))

    _add_command(subparsers, "compact", _compact)

    score = _add_command(subparsers, "score-orders", _score_orders)
    score.add_argument(
        "--model", required=True, help="the output folder of delay_risk_model"
    )
    score.add_argument("--since", type=date.fromisoformat, required=True)
    _add_save_option(score)

    query = subparsers.add_parser("query", help="Run any report or job by its name.")
    query_subparsers = query.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, entry_point in ENTRY_POINTS.items():
        subparser = _add_command(query_subparsers, name, _run_query, entry_point)
        _add_save_option(subparser)
        for option in _get_entry_point_options(entry_point):
            _add_entry_point_option(subparser, option)
    return parser


def _add_command(
    subparsers, name: str, handler: Callable, help_source: Callable | None = None
) -> argparse.ArgumentParser:
    summary = inspect.getdoc(help_source or handler).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.set_defaults(run=handler)
    return parser


def _get_entry_point_options(entry_point: Callable) -> list[inspect.Parameter]:
    """Return the parameters that follow the SparkSession and the data directory."""
    return list(inspect.signature(entry_point).parameters.values())[2:]


def _add_entry_point_option(
    parser: argparse.ArgumentParser, option: inspect.Parameter
) -> None:
    option_type, *_ = typing.get_args(option.annotation) or [option.annotation]
    flag = "--" + option.name.replace("_", "-")
    if option_type is RateReportConfig:
        _add_config_options(parser)
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parse = date.fromisoformat if option_type is date else option_type
        parser.add_argument(
            flag, type=parse, default=option.default, help="default: %(default)s"
        )


def _add_save_option(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--save", help="write the whole result to this new folder, as Parquet"
    )
    group.add_argument(
        "--preview", type=int, metavar="ROWS", help="only print the first rows"
    )


def _add_config_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--currencies", nargs="+", default=DEFAULT_REPORT_CONFIG.currencies
    )
    parser.add_argument(
        "--pegs",
        nargs="*",
        type=_parse_peg,
        default=DEFAULT_REPORT_CONFIG.pegs,
        metavar="CODE=RATE",
    )
    parser.add_argument(
        "--threshold-pct", type=float, default=DEFAULT_REPORT_CONFIG.threshold_pct
    )
    parser.add_argument("--require-source-rates", action="store_true")


def _parse_peg(text: str) -> tuple[str, float]:
    code, _, rate = text.partition("=")
    return code, float(rate)


def _build_config(args: argparse.Namespace) -> RateReportConfig:
    return RateReportConfig(
        tuple(args.currencies),
        dict(args.pegs),
        args.threshold_pct,
        args.require_source_rates,
    )
