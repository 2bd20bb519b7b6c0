"""Command-line interface for batch jobs and queries. See `python -m starloom --help`."""

from __future__ import annotations

import argparse
import importlib
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import MissingLayerError, StarloomError
from starloom.plans import builds
from starloom.quality.controls import key_control_totals
from starloom.session import build_session
from starloom.sources.archive import archive_layer, restore_layer
from starloom.sources.csv_files import COMMON_NULL_VALUES
from starloom.sources.layers import Layer
from starloom.sources.tables import literal_table

EXIT_FAILED, EXIT_NO_INPUT = 1, 2

# Command name -> (help text, positional directory arguments).
_COMMANDS = {
    "stage": ("widen the raw tables with their parents", ("raw_dir", "staging_dir")),
    "warehouse": ("build the dimensions and facts", ("staging_dir", "warehouse_dir")),
    "rebuild": ("run both stages", ("raw_dir", "staging_dir", "warehouse_dir")),
    "totals": ("show control totals of the surrogate keys", ("warehouse_dir",)),
    "archive": (
        "take a compressed snapshot of the raw tables",
        ("raw_dir", "snapshot_dir"),
    ),
    "restore": ("unpack a snapshot", ("snapshot_dir", "raw_dir")),
    "query": (
        "write the results of queries, one table each",
        ("raw_dir", "output_dir"),
    ),
}
_BUILDS = {
    "stage": builds.build_staging,
    "warehouse": builds.build_warehouse,
    "rebuild": builds.rebuild,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its report and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        _run_command(
            SparkSession.getActiveSession()
            or build_session(f"starloom {args.command}"),
            args,
        ).show(1000, truncate=60)
    except StarloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_NO_INPUT if isinstance(error, MissingLayerError) else EXIT_FAILED
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Build a star schema from raw CSV exports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (help_text, dir_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg)
        if name == "query":
            subparser.add_argument(
                "queries",
                nargs="+",
                type=_find_query,
                help="such as reports.sales.star_sales_cube",
            )
        if name not in ("archive", "restore"):
            subparser.add_argument(
                "--format",
                choices=("csv", "parquet"),
                default="csv",
                help="of all but raw tables",
            )
        if name in _BUILDS:
            _add_build_options(subparser)
    return parser


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--fresh", action="store_true", help="also rewrite tables that are up to date"
    )
    parser.add_argument(
        "--compress",
        action=argparse.BooleanOptionalAction,
        help="gzip CSV parts; default: if large",
    )
    parser.add_argument(
        "--null-text",
        action="append",
        default=[],
        help="a field that means null; may be repeated",
    )
    parser.add_argument(
        "--common-null-texts",
        action="store_true",
        help="read NULL, NA, NaN and the like as null",
    )
    parser.add_argument(
        "--pad-short-records",
        action="store_true",
        help="read missing last fields as null",
    )
    parser.add_argument(
        "--text-ids", action="store_true", help="read ids as text, such as C007"
    )
    parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="such as dd/MM/yyyy; may be repeated",
    )
    parser.add_argument(
        "--keep-unreadable-dates",
        action="store_true",
        help="copy any order date as it is",
    )


def _build_options_from_args(args: argparse.Namespace) -> builds.BuildOptions:
    return builds.BuildOptions(
        args.format,
        resume=not args.fresh,
        null_texts=[
            *args.null_text,
            *(COMMON_NULL_VALUES if args.common_null_texts else ()),
        ],
        pad_short_records=args.pad_short_records,
        text_ids=args.text_ids,
        date_formats=args.date_format,
        keep_unreadable_dates=args.keep_unreadable_dates,
        compress=args.compress,
    )


def _find_query(dotted_name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = dotted_name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"starloom.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {dotted_name}") from error


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _, dir_args = _COMMANDS[args.command]
    dirs = [getattr(args, name) for name in dir_args]
    if args.command in _BUILDS:
        return builds.report_table(
            spark, _BUILDS[args.command](spark, *dirs, _build_options_from_args(args))
        )
    if args.command == "totals":
        return key_control_totals(
            spark, builds.read_warehouse(spark, *dirs, args.format)
        )
    if args.command == "query":
        output_layer = Layer(spark, args.output_dir, args.format)
        write_results = {
            query.__name__: output_layer.write(
                query.__name__, query(spark, args.raw_dir)
            )
            for query in args.queries
        }
        row_counts = [
            (name, result.row_count) for name, result in write_results.items()
        ]
        return literal_table(spark, row_counts, "table_name string, row_count bigint")
    if args.command == "archive":
        return archive_layer(spark, *dirs)
    return literal_table(spark, zip(restore_layer(spark, *dirs)), "table_name string")
