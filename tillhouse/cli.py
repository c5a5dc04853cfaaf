"""Load, check and analyse retail sales with Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse import api
from tillhouse.functions.text import NameMatching
from tillhouse.plans.loading import LoadSettings
from tillhouse.reports.latest import (
    DEFAULT_PRODUCT,
    DEFAULT_REPORT,
    DEFAULT_STORE,
    REPORTS,
)
from tillhouse.schema import INPUT_SCHEMAS, SALES
from tillhouse.session import build_session
from tillhouse.sources.folders import find_paths
from tillhouse.sources.warehouse import DEFAULT_DATABASE, Warehouse
from tillhouse.streaming.uploads import UploadStream

_JOB_PACKAGES = ("plans", "reports", "quality", "analytics", "models", "streaming")


def get_snapshot_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a snapshot directory, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"tillhouse.{package}.jobs") for package in _JOB_PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(build_session(), args)


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    api.setup(spark, args.database, args.location)


def _upload(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _attach_warehouse(spark, args)
    api.upload(spark, warehouse.database, args.path, _load_settings(spark, args))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _attach_warehouse(spark, args)
    settings = _load_settings(spark, args)
    UploadStream(warehouse, args.inbox, args.progress, settings).watch(args.every)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    database = _attach_warehouse(spark, args).database
    report_args = args.report, args.store, args.product, args.include_product
    _output_result(api.query(spark, database, *report_args), args)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(get_snapshot_jobs()[args.name](spark, args.snapshot), args)


def _attach_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """Return the existing warehouse, registering it from its location if not in the catalog."""
    warehouse = Warehouse(spark, args.database)
    if spark.catalog.databaseExists(warehouse.database):
        return warehouse
    default_path = (
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{warehouse.database.lower()}.db"
    )
    location = args.location or default_path
    if not find_paths(spark, location, SALES):
        raise SystemExit(f"there is no warehouse at {location}; run setup first")
    return warehouse.setup(location)


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> LoadSettings:
    prices = list(dict(args.price).items())
    overrides = (
        spark.createDataFrame(prices, INPUT_SCHEMAS["price_overrides"])
        if prices
        else None
    )
    return LoadSettings(overrides, NameMatching(args.names))


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _price(text: str) -> tuple[str, Decimal]:
    product, _, price = text.rpartition("=")
    try:
        if product and Decimal(price).is_finite():
            return product, Decimal(price)
    except InvalidOperation:
        pass
    raise argparse.ArgumentTypeError(f"{text!r} is not of the form PRODUCT=PRICE")


def _build_parser() -> argparse.ArgumentParser:
    db_opts = argparse.ArgumentParser(add_help=False)
    db_opts.add_argument("--database", default=DEFAULT_DATABASE)
    db_opts.add_argument(
        "--location", help="the database's folder, if not Spark's default one"
    )

    load_opts = argparse.ArgumentParser(add_help=False)
    load_opts.add_argument(
        "--price",
        type=_price,
        action="append",
        default=[],
        metavar="PRODUCT=PRICE",
        help="a price that holds in all stores, whatever the files say; may be repeated",
    )
    load_opts.add_argument(
        "--names",
        choices=[matching.value for matching in NameMatching],
        default=NameMatching.EXACT.value,
        help="when two spellings are the same name",
    )

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    cmd = commands.add_parser(
        "setup", parents=[db_opts], help="create the database and tables"
    )
    cmd.set_defaults(run=_setup)

    cmd = commands.add_parser(
        "upload", parents=[db_opts, load_opts], help="load CSV files"
    )
    cmd.add_argument("path", help="a CSV file, or a folder of them")
    cmd.set_defaults(run=_upload)

    cmd = commands.add_parser(
        "watch", parents=[db_opts, load_opts], help="load files as they land"
    )
    cmd.add_argument("inbox", help="the folder to watch")
    cmd.add_argument(
        "progress", help="a folder in which to note the files that are done"
    )
    cmd.add_argument("--every", help='keep looking at an interval such as "1 minute"')
    cmd.set_defaults(run=_watch)

    cmd = commands.add_parser(
        "query", parents=[db_opts, output_opts], help="run a report"
    )
    cmd.add_argument("--report", choices=REPORTS, default=DEFAULT_REPORT)
    cmd.add_argument("--store", default=DEFAULT_STORE)
    cmd.add_argument("--product", default=DEFAULT_PRODUCT)
    cmd.add_argument(
        "--include-product", action="store_true", help="add the product's name"
    )
    cmd.set_defaults(run=_query)

    cmd = commands.add_parser(
        "job", parents=[output_opts], help="run a job on a snapshot folder"
    )
    cmd.add_argument(
        "name", choices=get_snapshot_jobs(), metavar="name", help="one of %(choices)s"
    )
    cmd.add_argument("snapshot", help="a folder with a <table>.parquet for each table")
    cmd.set_defaults(run=_job)
    return parser
