"""Public API: setup, upload and query. The database is their only shared state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.loading import LoadSettings
from tillhouse.plans.upload import upload_csv
from tillhouse.reports.latest import (
    DEFAULT_PRODUCT,
    DEFAULT_REPORT,
    DEFAULT_STORE,
    run_report,
)
from tillhouse.sources.warehouse import DEFAULT_DATABASE, Warehouse


def setup(
    spark: SparkSession, database: str = DEFAULT_DATABASE, location: str | None = None
) -> Warehouse:
    """Create the database and its six tables if they do not exist."""
    return Warehouse(spark, database).setup(location)


def upload(
    spark: SparkSession,
    database: str | Warehouse,
    path: str,
    settings: LoadSettings = LoadSettings(),
) -> int:
    """Load a CSV file or a directory of CSV files, and return the number of sales added."""
    return upload_csv(_resolve_warehouse(spark, database), path, settings)


def query(
    spark: SparkSession,
    database: str | Warehouse = DEFAULT_DATABASE,
    report: str = DEFAULT_REPORT,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
    include_product: bool = False,
) -> DataFrame:
    """The rows of a report. Raises `UnknownReportError` for a name that is not a report."""
    return run_report(
        _resolve_warehouse(spark, database), report, store, product, include_product
    )


def _resolve_warehouse(spark: SparkSession, database: str | Warehouse) -> Warehouse:
    return database if isinstance(database, Warehouse) else Warehouse(spark, database)
