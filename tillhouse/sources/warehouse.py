"""Warehouse backed by a database of Parquet tables in the Spark catalog."""

from __future__ import annotations

import logging
import re
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.grouping import first_per_key
from tillhouse.operators.joins import absent_from
from tillhouse.schema import RECORD_SCHEMAS, SALES, WAREHOUSE_SCHEMAS
from tillhouse.session import run_concurrently, clone_session
from tillhouse.sources.committed import get_current_version_path, write_version
from tillhouse.sources.folders import (
    checkpointed,
    find_paths,
    to_absolute_uri,
    make_folder,
    new_temp_folder_uri,
)
from tillhouse.sources.tables import Tables

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "transactions"

_SCHEMAS = WAREHOUSE_SCHEMAS | RECORD_SCHEMAS
_FIRST_VERSION = "/initial"
# Only the DataSource V2 Parquet reader can push aggregates down to footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Warehouse(Tables):
    """A stateless database handle that assumes a single writer at a time.

    The table folders are the source of truth; the catalog only exposes them to SQL users. A
    warehouse with an explicit `folder` bypasses the catalog.
    """

    spark: SparkSession
    database: str = DEFAULT_DATABASE
    folder: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"{self.database!r} is not a valid database name")

    def setup(self, location: str | None = None) -> Warehouse:
        """Create the database and the six warehouse tables if they do not exist.

        Existing data is unchanged. Any data already at `location` is registered, so this also
        reattaches a warehouse to a session-scoped catalog.
        """
        location_clause = (
            f"LOCATION {_quote_sql_string(to_absolute_uri(self.spark, location))}"
            if location
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}"
        )
        self.create_tables(*self.table_names())
        return self

    def table_names(self) -> list[str]:
        """List the six warehouse tables and any existing tables from `RECORD_SCHEMAS`."""
        folders = {
            path.rpartition("/")[2]
            for path in find_paths(self.spark, self.location, "*")
        }
        return [
            *WAREHOUSE_SCHEMAS,
            *(name for name in RECORD_SCHEMAS if name in folders),
        ]

    def create_tables(self, *tables: str) -> None:
        """Create each named table if missing, and point the catalog at its current version."""
        location = self.location
        for table in tables:
            folder = self._rows_folder(table, location)
            make_folder(self.spark, folder)
            if self.folder:
                continue
            qualified_name = self._qualified(table)
            location_clause = f"LOCATION {_quote_sql_string(folder)}"
            if not self.spark.catalog.tableExists(qualified_name):
                self.spark.sql(
                    f"CREATE TABLE {qualified_name} ({_SCHEMAS[table]}) USING parquet {location_clause}"
                )
            elif not folder.endswith(_FIRST_VERSION):
                self.spark.sql(f"ALTER TABLE {qualified_name} SET {location_clause}")

    @property
    def location(self) -> str:
        """The warehouse root folder, with one subfolder per table."""
        if self.folder:
            return self.folder
        details = self.spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect()
        return unquote(dict(details)["Location"])

    def table(self, name: str) -> DataFrame:
        """Read the table's current files, including those written by other sessions."""
        schema, folder = self._definition(name)
        return self.spark.read.schema(schema).parquet(folder)

    def file_names(self, table: str) -> set[str]:
        """Return the table's current file names, for use as a baseline in `added_since`."""
        return {path.rpartition("/")[2] for path in self.table(table).inputFiles()}

    def added_since(self, table: str, baseline_files: set[str]) -> DataFrame:
        """Return the rows appended since `baseline_files` was captured, reading only new files."""
        new_files = self.file_names(table) - baseline_files
        return self.table(table).filter(F.col("_metadata.file_name").isin(new_files))

    def highest(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Return a single row with the current maximum of each given integer column."""
        schema, folder = self._definition(table)
        max_exprs = [F.max(column).alias(column) for column in columns]
        pushdown_df = (
            clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)
            .read.schema(schema)
            .parquet(folder)
        )
        try:
            return self.spark.createDataFrame(pushdown_df.agg(*max_exprs).toArrow())
        except (Py4JJavaError, PySparkException):
            # A footer has no maximum if the column is all null or the writer omitted statistics.
            log.warning(
                "the footers of %s.%s give no maxima, so it is read",
                self.database,
                table,
            )
            return checkpointed(self.table(table).agg(*max_exprs))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, matching columns by name."""
        schema, folder = self._definition(table)
        writer = df.to(schema).write.mode("append")
        # Hadoop's committer publishes all completed task files for its attempt ID, including those
        # left by a killed job. A unique attempt ID prevents duplicates on a rerun.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(folder)
        if not self.folder:
            self.spark.catalog.refreshTable(self._qualified(table))

    def insert_new(self, table: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert the lowest-sorting row for each new key, leaving existing rows unchanged."""
        self.append(
            table,
            first_per_key(
                absent_from(df, self.table(table), key_columns), key_columns, []
            ),
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table atomically: a failure leaves the old or the new rows, never a mix."""
        schema, _ = self._definition(table)
        if table == SALES:
            df = sort_by_store(df)
        write_version(df.to(schema), f"{self.location}/{table}")
        self.create_tables(table)

    def fill_from(self, source: Tables, tables: Sequence[str]) -> None:
        """Append all rows of the named tables from another warehouse or snapshot."""
        copy_tasks = (
            partial(self.append, table, source.table(table)) for table in tables
        )
        run_concurrently(self.spark, *copy_tasks)

    def row_counts(self, tables: Sequence[str], count_col: str) -> DataFrame:
        """Return each `table_name` with its current row count in the column `count_col`."""
        counts = (
            self.table(table).agg(
                F.lit(table).alias("table_name"), F.count("*").alias(count_col)
            )
            for table in tables
        )
        return checkpointed(reduce(DataFrame.union, counts))

    def describe(self) -> DataFrame:
        """List each column of the six tables with its position, data type and table row count."""
        return reduce(DataFrame.unionByName, map(self._describe, WAREHOUSE_SCHEMAS))

    def _describe(self, table: str) -> DataFrame:
        df = self.table(table)
        column_metadata = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        count_df = df.agg(F.count("*").alias("table_rows"))
        return count_df.select(F.inline(F.array(*column_metadata)), "table_rows")

    def _definition(self, table: str) -> tuple[StructType, str]:
        """Return a table's schema and data folder without listing its files."""
        return StructType.fromDDL(_SCHEMAS[table]), self._rows_folder(
            table, self.location
        )

    def _rows_folder(self, table: str, location: str) -> str:
        path = f"{location}/{table}"
        return get_current_version_path(self.spark, path) or path + _FIRST_VERSION

    def _qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"


def sort_by_store(sales: DataFrame) -> DataFrame:
    """Sort each partition by store and date to enable data skipping in single-store reports."""
    return sales.sortWithinPartitions("store_id", "transaction_date")


def working_copy(source: Tables, *tables: str) -> Warehouse:
    """Copy the named tables to a new warehouse in shared scratch storage, outside the catalog."""
    warehouse = Warehouse(
        source.spark, "working_copy", new_temp_folder_uri(source.spark, "warehouse")
    )
    warehouse.create_tables(*WAREHOUSE_SCHEMAS)
    if tables:
        warehouse.fill_from(source, tables)
    return warehouse


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
