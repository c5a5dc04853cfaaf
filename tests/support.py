"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schema import FEED_FIELDS, INPUT_SCHEMAS, WAREHOUSE_SCHEMAS

SCHEMAS = WAREHOUSE_SCHEMAS | INPUT_SCHEMAS


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_snapshot(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a snapshot with one Parquet file per table. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a snapshot and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates. Compare doubles approximately."""
    actual, expected = collect_rows(df), [tuple(row) for row in expected]
    float_indices = [i for i, (_, dtype) in enumerate(df.dtypes) if dtype == "double"]

    def get_row_key(row: tuple) -> tuple:
        return tuple(value for i, value in enumerate(row) if i not in float_indices)

    actual_counts = Counter(map(get_row_key, actual))
    expected_counts = Counter(map(get_row_key, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}; missing rows: {missing}"
    expected_floats = {
        get_row_key(row): [row[i] for i in float_indices] for row in expected
    }
    for row in actual if float_indices else ():
        expected_values = expected_floats[get_row_key(row)]
        assert [row[i] for i in float_indices] == pytest.approx(
            expected_values
        ), f"{row} against {expected_values}"


def parse_csv_records(text: str) -> list[list[str]]:
    """Parse text with the standard library CSV reader, skipping empty lines."""
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def read_archived_files(data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir, "SELECT file_id, csv_text FROM feed_files ORDER BY file_id"
    )


def expected_records(files: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each record's file ID, number and feed fields, skipping files with missing columns."""
    for file_id, text in files:
        # Append a sentinel line so that [:-1] drops either it or a record with an unclosed quote.
        header, *records = parse_csv_records(f"{text}\nend")[:-1] or [[]]
        column_indices = {name: i for i, name in enumerate(header)}
        if set(FEED_FIELDS) <= set(column_indices):
            for record_no, record in enumerate(records, start=1):
                fields = dict(enumerate(record))
                yield file_id, record_no, *(
                    fields.get(column_indices[name]) or None for name in FEED_FIELDS
                )


def write_feed_snapshot_from_files(data_dir: str, folder: Path) -> str:
    """Write a snapshot whose feed rows are parsed from the archived CSV files in `data_dir`."""
    records = enumerate(expected_records(read_archived_files(data_dir)))
    return write_snapshot(
        folder,
        feed_rows=[
            (row_no, file_id, datetime.min, *fields)
            for row_no, (file_id, _, *fields) in records
        ],
        price_overrides=fetch_sql_rows(data_dir, "FROM price_overrides"),
    )


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def stop_before(
    target_class: type,
    method_name: str,
    should_fail: Callable[..., bool] = lambda *_: True,
) -> Iterator[None]:
    """Patch a method to raise InjectedFailure instead of running when `should_fail(*args)` is true."""
    original = getattr(target_class, method_name)

    def wrapper(*args):
        if should_fail(*args):
            raise InjectedFailure
        return original(*args)

    with mock.patch.object(target_class, method_name, wrapper):
        yield
