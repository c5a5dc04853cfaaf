"""Readers and writers for sales CSV files.

Spark's CSV source applies one header to all files in a folder and cannot split a file with
multiline fields. Uploads vary in column order and can be any size, so `scan_csv` parses records
with column expressions instead. Small files are read whole, and large files are split into pages
that are read in parallel. Both paths use the same byte reader, and file contents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.schema import FEED_FIELDS, STAGING, WAREHOUSE_SCHEMAS
from tillhouse.sources import csv_pages
from tillhouse.sources.inbox import ReceivedFile, list_files, with_text, write_files

PAGE_BYTES = 8 << 20
_BYTES_PER_TASK = 64 << 20
_RECORDS_PER_EXPORT_FILE = 1_000_000
_LAYOUT_COLUMNS = ("file", "positions", "missing_columns", "fault")

_EXPORT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv(spark: SparkSession, path: str, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """Read all records from a CSV file or from every file under a folder; see `scan_files`."""
    return scan_files(spark, list_files(spark, path), page_bytes)


def scan_files(
    spark: SparkSession, files: Sequence[ReceivedFile], page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Read all records from `files`, mapping fields to columns using each file's own header.

    Output columns: `file`, the URI; `missing_columns`, the feed fields missing from the header;
    `fault`; `record_no`, 0 for the header; and the seven fields as untrimmed strings, null if empty.

    A file with the fault `empty`, `not_utf8` or `bad_header` yields only record 0, with that fault.
    Bytes are read as is: a compressed file is invalid UTF-8, and a byte order mark becomes part of
    the first column's name. A final record with an unterminated quote has the fault `unclosed_quote`
    and null fields. Use `get_data_records` and `refused_files` to separate data from errors.
    """
    file_listing = pa.table(
        {
            "file": [entry.file for entry in files],
            "size": [entry.size for entry in files],
        }
    )
    file_listing = spark.createDataFrame(file_listing, "file string, size bigint")
    n_bytes = sum(entry.size for entry in files)
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)

    is_small = F.col("size") <= page_bytes
    small_files = file_listing.filter(is_small).withColumns(
        {"start": F.lit(0), "end": F.col("size")}
    )
    records = _parse_small_files(with_text(small_files.repartition(n_tasks)))
    if any(entry.size > page_bytes for entry in files):
        pages = csv_pages.plan_pages(
            file_listing.filter(~is_small), page_bytes, n_tasks
        )
        records = records.unionByName(_parse_large_files(pages))
    return _bind_fields(records)


def get_data_records(scan_df: DataFrame) -> DataFrame:
    """Return the data records of each readable file, excluding headers and malformed records."""
    is_data_record = (F.col("record_no") > 0) & F.col("fault").isNull()
    return scan_df.filter(is_data_record).drop("missing_columns", "fault")


def refused_files(scan_df: DataFrame) -> DataFrame:
    """Return each rejected `file` with its `reason`, first bad `record_no` and `missing_columns`."""
    rejected_df = scan_df.filter(F.col("fault").isNotNull())
    return rejected_df.select(
        "file", F.col("fault").alias("reason"), "record_no", "missing_columns"
    )


def _with_layout(files: DataFrame, header: Column) -> DataFrame:
    column_names = F.col("names")
    error_reason = (
        F.when(F.col("size") == 0, "empty")
        .when(~F.col("is_utf8"), "not_utf8")
        .when(csv_text.missing_fields(column_names) != "", "bad_header")
    )
    header = F.coalesce(F.when(F.col("is_utf8"), header), F.lit(""))
    return files.withColumn("names", csv_text.column_names(header)).withColumns(
        {
            "positions": csv_text.field_positions(column_names),
            "missing_columns": csv_text.missing_fields(column_names),
            "fault": error_reason,
        }
    )


def _parse_small_files(file_contents: DataFrame) -> DataFrame:
    def null_if_unclosed_quote(record: Column) -> Column:
        return F.when(~csv_text.ends_inside_quotes(record), record)

    records = F.col("records")
    n_records = F.size("records")
    files = file_contents.withColumns(
        {"is_utf8": F.is_valid_utf8("text"), "records": csv_text.split_records("text")}
    )
    files = _with_layout(files, null_if_unclosed_quote(F.get(records, 0)))
    checked_records = F.array_append(
        F.slice(records, 1, n_records - 1),
        null_if_unclosed_quote(F.get(records, n_records - 1)),
    )
    readable_records = F.when(F.col("fault").isNull(), checked_records)
    exploded = files.select(*_LAYOUT_COLUMNS, readable_records.alias("records")).select(
        *_LAYOUT_COLUMNS, F.posexplode_outer(records).alias("record_no", "record")
    )
    return exploded.fillna({"record_no": 0})


def _parse_large_files(pages: DataFrame) -> DataFrame:
    files = pages.groupBy("file", "size").agg(F.bool_and("is_utf8").alias("is_utf8"))
    files_with_headers = files.join(csv_pages.read_headers(pages), "file", "left")
    layouts = materialize_and_broadcast_if_small(
        _with_layout(files_with_headers, F.col("record")).select(*_LAYOUT_COLUMNS)
    )
    data_records = csv_pages.read_records(pages).filter(F.col("record_no") > 0)
    readable_records = lookup_join(
        data_records, layouts.filter(F.col("fault").isNull()), ["file"]
    )
    return readable_records.unionByName(
        layouts.withColumn("record_no", F.lit(0)), allowMissingColumns=True
    )


def _bind_fields(records: DataFrame) -> DataFrame:
    split_df = records.withColumn("fields", csv_text.split_fields(F.col("record")))
    quote_error = F.when(
        (F.col("record_no") > 0) & F.col("record").isNull(), "unclosed_quote"
    )
    projected = split_df.select(
        "file",
        "missing_columns",
        F.coalesce("fault", quote_error).alias("fault"),
        F.col("record_no").cast("bigint"),
        *(
            F.get("fields", F.get("positions", index)).alias(name)
            for index, name in enumerate(FEED_FIELDS)
        ),
    )
    return projected.withColumns(
        {name: csv_text.field_value(F.col(name)) for name in FEED_FIELDS}
    )


def write_sales_csv(sales: DataFrame, folder: str) -> None:
    """Write typed sales to a new folder as CSV files that can be uploaded."""
    writer = sales.select(*FEED_FIELDS).write.options(**_EXPORT_OPTIONS)
    writer.options(quoteAll=True, maxRecordsPerFile=_RECORDS_PER_EXPORT_FILE).csv(
        folder
    )


def read_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed, untrimmed sales written by `write_sales_csv`. Empty fields become null."""
    reader = spark.read.schema(WAREHOUSE_SCHEMAS[STAGING]).options(**_EXPORT_OPTIONS)
    return reader.options(multiLine=True, mode="FAILFAST").csv(folder)


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Write each `csv_text` in the archive table to its own file in `folder`, byte for byte."""
    content = F.col("csv_text").cast("binary").alias("content")
    write_files(archive.select(archived_name().alias("name"), content), folder)


def archived_name() -> Column:
    """Build a file name that encodes `file_id` and sorts in `file_id` order."""
    return F.format_string(
        "%016x_%d.csv", F.col("file_id").bitwiseXOR(-(2**63)), "file_id"
    )


def archived_file_id(file: Column | str) -> Column:
    """Extract the `file_id` from the URI or upload name of a file named by `archived_name`."""
    return F.regexp_extract(file, r"_(-?[0-9]+)\.csv\)?\z", 1).cast("bigint")
