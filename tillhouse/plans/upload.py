"""Validate, stage and load uploads. Each upload is idempotent and returns its new sales count."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.loading import SalesLoader, LoadSettings, load_pending
from tillhouse.plans.staging import (
    BY_UPLOAD,
    quarantine,
    prefilter_by_transaction_ids,
    stage_rows,
    staged_batch,
)
from tillhouse.schema import RECEIVED_UPLOADS, REFUSED_FILES, SALE_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import get_data_records, refused_files, scan_csv
from tillhouse.sources.folders import temporary_table
from tillhouse.sources.inbox import upload_name
from tillhouse.sources.warehouse import Warehouse


def upload_csv(
    warehouse: Warehouse, path: str, settings: LoadSettings = LoadSettings()
) -> int:
    """Load a CSV file, or a directory of CSV files in filename order, as one upload."""
    with received_rows(warehouse, scan_csv(warehouse.spark, path)) as raw:
        return upload_rows(warehouse, raw, settings)


def upload_rows(
    warehouse: Warehouse,
    raw: DataFrame,
    settings: LoadSettings = LoadSettings(),
    arrival: Sequence[str] = BY_UPLOAD,
) -> int:
    """Load raw rows as one upload, along with any pending rows from earlier uploads."""
    stage_rows(warehouse, raw, arrival)
    return load_pending(warehouse, settings)


def upload_in_turn(
    warehouse: Warehouse, raw: DataFrame, settings: LoadSettings = LoadSettings()
) -> int:
    """Load multiple uploads in one pass, producing the same prices as loading them sequentially.

    Only the transactions in `raw` are processed, so a small batch avoids shuffling stored tables.
    """
    with staged_batch(warehouse, raw) as staged:
        existing_sales = prefilter_by_transaction_ids(raw, warehouse.sales)
        with temporary_table(
            staged.join(existing_sales, SALE_KEY, "left_anti")
        ) as pending:
            return SalesLoader(warehouse, pending, settings, ["upload_id"]).run()


@contextmanager
def received_rows(warehouse: Warehouse, scan: DataFrame) -> Iterator[DataFrame]:
    """Read scanned files once, quarantine rejected files and yield the rest as raw rows."""
    warehouse.create_tables(RECEIVED_UPLOADS)
    upload_id = upload_name("file").alias("upload_id")
    with temporary_table(scan) as records:
        raw = get_data_records(records).select(upload_id, "*").drop("file")
        # Record header-only files here: they have no data rows, so staging would not log them.
        record_counts = records.filter(F.isnull("fault")).groupBy(upload_id).count()
        zero_totals = dict.fromkeys(("digest", "n_records", "n_staged"), F.lit(0))
        header_only_uploads = record_counts.filter(F.col("count") == 1).withColumns(
            zero_totals
        )
        run_concurrently(
            warehouse.spark,
            lambda: quarantine(warehouse, REFUSED_FILES, refused_files(records)),
            lambda: warehouse.insert_new(
                RECEIVED_UPLOADS, header_only_uploads, ["upload_id", "digest"]
            ),
        )
        yield raw.withColumnRenamed("record_no", "row_no")


def get_file_statuses(warehouse: Warehouse) -> DataFrame:
    """Return `upload_id`, `status`, `n_records` and `n_loaded` for every submitted file.

    The status is either `loaded` or the reason the whole file was rejected.
    """
    warehouse.create_tables(RECEIVED_UPLOADS, REFUSED_FILES)
    loaded = warehouse.table(RECEIVED_UPLOADS).withColumnRenamed("n_staged", "n_loaded")
    rejected = warehouse.table(REFUSED_FILES).filter(F.col("record_no") == 0)
    statuses = loaded.select(
        "upload_id", F.lit("loaded").alias("status"), "n_records", "n_loaded"
    )
    return statuses.union(
        rejected.select(upload_name("file"), "reason", F.lit(0), F.lit(0))
    )
