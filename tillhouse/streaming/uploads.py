"""Ingest CSV files into the warehouse as they arrive in an inbox folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.plans.loading import LoadSettings
from tillhouse.plans.upload import received_rows, upload_in_turn
from tillhouse.reports.purchases import build_sales_ledger
from tillhouse.session import temporary_settings
from tillhouse.sources.committed import UpsertTable
from tillhouse.sources.csv_files import scan_files
from tillhouse.sources.folders import escape_glob
from tillhouse.sources.inbox import batch_files_by_size, list_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.base import StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BATCH_BYTES_PER_CORE = 256 << 20
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class UploadStream(StreamJob):
    """Ingest each new file in `inbox` as one upload. Files discovered together load in name order.

    The stream only acts as a trigger. New files are identified against a table of processed
    files, because Spark's file source skips empty files and certain file names. A backlog is
    loaded in size-bounded batches by the batch upload, which is safe to retry if interrupted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str,
        folder: str,
        settings: LoadSettings = LoadSettings(),
    ) -> None:
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.inbox = inbox
        self.settings = settings
        self._cores = self.spark.sparkContext.defaultParallelism
        self._taken = UpsertTable(
            self.spark, f"{folder}/taken_files", "file string", ["file"]
        )

    def new_files(self) -> DataFrame:
        """Return this job's input stream of new file paths, regardless of file age."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        reader = reader.options(recursiveFileLookup=True, maxFileAge="100000d")
        return reader.load(escape_glob(self.inbox)).select("path")

    def watch(self, every: str | None = None) -> None:
        """Poll for new files at interval `every`, or load the backlog once if it is not set."""
        if every:
            rate_reader = self.spark.readStream.format("rate-micro-batch").option(
                "rowsPerBatch", 1
            )
            options = {"checkpointLocation": f"{self.folder}/clock"}
            writer = (
                self.writer(rate_reader.load())
                .options(**options)
                .trigger(processingTime=every)
            )
            writer.start().awaitTermination()
            return
        # Cap listing parallelism: by default Spark launches one listing task per new file.
        with temporary_settings(
            self.spark, {_LISTING_PARALLELISM_KEY: str(self._cores)}
        ):
            self.start(self.new_files()).awaitTermination()
        self.catch_up()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(lambda _, __: self.catch_up())

    def catch_up(self) -> None:
        """Upload all inbox files that have not been processed yet."""
        processed = set(self._taken.read().toArrow()["file"].to_pylist())
        pending = [
            f for f in list_files(self.spark, self.inbox) if f.file not in processed
        ]
        for files in batch_files_by_size(pending, self._cores * _BATCH_BYTES_PER_CORE):
            with received_rows(self.warehouse, scan_files(self.spark, files)) as raw_df:
                upload_in_turn(self.warehouse, raw_df, self.settings)
            file_names_df = self.spark.createDataFrame(
                pa.table({"file": [f.file for f in files]})
            )
            self._taken.upsert(file_names_df, self._taken.next_batch())

    def read(self) -> DataFrame:
        return build_sales_ledger(self.warehouse.sales, self.warehouse)
