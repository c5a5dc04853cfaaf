"""Storage-independent read access to the warehouse tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schema


class Tables(ABC):
    """Interface to the six warehouse tables. Reports and checks work with any implementation."""

    spark: SparkSession

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the current contents of the named table."""

    @property
    def staging(self) -> DataFrame:
        return self.table(schema.STAGING)

    @property
    def sales(self) -> DataFrame:
        return self.table(schema.SALES)

    @property
    def stores(self) -> DataFrame:
        return self.table(schema.STORES.table)

    @property
    def representatives(self) -> DataFrame:
        return self.table(schema.REPRESENTATIVES.table)

    @property
    def clients(self) -> DataFrame:
        return self.table(schema.CLIENTS.table)

    @property
    def products(self) -> DataFrame:
        return self.table(schema.PRODUCTS.table)


@dataclass(frozen=True)
class Snapshot(Tables):
    """A read-only folder with a `<table>.parquet` for each warehouse table and input."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        table_schema = (schema.WAREHOUSE_SCHEMAS | schema.INPUT_SCHEMAS)[name]
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def feed_rows(self) -> DataFrame:
        return self.table("feed_rows")

    @property
    def price_overrides(self) -> DataFrame:
        return self.table("price_overrides")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")
