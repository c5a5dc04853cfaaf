"""Streaming jobs over loaded or staged sales, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import to_amount
from tillhouse.plans.clients import SUMMARY_SCHEMA, summarize_sales
from tillhouse.reports.purchases import CLIENT_STORE_KEY, with_catalog_prices
from tillhouse.schema import PRICE_TYPE
from tillhouse.sources.committed import UpsertTable
from tillhouse.sources.tables import Tables
from tillhouse.streaming.base import StreamJob, upsert_writer


class LiveReport(StreamJob):
    """Incrementally maintains each client's total spend and latest purchase per store.

    The state is one row per client and store, and each micro-batch upserts only the changed rows.
    There is no watermark: a late, older sale adds to the spend but does not replace the latest
    purchase.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables.spark, folder)
        self.products = tables.products
        self.summary = UpsertTable(
            self.spark, f"{folder}/summary", SUMMARY_SCHEMA, CLIENT_STORE_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return upsert_writer(
            summarize_sales(with_catalog_prices(stream, self.products)), self.summary
        )

    def read(self) -> DataFrame:
        total_spent = to_amount(F.sum("cents").over(Window.partitionBy("client_id")))
        return self.summary.read().select(
            *CLIENT_STORE_KEY,
            "latest.transaction_date",
            "latest.product_name",
            total_spent.alias("total_spent"),
        )


class ClientSessions(StreamJob):
    """Groups each client's sales into sessions with at most `max_gap_days` between sales.

    A late sale can bridge two existing sessions. Spark's session windows would drop it once the
    watermark had passed, so each batch is merged with its clients' stored sessions and upserted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap_days: int = 14
    ) -> None:
        super().__init__(spark, folder)
        self.max_gap_days = max_gap_days
        schema = "client_id bigint, first_date date, last_date date, n_sales bigint"
        self.spells = UpsertTable(spark, f"{folder}/spells", schema, ["client_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("client_id", "transaction_date").writeStream.foreachBatch(
            self.process
        )

    def process(self, sales: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, skipping it if it is already committed."""
        daily_sales = sales.groupBy(
            "client_id", F.col("transaction_date").alias("first_date")
        )
        daily_sales = daily_sales.agg(F.count("*").alias("n_sales")).withColumn(
            "last_date", F.col("first_date")
        )
        self.spells.merge(self._unite(daily_sales), batch_id, self._unite)

    def _unite(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most `max_gap_days` apart.

        The input has at most two sessions per client per day.
        """
        client_window = Window.partitionBy("client_id").orderBy(
            "first_date", "last_date"
        )
        max_previous_end = F.max("last_date").over(
            client_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "apart", F.datediff("first_date", max_previous_end) > self.max_gap_days
            )
            .withColumn("spell", F.count_if("apart").over(client_window))
            .groupBy("client_id", "spell")
            .agg(
                F.min("first_date").alias("first_date"),
                F.max("last_date").alias("last_date"),
                F.sum("n_sales").alias("n_sales"),
            )
            .drop("spell")
        )

    def read(self) -> DataFrame:
        return self.spells.read()


class PriceAlerts(StreamJob):
    """Logs staged sales with an unknown store, an unknown product or a catalog price mismatch."""

    _SCHEMA = (
        f"transaction_id string, store_name string, product_name string, price {PRICE_TYPE}, "
        f"catalog_price {PRICE_TYPE}, alert string"
    )

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables.spark, folder)
        self.stores = tables.stores
        self.catalog = tables.products.withColumnRenamed("price", "catalog_price")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        sales = stream.join(self.stores, "store_name", "left")
        sales = sales.join(self.catalog, ["store_id", "product_name"], "left")
        alert_type = (
            F.when(F.col("store_id").isNull(), "unknown_store")
            .when(F.col("product_id").isNull(), "unknown_product")
            .when(F.col("price") != F.col("catalog_price"), "price_differs")
        )
        alerts = sales.withColumn("alert", alert_type).dropna(subset=["alert"])
        alerts = alerts.select(
            "transaction_id",
            "store_name",
            "product_name",
            "price",
            "catalog_price",
            "alert",
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(f"{self.folder}/alerts")
