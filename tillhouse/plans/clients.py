"""Client data maintenance: deduplication and an incremental summary per client and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_amount
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.names import find_name_collisions
from tillhouse.reports.purchases import CLIENT_STORE_KEY, RECENCY_ORDER
from tillhouse.schema import CLIENTS, MERGED_CLIENTS, SALES
from tillhouse.sources.committed import UpsertTable
from tillhouse.sources.folders import temporary_table
from tillhouse.sources.warehouse import Warehouse

SUMMARY_SCHEMA = (
    "client_id bigint, store_id bigint, n_sales bigint, cents bigint, latest struct<"
    "transaction_date date, transaction_id string, product_id bigint, product_name string>"
)


def merge_matching_clients(warehouse: Warehouse) -> None:
    """Merge clients whose names differ only in case or accents into the one with the lowest id.

    The `merged_clients` table maps each `removed_id` to its `kept_id`. Sales are reassigned before
    any client is deleted, so an interrupted run leaves no orphaned sales, and a rerun finds the
    same groups and completes the merge.
    """
    warehouse.create_tables(MERGED_CLIENTS)
    duplicates = find_name_collisions(warehouse.clients, CLIENTS).filter(
        F.col("client_id") != F.col("kept_id")
    )
    with temporary_table(duplicates.select("client_id", "kept_id")) as id_mapping:
        if id_mapping.isEmpty():
            return
        merge_log = id_mapping.withColumnRenamed("client_id", "removed_id")
        warehouse.insert_new(MERGED_CLIENTS, merge_log, merge_log.columns)
        joined = lookup_join(warehouse.sales, id_mapping, ["client_id"], "left")
        warehouse.replace(
            SALES, joined.withColumn("client_id", F.coalesce("kept_id", "client_id"))
        )
        warehouse.replace(
            CLIENTS.table, warehouse.clients.join(id_mapping, "client_id", "left_anti")
        )


def summarize_sales(priced_sales: DataFrame) -> DataFrame:
    """Aggregate a batch or stream into sale count, spend and latest sale per client and store."""
    return priced_sales.groupBy(CLIENT_STORE_KEY).agg(
        F.count("*").alias("n_sales"),
        F.sum("cents").alias("cents"),
        F.max(F.struct(*RECENCY_ORDER, "product_id", "product_name")).alias("latest"),
    )


class ClientSummary:
    """Incrementally maintained summary of spend and latest purchase per client and store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SUMMARY_SCHEMA}, first_batch bigint, last_batch bigint"
        self._table = UpsertTable(spark, path, schema, CLIENT_STORE_KEY)

    def add(self, priced_sales: DataFrame, batch: int) -> None:
        """Upsert a batch of priced sales. Batch ids must increase; a replayed batch is ignored."""
        batch_id = F.lit(batch).cast("bigint")
        summary = summarize_sales(priced_sales).withColumns(
            {"first_batch": batch_id, "last_batch": batch_id}
        )
        self._table.merge(summary, batch, _merge_summaries)

    def read(self, since_batch: int) -> DataFrame:
        """Return the summary with the `action` taken on each row in or after `since_batch`."""
        action = (
            F.when(F.col("first_batch") >= since_batch, "inserted")
            .when(F.col("last_batch") >= since_batch, "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select(
            *CLIENT_STORE_KEY,
            "n_sales",
            to_amount(F.col("cents")).alias("store_spent"),
            F.col("latest.transaction_date").alias("last_date"),
            F.col("latest.product_id").alias("last_product_id"),
            action.alias("action"),
        )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(CLIENT_STORE_KEY).agg(
        F.sum("n_sales").alias("n_sales"),
        F.sum("cents").alias("cents"),
        F.max("latest").alias("latest"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
