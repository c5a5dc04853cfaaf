"""Streaming jobs over raw feed rows, which must arrive in `row_no` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.functions.money import to_amount, to_cents
from tillhouse.operators.joins import absent_from
from tillhouse.operators.ordering import with_preceding_max
from tillhouse.plans.staging import BY_ROW_NO, get_first_valid_rows
from tillhouse.plans.validation import validate_rows, get_invalid_rows
from tillhouse.reports.latest import DEFAULT_PRODUCT
from tillhouse.reports.purchases import RECENCY_ORDER
from tillhouse.schema import (
    FEED_FIELDS,
    INPUT_SCHEMAS,
    SALE_KEY,
    STAGING,
    WAREHOUSE_SCHEMAS,
)
from tillhouse.session import run_concurrently, temporary_settings
from tillhouse.sources.committed import AppendTable, UpsertTable
from tillhouse.sources.folders import temporary_table
from tillhouse.streaming.base import StreamJob, upsert_writer

_STAGED_SCHEMA = (
    f"{WAREHOUSE_SCHEMAS[STAGING]}, row_no bigint, received_at timestamp_ntz"
)
_REJECTED_SCHEMA = f"{INPUT_SCHEMAS['feed_rows']}, column_name string, reason string"


class StagingStream(StreamJob):
    """Stages the first valid row per transaction ID and quarantines invalid rows.

    Rows are deduplicated against the staging table itself. Unlike `dropDuplicates`, this always
    keeps the first occurrence in a batch and needs no watermark to bound a state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.staged = AppendTable(spark, f"{folder}/{STAGING}", _STAGED_SCHEMA)
        self.rejected = AppendTable(spark, f"{folder}/rejected_rows", _REJECTED_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch idempotently. A retry performs only the missing writes."""
        new_sales, _ = run_concurrently(
            self.spark,
            lambda: self._stage(batch_df, batch_id),
            lambda: self.rejected.append(get_invalid_rows(batch_df), batch_id),
        )
        self.on_staged(new_sales, batch_id)

    def _stage(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        with temporary_table(get_first_valid_rows(batch_df, BY_ROW_NO)) as deduplicated:
            return self.staged.append(
                absent_from(deduplicated, self.staged.read(), SALE_KEY), batch_id
            )

    def on_staged(self, sales: DataFrame, batch_id: int) -> None:
        """Subclass hook for a batch's newly staged sales. Every retry receives the same rows."""

    def read(self) -> DataFrame:
        return self.staged.read().select(*FEED_FIELDS, "row_no")


class DailyRevenue(StagingStream):
    """Aggregates revenue by store and sale date, routing late sales to a separate table.

    A sale is late if it was received more than `max_delay_days` after its date. Unlike a
    watermark, this rule depends only on the row and not on micro-batch boundaries.
    """

    _DAY = ["store_name", "transaction_date"]

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_days: int = 7
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay_days = max_delay_days
        self.late = AppendTable(spark, f"{folder}/late_rows", _STAGED_SCHEMA)
        schema = "store_name string, transaction_date date, n_sales bigint, cents bigint, n_late bigint"
        self.totals = UpsertTable(spark, f"{folder}/daily_totals", schema, self._DAY)

    def on_staged(self, sales: DataFrame, batch_id: int) -> None:
        delay_days = F.datediff(F.col("received_at").cast("date"), "transaction_date")
        is_late = delay_days > self.max_delay_days
        sale_metrics = sales.select(
            *self._DAY,
            (~is_late).cast("int").alias("n_sales"),
            F.when(~is_late, to_cents(F.col("price"))).alias("cents"),
            is_late.cast("int").alias("n_late"),
        )
        self.late.append(sales.filter(is_late), batch_id)
        self.totals.merge(self._add_up(sale_metrics), batch_id, self._add_up)

    def _add_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(column).alias(column) for column in ("n_sales", "cents", "n_late")
        )
        return df.groupBy(self._DAY).agg(*sum_exprs)

    def read(self) -> DataFrame:
        revenue = to_amount(F.col("cents")).alias("takings")
        return self.totals.read().select(*self._DAY, "n_sales", revenue, "n_late")


class AudienceChanges(StagingStream):
    """Logs an event when a client enters or leaves a product's audience.

    A client is in the audience at a store while their latest purchase there is that product.
    """

    _PAIR = ["store_name", "client_name"]

    def __init__(
        self, spark: SparkSession, folder: str, product: str = DEFAULT_PRODUCT
    ) -> None:
        super().__init__(spark, folder)
        self.product = product
        key_ddl = "store_name string, client_name string"
        sale_ddl = "sale struct<transaction_date date, transaction_id string, product_name string>"
        self.latest = UpsertTable(
            spark, f"{folder}/latest_sales", f"{key_ddl}, {sale_ddl}", self._PAIR
        )
        self.events = AppendTable(
            spark,
            f"{folder}/events",
            f"row_no bigint, {key_ddl}, transaction_date date, change string",
        )

    def on_staged(self, sales: DataFrame, batch_id: int) -> None:
        sale = F.struct(*RECENCY_ORDER, "product_name").alias("sale")
        new_sales = sales.select(*self._PAIR, "row_no", sale)
        # Write the events first, because they depend on the latest sales from before this batch.
        if not self.events.has(batch_id):
            self.events.append(self._changes(new_sales), batch_id)
        self.latest.merge(self._latest_of(new_sales), batch_id, self._latest_of)

    def _changes(self, new_sales: DataFrame) -> DataFrame:
        # A stored sale has a null `row_no`, so it sorts before the new sales with the same key.
        history = new_sales.unionByName(
            self.latest.rows_for(new_sales), allowMissingColumns=True
        )
        with_previous = with_preceding_max(
            history, self._PAIR, "row_no", "sale", "before"
        )
        is_latest = F.col("before").isNull() | (F.col("sale") > F.col("before"))
        is_member = F.col("sale.product_name") == self.product
        was_member = F.col("before.product_name").eqNullSafe(self.product)
        changes = with_previous.filter(
            F.col("row_no").isNotNull() & is_latest & (is_member != was_member)
        )
        change_type = F.when(is_member, "enter").otherwise("leave").alias("change")
        return changes.select(
            "row_no", *self._PAIR, "sale.transaction_date", change_type
        )

    def _latest_of(self, sales: DataFrame) -> DataFrame:
        return sales.groupBy(self._PAIR).agg(F.max("sale").alias("sale"))

    def read(self) -> DataFrame:
        return self.events.read()


class FeedHealth(StreamJob):
    """Counts total and invalid rows in sliding seven-day windows starting at each UTC midnight.

    State grows by only one row per day, so no watermark is needed and late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "period_start date, n_rows bigint, n_invalid bigint"
        self.counts = UpsertTable(spark, f"{folder}/counts", schema, ["period_start"])

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Each state partition writes a file per batch, so use few partitions for this small state.
        with temporary_settings(
            stream.sparkSession, {"spark.sql.shuffle.partitions": "2"}
        ):
            return super().start(stream, trigger_interval)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        windowed = validate_rows(stream).groupBy(
            F.window("received_at", "7 days", "1 day")
        )
        counts = windowed.agg(
            F.col("window.start").cast("date").alias("period_start"),
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("is_valid")).alias("n_invalid"),
        )
        return upsert_writer(counts.drop("window"), self.counts)

    def read(self) -> DataFrame:
        return self.counts.read().withColumn(
            "invalid_share", F.col("n_invalid") / F.col("n_rows")
        )
