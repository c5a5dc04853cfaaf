"""Entry points that replay a snapshot through a streaming job and return its final result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.loading import LoadSettings
from tillhouse.reports.latest import DEFAULT_PRODUCT
from tillhouse.sources.csv_files import unpack_archive
from tillhouse.sources.folders import new_temp_folder_uri
from tillhouse.sources.tables import Snapshot
from tillhouse.sources.warehouse import working_copy
from tillhouse.streaming.feed import (
    AudienceChanges,
    DailyRevenue,
    FeedHealth,
    StagingStream,
)
from tillhouse.streaming.replay import DEFAULT_DELIVERIES, replay, split_deliveries
from tillhouse.streaming.sales import ClientSessions, LiveReport, PriceAlerts
from tillhouse.streaming.uploads import UploadStream


def stream_upload(
    spark: SparkSession, data_dir: str, n_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Write the received files to a watched folder and return the sales ingested from it."""
    snapshot = Snapshot(spark, data_dir)
    folder = new_temp_folder_uri(spark, "upload-stream")
    settings = LoadSettings(snapshot.price_overrides)
    job = UploadStream(working_copy(snapshot), f"{folder}/inbox", folder, settings)
    for delivery in split_deliveries(
        snapshot.feed_files, F.col("file_id"), n_deliveries
    ):
        unpack_archive(delivery, job.inbox)
        job.watch()
    return job.read()


def stream_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each feed transaction exactly once, no matter how late its duplicates arrive."""
    job = StagingStream(spark, new_temp_folder_uri(spark, "staging-stream"))
    return replay(job, Snapshot(spark, data_dir).feed_rows, F.col("row_no"))


def stream_daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by store and sale date, counting late-arriving sales separately."""
    job = DailyRevenue(spark, new_temp_folder_uri(spark, "daily-takings"))
    return replay(job, Snapshot(spark, data_dir).feed_rows, F.col("row_no"))


def stream_report_changes(
    spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Log each client who enters or leaves the audience whose latest purchase is `product`."""
    job = AudienceChanges(
        spark, new_temp_folder_uri(spark, "audience-changes"), product
    )
    return replay(job, Snapshot(spark, data_dir).feed_rows, F.col("row_no"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's volume and invalid row rate over sliding seven-day windows."""
    job = FeedHealth(spark, new_temp_folder_uri(spark, "feed-health"))
    day_received = F.unix_date(F.col("received_at").cast("date"))
    return replay(job, Snapshot(spark, data_dir).feed_rows, day_received)


def stream_live_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each client's total spend and latest purchase per store."""
    snapshot = Snapshot(spark, data_dir)
    return replay(
        LiveReport(snapshot, new_temp_folder_uri(spark, "live-report")),
        snapshot.sales,
        _date_independent_sort_key(),
    )


def stream_client_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's purchases by inactivity gap."""
    job = ClientSessions(spark, new_temp_folder_uri(spark, "client-spells"))
    return replay(job, Snapshot(spark, data_dir).sales, _date_independent_sort_key())


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged sales that do not match the product catalog."""
    snapshot = Snapshot(spark, data_dir)
    return replay(
        PriceAlerts(snapshot, new_temp_folder_uri(spark, "price-alerts")),
        snapshot.staging,
        _date_independent_sort_key(),
    )


def _date_independent_sort_key() -> Column:
    """Return a replay order unrelated to sale date, since stored sales have no arrival time."""
    return F.hash("transaction_id")
