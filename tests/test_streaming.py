"""Tests that streaming results are unaffected by micro-batch boundaries and restarts."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    write_feed_snapshot_from_files,
    fetch_sql_rows,
    stop_before,
)
from tillhouse.plans.sql import REPLAYED_CATALOG, UPLOADED_FEED
from tillhouse.plans.validation import get_invalid_rows
from tillhouse.sources.committed import UpsertTable
from tillhouse.sources.tables import Snapshot
from tillhouse.streaming import jobs, replay, sql
from tillhouse.streaming.feed import (
    AudienceChanges,
    DailyRevenue,
    FeedHealth,
    StagingStream,
)
from tillhouse.streaming.replay import split_deliveries
from tillhouse.streaming.sales import ClientSessions, LiveReport, PriceAlerts

# Job class -> (source table, delivery order expression, SQL for the expected result).
STREAMS = {
    StagingStream: ("feed_rows", "row_no", sql.STAGED_ROWS_SQL),
    DailyRevenue: ("feed_rows", "row_no", sql.DAILY_REVENUE_SQL),
    AudienceChanges: ("feed_rows", "row_no", sql.AUDIENCE_CHANGES_SQL),
    FeedHealth: ("feed_rows", "row_no", sql.FEED_HEALTH_SQL),
    LiveReport: ("fact_transactions", "sales_repr_id", sql.LIVE_REPORT_SQL),
    ClientSessions: (
        "fact_transactions",
        "hash(transaction_date)",
        sql.CLIENT_SESSIONS_SQL,
    ),
    PriceAlerts: ("staging_rows", "hash(transaction_id)", sql.PRICE_ALERTS_SQL),
}


class StreamHarness:
    """Runs a streaming job against one folder, creating a new job instance for each run."""

    def __init__(self, job_class, snapshot, folder):
        self.kind = job_class
        self.data = snapshot
        self.folder = folder
        table, order_expr, expected_sql = STREAMS[job_class]
        self.rows = snapshot.table(table)
        self.deliveries = split_deliveries(self.rows, F.expr(order_expr), 3)
        self.expected = fetch_sql_rows(snapshot.folder, expected_sql)

    def job(self):
        context = (
            self.data if self.kind in (LiveReport, PriceAlerts) else self.data.spark
        )
        return self.kind(context, str(self.folder))

    def deliver(self, batch_df):
        batch_df.write.mode("append").parquet(str(self.folder / "landing"))

    def catch_up(self):
        reader = self.data.spark.readStream.schema(self.rows.schema)
        self.job().start(
            reader.parquet(str(self.folder / "landing"))
        ).awaitTermination()

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash between writing and committing."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("kind", STREAMS)
def test_batch_retry_is_idempotent(spread_spark, odd_dir, tmp_path, kind):
    harness = StreamHarness(kind, Snapshot(spread_spark, odd_dir), tmp_path)
    for batch_index, batch_df in enumerate(harness.deliveries):
        harness.deliver(batch_df)
        harness.catch_up()
        assert not harness.job().read().isEmpty()
        if batch_index == 1:
            harness.forget_last_batch()
    assert_same_rows(harness.job().read(), harness.expected)


@pytest.mark.parametrize("kind", [DailyRevenue, AudienceChanges])
def test_recovers_from_partially_written_batch(spark, odd_dir, tmp_path, kind):
    harness = StreamHarness(kind, Snapshot(spark, odd_dir), tmp_path)
    first_batch, *remaining_batches = harness.deliveries
    harness.deliver(first_batch)
    harness.catch_up()
    for batch_df in remaining_batches:
        harness.deliver(batch_df)
    with stop_before(UpsertTable, "upsert"), pytest.raises(StreamingQueryException):
        harness.catch_up()
    harness.catch_up()

    job = harness.job()
    assert_same_rows(job.read(), harness.expected)
    assert job.rejected.read().count() == get_invalid_rows(harness.rows).count()
    if kind is DailyRevenue:
        assert job.late.read().count() == sum(row[-1] for row in harness.expected)


def test_large_table_is_replayed_in_bounded_batches(
    spark, data_root, tmp_path, monkeypatch
):
    snapshot = Snapshot(spark, str(data_root / "sf0.001"))
    rows_per_core = snapshot.feed_rows.count() / (
        20 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(replay, "BATCH_ROWS_PER_CORE", rows_per_core)
    job = DailyRevenue(spark, str(tmp_path))
    result = replay.replay(job, snapshot.feed_rows, F.col("row_no"))
    assert job.staged.next_batch() >= 20
    assert_same_rows(result, fetch_sql_rows(snapshot.folder, sql.DAILY_REVENUE_SQL))
    staged = StagingStream(spark, str(tmp_path)).read()
    assert_same_rows(staged, fetch_sql_rows(snapshot.folder, sql.STAGED_ROWS_SQL))


def test_each_watched_file_is_a_separate_upload(spark, data_dir, tmp_path):
    feed_snapshot_dir = write_feed_snapshot_from_files(data_dir, tmp_path)
    expected_sql = f"""
        SELECT sales.* REPLACE (price AS catalog_price)
        FROM ({UPLOADED_FEED}) sales JOIN ({REPLAYED_CATALOG}) USING (store_name, product_name)
    """
    assert_same_rows(
        jobs.stream_upload(spark, data_dir),
        fetch_sql_rows(feed_snapshot_dir, expected_sql),
    )
