"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.streaming.base import StreamJob

DEFAULT_DELIVERIES = 2
BATCH_ROWS_PER_CORE = 1_000_000


def split_deliveries(
    rows: DataFrame, sort_key: Column, n_deliveries: int
) -> list[DataFrame]:
    """Split rows into consecutive, roughly equal-sized ranges of a numeric sort key."""
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    upper_bounds = (
        rows.agg(F.percentile_approx(sort_key, quantiles, 50 * n_deliveries)).first()[0]
        or []
    )
    deliveries = []
    for lower, upper in pairwise([None, *sorted(set(upper_bounds[:-1])), None]):
        delivery = rows if lower is None else rows.filter(sort_key > lower)
        deliveries.append(
            delivery if upper is None else delivery.filter(sort_key <= upper)
        )
    return deliveries


def replay(
    job: StreamJob,
    rows: DataFrame,
    sort_key: Column,
    n_deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Replay all rows through a job in `sort_key` order and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next. Large tables
    use more deliveries to cap each micro-batch at about `BATCH_ROWS_PER_CORE` rows per core.
    A byte limit on the source would not work, as it reads a delivery's files in arbitrary order.
    """
    max_batch_rows = BATCH_ROWS_PER_CORE * job.spark.sparkContext.defaultParallelism
    n_deliveries = max(n_deliveries, math.ceil(rows.count() / max_batch_rows))
    landing_folder = f"{job.folder}/landing"
    for delivery in split_deliveries(rows, sort_key, n_deliveries):
        delivery.write.mode("append").parquet(landing_folder)
        job.start(
            job.spark.readStream.schema(rows.schema).parquet(landing_folder)
        ).awaitTermination()
    return job.read()
