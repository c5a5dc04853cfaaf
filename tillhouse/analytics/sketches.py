"""Approximate aggregates using mergeable sketches, where exact results need a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import sale_month
from tillhouse.functions.money import to_amount
from tillhouse.operators.ordering import number_rows
from tillhouse.reports.purchases import CLIENT_STORE_KEY

# 2**14 registers give a relative standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# Sampling 2**15 clients per store keeps the standard error of the overlap within 0.003.
_THETA_PRECISION = 15
_MAX_BROADCAST_SKETCH_BYTES = 64 << 20
# This many counters keep the count error below 0.05% of the total row count.
_TRACKED_VALUES = 5_000
_MERGE_GROUPS = 64


def build_client_sketches(sales: DataFrame) -> DataFrame:
    """Compute `n_sales` and a HyperLogLog sketch of `clients` per store and month."""
    return sales.groupBy("store_id", sale_month()).agg(
        F.count("*").alias("n_sales"),
        F.hll_sketch_agg("client_id", _HLL_PRECISION).alias("clients"),
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct clients per store-month, store, month and overall."""
    level = F.get(F.lit(["store_month", "store", "month", "all"]), F.grouping_id())
    totals = sketches.cube("store_id", "month").agg(
        level.alias("level"),
        F.sum("n_sales").alias("n_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("n_clients"),
    )
    return totals.select("level", "store_id", "month", "n_sales", "n_clients")


def spend_percentiles(
    priced: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of client spend per store, with a rank error of at most 0.05%."""
    client_spend = priced.groupBy(CLIENT_STORE_KEY).agg(F.sum("cents").alias("cents"))
    per_store = client_spend.groupBy("store_id").agg(
        F.count("*").alias("n_clients"),
        F.percentile_approx("cents", [p / 100 for p in percentiles], 2_000).alias(
            "spends"
        ),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "spends"))
    exploded = per_store.select("*", by_percentile.alias("percentile", "cents"))
    amount = to_amount(F.col("cents")).alias("spend")
    return exploded.select("store_id", "percentile", "n_clients", amount)


def find_heavy_hitters(
    sales: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the IDs in each column with at least `min_share` of sales, and estimate their counts.

    IDs slightly below the threshold may also be returned. A single scan builds a frequent-items
    sketch per column, and the per-task sketches are merged in two stages.
    """
    max_tracked = F.lit(_TRACKED_VALUES)
    sketches = [
        F.call_function("approx_top_k_accumulate", column, max_tracked).alias(column)
        for column in columns
    ]
    partial = sales.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("n"), *sketches
    )
    merged = (
        partial.unpivot("n", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("total"),
            F.call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
    )
    threshold = 0.8 * min_share
    top_k = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / threshold))
    )
    candidates = merged.select(
        "column_name", "total", F.inline(top_k).alias("id", "n_sales")
    )
    return candidates.filter(F.col("n_sales") >= threshold * F.col("total")).drop(
        "total"
    )


def estimate_store_overlap(sales: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the client sets of every pair of stores.

    Each store is reduced to one theta sketch, so the cost per pair does not depend on the number
    of sales or clients.
    """
    sketches = sales.groupBy("store_id").agg(
        F.theta_sketch_agg("client_id", _THETA_PRECISION).alias("clients")
    )
    with_counts = sketches.withColumn("n", F.theta_sketch_estimate("clients"))
    stores = number_rows(with_counts, ["store_id"], "at")
    n_stores, n_bytes = stores.agg(F.count("*"), F.sum(F.length("clients"))).first()
    pairs = stores.filter(F.col("at") < n_stores).select(
        F.col("at").alias("at_a"),
        F.explode(F.sequence(F.col("at") + 1, F.lit(n_stores))).alias("at_b"),
    )
    if (n_bytes or 0) <= _MAX_BROADCAST_SKETCH_BYTES:
        stores = F.broadcast(stores)

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("clients_a", "clients_b")
    )
    joined = (
        pairs.repartition(sales.sparkSession.sparkContext.defaultParallelism)
        .join(stores.toDF("store_a", "clients_a", "n_a", "at_a"), "at_a")
        .join(stores.toDF("store_b", "clients_b", "n_b", "at_b"), "at_b")
        .withColumn("shared", F.least(intersection_size, "n_a", "n_b"))
    )
    jaccard = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return joined.select("store_a", "store_b", jaccard.alias("overlap"))
