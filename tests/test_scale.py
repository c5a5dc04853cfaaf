"""Test that query plans scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, fetch_sql_rows
from tillhouse.analytics import jobs as analytics
from tillhouse.analytics.revenue import revenue_cube
from tillhouse.operators import joins, ordering
from tillhouse.operators.ordering import RANGE_ID, range_partition_and_sort
from tillhouse.plans import jobs as plans
from tillhouse.quality import jobs as quality
from tillhouse.reports import jobs as reports
from tillhouse.reports import purchases, requests, sql
from tillhouse.session import temporary_settings


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def skewed_sales(spark):
    """Generate sales where a single client accounts for a third of the rows."""
    client_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("client_id")
    )
    return spark.range(0, 90_000, 1, 12).select(
        F.xxhash64("id").alias("sale"), client_id
    )


def create_unique_client_sales(spark, n_sales):
    """Return a sales DataFrame with one row per client and a single-product catalog."""
    sales = spark.range(n_sales).selectExpr(
        "string(id) AS transaction_id",
        "DATE '2025-02-03' AS transaction_date",
        "1L AS product_id",
        "1L AS store_id",
        "id AS client_id",
    )
    return sales, spark.sql(
        "SELECT 1L AS product_id, 'tea' AS product_name, 2.00 AS price"
    )


def count_client_shuffle_partitions(df, capsys) -> int:
    (n_partitions,) = re.findall(
        r"hashpartitioning\(client_id#\w+, (\d+)\)", get_query_plan(df, capsys)
    )
    return int(n_partitions)


def test_lookup_join_between_aggregations_splits_skewed_partition(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with temporary_settings(spark, skew_join_conf):
        sales = skewed_sales(spark)
        latest = sales.groupBy("client_id").agg(F.max("sale").alias("latest"))
        joined = joins.lookup_join(sales, latest, ["client_id"])
        prior_counts = joined.groupBy("client_id").agg(
            F.count_if(F.col("sale") < F.col("latest"))
        )
        assert sum(row[1] for row in prior_counts.collect()) == 90_000 - 5000
        assert "skew=true" in get_query_plan(prior_counts, capsys)


def test_hot_key_spans_multiple_range_partitions(spread_spark):
    with temporary_settings(spread_spark, {"spark.sql.shuffle.partitions": "16"}):
        partitioned = range_partition_and_sort(
            skewed_sales(spread_spark), "client_id", "sale"
        )
    assert (
        max(size for _, size in partitioned.groupBy(RANGE_ID).count().collect())
        < 90_000 / 10
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5000, True), (4999, False)])
def test_only_small_tables_are_broadcast(
    spread_spark, capsys, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    sales = skewed_sales(spread_spark)
    joined = joins.lookup_join(
        sales,
        joins.materialize_and_broadcast_if_small(sales.groupBy("client_id").count()),
        ["client_id"],
    )
    assert ("Broadcast" in get_query_plan(joined, capsys)) == is_broadcast


@pytest.mark.parametrize(("limit", "is_narrowed"), [(1000, True), (999, False)])
def test_batch_above_broadcast_limit_still_prefilters_history(
    spread_spark, capsys, monkeypatch, limit, is_narrowed
):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 50)
    monkeypatch.setattr(joins, "MAX_PACKED_NUMBERS", limit)
    name_col = F.col("id").cast("string").alias("name")
    history = spread_spark.range(20_000).select("id", name_col)
    batch = spread_spark.range(19_500, 20_500).select(name_col, F.col("id").cast("int"))
    prefiltered = joins.prefilter_by_keys(history, batch)
    assert prefiltered.count() == (500 if is_narrowed else 20_000)
    assert not re.findall(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop", get_query_plan(prefiltered, capsys)
    )
    unmatched = joins.absent_from(batch, history, ["id", "name"])
    assert_same_rows(unmatched, [(str(n), n) for n in range(20_000, 20_500)])


@pytest.mark.parametrize(("max_rows", "max_packed"), [(200, 400), (7, 400), (7, 50)])
def test_filter_by_ids_is_consistent_across_size_thresholds(
    spread_spark, capsys, monkeypatch, max_rows, max_packed
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(joins, "MAX_PACKED_NUMBERS", max_packed)
    nullable_id = F.nullif(F.col("id").cast("int"), F.lit(0)).alias("id")
    df = spread_spark.range(-150, 150).select(nullable_id, F.col("id").alias("slot"))
    ids = df.filter(F.col("slot") % 3 == 0).select("id")
    for how, keep_matches in ("left_semi", True), ("left_anti", False):
        result = joins.filter_by_ids(df, df["id"], ids, how)
        expected = [
            (n or None, n)
            for n in range(-150, 150)
            if (n % 3 == 0 and n != 0) == keep_matches
        ]
        assert_same_rows(result, expected)
        assert ("BroadcastHashJoin" in get_query_plan(result, capsys)) == (
            max_packed >= 100
        )


def test_store_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    plan = get_query_plan(reports.get_customers(spark, sample_dir), capsys)
    scans = re.findall(
        r"fact_transactions.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    )
    assert scans
    for pushed_filters, read_schema in scans:
        assert "EqualTo(store_id," in pushed_filters
        assert (
            "transaction_id" not in read_schema and "sales_repr_id" not in read_schema
        )


def test_latest_visit_uses_one_scan_and_no_join(spark, sample_dir, capsys):
    plan = get_query_plan(reports.latest_per_client_store(spark, sample_dir), capsys)
    assert plan.count("fact_transactions.parquet") == 1 and "Join" not in plan


def test_recency_rank_shuffles_once_and_handles_hot_keys(
    spark, odd_dir, capsys, monkeypatch
):
    assert (
        get_query_plan(reports.recency_rank(spark, odd_dir), capsys).count(
            "hashpartitioning"
        )
        == 1
    )
    monkeypatch.setattr(purchases, "MAX_SALES_IN_WINDOW", 40)
    assert_same_rows(
        reports.recency_rank(spark, odd_dir), fetch_sql_rows(odd_dir, sql.RECENCY_RANKS)
    )


def test_revenue_cube_partitions_scale_with_row_count(spark, capsys, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 10, raising=False)
    n_partitions = spark.sparkContext.defaultParallelism + 9
    cube = revenue_cube(
        purchases.with_catalog_prices(
            *create_unique_client_sales(spark, 10 * n_partitions)
        )
    )
    assert count_client_shuffle_partitions(cube, capsys) == n_partitions
    expected = [(level, 10 * n_partitions, 20 * n_partitions) for level in range(8)]
    assert_same_rows(cube.select("level", "n_clients", "revenue"), expected)


def test_recency_rank_partitions_scale_with_row_count(spark, capsys, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SORT", 10, raising=False)
    n_partitions = spark.sparkContext.defaultParallelism + 9
    ranks = purchases.rank_by_recency(
        *create_unique_client_sales(spark, 10 * n_partitions)
    )
    assert count_client_shuffle_partitions(ranks, capsys) == n_partitions
    expected = [(client, 1, 2) for client in range(10 * n_partitions)]
    assert_same_rows(ranks.select("client_id", "rn", "total_spent"), expected)


def test_requests_push_down_store_filter_except_for_spend(
    spark, sample_dir, capsys, monkeypatch
):
    original_fn = requests.checkpointed
    monkeypatch.setattr(
        requests, "checkpointed", lambda df: df.explain("formatted") or original_fn(df)
    )
    query_plans = get_query_plan(reports.run_query(spark, sample_dir), capsys)
    filters = re.findall(
        r"fact_transactions.parquet]\nPushedFilters: (.*)", query_plans
    )
    assert ["In(store_id" in pushed for pushed in filters] == [True, True, False]


def test_reports_on_large_fact_table_match_reference_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    assert_same_rows(
        reports.run_query(spark, odd_dir), fetch_sql_rows(odd_dir, sql.REQUEST_RESULTS)
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.parse_transactions,
        plans.surrogate_keys,
        quality.file_audit,
        quality.name_match,
        reports.run_query,
        reports.recency_rank,
        reports.spend_ranking,
        analytics.revenue_rollup,
        analytics.approx_store_overlap,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, odd_dir, capsys, job
):
    plan = get_query_plan(job(spark, odd_dir), capsys)
    assert not re.findall("EvalPython|Cartesian|NestedLoop|SinglePartition", plan)
