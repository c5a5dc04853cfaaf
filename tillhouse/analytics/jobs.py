"""Analytics jobs that run on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audience, baskets, clients, revenue, sketches
from tillhouse.reports.latest import DEFAULT_PRODUCT, DEFAULT_STORE
from tillhouse.reports.purchases import with_catalog_prices
from tillhouse.schema import DIMENSIONS
from tillhouse.sources.committed import publish
from tillhouse.sources.folders import new_temp_folder_uri
from tillhouse.sources.tables import Snapshot


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, clients and revenue by store, product and month, with all subtotals."""
    return revenue.revenue_cube(_get_priced_sales(Snapshot(spark, data_dir)))


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per store and calendar day, with a rolling seven-day sum and running total."""
    return revenue.daily_revenue(_get_priced_sales(Snapshot(spark, data_dir)))


def representative_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank representatives by revenue within each store and month."""
    return revenue.rank_representatives(_get_priced_sales(Snapshot(spark, data_dir)))


def home_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the home store of each client and representative from their sales counts."""
    return clients.infer_home_stores(Snapshot(spark, data_dir).sales)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly client retention, with cohorts defined by the month of first purchase."""
    return clients.retention_by_cohort(Snapshot(spark, data_dir).sales)


def client_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client on recency, frequency and monetary value (RFM)."""
    return clients.rfm_scores(_get_priced_sales(Snapshot(spark, data_dir)))


def product_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the last products of a client's consecutive visits to a store."""
    return baskets.count_product_transitions(
        _get_priced_sales(Snapshot(spark, data_dir))
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for pairs of products bought in the same visit."""
    return baskets.compute_product_pair_lift(
        _build_known_client_baskets(Snapshot(spark, data_dir))
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more products bought in the same visit."""
    return baskets.find_frequent_itemsets(
        _build_known_client_baskets(Snapshot(spark, data_dir))
    )


def lookalike_clients(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Score all clients by purchase similarity to a product's buyers at a store."""
    return audience.lookalike_scores(Snapshot(spark, data_dir), store, product)


def approx_distinct_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish client sketches per store and month, and estimate all distinct counts from them."""
    monthly_sketches = sketches.build_client_sketches(Snapshot(spark, data_dir).sales)
    return sketches.estimate_distinct_clients(
        publish(monthly_sketches, output_dir or new_temp_folder_uri(spark, "clientele"))
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate client spend percentiles for each store, from the 25th to the 99th."""
    return sketches.spend_percentiles(_get_priced_sales(Snapshot(spark, data_dir)))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients, products, stores and representatives with a large share of all sales."""
    id_columns = [dimension.id for dimension in DIMENSIONS]
    return sketches.find_heavy_hitters(Snapshot(spark, data_dir).sales, id_columns)


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the client overlap between each pair of stores."""
    return sketches.estimate_store_overlap(Snapshot(spark, data_dir).sales)


def _get_priced_sales(snapshot: Snapshot) -> DataFrame:
    return with_catalog_prices(snapshot.sales, snapshot.products)


def _build_known_client_baskets(snapshot: Snapshot) -> DataFrame:
    return baskets.build_visit_baskets(
        baskets.exclude_walk_ins(_get_priced_sales(snapshot), snapshot.clients)
    )
