"""Report jobs that run on a snapshot directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_amount
from tillhouse.operators.ordering import number_rows
from tillhouse.reports import history, latest, purchases
from tillhouse.reports.latest import DEFAULT_PRODUCT, DEFAULT_STORE, run_report
from tillhouse.reports.purchases import with_catalog_prices
from tillhouse.reports.requests import run_report_requests, get_invalid_requests
from tillhouse.schema import PRICE_TYPE
from tillhouse.sources.committed import publish
from tillhouse.sources.folders import new_temp_folder_uri
from tillhouse.sources.tables import Snapshot

log = logging.getLogger(__name__)


def get_customers(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
    include_product: bool = False,
) -> DataFrame:
    """Return the sales of a product on each client's last purchase date at a store."""
    return run_report(
        Snapshot(spark, data_dir), "get_customers", store, product, include_product
    )


def get_customers_sort(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Return clients whose single latest sale at `store` is `product`, by total spend descending."""
    return run_report(Snapshot(spark, data_dir), "get_customers_sort", store, product)


def get_customers_sort_optim(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """As `get_customers_sort`, but sales of unknown products do not count at all."""
    return run_report(
        Snapshot(spark, data_dir), "get_customers_sort_optim", store, product
    )


def get_customers_sort_ties(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Return the `get_customers` rows with each client's total spend, highest first."""
    return run_report(
        Snapshot(spark, data_dir), "get_customers_sort_ties", store, product
    )


def run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all report requests and log an error for each invalid one."""
    snapshot = Snapshot(spark, data_dir)
    for request in get_invalid_requests(snapshot.report_requests).toLocalIterator():
        log.error("request %d refused: %s", request.request_id, request.error)
    return run_report_requests(snapshot.report_requests, snapshot)


def get_customers_name_insensitive(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """`get_customers_sort` with names compared regardless of case and accents."""
    return latest.run_report_ignoring_case(Snapshot(spark, data_dir), store, product)


def report_all_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sorted report for every store and product, partitioned by `store_id`."""
    report = latest.run_report_for_all_pairs(Snapshot(spark, data_dir)).hint(
        "rebalance", "store_id"
    )
    published = publish(
        report, output_dir or new_temp_folder_uri(spark, "all-pairs"), ["store_id"]
    )
    return published.drop("store_id")


def product_sales_at_store(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Return all sales of a product at a store."""
    snapshot = Snapshot(spark, data_dir)
    priced_sales = with_catalog_prices(
        latest.get_store_sales(snapshot, store), snapshot.products
    )
    product_sales = priced_sales.filter(F.col("product_name") == product)
    return product_sales.select("transaction_id", "transaction_date", "client_id")


def sales_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales of known products with the product name and catalog price."""
    snapshot = Snapshot(spark, data_dir)
    price = to_amount(F.col("cents")).cast(PRICE_TYPE).alias("catalog_price")
    priced_sales = with_catalog_prices(snapshot.sales, snapshot.products)
    return priced_sales.select(*snapshot.sales.columns, "product_name", price)


def sales_with_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every priced sale with its client's total spend."""
    sales = sales_with_prices(spark, data_dir)
    return purchases.with_client_total(sales, Snapshot(spark, data_dir))


def latest_sales_with_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest sale at each store with the client's total spend."""
    snapshot = Snapshot(spark, data_dir)
    return purchases.with_client_total(purchases.latest_sales(snapshot.sales), snapshot)


def spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by total spend, with their chain-wide `position`."""
    snapshot = Snapshot(spark, data_dir)
    totals = purchases.compute_client_totals(snapshot.sales, snapshot.products)
    totals = totals.join(
        snapshot.clients.select("client_id"), "client_id", "full"
    ).fillna(0)
    return number_rows(totals, [F.desc("total_spent"), "client_id"], "position")


def last_visit_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's last purchase date at each store."""
    return purchases.get_last_visits(Snapshot(spark, data_dir).sales)


def last_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales on each client's last purchase date at each store."""
    return purchases.get_last_day_sales(Snapshot(spark, data_dir).sales)


def client_total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total spend, highest first. Unknown clients have a null name."""
    snapshot = Snapshot(spark, data_dir)
    totals = purchases.compute_client_totals(snapshot.sales, snapshot.products)
    return purchases.sort_by_spend(snapshot.clients.join(totals, "client_id", "right"))


def latest_per_client_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's last visit and single latest sale at each store."""
    return purchases.get_last_visit_details(Snapshot(spark, data_dir).sales)


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with its recency rank per client and store, and the client's spend."""
    snapshot = Snapshot(spark, data_dir)
    return purchases.rank_by_recency(snapshot.sales, snapshot.products)


def report_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by store and most recently purchased product as of each month end."""
    snapshot = Snapshot(spark, data_dir)
    return history.count_audience_by_month_end(
        with_catalog_prices(snapshot.sales, snapshot.products)
    )


def product_buyers_at_store(
    spark: SparkSession,
    data_dir: str,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Return a product's buyers at a store, with their spend on it and later purchases there."""
    snapshot = Snapshot(spark, data_dir)
    priced_sales = with_catalog_prices(
        latest.get_store_sales(snapshot, store), snapshot.products
    )
    return history.get_product_buyers(priced_sales, snapshot.clients, product)


def ambiguous_latest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales where only the tie-breaker determines a client's latest purchase."""
    snapshot = Snapshot(spark, data_dir)
    return history.find_ambiguous_last_visits(
        with_catalog_prices(snapshot.sales, snapshot.products)
    )


def top_clients_per_store(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each store's top clients by spend at that store."""
    snapshot = Snapshot(spark, data_dir)
    return history.get_top_clients(
        with_catalog_prices(snapshot.sales, snapshot.products), limit
    )
