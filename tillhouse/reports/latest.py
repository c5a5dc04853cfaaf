"""Reports of clients whose latest purchase at a store was a given product.

The product filter is always applied after the latest purchase is selected, so a client who bought
the product and later bought something else is excluded. The four reports differ in how they define
the latest purchase.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total_amount
from tillhouse.functions.text import fold_name
from tillhouse.operators.joins import is_large, lookup_join, prefilter_by_keys
from tillhouse.operators.ordering import number_rows_per_group
from tillhouse.reports.purchases import (
    RECENCY_ORDER,
    VISIT_KEY,
    sort_by_spend,
    compute_client_totals,
    get_last_visits,
    latest_sales,
    with_catalog_prices,
)
from tillhouse.sources.folders import checkpointed
from tillhouse.sources.tables import Tables

DEFAULT_REPORT = "get_customers"
DEFAULT_STORE = "King St"
DEFAULT_PRODUCT = "cappuccino"

REPORT_COLUMNS = ["client_id", "client_name", "transaction_date"]


class UnknownReportError(ValueError):
    """Raised when a report name is not in `REPORTS`."""


def last_day_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales from each client's last day at a store, limited to that store's catalog."""
    return lookup_join(
        sales.join(products, ["product_id", "store_id"]),
        get_last_visits(sales),
        VISIT_KEY,
    )


def latest_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Select the latest sale per client and store, then drop those with an unknown product."""
    return with_catalog_prices(latest_sales(sales), products)


def latest_priced_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Drop sales with an unknown product, then select the latest per client and store."""
    return latest_purchases(sales.join(products, "product_id", "left_semi"), products)


@dataclass(frozen=True)
class ReportSpec:
    """Defines how a report selects purchases and whether it ranks clients by total spend."""

    purchases: Callable[[DataFrame, DataFrame], DataFrame]
    ranked: bool


REPORTS = {
    "get_customers": ReportSpec(last_day_purchases, ranked=False),
    "get_customers_sort": ReportSpec(latest_purchases, ranked=True),
    "get_customers_sort_optim": ReportSpec(latest_priced_purchases, ranked=True),
    "get_customers_sort_ties": ReportSpec(last_day_purchases, ranked=True),
}


def get_store_sales(tables: Tables, store: str) -> DataFrame:
    """Return the named store's sales. Its id is collected first to allow predicate pushdown."""
    matching_stores = tables.stores.filter(F.col("store_name") == store).collect()
    return tables.sales.filter(
        F.col("store_id").isin([row.store_id for row in matching_stores])
    )


def run_report(
    tables: Tables,
    name: str = DEFAULT_REPORT,
    store: str = DEFAULT_STORE,
    product: str = DEFAULT_PRODUCT,
    include_product: bool = False,
) -> DataFrame:
    """Run one of `REPORTS` for a store and product, both matched exactly and never parsed as SQL.

    Ranked reports add `total_spent` across all stores and are sorted by it in descending order.
    An unknown store or product returns no rows.
    """
    if name not in REPORTS:
        raise UnknownReportError(
            f"{name!r} is not a report; choose from {', '.join(REPORTS)}"
        )
    report = REPORTS[name]
    purchases = report.purchases(get_store_sales(tables, store), tables.products)
    purchases = purchases.filter(F.col("product_name") == product)
    columns = [*REPORT_COLUMNS, "product_name"] if include_product else REPORT_COLUMNS
    if not report.ranked:
        return lookup_join(purchases, tables.clients, ["client_id"]).select(columns)
    report_df = with_name_and_total(purchases, tables)
    return sort_by_spend(report_df, "transaction_id").select(*columns, "total_spent")


def with_name_and_total(purchases: DataFrame, tables: Tables) -> DataFrame:
    """Add the client's name and total spend, dropping unknown clients.

    When `purchases` is small and the sales table is large, sales are prefiltered to these clients
    before aggregation.
    """
    sales = tables.sales
    if is_large(sales):
        purchases = checkpointed(purchases)
        sales = prefilter_by_keys(sales, purchases.select("client_id"))
    clients = compute_client_totals(sales, tables.products).join(
        tables.clients, "client_id"
    )
    return lookup_join(purchases, clients, ["client_id"])


def run_report_for_all_pairs(tables: Tables) -> DataFrame:
    """`get_customers_sort` for every store and product, with each row's `position` in it."""
    latest = latest_purchases(tables.sales, tables.products).join(
        tables.stores, "store_id"
    )
    group_columns = ["store_name", "product_name"]
    totals = compute_client_totals(tables.sales, tables.products)
    report_df = latest.join(totals, "client_id").join(tables.clients, "client_id")
    report_df = report_df.select(
        "store_id", *group_columns, *REPORT_COLUMNS, "total_spent"
    )
    return number_rows_per_group(
        report_df, group_columns, [F.desc("total_spent"), "client_id"], "position"
    )


def run_report_ignoring_case(tables: Tables, store: str, product: str) -> DataFrame:
    """`get_customers_sort` with all names compared regardless of case and accents.

    Matching store rows are one store. Matching client rows are one client, shown by the row with
    the lowest id. Sales are reduced per client id before any name is looked at.
    """
    stores = tables.stores.filter(fold_name("store_name") == fold_name(F.lit(store)))
    products = tables.products.filter(
        fold_name("product_name") == fold_name(F.lit(product))
    )
    latest = (
        tables.sales.join(stores, "store_id", "left_semi")
        .groupBy("client_id")
        .agg(F.max(F.struct(*RECENCY_ORDER, "product_id")).alias("latest"))
    )
    sales_by_client = with_catalog_prices(tables.sales, tables.products).groupBy(
        "client_id"
    )
    merged_clients = (
        tables.clients.join(latest, "client_id", "left")
        .join(sales_by_client.agg(F.sum("cents").alias("cents")), "client_id", "left")
        .groupBy(fold_name("client_name"))
        .agg(
            F.min(F.struct("client_id", "client_name")).alias("client"),
            F.max("latest").alias("latest"),
            total_amount("cents").alias("total_spent"),
        )
        .select("client.*", "latest.*", "total_spent")
    )
    buyers = merged_clients.join(products, "product_id", "left_semi")
    return sort_by_spend(buyers.select(*REPORT_COLUMNS, "total_spent"))
