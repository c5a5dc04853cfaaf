"""Fact table transformations used to build reports.

Sales are heavily skewed toward one client, the walk-in guest. To avoid running a window over that
hot key, its sales are either reduced with partial aggregation before the shuffle or
range-partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_amount, to_cents, total_amount
from tillhouse.operators.grouping import last_per_key
from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.operators.ordering import (
    RANGE_OFFSET,
    RANGE_ID,
    summarize_group_ranges,
    range_partition_and_sort,
    repartition_for_sort,
)
from tillhouse.schema import NAME_FIELDS
from tillhouse.sources.tables import Tables

CLIENT_STORE_KEY = ["client_id", "store_id"]
VISIT_KEY = [*CLIENT_STORE_KEY, "transaction_date"]
# Sales have no time of day, so the transaction id breaks ties within a date.
RECENCY_ORDER = ["transaction_date", "transaction_id"]
MAX_SALES_IN_WINDOW = 250_000


def with_catalog_prices(
    sales: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `product_name` and the catalog price in `cents`.

    Sales of unknown products are dropped, unless `how` is "left".
    """
    catalog = products.select(
        "product_id", "product_name", to_cents(F.col("price")).alias("cents")
    )
    return sales.join(catalog, "product_id", how)


def denormalize_sales(
    sales: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Replace dimension ids with names and add `catalog_price` and `own_product`.

    `own_product` is true when the product belongs to the selling store's catalog. Sales with an
    unknown dimension id are dropped, unless `how` is "left".
    """
    products = tables.products.withColumnRenamed("store_id", "owner_id")
    denormalized = (
        lookup_join(sales, tables.clients, ["client_id"], how)
        .join(products, "product_id", how)
        .join(tables.stores, "store_id", how)
        .join(tables.representatives, "sales_repr_id", how)
    )
    return denormalized.select(
        "transaction_id",
        "transaction_date",
        *NAME_FIELDS,
        F.col("price").alias("catalog_price"),
        (F.col("owner_id") == F.col("store_id")).alias("own_product"),
    )


def build_sales_ledger(sales: DataFrame, tables: Tables) -> DataFrame:
    """Return each sale's id, date, four dimension names and catalog price."""
    return denormalize_sales(sales, tables).drop("own_product")


def compute_client_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute `n_sales` and `total_spent` per client at catalog prices, over all stores and dates."""
    sales_by_client = with_catalog_prices(sales, products).groupBy("client_id")
    return sales_by_client.agg(
        F.count("*").alias("n_sales"), total_amount("cents").alias("total_spent")
    )


def with_client_total(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the client's `total_spent` to each row, dropping clients with no priced sales."""
    totals = compute_client_totals(tables.sales, tables.products)
    return lookup_join(rows, totals, ["client_id"]).select(*rows.columns, "total_spent")


def sort_by_spend(rows: DataFrame, *tiebreakers: str) -> DataFrame:
    """Sort by `total_spent` descending, then by `client_id` and any tiebreaker columns."""
    return rows.orderBy(F.desc("total_spent"), "client_id", *tiebreakers)


def get_last_visits(sales: DataFrame) -> DataFrame:
    """Return the latest `transaction_date` per client and store."""
    return sales.groupBy(CLIENT_STORE_KEY).agg(
        F.max("transaction_date").alias("transaction_date")
    )


def get_last_day_sales(sales: DataFrame) -> DataFrame:
    """Return all sales from each client's last visit to each store."""
    return lookup_join(sales, get_last_visits(sales), VISIT_KEY).select(sales.columns)


def latest_sales(sales: DataFrame) -> DataFrame:
    """Return the single latest sale per client and store."""
    projected = sales.select(*CLIENT_STORE_KEY, *RECENCY_ORDER, "product_id")
    return last_per_key(projected, CLIENT_STORE_KEY, RECENCY_ORDER)


def get_last_visit_details(sales: DataFrame) -> DataFrame:
    """Return the `last_date` per client and store, with that day's latest sale and sale count."""
    visits = sales.groupBy(VISIT_KEY).agg(
        F.max(F.struct("transaction_id", "product_id")).alias("latest"),
        F.count("*").alias("n_last_day"),
    )
    last_visits = last_per_key(visits, CLIENT_STORE_KEY, ["transaction_date"])
    last_date = F.col("transaction_date").alias("last_date")
    return last_visits.select(*CLIENT_STORE_KEY, last_date, "latest.*", "n_last_day")


def rank_by_recency(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank sales within each client and store, latest first.

    `on_last_day` flags sales from the last visit, and `total_spent` is the client's spend across
    all stores. Sales are shuffled once, by client. Only skewed clients are range-partitioned.
    """
    priced_sales = with_catalog_prices(sales, products, "left").select(
        *CLIENT_STORE_KEY, *RECENCY_ORDER, "cents"
    )
    sale_counts = sales.groupBy("client_id").count()
    hot_keys = materialize_and_broadcast_if_small(
        sale_counts.filter(F.col("count") > MAX_SALES_IN_WINDOW).select("client_id")
    )
    if hot_keys.isEmpty():
        return _rank_in_windows(priced_sales, sales.count())
    regular_sales, skewed_sales = (
        priced_sales.join(hot_keys, "client_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _rank_in_windows(regular_sales, sales.count()).union(
        _rank_in_ranges(skewed_sales)
    )


def _rank_in_windows(priced_sales: DataFrame, n_sales: int) -> DataFrame:
    recency_window = Window.partitionBy(CLIENT_STORE_KEY).orderBy(
        *map(F.desc, RECENCY_ORDER)
    )
    last_date = F.first("transaction_date").over(recency_window)
    return repartition_for_sort(priced_sales, n_sales, "client_id").select(
        "transaction_id",
        *VISIT_KEY,
        F.row_number().over(recency_window).cast("bigint").alias("rn"),
        (F.col("transaction_date") == last_date).alias("on_last_day"),
        to_amount(F.sum("cents").over(Window.partitionBy("client_id"))).alias(
            "total_spent"
        ),
    )


def _rank_in_ranges(priced_sales: DataFrame) -> DataFrame:
    """Rank like `_rank_in_windows`, but window over one summary row per client, store and range."""
    partitioned = range_partition_and_sort(
        priced_sales, *CLIENT_STORE_KEY, *map(F.desc, RECENCY_ORDER)
    )
    range_summaries = summarize_group_ranges(
        partitioned,
        CLIENT_STORE_KEY,
        F.max("transaction_date").alias("last_date"),
        F.sum("cents").alias("spent"),
    ).withColumns(
        {
            "last_date": F.max("last_date").over(Window.partitionBy(CLIENT_STORE_KEY)),
            "spent": F.sum("spent").over(Window.partitionBy("client_id")),
        }
    )
    return partitioned.join(range_summaries, [*CLIENT_STORE_KEY, RANGE_ID]).select(
        "transaction_id",
        *VISIT_KEY,
        (F.col(RANGE_OFFSET) + F.col("shift")).alias("rn"),
        (F.col("transaction_date") == F.col("last_date")).alias("on_last_day"),
        to_amount(F.col("spent")).alias("total_spent"),
    )
