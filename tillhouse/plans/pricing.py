"""Repair staged prices and track price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.grouping import mode_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.dimensions import with_dimension_id, assign_surrogate_ids
from tillhouse.schema import PRODUCTS, STORES
from tillhouse.sources.committed import publish
from tillhouse.sources.folders import temporary_table
from tillhouse.sources.warehouse import Warehouse


class PriceConflictError(RuntimeError):
    """Raised when a product still has multiple prices after a repair."""


def apply_overrides(staged: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Replace the `price` of each product that has an override, in all stores and on all dates."""
    if overrides is None:
        return staged
    prices = overrides.select("product_name", F.col("price").alias("override"))
    joined = lookup_join(staged, prices, ["product_name"], "left")
    return joined.withColumn("price", F.coalesce("override", "price")).select(
        *staged.columns
    )


def find_price_conflicts(staged: DataFrame, *key_columns: str) -> DataFrame:
    """Return the keys with more than one distinct price, with their price ranges and counts."""
    price_stats = staged.groupBy(*key_columns).agg(
        F.count_distinct("price").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("*").alias("n_sales"),
    )
    return price_stats.filter(F.col("n_prices") > 1)


def get_majority_prices(staged: DataFrame) -> DataFrame:
    """Return each product's most frequent price across stores, breaking ties by lowest price."""
    return mode_per_key(staged, ["product_name"], "price").withColumnRenamed(
        "n_rows", "n_sales"
    )


def repair_by_majority(staged: DataFrame, output_dir: str) -> DataFrame:
    """Set every product to its most frequent price and return the sales whose price changed.

    Publishes `price_overrides`, the repaired `staging_rows` and `price_changes` in `output_dir`.
    """
    conflicting_products = get_majority_prices(staged).filter(
        F.col("n_votes") < F.col("n_sales")
    )
    overrides = publish(
        conflicting_products.select("product_name", "price"),
        f"{output_dir}/price_overrides",
    )
    repriced = apply_overrides(
        staged.withColumn("old_price", F.col("price")), overrides
    )
    repaired = publish(repriced.drop("old_price"), f"{output_dir}/staging_rows")
    if conflict := find_price_conflicts(repaired, "product_name").first():
        raise PriceConflictError(
            f"{conflict.product_name!r} still has {conflict.n_prices} prices"
        )
    changes = repriced.filter(F.col("price") != F.col("old_price")).select(
        "transaction_id",
        "store_name",
        "product_name",
        "old_price",
        F.col("price").alias("new_price"),
    )
    return publish(changes, f"{output_dir}/price_changes")


def build_price_periods(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each store and product.

    Each day uses its most frequent price. A period runs from `valid_from` (inclusive) to `valid_to`
    (exclusive, null for the latest period). Window partitions hold at most one row per day.
    """
    product_key = ["store_name", "product_name"]
    date_window = Window.partitionBy(product_key).orderBy("transaction_date")
    daily_prices = mode_per_key(staged, [*product_key, "transaction_date"], "price")
    daily_prices = daily_prices.withColumn(
        "changed", ~F.lag("price").over(date_window).eqNullSafe(F.col("price"))
    )
    periods = (
        daily_prices.withColumn("period", F.count_if("changed").over(date_window))
        .groupBy(*product_key, "period", "price")
        .agg(
            F.min("transaction_date").alias("valid_from"),
            F.sum("n_rows").alias("n_sales"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(product_key).orderBy("valid_from")
    )
    return periods.select(
        *product_key, "valid_from", valid_to.alias("valid_to"), "price", "n_sales"
    )


def upsert_catalog_prices(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert the most frequent staged price for each store and product into the catalog.

    Existing rows keep their ids, no rows are deleted, and the catalog is replaced atomically.
    """
    product_key = [*PRODUCTS.scope, PRODUCTS.name]
    catalog = warehouse.products
    mode_prices = mode_per_key(
        with_dimension_id(staged, warehouse.stores, STORES), product_key, "price"
    )
    with temporary_table(
        mode_prices.select(*product_key, F.col("price").alias("wanted"))
    ) as new_prices:
        updated_catalog = catalog.join(new_prices, product_key, "left").withColumn(
            "price", F.coalesce("wanted", "price")
        )
        new_products = new_prices.join(catalog, product_key, "left_anti").withColumn(
            "price", F.col("wanted")
        )
        inserts = assign_surrogate_ids(new_products, PRODUCTS, catalog, warehouse.sales)
        warehouse.replace(PRODUCTS.table, updated_catalog.unionByName(inserts))
