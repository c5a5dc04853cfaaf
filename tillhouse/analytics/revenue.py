"""Revenue by store, product, time and representative. All functions take priced sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_amount, total_amount
from tillhouse.operators.ordering import repartition_for_sort

_CUBE_DIMENSIONS = ["store_id", "product_name", "month"]
_GRAND_TOTAL_LEVEL = 7


def sale_month() -> Column:
    """Truncate `transaction_date` to the first day of its month."""
    return F.trunc("transaction_date", "month").alias("month")


def revenue_cube(priced: DataFrame) -> DataFrame:
    """Aggregate sales, distinct clients and revenue over a cube of store, product and month.

    `level` is the grouping ID: a rolled-up dimension is null and adds 4, 2 or 1 respectively.

    A cube with a distinct count would shuffle eight copies of the sales. Instead, each client is
    counted only at their first occurrence in each group, which makes the counts additive.
    """
    sums = F.sum("n_sales").alias("n_sales"), F.sum("cents").alias("cents")
    per_client = priced.withColumn("month", sale_month()).groupBy(
        "client_id", *_CUBE_DIMENSIONS
    )
    per_client = per_client.agg(
        F.count("*").alias("n_sales"), F.sum("cents").alias("cents")
    )
    per_client = repartition_for_sort(per_client, priced.count(), "client_id")
    flags = {
        f"first_{level}": is_first
        for level, is_first in sorted(_first_occurrence_flags().items())
    }
    counts = (F.count_if(name).alias(name) for name in flags)
    base_totals = (
        per_client.withColumns(flags).groupBy(_CUBE_DIMENSIONS).agg(*sums, *counts)
    )
    cube = base_totals.cube(_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("level"),
        F.get(F.array(*map(F.sum, flags)), F.grouping_id()).alias("n_clients"),
        *sums,
    )
    revenue = to_amount(F.col("cents")).alias("revenue")
    return cube.select("level", *_CUBE_DIMENSIONS, "n_sales", "n_clients", revenue)


def _first_occurrence_flags() -> dict[int, Column]:
    """Flag each client's first row per group at every cube level, using only three sort orders."""
    flags = {0: F.lit(True)}
    for rotation in range(len(_CUBE_DIMENSIONS)):
        order = _CUBE_DIMENSIONS[rotation:] + _CUBE_DIMENSIONS[:rotation]
        client_window = Window.partitionBy("client_id").orderBy(order)
        level = _GRAND_TOTAL_LEVEL
        is_first = F.isnull(F.lag(order[0]).over(client_window))
        flags[level] = is_first
        for column in order[:-1]:
            level -= 4 >> _CUBE_DIMENSIONS.index(column)
            is_first = is_first | (F.lag(column).over(client_window) != F.col(column))
            flags[level] = is_first
    return flags


def daily_revenue(priced: DataFrame) -> DataFrame:
    """Compute daily revenue per store, with 7-day rolling and cumulative totals.

    Days without sales between a store's first and last sale are filled with zeros.
    """
    daily = priced.groupBy("store_id", "transaction_date").agg(
        F.count("*").alias("n_sales"), F.sum("cents").alias("cents")
    )
    next_sale_date = F.lead("transaction_date").over(
        Window.partitionBy("store_id").orderBy("transaction_date")
    )
    spans = daily.withColumn(
        "until", F.coalesce(F.date_sub(next_sale_date, 1), "transaction_date")
    )
    calendar = spans.withColumn(
        "sale_date", F.explode(F.sequence("transaction_date", "until"))
    )
    has_sales = (F.col("sale_date") == F.col("transaction_date")).cast("int")

    cents = F.col("cents") * has_sales
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    return calendar.select(
        "store_id",
        "sale_date",
        (F.col("n_sales") * has_sales).alias("n_sales"),
        to_amount(cents).alias("revenue"),
        to_amount(F.sum(cents).over(store_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_amount(F.sum(cents).over(store_window)).alias("revenue_to_date"),
    )


def rank_representatives(priced: DataFrame) -> DataFrame:
    """Rank representatives by revenue per store and month, and add their prior-month revenue."""
    monthly = priced.groupBy("store_id", sale_month(), "sales_repr_id").agg(
        F.count("*").alias("n_sales"),
        F.count_distinct("client_id").alias("n_clients"),
        total_amount("cents").alias("revenue"),
    )
    rank_window = Window.partitionBy("store_id", "month").orderBy(F.desc("revenue"))
    rep_window = Window.partitionBy("store_id", "sales_repr_id").orderBy("month")
    sold_last_month = F.lag("month").over(rep_window) == F.add_months("month", -1)
    return monthly.withColumns(
        {
            "revenue_rank": F.rank().over(rank_window),
            "previous_revenue": F.when(
                sold_last_month, F.lag("revenue").over(rep_window)
            ),
        }
    )
