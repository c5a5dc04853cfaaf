"""Purchase history reports: month-end audiences, earlier sales and latest-purchase ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_amount, total_amount
from tillhouse.operators.joins import lookup_join
from tillhouse.reports.purchases import CLIENT_STORE_KEY, RECENCY_ORDER, VISIT_KEY


def count_audience_by_month_end(priced_sales: DataFrame) -> DataFrame:
    """Count clients by store and most recently purchased product as of each month end.

    To avoid a row per client per month, each product change emits +1 for the new product and -1
    for the previous one. Only the running totals of these deltas are forward-filled across months.
    """
    product_key = ["store_id", "product_name"]
    month = F.trunc("transaction_date", "month")
    monthly_latest = priced_sales.groupBy(*CLIENT_STORE_KEY, month.alias("month")).agg(
        F.max_by("product_name", F.struct(*RECENCY_ORDER)).alias("entered")
    )
    previous_product = F.lag("entered").over(
        Window.partitionBy(CLIENT_STORE_KEY).orderBy("month")
    )
    transitions = monthly_latest.withColumn("left", previous_product).unpivot(
        ["store_id", "month"], ["entered", "left"], "move", "product_name"
    )
    deltas = (
        transitions.dropna(subset=["product_name"])
        .groupBy(*product_key, "month")
        .agg(F.sum(F.when(F.col("move") == "entered", 1).otherwise(-1)).alias("change"))
    )

    product_window = Window.partitionBy(product_key).orderBy("month")
    running_totals = deltas.withColumns(
        {
            "n_clients": F.sum("change").over(product_window),
            "next_change": F.lead("month").over(product_window),
        }
    )
    end_month = F.coalesce(
        F.add_months("next_change", -1), priced_sales.agg(F.max(month)).scalar()
    )
    active_intervals = running_totals.filter(F.col("n_clients") > 0).withColumn(
        "until", end_month
    )
    months = F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    return active_intervals.select(
        F.explode(months).alias("month"), *product_key, "n_clients"
    )


def get_product_buyers(
    priced_sales: DataFrame, clients: DataFrame, product: str
) -> DataFrame:
    """Return a product's buyers and a summary of their later purchases, given one store's sales."""
    sales = priced_sales.withColumn("moment", F.struct(*RECENCY_ORDER))
    buyers = (
        sales.filter(F.col("product_name") == product)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("n_bought"),
            total_amount("cents").alias("product_spent"),
            F.max("transaction_date").alias("last_bought"),
            F.max("moment").alias("last_moment"),
        )
    )
    metric_columns = ["n_bought", "product_spent", "last_bought"]
    buyer_stats = (
        lookup_join(sales, buyers, ["client_id"])
        .filter(F.col("moment") >= F.col("last_moment"))
        .groupBy("client_id", *metric_columns)
        .agg(
            F.count_if(F.col("moment") > F.col("last_moment")).alias("n_since"),
            F.max_by("product_name", "moment").alias("latest_product"),
        )
    )
    return clients.join(buyer_stats, "client_id")


def find_ambiguous_last_visits(priced_sales: DataFrame) -> DataFrame:
    """Return the sales from last visits in which a client bought multiple distinct products.

    For these visits a tie-breaker determines the latest purchase; `chosen` flags the selected sale.
    """
    latest_per_product = priced_sales.groupBy(*CLIENT_STORE_KEY, "product_name").agg(
        F.max(F.struct(*RECENCY_ORDER)).alias("latest")
    )
    last_date = F.max("latest.transaction_date").over(
        Window.partitionBy(CLIENT_STORE_KEY)
    )
    ambiguous_visits = (
        latest_per_product.withColumn("transaction_date", last_date)
        .filter(F.col("latest.transaction_date") == F.col("transaction_date"))
        .groupBy(VISIT_KEY)
        .agg(
            F.count("*").alias("n_products"),
            F.max("latest.transaction_id").alias("chosen_id"),
        )
        .filter(F.col("n_products") > 1)
    )
    is_chosen = (F.col("transaction_id") == F.col("chosen_id")).alias("chosen")
    sales = lookup_join(priced_sales, ambiguous_visits, VISIT_KEY)
    return sales.select(
        "transaction_id", *VISIT_KEY, "product_name", "n_products", is_chosen
    )


def get_top_clients(priced_sales: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` clients by spend at each store, with their spend across all stores.

    Each task keeps only its local top rows per store before the ranking shuffle.
    """
    spend = priced_sales.groupBy(CLIENT_STORE_KEY).agg(F.sum("cents").alias("at_store"))
    spend = spend.withColumn(
        "overall", F.sum("at_store").over(Window.partitionBy("client_id"))
    )
    rank_window = Window.partitionBy("store_id").orderBy(
        F.desc("at_store"), "client_id"
    )
    ranked = spend.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= limit).select(
        "store_id",
        "position",
        "client_id",
        to_amount(F.col("at_store")).alias("store_spent"),
        to_amount(F.col("overall")).alias("total_spent"),
    )
