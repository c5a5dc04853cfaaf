"""Market basket analysis and product transitions between consecutive visits."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.reports.purchases import CLIENT_STORE_KEY, VISIT_KEY
from tillhouse.schema import WALK_IN_CLIENT
from tillhouse.sources.folders import checkpointed

_ITEMSET_SCHEMA = "product_names array<string>, set_size int, n_baskets bigint"


def exclude_walk_ins(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Filter out sales assigned to the placeholder client shared by all anonymous buyers."""
    walk_in_rows = clients.filter(F.col("client_name") == WALK_IN_CLIENT).collect()
    return sales.filter(
        ~F.col("client_id").isin([row.client_id for row in walk_in_rows])
    )


def build_visit_baskets(priced_sales: DataFrame) -> DataFrame:
    """Return one row per visit with its distinct product names as a sorted `items` array."""
    baskets = priced_sales.groupBy(VISIT_KEY).agg(
        F.sort_array(F.collect_set("product_name")).alias("items")
    )
    return baskets.select("items")


def compute_product_pair_lift(baskets: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and `lift` for each pair of products that share a basket.

    Identical baskets are aggregated first, so pairs are generated once per distinct basket rather
    than once per visit.
    """
    basket_counts = checkpointed(baskets.groupBy("items").agg(F.count("*").alias("n")))
    basket_items = basket_counts.select(
        "*", F.posexplode("items").alias("at", "product_a")
    )
    remaining_items = F.slice("items", F.col("at") + 2, F.size("items"))
    pairs = basket_items.withColumn("product_b", F.explode(remaining_items))
    product_counts = basket_items.groupBy("product_a").agg(F.sum("n").alias("n_a"))

    n_baskets = basket_counts.agg(F.sum("n")).scalar()
    lift = F.col("n_both") / F.col("n_a") * n_baskets / F.col("n_b")
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.sum("n").alias("n_both"))
        .join(product_counts, "product_a")
        .join(product_counts.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return exact counts for itemsets of two or more products that meet both support thresholds."""
    baskets = checkpointed(baskets)
    is_multi_item = F.size("items") > 1
    n_baskets, n_multi_item = baskets.agg(
        F.count("*"), F.count_if(is_multi_item)
    ).first()
    min_count = max(min_baskets, math.ceil(min_support * n_baskets))
    if n_multi_item < min_count:
        return baskets.sparkSession.createDataFrame([], _ITEMSET_SCHEMA)

    # FPGrowth rounds its count threshold up, so subtract 0.5 to guard against floating-point error.
    model = FPGrowth(minSupport=(min_count - 0.5) / n_multi_item).fit(
        baskets.filter(is_multi_item)
    )
    return model.freqItemsets.filter(is_multi_item).select(
        F.sort_array("items").alias("product_names"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n_baskets"),
    )


def count_product_transitions(priced_sales: DataFrame) -> DataFrame:
    """Count transitions between the last products of a client's consecutive visits to a store."""
    last_product = F.max_by("product_name", "transaction_id")
    visits = priced_sales.groupBy(VISIT_KEY).agg(last_product.alias("from_product"))
    visit_window = Window.partitionBy(CLIENT_STORE_KEY).orderBy("transaction_date")
    transitions = (
        visits.withColumn("to_product", F.lead("from_product").over(visit_window))
        .dropna(subset=["to_product"])
        .groupBy("from_product", "to_product")
        .agg(F.count("*").alias("n_moves"))
    )
    n_outgoing = F.sum("n_moves").over(Window.partitionBy("from_product"))
    return transitions.withColumn("share", F.col("n_moves") / n_outgoing)
