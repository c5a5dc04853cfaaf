"""Lookalike audience expansion using a random walk on the client-product purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.folders import checkpointed
from tillhouse.sources.tables import Tables


def lookalike_scores(
    tables: Tables,
    store: str,
    product: str,
    n_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute personalised PageRank for all clients, seeded with a product's buyers at a store.

    Each iteration propagates scores from clients to products and back, weighted by sales count in
    both directions. The walk restarts at the seed clients with probability `1 - damping`.

    Edges are partitioned by client and cached, so an iteration shuffles only one value per product.
    A client has at most one edge per catalog row, regardless of purchase volume.
    """
    edges = checkpointed(_build_purchase_edges(tables, store, product))
    n_products = tables.products.count()
    n_seeds = edges.filter("is_seed").select("client_id").distinct().count()

    initial_score = F.col("is_seed").cast("double") / max(n_seeds, 1)
    score_per_sale = (F.sum(F.col("score") * F.col("share")) / F.sum("n_sales")).alias(
        "per_sale"
    )
    incoming_score = F.sum(F.col("per_sale") * F.col("n_sales")).over(
        Window.partitionBy("client_id")
    )
    next_score = damping * incoming_score + (1 - damping) * initial_score

    edges = edges.repartition("client_id").sortWithinPartitions("client_id").persist()
    try:
        scored_edges = edges.withColumn("score", initial_score)
        for _ in range(n_iterations):
            product_scores = checkpointed(
                scored_edges.groupBy("product_id").agg(score_per_sale)
            )
            joined_edges = edges.join(
                broadcast_if_small(product_scores, n_products), "product_id"
            )
            scored_edges = joined_edges.withColumn("score", next_score)
        client_scores = scored_edges.groupBy("client_id", "is_seed").agg(
            F.max("score").alias("score")
        )
        return checkpointed(client_scores)
    finally:
        edges.unpersist()


def _build_purchase_edges(tables: Tables, store: str, product: str) -> DataFrame:
    """Build client-product edges with `n_sales`, `share` of the client's sales, and `is_seed`."""
    sales = tables.sales.join(tables.products.drop("store_id"), "product_id")
    sales = sales.join(tables.stores, "store_id", "left")
    is_seed_sale = F.col("store_name").eqNullSafe(store) & (
        F.col("product_name") == product
    )
    client_window = Window.partitionBy("client_id")
    return sales.groupBy("client_id", "product_id").agg(
        F.count("*").alias("n_sales"),
        (F.count("*") / F.sum(F.count("*")).over(client_window)).alias("share"),
        F.bool_or(F.bool_or(is_seed_sale)).over(client_window).alias("is_seed"),
    )
