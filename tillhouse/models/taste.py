"""Client preference models: next-product prediction, recommendations and segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.reports.purchases import RECENCY_ORDER
from tillhouse.sources.folders import checkpointed

_HALF_LIVES_IN_DAYS = (30, 120, 480, 1920)
_BACKTEST_DAYS = 90
# Pseudo-count of clients that smooths the rankings of small cohorts toward overall popularity.
_PRIOR_CLIENTS = 10


def predict_next_product(priced_sales: DataFrame, cutoff: date) -> DataFrame:
    """Return each client's `predicted_product` and the `actual_product` of their next sale.

    Products are scored by the client's purchase counts with exponential time decay. The half-life
    is tuned by backtesting on the last months before the cutoff, using only earlier sales.
    """
    history = priced_sales.filter(F.col("transaction_date") < cutoff)
    backtest_cutoff = cutoff - timedelta(_BACKTEST_DAYS)
    backtest_predictions = _get_favourite_products(
        history, backtest_cutoff, _HALF_LIVES_IN_DAYS
    )
    hits = (
        backtest_predictions.join(
            _get_next_products(history, backtest_cutoff), "client_id"
        )
        .agg(
            *(
                F.count_if(F.col(column) == F.col("actual_product"))
                for column in backtest_predictions.columns[1:]
            )
        )
        .first()
    )
    _, best_half_life = max(zip(hits, _HALF_LIVES_IN_DAYS))
    predictions = _get_favourite_products(history, cutoff, [best_half_life]).toDF(
        "client_id", "predicted_product"
    )
    return predictions.join(
        _get_next_products(priced_sales, cutoff), "client_id", "left"
    )


def _get_favourite_products(
    priced_sales: DataFrame, as_of_date: date, half_lives: Sequence[int]
) -> DataFrame:
    """Return each client's top-scoring product as `pick_<half-life>`. Popularity breaks ties."""
    history = priced_sales.filter(F.col("transaction_date") < as_of_date)
    days_ago = F.datediff(F.lit(as_of_date), "transaction_date")
    # Integer sums are order-independent, so near-ties resolve deterministically across runs.
    scores = history.groupBy("client_id", "product_name").agg(
        *(
            F.sum(F.ceil(1e6 * F.pow(0.5, days_ago / h))).alias(f"votes_{h}")
            for h in half_lives
        )
    )
    popularity = materialize_and_broadcast_if_small(
        history.groupBy("product_name").agg(F.count("*").alias("popularity"))
    )

    def get_top_product(half_life: int) -> Column:
        sort_key = F.struct(f"votes_{half_life}", "popularity", "product_name")
        return F.max_by("product_name", sort_key).alias(f"pick_{half_life}")

    return (
        scores.join(popularity, "product_name")
        .groupBy("client_id")
        .agg(*map(get_top_product, half_lives))
    )


def _get_next_products(priced_sales: DataFrame, as_of_date: date) -> DataFrame:
    future_sales_by_client = priced_sales.filter(
        F.col("transaction_date") >= as_of_date
    ).groupBy("client_id")
    return future_sales_by_client.agg(
        F.min_by("product_name", F.struct(*RECENCY_ORDER)).alias("actual_product")
    )


def recommend_products(
    priced_sales: DataFrame, cutoff: date, top_k: int = 3
) -> DataFrame:
    """Recommend `top_k` previously unpurchased products per client, ranked from `position` 1.

    Clients with the same favourite product form a cohort, and products are ranked by their number
    of buyers in it. Rankings are computed once per cohort to avoid pairwise client comparisons.
    """
    history = priced_sales.filter(F.col("transaction_date") < cutoff)
    purchase_counts = history.groupBy("client_id", "product_name").agg(
        F.count("*").alias("n_sales")
    )
    purchase_counts = checkpointed(purchase_counts)
    buyer_counts = materialize_and_broadcast_if_small(
        purchase_counts.groupBy("product_name").agg(F.count("*").alias("n_buyers"))
    )
    # Break ties in favour of the rarer product, which is more informative about the client.
    sort_key = F.struct("n_sales", -F.col("n_buyers"), "product_name")
    clients = checkpointed(
        purchase_counts.join(buyer_counts, "product_name")
        .groupBy("client_id")
        .agg(
            F.max_by("product_name", sort_key).alias("favourite"),
            F.collect_list("product_name").alias("bought"),
        )
    )

    prior = _PRIOR_CLIENTS * F.col("n_buyers") / max(clients.count(), 1)
    rankings = (
        clients.select("favourite", F.explode("bought").alias("product_name"))
        .groupBy("favourite", "product_name")
        .agg(F.count("*").alias("n_alike"))
        .join(buyer_counts, "product_name")
        .groupBy("favourite")
        .agg(_collect_ranked_products(F.col("n_alike") + prior).alias("ranking"))
    )
    popularity_ranking = buyer_counts.agg(
        _collect_ranked_products(F.col("n_buyers"))
    ).scalar()
    rankings = rankings.withColumn(
        "ranking", F.array_union("ranking", popularity_ranking)
    )

    top_products = F.slice(F.array_except("ranking", "bought"), 1, top_k)
    recommendations = lookup_join(clients, rankings, ["favourite"]).select(
        "client_id", F.posexplode(top_products)
    )
    return recommendations.select(
        "client_id",
        (F.col("pos") + 1).alias("position"),
        F.col("col").alias("product_name"),
    )


def _collect_ranked_products(score: Column) -> Column:
    """Aggregate product names into an array sorted by descending `score`."""
    return F.sort_array(F.collect_list(F.struct(-score, "product_name")))[
        "product_name"
    ]


def segment_clients(
    priced_sales: DataFrame, n_segments: int = 6, min_sales: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster regular clients by product mix with k-means; return `n_sales`, `mix` and `segment`.

    The mix maps each product name to its share of the client's sales.
    """
    n_sales = F.sum(F.count("*")).over(Window.partitionBy("client_id"))
    shares = priced_sales.groupBy("client_id", "product_name").agg(
        n_sales.alias("n_sales"), (F.count("*") / n_sales).alias("share")
    )
    product_mixes = checkpointed(
        shares.filter(F.col("n_sales") >= min_sales)
        .groupBy("client_id", "n_sales")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("product_name", "share"))).alias(
                "mix"
            )
        )
    )
    product_names = (
        product_mixes.select(F.explode("mix"))
        .agg(F.sort_array(F.collect_set("key")))
        .first()[0]
    )
    if not product_names:
        return product_mixes.withColumn("segment", F.lit(0))

    dense_shares = F.transform(
        F.lit(product_names), lambda name: F.coalesce(F.col("mix")[name], F.lit(0.0))
    )
    client_features = product_mixes.withColumn(
        "features", array_to_vector(dense_shares)
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=50, predictionCol="segment").fit(
        client_features
    )
    return model.transform(client_features).drop("features")


def compute_segment_centroids(segments: DataFrame) -> DataFrame:
    """Compute each product's mean `share` per segment, omitting products the segment never buys."""
    segment_sizes = segments.groupBy("segment").agg(F.count("*").alias("n_clients"))
    shares = segments.select("segment", F.explode("mix").alias("product_name", "share"))
    share_totals = shares.groupBy("segment", "product_name").agg(
        F.sum("share").alias("share")
    )
    return share_totals.join(segment_sizes, "segment").withColumn(
        "share", F.col("share") / F.col("n_clients")
    )
