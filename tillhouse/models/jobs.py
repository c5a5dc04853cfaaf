"""Jobs that train and apply models on a snapshot folder.

Forecasts are returned alongside the actuals from the cutoff onward, so each run doubles as a
backtest. The default cutoffs hold out the end of 2024; pass today's date for a live forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import demand, loyalty, taste
from tillhouse.models.namesakes import disambiguate_clients
from tillhouse.models.price_anomalies import score_prices
from tillhouse.reports.purchases import with_catalog_prices
from tillhouse.sources.committed import publish
from tillhouse.sources.folders import new_temp_folder_uri
from tillhouse.sources.tables import Snapshot

CLIENT_CUTOFF = date(2024, 10, 1)
DEMAND_CUTOFF = date(2024, 12, 1)


def next_product_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CLIENT_CUTOFF
) -> DataFrame:
    """Predict the product that each client will buy next."""
    snapshot = Snapshot(spark, data_dir)
    return taste.predict_next_product(
        with_catalog_prices(snapshot.sales, snapshot.products), cutoff
    )


def client_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CLIENT_CUTOFF
) -> DataFrame:
    """Predict each client's probability of a repeat purchase within 90 days."""
    return loyalty.predict_returns(Snapshot(spark, data_dir).sales, cutoff)


def client_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CLIENT_CUTOFF
) -> DataFrame:
    """Forecast each client's spend over the next 90 days."""
    snapshot = Snapshot(spark, data_dir)
    return loyalty.forecast_spend(
        with_catalog_prices(snapshot.sales, snapshot.products), cutoff
    )


def client_taste_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster regular clients into six segments by product mix; publish `clients` and `centres`."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = output_dir or new_temp_folder_uri(spark, "segments")
    segments = taste.segment_clients(
        with_catalog_prices(snapshot.sales, snapshot.products)
    )
    published_segments = publish(segments, f"{output_dir}/clients")
    publish(
        taste.compute_segment_centroids(published_segments), f"{output_dir}/centres"
    )
    return published_segments.drop("mix")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CLIENT_CUTOFF
) -> DataFrame:
    """Recommend three previously unpurchased products to each client."""
    snapshot = Snapshot(spark, data_dir)
    return taste.recommend_products(
        with_catalog_prices(snapshot.sales, snapshot.products), cutoff
    )


def store_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEMAND_CUTOFF
) -> DataFrame:
    """Forecast each store's daily sales count for the next four weeks."""
    return demand.forecast_daily_sales(Snapshot(spark, data_dir).sales, cutoff)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how each product's share of sales responds to within-store price changes."""
    return demand.estimate_price_elasticities(Snapshot(spark, data_dir).staging)


def unusual_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged sale for price anomalies that suggest a data entry error or abuse."""
    return score_prices(Snapshot(spark, data_dir).staging)


def split_namesake_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales to the individual people who share a client record."""
    return disambiguate_clients(Snapshot(spark, data_dir))
