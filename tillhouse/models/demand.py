"""Store-level demand forecasting and price elasticity estimation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import sale_month
from tillhouse.operators.grouping import mode_per_key
from tillhouse.sources.folders import checkpointed

_ELASTICITY_EPSILON = 1e-6


def forecast_daily_sales(
    sales: DataFrame, cutoff: date, n_days: int = 28, half_life_days: int = 28
) -> DataFrame:
    """Return each store's `predicted_sales` and `actual_sales` for `n_days` from the cutoff.

    The forecast is the store's level times a chain-wide weekday seasonality factor. The level is
    an exponentially weighted average in which days without sales count as zero.
    """
    store_day_key = ["store_id", "sale_date"]
    counts = sales.groupBy(
        "store_id", F.col("transaction_date").alias("sale_date")
    ).count()
    counts = checkpointed(counts)
    first_sale_dates = counts.groupBy("store_id").agg(
        F.min("sale_date").alias("first_day")
    )
    calendar = F.sequence("first_day", F.lit(cutoff + timedelta(n_days - 1)))
    daily_sales = (
        first_sale_dates.filter(F.col("first_day") < cutoff)
        .select("store_id", F.explode(calendar).alias("sale_date"))
        .join(counts, store_day_key, "left")
        .fillna(0)
        .withColumn("weekday", F.weekday("sale_date"))
    )

    is_before_cutoff = F.col("sale_date") < cutoff
    weekday_averages = (
        daily_sales.filter(is_before_cutoff)
        .groupBy("weekday")
        .agg(F.avg("count").alias("usual"))
    )
    # Weekdays missing from a very short history fall back to the mean of the other weekdays.
    weekday_factor = F.coalesce("usual", weekday_averages.agg(F.avg("usual")).scalar())
    daily_sales = daily_sales.join(weekday_averages, "weekday", "left").withColumn(
        "usual", weekday_factor
    )

    decay = F.when(
        is_before_cutoff,
        F.pow(0.5, F.datediff(F.lit(cutoff), "sale_date") / half_life_days),
    )
    store_window = Window.partitionBy("store_id")
    level = F.try_divide(
        F.sum(decay * F.col("count")).over(store_window),
        F.sum(decay * F.col("usual")).over(store_window),
    )
    predictions = daily_sales.withColumn(
        "predicted_sales", F.coalesce(level * F.col("usual"), F.lit(0.0))
    )
    return predictions.filter(~is_before_cutoff).select(
        *store_day_key, "predicted_sales", F.col("count").alias("actual_sales")
    )


def estimate_price_elasticities(staged_sales: DataFrame) -> DataFrame:
    """Estimate the percent change in each product's share of store sales per 1% price change.

    Each observation is one product, store and month at its modal price. The elasticity is the
    slope of a weighted regression with store fixed effects, so only within-store price changes
    contribute. It is null if there are none.
    """
    paid_sales = staged_sales.filter(F.col("price") > 0).withColumn(
        "month", sale_month()
    )
    observations = mode_per_key(
        paid_sales, ["store_name", "product_name", "month"], "price"
    )
    weight = F.sum("n_rows").over(Window.partitionBy("store_name", "month"))
    observations = observations.withColumn("weight", weight)

    store_product_window = Window.partitionBy("store_name", "product_name")

    def demean(value: Column) -> Column:
        weighted_sum = F.sum(F.col("weight") * value).over(store_product_window)
        return value - weighted_sum / F.sum("weight").over(store_product_window)

    price_varies = F.min("price").over(store_product_window) < F.max("price").over(
        store_product_window
    )
    deviations = observations.withColumns(
        {
            "x": F.when(price_varies, demean(F.log("price"))),
            "y": demean(F.log(F.col("n_rows") / F.col("weight"))),
        }
    )
    weighted_x = F.col("weight") * F.col("x")
    slope = F.try_divide(F.sum(weighted_x * F.col("y")), F.sum(weighted_x * F.col("x")))
    return deviations.groupBy("product_name").agg(
        F.count("*").alias("n_observations"),
        F.when(F.abs(slope) < _ELASTICITY_EPSILON, 0.0)
        .otherwise(slope)
        .alias("elasticity"),
    )
