"""Client retention prediction and spend forecasting.

Both models train on point-in-time snapshots: features are computed as of one horizon before the
cutoff, and labels come from client activity between that date and the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_amount
from tillhouse.operators.joins import materialize_and_broadcast_if_small
from tillhouse.sources.folders import checkpointed

# Smoothing priors: days added to a client's history so one or two visits don't inflate the rate.
_VISIT_PRIOR_DAYS = 60
_SPEND_PRIOR_DAYS = 30


def predict_returns(
    sales: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each client's `return_probability` within the horizon, with the `returned` label."""
    training_snapshot, scoring_snapshot = _build_client_snapshots(
        sales.withColumn("cents", F.lit(0)), cutoff, horizon_days
    )
    return scoring_snapshot.select(
        "client_id",
        _fit_return_model(training_snapshot).alias("return_probability"),
        "returned",
    )


def forecast_spend(
    priced_sales: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each client's `predicted_spend` for the horizon, with previous and actual spend.

    The forecast is the client's long-run spend rate times a calibration factor. Clients are
    bucketed by return probability and sales volume. Each bucket's factor is its median ratio of
    actual spend to spend rate, since the median minimizes absolute error.
    """
    training_snapshot, scoring_snapshot = _build_client_snapshots(
        priced_sales, cutoff, horizon_days
    )
    horizon_scale = horizon_days / (F.col("age") + _SPEND_PRIOR_DAYS)
    return_probability = _fit_return_model(training_snapshot)
    features = {
        "pace": F.col("spent") * horizon_scale,
        "chance_class": F.floor(return_probability * 10),
        "volume_class": F.floor(F.log(4.0, 1 + F.col("n_sales") * horizon_scale)),
    }
    bucket_key = ["chance_class", "volume_class"]
    spend_ratio = F.greatest(F.col("spent_next") / F.col("pace"), F.lit(0.0))
    factors = (
        training_snapshot.withColumns(features)
        .filter(F.col("pace") > 0)
        .groupBy(bucket_key)
        .agg(F.percentile_approx(spend_ratio, 0.5).alias("factor"))
    )
    return (
        scoring_snapshot.withColumns(features)
        .join(materialize_and_broadcast_if_small(factors), bucket_key, "left")
        .select(
            "client_id",
            (F.coalesce("factor", return_probability) * F.col("pace") / 100).alias(
                "predicted_spend"
            ),
            to_amount(F.col("spent_last")).alias("previous_spend"),
            to_amount(F.col("spent_next")).alias("actual_spend"),
        )
    )


def _build_client_snapshots(
    priced_sales: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build snapshots for training (one horizon before the cutoff) and scoring (at the cutoff)."""
    daily_sales = priced_sales.groupBy("client_id", "transaction_date").agg(
        F.count("*").alias("n_sales"), F.sum("cents").alias("cents")
    )
    history = daily_sales.filter(F.col("transaction_date") < cutoff)
    training_snapshot = checkpointed(
        _build_snapshot_as_of(history, cutoff - timedelta(horizon_days), horizon_days)
    )
    return training_snapshot, _build_snapshot_as_of(daily_sales, cutoff, horizon_days)


def _build_snapshot_as_of(
    daily_sales: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Compute client features before `as_of_date` and labels for the horizon starting on it."""
    days_ago = F.datediff(F.lit(as_of_date), "transaction_date")
    in_history = days_ago > 0
    in_previous_horizon = days_ago.between(1, horizon_days)
    in_next_horizon = days_ago.between(1 - horizon_days, 0)
    clients = daily_sales.groupBy("client_id").agg(
        F.max(days_ago).alias("age"),
        F.min(F.when(in_history, days_ago)).alias("absence"),
        F.count_if(in_history).alias("n_days"),
        F.count_if(in_previous_horizon).alias("n_days_last"),
        F.sum(F.when(in_history, F.col("n_sales"))).alias("n_sales"),
        F.sum(F.when(in_history, F.col("cents"))).alias("spent"),
        F.sum(F.when(in_previous_horizon, F.col("cents"))).alias("spent_last"),
        F.sum(F.when(in_next_horizon, F.col("cents"))).alias("spent_next"),
        F.bool_or(in_next_horizon).alias("returned"),
    )
    return clients.filter(F.col("age") > 0)


def _fit_return_model(training_snapshot: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over snapshot columns.

    Falls back to the smoothed retention rate unless the training data contains both classes.
    """
    n_clients, n_returned = training_snapshot.agg(
        F.count("*"), F.count_if("returned")
    ).first()
    if n_returned in (0, n_clients):
        return F.lit((n_returned + 1) / (n_clients + 2))

    visit_rate = F.col("n_days") / (F.col("age") - F.col("absence") + _VISIT_PRIOR_DAYS)
    missed_visits = visit_rate * F.col("absence")
    features = [
        F.log("absence"),
        F.sqrt("absence"),
        F.log("age"),
        F.log("n_days"),
        F.log1p("n_days_last"),
        F.log(visit_rate),
        F.sqrt(missed_visits),
    ]
    training_data = training_snapshot.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("returned").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        training_data
    )
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
