"""Score staged sales for price anomalies that suggest data entry errors or abuse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.grouping import mode_per_key
from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.sources.folders import checkpointed

_STORE_PRODUCT_KEY = ["store_name", "product_name"]
_REPRESENTATIVE_KEY = ["sales_representative_name"]
_PERIOD_DAYS = 14
_MIN_TOLERANCE = 0.02
# Pseudo-count of sales that smooths low-volume representatives' rates toward the chain average.
_PRIOR_SALES = 100


def score_prices(staged_sales: DataFrame) -> DataFrame:
    """Return every staged sale with its `expected_price`, an anomaly `score` and a `finding`.

    The score is 0 at the expected price. It increases with the relative deviation from that
    price, scaled by a tolerance (the 90th percentile deviation of comparable sales), and with
    `rep_lift`, the representative's anomaly rate relative to the chain's. The finding is the
    likely anomaly type, or null if the price is within tolerance.
    """
    sales = checkpointed(_with_expected_price(staged_sales))
    p90_deviation = F.percentile_approx(F.round("deviation", 2), 0.9)
    tolerances = sales.groupBy("basis").agg(
        F.greatest(p90_deviation, F.lit(_MIN_TOLERANCE))
    )
    tolerance = F.lit(_MIN_TOLERANCE)
    for basis, basis_tolerance in tolerances.collect():
        tolerance = F.when(F.col("basis") == basis, basis_tolerance).otherwise(
            tolerance
        )
    sales = sales.withColumn("excess", F.col("deviation") / tolerance)

    is_anomaly = F.col("excess") > 1
    chain_rate = sales.agg((F.count_if(is_anomaly) + 1) / (F.count("*") + 1)).scalar()
    lifts = sales.groupBy(_REPRESENTATIVE_KEY).agg(
        F.count_if(is_anomaly).alias("off"), F.count("*").alias("n")
    )
    lift = (F.col("off") / chain_rate + _PRIOR_SALES) / (F.col("n") + _PRIOR_SALES)
    lifts = lifts.select(*_REPRESENTATIVE_KEY, lift.alias("rep_lift"))
    return lookup_join(
        sales, materialize_and_broadcast_if_small(lifts), _REPRESENTATIVE_KEY
    ).select(
        "transaction_id",
        "transaction_date",
        *_STORE_PRODUCT_KEY,
        *_REPRESENTATIVE_KEY,
        "price",
        "expected_price",
        "basis",
        "rep_lift",
        F.log1p(F.col("excess") * F.col("rep_lift")).alias("score"),
        F.when(is_anomaly, _classify_anomaly()).alias("finding"),
    )


def _with_expected_price(staged_sales: DataFrame) -> DataFrame:
    """Add the `expected_price`, the `basis` used to derive it, and the relative `deviation`.

    A price is established if it is the unique mode and occurs at least twice. The basis is
    "period" if the store has an established price near the sale date, otherwise "store" if it has
    one overall, otherwise "chain". Neighbouring periods are included so that a real price change
    is not flagged as an anomaly.
    """
    sales = staged_sales.withColumn(
        "period", F.floor(F.unix_date("transaction_date") / _PERIOD_DAYS)
    )
    is_established = (F.col("n_votes") > 1) & ~F.col("tied")

    period_window = (
        Window.partitionBy(_STORE_PRODUCT_KEY).orderBy("period").rowsBetween(-2, 2)
    )
    nearby_prices = F.collect_list(F.when(is_established, F.col("price"))).over(
        period_window
    )
    period_prices = mode_per_key(sales, [*_STORE_PRODUCT_KEY, "period"], "price")
    period_prices = period_prices.select(
        *_STORE_PRODUCT_KEY, "period", nearby_prices.alias("nearby")
    )
    store_prices = mode_per_key(sales, _STORE_PRODUCT_KEY, "price").filter(
        is_established
    )
    store_prices = store_prices.select(
        *_STORE_PRODUCT_KEY, F.col("price").alias("store")
    )
    chain_prices = mode_per_key(sales, ["product_name"], "price")
    chain_prices = chain_prices.select("product_name", F.col("price").alias("chain"))
    reference_prices = period_prices.join(
        store_prices, _STORE_PRODUCT_KEY, "left"
    ).join(chain_prices, "product_name")

    price = F.col("price")
    expected_price = F.col("expected_price")
    closest_price = F.array_min(
        F.transform(
            "nearby",
            lambda candidate: F.struct(
                F.abs(candidate - price), candidate.alias("price")
            ),
        )
    )["price"]
    basis = F.when(F.size("nearby") > 0, "period").when(
        F.col("store").isNotNull(), "store"
    )
    return (
        lookup_join(
            sales,
            materialize_and_broadcast_if_small(reference_prices),
            [*_STORE_PRODUCT_KEY, "period"],
        )
        .withColumn("expected_price", F.coalesce(closest_price, "store", "chain"))
        .select(
            *staged_sales.drop("client_name").columns,
            expected_price,
            basis.otherwise("chain").alias("basis"),
            (
                F.abs(price - expected_price)
                / F.greatest(F.abs(expected_price), F.lit(1.0))
            ).alias("deviation"),
        )
    )


def _classify_anomaly() -> Column:
    ratio = F.try_divide(F.col("price").cast("double"), "expected_price")
    return (
        F.when(F.col("price") == 0, "given_away")
        .when(ratio < 0, "wrong_sign")
        .when((ratio > 5) | (ratio < 0.2), "misplaced_point")
        .when(F.col("price") < F.col("expected_price"), "discount")
        .otherwise("overcharge")
    )
