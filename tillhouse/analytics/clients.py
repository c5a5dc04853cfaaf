"""Home store inference for clients and representatives, cohort retention and RFM scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import sale_month
from tillhouse.functions.money import to_amount
from tillhouse.sources.folders import checkpointed

_N_SCORE_LEVELS = 5
_VALUES_PER_BUCKET = 10_000


def infer_home_stores(sales: DataFrame) -> DataFrame:
    """Return each client's and representative's most frequent store, breaking ties by lowest ID."""
    role_columns = [
        F.col("client_id").alias("client"),
        F.col("sales_repr_id").alias("representative"),
    ]
    person_sales = sales.unpivot("store_id", role_columns, "role", "person_id")
    store_counts = person_sales.groupBy("role", "person_id", "store_id").agg(
        F.count("*").alias("n")
    )
    return store_counts.groupBy("role", "person_id").agg(
        F.min_by("store_id", F.struct(-F.col("n"), "store_id")).alias("store_id"),
        F.max("n").alias("n_home"),
        F.sum("n").alias("n_sales"),
        F.count("*").alias("n_stores"),
    )


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Compute monthly client retention, with cohorts defined by the month of first purchase."""
    client_months = sales.select("client_id", sale_month()).distinct()
    first_month = F.min("month").over(Window.partitionBy("client_id"))
    cohorts = client_months.withColumn("cohort_month", first_month)
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_counts = cohorts.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("n_active")
    )
    # Every client is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("n_active") / cohort_size}
    )


def rfm_scores(priced_sales: DataFrame) -> DataFrame:
    """Score each client's recency, frequency and spend from 1 to 5.

    Scores are quintiles based on the share of clients with a strictly worse value, so ties get
    the same score. To avoid a global sort of clients, the exact score thresholds are computed
    first and each client is compared against them.
    """
    client_metrics = checkpointed(
        priced_sales.groupBy("client_id").agg(
            F.max(F.unix_date("transaction_date")).alias("recency"),
            F.count_distinct("transaction_date").alias("frequency"),
            F.sum("cents").alias("spend"),
        )
    )
    measures = ["recency", "frequency", "spend"]
    scores = dict.fromkeys(measures, F.lit(1))
    for threshold in _compute_score_thresholds(
        client_metrics.unpivot([], measures, "measure", "value")
    ).collect():
        candidate_score = F.when(
            F.col(threshold.measure) >= threshold.lowest_value, threshold.score
        )
        scores[threshold.measure] = F.greatest(
            scores[threshold.measure], candidate_score
        )

    last_day = client_metrics.agg(F.max("recency")).scalar()
    return client_metrics.select(
        "client_id",
        (last_day - F.col("recency")).alias("recency_days"),
        F.col("frequency").alias("n_days"),
        to_amount(F.col("spend")).alias("total_spent"),
        *(score.alias(f"{measure}_score") for measure, score in scores.items()),
    )


def _compute_score_thresholds(measure_values: DataFrame) -> DataFrame:
    """Return the threshold (`lowest_value`) for each `measure` and `score`.

    Cumulative counts are computed over a histogram, first within narrow buckets, then across them.
    """
    histogram = measure_values.groupBy("measure", "value").agg(F.count("*").alias("n"))
    histogram = histogram.withColumn(
        "band", F.floor(F.col("value") / _VALUES_PER_BUCKET)
    )
    measure_window = Window.partitionBy("measure")
    buckets = histogram.groupBy("measure", "band").agg(
        (F.sum(F.sum("n")).over(measure_window.orderBy("band")) - F.sum("n")).alias(
            "in_lower_bands"
        ),
        F.sum(F.sum("n")).over(measure_window).alias("total"),
    )
    n_lower_in_bucket = F.sum("n").over(
        Window.partitionBy("measure", "band").orderBy("value")
    ) - F.col("n")
    quintile_index = F.call_function(
        "div", _N_SCORE_LEVELS * (F.col("in_lower_bands") + n_lower_in_bucket), "total"
    )
    scored_values = histogram.join(buckets, ["measure", "band"]).withColumn(
        "score", quintile_index + 1
    )
    return scored_values.groupBy("measure", "score").agg(
        F.min("value").alias("lowest_value")
    )
