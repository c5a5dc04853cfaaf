"""Batch processing of report requests.

A request has a `request_id`, a `query_name`, a `store_name` and a `product_name`; nulls fall back
to the defaults. Requests are joined to the sales, so more requests do not cause more scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.reports.latest import (
    DEFAULT_PRODUCT,
    DEFAULT_REPORT,
    DEFAULT_STORE,
    REPORT_COLUMNS,
    REPORTS,
    with_name_and_total,
)
from tillhouse.reports.purchases import CLIENT_STORE_KEY, get_last_visits
from tillhouse.sources.folders import checkpointed
from tillhouse.sources.tables import Tables

_DEFAULTS = {
    "query_name": DEFAULT_REPORT,
    "store_name": DEFAULT_STORE,
    "product_name": DEFAULT_PRODUCT,
}


def run_report_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the rows of each requested report. `total_spent` is null for unranked reports."""
    stores = tables.stores.join(requests.fillna(_DEFAULTS), "store_name", "left_semi")
    # Collect the store ids first so the filter can be pushed down to the scan.
    sales = tables.sales.filter(
        F.col("store_id").isin([row.store_id for row in stores.collect()])
    )
    recent_sales = checkpointed(get_recent_sales(sales, tables.products))
    results = []
    for select_purchases in dict.fromkeys(
        report.purchases for report in REPORTS.values()
    ):
        report_names = [
            name
            for name, report in REPORTS.items()
            if report.purchases is select_purchases
        ]
        matching_requests = requests.fillna(_DEFAULTS).filter(
            F.col("query_name").isin(report_names)
        )
        purchases = select_purchases(recent_sales, tables.products)
        joined = lookup_join(
            purchases.join(stores, "store_id"),
            matching_requests,
            ["store_name", "product_name"],
        )
        results.append(
            joined.select("request_id", "query_name", "client_id", "transaction_date")
        )

    report_df = with_name_and_total(reduce(DataFrame.union, results), tables)
    is_ranked = F.col("query_name").isin(
        [name for name, report in REPORTS.items() if report.ranked]
    )
    total_spent = F.when(is_ranked, F.col("total_spent")).alias("total_spent")
    return report_df.select("request_id", "query_name", *REPORT_COLUMNS, total_spent)


def get_recent_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales on or after the date of the last priced sale per client and store.

    These are the only sales that any report can select.
    """
    priced_sales = sales.join(products, "product_id", "left_semi")
    cutoff_dates = get_last_visits(priced_sales).withColumnRenamed(
        "transaction_date", "since"
    )
    sales_with_cutoff = lookup_join(
        sales.drop("sales_repr_id"), cutoff_dates, CLIENT_STORE_KEY
    )
    return sales_with_cutoff.filter(F.col("transaction_date") >= F.col("since")).drop(
        "since"
    )


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """The requests for something that is not a report, each with an `error` message."""
    invalid_requests = requests.fillna(_DEFAULTS).filter(
        ~F.col("query_name").isin(*REPORTS)
    )
    return invalid_requests.withColumn(
        "error", F.format_string("'%s' is not a report", "query_name")
    )
