"""Test that each job with a SQL equivalent returns the same rows as its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from types import NoneType

import pytest

from tests.support import assert_same_rows, collect_rows, run_sql
from tillhouse.analytics import jobs as analytics
from tillhouse.analytics import sql as analytics_sql
from tillhouse.models import jobs as models
from tillhouse.models import sql as models_sql
from tillhouse.plans import jobs as plans
from tillhouse.plans import sql as plans_sql
from tillhouse.quality import jobs as quality
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import jobs as reports
from tillhouse.reports import sql as reports_sql
from tillhouse.streaming import jobs as streaming
from tillhouse.streaming import sql as streaming_sql

STATEMENTS = {
    plans.apply_corrections: plans_sql.CORRECTED_SALES,
    plans.retract_upload: plans_sql.SALES_AFTER_RETRACTION,
    plans.reload_quarantine: plans_sql.RELOADED_ROWS,
    plans.restore_lost_dimensions: plans_sql.MISSING_MEMBERS,
    plans.parse_transactions: plans_sql.PARSED_TRANSACTIONS,
    plans.rejected_rows: plans_sql.REJECTED_ROWS,
    plans.stage_append: plans_sql.APPENDED_TO_STAGING,
    plans.price_override: plans_sql.OVERRIDDEN_PRICES,
    plans.surrogate_keys: plans_sql.NEW_CLIENT_IDS,
    plans.load_name_dimensions: plans_sql.LOADED_NAMES,
    plans.load_products: plans_sql.NEW_PRODUCTS,
    plans.load_transactions: plans_sql.NEW_SALES,
    plans.upload_incremental: plans_sql.INCREMENTAL_UPLOAD,
    plans.upload_restart: plans_sql.RESTART_ROW_COUNTS,
    plans.upload_replay: plans_sql.REPLAYED_CATALOG,
    plans.upload_then_report: plans_sql.REPORT_AFTER_UPLOAD,
    plans.upload_name_insensitive: plans_sql.SALES_WITH_CANONICAL_NAMES,
    plans.star_join: plans_sql.WIDE_SALES,
    plans.export_sales_csv: plans_sql.EXPORTED_SALES,
    plans.majority_price_repair: plans_sql.MAJORITY_PRICE_CHANGES,
    plans.price_history: plans_sql.PRICE_PERIODS,
    plans.catalog_price_upsert: plans_sql.UPSERTED_CATALOG,
    plans.client_summary_merge: plans_sql.MERGED_CLIENT_SUMMARY,
    plans.merge_duplicate_clients: plans_sql.MERGED_CLIENTS,
    plans.staged_catalog_entries: plans_sql.STAGED_CATALOG_ENTRIES,
    plans.sales_with_unseen_names: plans_sql.UNSEEN_NAMES,
    plans.resolve_keys: plans_sql.KEYED_SALES,
    plans.insert_ignore: plans_sql.SALES_WITH_LOAD_ACTION,
    plans.load_stores: plans_sql.LOADED_STORES,
    plans.load_sales_representatives: plans_sql.LOADED_REPRESENTATIVES,
    plans.load_clients: plans_sql.LOADED_CLIENTS,
    plans.upload_feed: plans_sql.UPLOADED_FEED,
    reports.get_customers: reports_sql.LAST_DAY_BUYERS,
    reports.get_customers_sort: reports_sql.RANKED_LATEST_BUYERS,
    reports.get_customers_sort_optim: reports_sql.RANKED_LATEST_PRICED_BUYERS,
    reports.get_customers_sort_ties: reports_sql.RANKED_LAST_DAY_BUYERS,
    reports.run_query: reports_sql.REQUEST_RESULTS,
    reports.report_all_pairs: reports_sql.ALL_PAIRS_REPORT,
    reports.get_customers_name_insensitive: reports_sql.LATEST_BUYERS_IGNORING_CASE,
    reports.client_total_spent: reports_sql.CLIENT_TOTALS,
    reports.latest_per_client_store: reports_sql.LAST_VISIT_DETAILS,
    reports.recency_rank: reports_sql.RECENCY_RANKS,
    reports.report_by_month_end: reports_sql.AUDIENCE_BY_MONTH_END,
    reports.product_buyers_at_store: reports_sql.PRODUCT_BUYERS,
    reports.ambiguous_latest_purchases: reports_sql.AMBIGUOUS_LAST_VISITS,
    reports.top_clients_per_store: reports_sql.TOP_CLIENTS,
    reports.product_sales_at_store: reports_sql.PRODUCT_SALES_AT_STORE,
    reports.sales_with_prices: reports_sql.SALES_WITH_PRICES,
    reports.sales_with_client_totals: reports_sql.SALES_WITH_CLIENT_TOTALS,
    reports.latest_sales_with_client_totals: reports_sql.LATEST_SALES_WITH_CLIENT_TOTALS,
    reports.spend_ranking: reports_sql.SPEND_RANKING,
    reports.last_visit_date: reports_sql.LAST_VISIT_DATES,
    reports.last_day_sales: reports_sql.LAST_DAY_SALES,
    quality.check_columns: quality_sql.VIOLATION_COUNTS,
    quality.check_unique: quality_sql.DUPLICATE_IDS,
    quality.check_foreign_keys: quality_sql.FOREIGN_KEY_VIOLATIONS,
    quality.price_conflicts: quality_sql.PRICE_CONFLICTS,
    quality.majority_price: quality_sql.MAJORITY_PRICES,
    quality.name_match: quality_sql.NAME_COLLISIONS,
    quality.upload_audit: quality_sql.UPLOAD_AUDIT,
    quality.dropped_corrections: quality_sql.UNAPPLIED_CORRECTIONS,
    quality.staging_reconciliation: quality_sql.STAGING_STATUS,
    quality.legacy_load_losses: quality_sql.LEGACY_DROPPED_SALES,
    quality.price_paid_vs_catalog: quality_sql.PAID_VS_CATALOG,
    quality.padded_fields: quality_sql.PADDED_FIELDS,
    quality.date_readings: quality_sql.DATE_PROFILE,
    quality.price_readings: quality_sql.PRICE_PROFILE,
    analytics.revenue_rollup: analytics_sql.REVENUE_CUBE,
    analytics.daily_store_revenue: analytics_sql.DAILY_REVENUE,
    analytics.representative_ranking: analytics_sql.REPRESENTATIVE_RANKS,
    analytics.home_stores: analytics_sql.HOME_STORES,
    analytics.cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.client_rfm_scores: analytics_sql.RFM_SCORES,
    analytics.product_switching: analytics_sql.PRODUCT_TRANSITIONS,
    analytics.basket_pairs: analytics_sql.BASKET_PAIRS,
    models.price_elasticity: models_sql.PRICE_ELASTICITIES,
    streaming.stream_stage_rows: streaming_sql.STAGED_ROWS_SQL,
    streaming.stream_daily_takings: streaming_sql.DAILY_REVENUE_SQL,
    streaming.stream_report_changes: streaming_sql.AUDIENCE_CHANGES_SQL,
    streaming.stream_feed_health: streaming_sql.FEED_HEALTH_SQL,
    streaming.stream_live_report: streaming_sql.LIVE_REPORT_SQL,
    streaming.stream_client_spells: streaming_sql.CLIENT_SESSIONS_SQL,
    streaming.stream_price_alerts: streaming_sql.PRICE_ALERTS_SQL,
}
ORDERED_JOBS = {
    plans.upload_then_report,
    reports.get_customers_sort,
    reports.get_customers_sort_optim,
    reports.get_customers_sort_ties,
    reports.get_customers_name_insensitive,
    reports.client_total_spent,
    reports.spend_ranking,
}
PYTHON_TYPES = {
    "string": str,
    "int": int,
    "bigint": int,
    "double": float,
    "decimal": Decimal,
    "boolean": bool,
    "date": date,
    "timestamp_ntz": datetime,
}
SNAPSHOTS = ("sample", "odd", "empty")


def compare(spark, job, data_dir):
    columns, expected = run_sql(data_dir, STATEMENTS[job])
    result_df = job(spark, data_dir)
    assert result_df.columns == columns
    for (name, dtype), values in zip(result_df.dtypes, zip(*expected)):
        assert set(map(type, values)) <= {
            PYTHON_TYPES[dtype.partition("(")[0]],
            NoneType,
        }, name
    if job in ORDERED_JOBS:
        assert collect_rows(result_df) == expected
    else:
        assert_same_rows(result_df, expected)
    return expected


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_spark, sample_dir, odd_dir, empty_dir):
    """Run the selected comparisons concurrently, since small jobs leave most cores idle."""
    setups = {
        "sample": (spark, sample_dir),
        "odd": (spread_spark, odd_dir),
        "empty": (spark, empty_dir),
    }
    items = request.session.items
    selected_cases = (
        item.callspec.params for item in items if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in selected_cases:
        session, data_dir = setups[case["snapshot"]]
        job = case["job"]
        futures[job, case["snapshot"]] = pool.submit(compare, session, job, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_query(comparisons, job, snapshot):
    expected = comparisons[job, snapshot].result()
    assert expected or snapshot == "empty"
