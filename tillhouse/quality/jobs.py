"""Data quality and audit jobs that run on a snapshot directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_date, parse_price
from tillhouse.plans import pricing
from tillhouse.plans.validation import get_rule_violations
from tillhouse.quality import audits, constraints, formats, names
from tillhouse.schema import DIMENSIONS, Dimension
from tillhouse.sources.committed import publish
from tillhouse.sources.folders import new_temp_folder_uri
from tillhouse.sources.tables import Snapshot


def check_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all column rule violations in the feed and return their counts by rule."""
    violations = get_rule_violations(Snapshot(spark, data_dir).feed_rows)
    published = publish(
        violations, output_dir or new_temp_folder_uri(spark, "violations")
    )
    return constraints.count_violations(published)


def padded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed fields with leading or trailing whitespace, before and after stripping."""
    return formats.find_padded_fields(Snapshot(spark, data_dir).feed_rows)


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the feed with its row count and parsed date."""
    return formats.profile_field_values(
        Snapshot(spark, data_dir).feed_rows, "transaction_date", parse_date
    )


def price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string in the feed with its row count and parsed price."""
    return formats.profile_field_values(
        Snapshot(spark, data_dir).feed_rows, "price", parse_price
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids across the feed or within one upload."""
    return constraints.find_duplicate_transaction_ids(
        Snapshot(spark, data_dir).feed_rows
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows that reference a missing parent row."""
    return constraints.find_foreign_key_violations(Snapshot(spark, data_dir))


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with conflicting staged prices within one "store" or across the "chain"."""
    staged = Snapshot(spark, data_dir).staging
    store_scoped = staged.withColumn("scope", F.lit("store"))
    chain_scoped = staged.withColumns(
        {"scope": F.lit("chain"), "store_name": F.lit("")}
    )
    return pricing.find_price_conflicts(
        store_scoped.union(chain_scoped), "scope", "store_name", "product_name"
    )


def majority_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent staged price, with its frequency and a tie flag."""
    return pricing.get_majority_prices(Snapshot(spark, data_dir).staging)


def name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows whose names collide when case and accents are ignored."""
    snapshot = Snapshot(spark, data_dir)

    def find_collisions(dimension: Dimension) -> DataFrame:
        return names.find_name_collisions(
            snapshot.table(dimension.table), dimension
        ).select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.id).alias("id"),
            F.col(dimension.name).alias("name"),
            "kept_id",
            "group_size",
        )

    return reduce(DataFrame.union, map(find_collisions, DIMENSIONS))


def client_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients whose names are transitively linked by single-character edits."""
    return names.cluster_by_edit_distance(Snapshot(spark, data_dir).clients)


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of every received file."""
    return audits.audit_files(Snapshot(spark, data_dir).feed_files)


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each upload's rows by their expected staging outcome."""
    snapshot = Snapshot(spark, data_dir)
    return audits.audit_uploads(snapshot.feed_rows, snapshot.staging)


def dropped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that are lost because deduplication keeps the first row per id."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_unapplied_corrections(snapshot.feed_rows, snapshot.staging)


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged sale is in the fact table with the same date and names."""
    return audits.reconcile_staging(Snapshot(spark, data_dir))


def legacy_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending sales that the buggy legacy representative and product lookups would drop."""
    return audits.find_legacy_dropped_sales(Snapshot(spark, data_dir))


def price_paid_vs_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's reported spend with the amount actually paid."""
    return audits.compare_paid_to_catalog(Snapshot(spark, data_dir))
