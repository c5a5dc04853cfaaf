"""Load and maintenance jobs that run against a snapshot directory.

The snapshot is never modified. Jobs that modify tables work on a copy in the shared scratch space
and return results read back from it, so they act as a dry run of the same steps on a live
warehouse. Jobs that publish a table accept an `output_dir`.
"""

from __future__ import annotations

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import api
from tillhouse.functions.money import total_amount
from tillhouse.functions.text import NameMatching
from tillhouse.operators.joins import filter_by_keys, lookup_join
from tillhouse.plans import pricing, repairs
from tillhouse.plans.clients import ClientSummary, merge_matching_clients
from tillhouse.plans.dimensions import (
    keyed_sales,
    find_new_members,
    with_dimension_id,
    assign_surrogate_ids,
)
from tillhouse.plans.loading import (
    SalesLoader,
    LoadSettings,
    load_pending,
    pending_load,
)
from tillhouse.plans.staging import BY_ROW_NO, stage_rows
from tillhouse.plans.upload import upload_in_turn, upload_rows
from tillhouse.plans.validation import get_invalid_rows, get_valid_rows
from tillhouse.quality.constraints import find_foreign_key_violations
from tillhouse.reports.purchases import (
    denormalize_sales,
    with_catalog_prices,
    build_sales_ledger,
)
from tillhouse.schema import (
    CLIENTS,
    DIMENSION_TABLES,
    FEED_FIELDS,
    MERGED_CLIENTS,
    NAME_DIMENSIONS,
    PRODUCTS,
    REPEATED_ROWS,
    REPRESENTATIVES,
    SALE_KEY,
    SALES,
    STAGING,
    STORES,
    WAREHOUSE_SCHEMAS,
    Dimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources import csv_files
from tillhouse.sources.committed import publish
from tillhouse.sources.folders import checkpointed, new_temp_folder_uri
from tillhouse.sources.tables import Snapshot
from tillhouse.sources.warehouse import DEFAULT_DATABASE, Warehouse, working_copy


def setup_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Set up a database, populate its empty tables, rerun setup and describe the result.

    A named database is retained. Without a name, a temporary one is created and then dropped.
    """
    db_name = database or f"{DEFAULT_DATABASE}_{uuid4().hex}"
    warehouse = api.setup(
        spark, db_name, None if database else new_temp_folder_uri(spark, "warehouse")
    )
    try:
        if empty_tables := [
            table for table in WAREHOUSE_SCHEMAS if not warehouse.file_names(table)
        ]:
            warehouse.fill_from(Snapshot(spark, data_dir), empty_tables)
        return checkpointed(api.setup(spark, db_name).describe())
    finally:
        if not database:
            spark.sql(f"DROP DATABASE `{db_name}` CASCADE")


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan the feed files as a CSV directory, and publish the records and the rejected files."""
    output_dir = output_dir or new_temp_folder_uri(spark, "scan")
    landing_dir = _unpack_feed_files(Snapshot(spark, data_dir))
    scan = publish(csv_files.scan_csv(spark, landing_dir), f"{output_dir}/records")
    publish(csv_files.refused_files(scan), f"{output_dir}/refused_files")
    records = csv_files.get_data_records(scan)
    return records.select(
        csv_files.archived_file_id("file").alias("file_id"), "*"
    ).drop("file")


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows, trimmed and cast to their target types."""
    return get_valid_rows(
        Snapshot(spark, data_dir).feed_rows.drop("upload_id", "received_at")
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the invalid feed rows and return the failing column and reason for each."""
    rejected = get_invalid_rows(Snapshot(spark, data_dir).feed_rows)
    published = publish(rejected, output_dir or new_temp_folder_uri(spark, "rejected"))
    return published.select("row_no", "upload_id", "column_name", "reason", "raw_value")


def stage_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to staging, log invalid and duplicate rows, and return the new rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, STAGING)
    existing_files = warehouse.file_names(STAGING)
    stage_rows(warehouse, snapshot.feed_rows, BY_ROW_NO)
    return warehouse.added_since(STAGING, existing_files)


def price_override(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish staging with manual price overrides applied, and return the old and new prices."""
    snapshot = Snapshot(spark, data_dir)
    staged = snapshot.staging.withColumn("staged_price", F.col("price"))
    repriced = pricing.apply_overrides(staged, snapshot.price_overrides)
    return publish(
        repriced, output_dir or new_temp_folder_uri(spark, "repaired")
    ).select(
        "transaction_id",
        "store_name",
        "product_name",
        "staged_price",
        "price",
        (F.col("price") != F.col("staged_price")).alias("changed"),
    )


def staged_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged products and prices for each existing store."""
    snapshot = Snapshot(spark, data_dir)
    staged = with_dimension_id(snapshot.staging, snapshot.stores, STORES)
    return staged.select("store_id", "product_name", "price").distinct()


def sales_with_unseen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged sale's store, representative and client names with no dimension row."""
    snapshot = Snapshot(spark, data_dir)

    def find_unmatched_names(dimension: Dimension) -> DataFrame:
        unmatched = lookup_join(
            snapshot.staging,
            snapshot.table(dimension.table),
            [dimension.name],
            "left_anti",
        )
        table_name = F.lit(dimension.table).alias("table_name")
        return unmatched.select(
            *SALE_KEY, table_name, F.col(dimension.name).alias("name")
        )

    return reduce(DataFrame.union, map(find_unmatched_names, NAME_DIMENSIONS))


def resolve_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales that match every dimension, with names replaced by surrogate keys."""
    snapshot = Snapshot(spark, data_dir)
    return keyed_sales(snapshot.staging, snapshot)


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert resolved sales not yet in the fact table, and report each as inserted or ignored."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, SALES)
    incoming = keyed_sales(snapshot.staging, snapshot)
    warehouse.insert_new(SALES, incoming, SALE_KEY)
    existing = snapshot.sales.select(*SALE_KEY, F.lit("ignored").alias("action"))
    loaded = warehouse.sales.join(incoming, SALE_KEY, "left_semi")
    return loaded.join(existing, SALE_KEY, "left").fillna({"action": "inserted"})


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new clients in staging with their assigned surrogate keys."""
    snapshot = Snapshot(spark, data_dir)
    return assign_surrogate_ids(
        find_new_members(snapshot.staging, snapshot.clients, CLIENTS),
        CLIENTS,
        snapshot.clients,
    )


def load_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stores, representatives and clients, and return all members with their ids."""
    return _load_name_dimensions(Snapshot(spark, data_dir), *NAME_DIMENSIONS)


def load_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the new stores, and return all stores with their ids."""
    return _load_name_dimensions(Snapshot(spark, data_dir), STORES)


def load_sales_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the new representatives, and return all representatives with their ids."""
    return _load_name_dimensions(Snapshot(spark, data_dir), REPRESENTATIVES)


def load_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the new clients, and return all clients with their ids."""
    return _load_name_dimensions(Snapshot(spark, data_dir), CLIENTS)


def _load_name_dimensions(snapshot: Snapshot, *dimensions: Dimension) -> DataFrame:
    warehouse = working_copy(snapshot, *(dimension.table for dimension in dimensions))
    loader = SalesLoader(warehouse, snapshot.staging)
    run_concurrently(
        snapshot.spark,
        *(partial(loader.add_members, dimension) for dimension in dimensions),
    )

    def get_members(dimension: Dimension) -> DataFrame:
        existing = snapshot.table(dimension.table).withColumn(
            "old_id", F.col(dimension.id)
        )
        join_key = [dimension.id, dimension.name]
        members = warehouse.table(dimension.table).join(existing, join_key, "left")
        return members.select(
            F.lit(dimension.table).alias("table_name"),
            F.col(dimension.name).alias("name"),
            F.col(dimension.id).alias("id"),
            "old_id",
        )

    return reduce(DataFrame.unionByName, map(get_members, dimensions))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert catalog rows for new products at existing stores, and return the inserted rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, STORES.table, PRODUCTS.table)
    SalesLoader(
        warehouse, snapshot.staging, LoadSettings(snapshot.price_overrides)
    ).add_members(PRODUCTS)
    new_products = warehouse.products.join(snapshot.products, "product_id", "left_anti")
    return new_products.select("store_id", "product_name", "product_id", "price")


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending sales that match every dimension, and return the new fact rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, *DIMENSION_TABLES, SALES)
    existing_files = warehouse.file_names(SALES)
    with pending_load(warehouse, snapshot.staging) as loader:
        loader.add_sales()
    return warehouse.added_since(SALES, existing_files)


def upload_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed files into an empty warehouse as one upload, and return its sales."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot)
    api.upload(
        spark,
        warehouse,
        _unpack_feed_files(snapshot),
        LoadSettings(snapshot.price_overrides),
    )
    return build_sales_ledger(warehouse.sales, warehouse)


def upload_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed rows into an empty warehouse as one upload, and return its sales."""
    warehouse = _build_warehouse_from_feed(Snapshot(spark, data_dir))
    return build_sales_ledger(warehouse.sales, warehouse)


def upload_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally into the populated warehouse, and return the new sales."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, *WAREHOUSE_SCHEMAS)
    existing_files = warehouse.file_names(SALES)
    upload_rows(
        warehouse, snapshot.feed_rows, LoadSettings(snapshot.price_overrides), BY_ROW_NO
    )
    return build_sales_ledger(warehouse.added_since(SALES, existing_files), warehouse)


def upload_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the dimension load, rerun, and return row counts at each step."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, *WAREHOUSE_SCHEMAS)
    settings = LoadSettings(snapshot.price_overrides)
    tables = (*DIMENSION_TABLES, SALES)

    initial_counts = warehouse.row_counts(tables, "rows_before")
    with pending_load(warehouse, warehouse.staging, settings) as loader:
        loader.add_dimensions()
    interrupted_counts = warehouse.row_counts(tables, "rows_at_stop")
    load_pending(warehouse, settings)
    final_counts = warehouse.row_counts(tables, "rows_after")
    return initial_counts.join(interrupted_counts, "table_name").join(
        final_counts, "table_name"
    )


def upload_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads into a new warehouse, and return each product's first upload and price."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot)
    upload_in_turn(
        warehouse, snapshot.feed_rows, LoadSettings(snapshot.price_overrides)
    )
    by_product = warehouse.sales.join(
        _get_first_upload_ids(snapshot), SALE_KEY
    ).groupBy("product_id")
    by_product = by_product.agg(
        F.min("upload_id").alias("first_upload_id"), F.count("*").alias("n_sales")
    )
    enriched = by_product.join(warehouse.products, "product_id").join(
        warehouse.stores, "store_id"
    )
    return enriched.select(
        "store_name", "product_name", "first_upload_id", "price", "n_sales"
    )


def upload_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, upload the feed, and run the sorted latest-purchase report on it."""
    warehouse = _build_warehouse_from_feed(Snapshot(spark, data_dir))
    return api.query(spark, warehouse, "get_customers_sort")


def upload_name_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into empty tables, ignoring case and accents in names, and return the sales."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot)
    settings = LoadSettings(name_matching=NameMatching.IGNORE_CASE_AND_ACCENTS)
    with pending_load(warehouse, snapshot.staging, settings) as loader:
        loader.run()
    return build_sales_ledger(warehouse.sales, warehouse)


def star_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish denormalized sales. `own_product` flags products in the selling store's catalog."""
    snapshot = Snapshot(spark, data_dir)
    return publish(
        denormalize_sales(snapshot.sales, snapshot),
        output_dir or new_temp_folder_uri(spark, "wide-sales"),
    )


def export_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all loaded sales to a new directory in the upload format, and read them back."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = output_dir or new_temp_folder_uri(spark, "export")
    sales = denormalize_sales(snapshot.sales, snapshot, "left").withColumnRenamed(
        "catalog_price", "price"
    )
    csv_files.write_sales_csv(sales, output_dir)
    return csv_files.read_sales_csv(spark, output_dir)


def majority_price_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair staging with each product's majority price, and return the changes."""
    staged = Snapshot(spark, data_dir).staging
    return pricing.repair_by_majority(
        staged, output_dir or new_temp_folder_uri(spark, "majority-repair")
    )


def price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the price periods of each product at each store."""
    periods = pricing.build_price_periods(Snapshot(spark, data_dir).staging)
    return publish(periods, output_dir or new_temp_folder_uri(spark, "price-history"))


def catalog_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most frequent staged prices into the catalog, and return the action per row."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, STORES.table, PRODUCTS.table)
    pricing.upsert_catalog_prices(warehouse, snapshot.staging)
    old_prices = snapshot.products.select(
        "product_id", F.col("price").alias("old_price")
    )
    action = (
        F.when(F.col("old_price").isNull(), "inserted")
        .when(F.col("old_price") != F.col("price"), "updated")
        .otherwise("unchanged")
    )
    return warehouse.products.join(old_prices, "product_id", "left").select(
        "store_id",
        "product_name",
        "product_id",
        "old_price",
        "price",
        action.alias("action"),
    )


def client_summary_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a summary of historical sales, then merge in the sales loaded through staging."""
    snapshot = Snapshot(spark, data_dir)
    priced_sales = with_catalog_prices(snapshot.sales, snapshot.products)
    summary = ClientSummary(
        spark, output_dir or new_temp_folder_uri(spark, "client-summary")
    )
    summary.add(priced_sales.join(snapshot.staging, SALE_KEY, "left_anti"), batch=0)
    summary.add(priced_sales.join(snapshot.staging, SALE_KEY, "left_semi"), batch=1)
    return summary.read(since_batch=1)


def merge_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge clients whose names differ only in case or accents, and return the merge survivors."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, CLIENTS.table, SALES)
    merge_matching_clients(warehouse)

    sales_before = snapshot.sales.groupBy(
        F.col("client_id").alias("removed_id")
    ).count()
    merge_stats = (
        warehouse.table(MERGED_CLIENTS)
        .join(sales_before, "removed_id", "left")
        .groupBy(F.col("kept_id").alias("client_id"))
        .agg(F.count("*").alias("n_removed"), F.sum("count").alias("n_moved"))
    )
    sales_after = (
        with_catalog_prices(warehouse.sales, snapshot.products, "left")
        .groupBy("client_id")
        .agg(F.count("*").alias("n_sales"), total_amount("cents").alias("total_spent"))
    )
    surviving_clients = warehouse.clients.join(merge_stats, "client_id")
    return surviving_clients.join(sales_after, "client_id", "left").fillna(0)


def upload_repeat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed files in two uploads, and return the records whose id was already staged."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot)
    median_file_id = (
        snapshot.feed_files.agg(F.percentile_approx("file_id", 0.5)).first()[0] or 0
    )
    for file_filter in (
        F.col("file_id") <= median_file_id,
        F.col("file_id") > median_file_id,
    ):
        landing_dir = new_temp_folder_uri(spark, "inbox")
        csv_files.unpack_archive(snapshot.feed_files.filter(file_filter), landing_dir)
        api.upload(spark, warehouse, landing_dir)
    file_id = csv_files.archived_file_id("upload_id").alias("file_id")
    duplicates = warehouse.table(REPEATED_ROWS)
    return duplicates.select(
        file_id, F.col("row_no").alias("record_no"), *FEED_FIELDS, "changed"
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the feed, replace sales with their resent corrections, and return those sales."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot, *WAREHOUSE_SCHEMAS)
    settings = LoadSettings(snapshot.price_overrides)
    upload_rows(warehouse, snapshot.feed_rows, settings, BY_ROW_NO)
    original_rows = repairs.apply_corrections(warehouse, snapshot.feed_rows, settings)
    ids = original_rows.select(SALE_KEY)
    filter_affected = partial(
        filter_by_keys, keys=ids, how="left_semi", n_keys=ids.count()
    )
    corrected = repairs.find_changed_sales(
        filter_affected(warehouse.staging), original_rows
    )
    prices = corrected.select(*SALE_KEY, F.col("price").alias("staged_price"))
    return build_sales_ledger(filter_affected(warehouse.sales), warehouse).join(
        prices, SALE_KEY
    )


def retract_upload(
    spark: SparkSession, data_dir: str, upload_id: int | None = None
) -> DataFrame:
    """Load all uploads, roll one back, and report each sale as kept, replaced or removed.

    `upload_id` defaults to the upload that introduced the most sales.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot)
    settings = LoadSettings(snapshot.price_overrides)
    upload_in_turn(warehouse, snapshot.feed_rows, settings)
    first_uploads = _get_first_upload_ids(snapshot)
    if upload_id is None:
        upload_counts = first_uploads.groupBy("upload_id").count()
        largest_upload_id = F.min_by(
            "upload_id", F.struct(-F.col("count"), "upload_id")
        )
        target_upload = F.broadcast(
            upload_counts.agg(largest_upload_id.alias("upload_id"))
        )
        # Select the upload and its sales in one query so that they share a scan and a shuffle.
        target_sales = checkpointed(
            first_uploads.join(target_upload, "upload_id", "left_semi")
        )
        upload_id, n_retracted = target_sales.agg(
            F.first("upload_id"), F.count("*")
        ).first()
    else:
        target_sales = checkpointed(
            first_uploads.filter(F.col("upload_id") == upload_id)
        )
        n_retracted = target_sales.count()
    repairs.retract_upload(warehouse, snapshot.feed_rows, upload_id, settings)
    retracted_keys = target_sales.select(SALE_KEY)
    unaffected, replaced = (
        build_sales_ledger(
            filter_by_keys(warehouse.sales, retracted_keys, how, n_retracted), warehouse
        )
        for how in ("left_anti", "left_semi")
    )
    action = F.when(F.col("transaction_date").isNotNull(), "replaced").otherwise(
        "removed"
    )
    affected = retracted_keys.join(replaced, SALE_KEY, "left")
    affected = affected.select(*SALE_KEY, action.alias("action"), *replaced.columns[1:])
    return affected.unionByName(unaffected.withColumn("action", F.lit("kept")))


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the feed, repair and reload its quarantined rows, and return the status of each."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = working_copy(snapshot)
    upload_rows(warehouse, snapshot.feed_rows, arrival=BY_ROW_NO)
    results = repairs.reload_quarantine(warehouse)
    return results.select("row_no", "status", *SALE_KEY, "transaction_date", "price")


def restore_lost_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore missing dimension rows from staging, and publish remaining foreign key violations."""
    warehouse = working_copy(Snapshot(spark, data_dir), *WAREHOUSE_SCHEMAS)
    report = repairs.restore_missing_members(warehouse)
    publish(
        find_foreign_key_violations(warehouse),
        output_dir or new_temp_folder_uri(spark, "still-broken"),
    )
    return report


def _get_first_upload_ids(snapshot: Snapshot) -> DataFrame:
    by_sale = get_valid_rows(snapshot.feed_rows).groupBy(SALE_KEY)
    return by_sale.agg(F.min("upload_id").alias("upload_id"))


def _build_warehouse_from_feed(snapshot: Snapshot) -> Warehouse:
    warehouse = working_copy(snapshot)
    upload_rows(
        warehouse, snapshot.feed_rows, LoadSettings(snapshot.price_overrides), BY_ROW_NO
    )
    return warehouse


def _unpack_feed_files(snapshot: Snapshot) -> str:
    landing_dir = new_temp_folder_uri(snapshot.spark, "inbox")
    csv_files.unpack_archive(snapshot.feed_files, landing_dir)
    return landing_dir
