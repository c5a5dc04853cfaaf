"""Audits and reconciliation for received files, uploads and staged rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.functions.money import to_cents, total_amount
from tillhouse.operators.grouping import find_duplicate_keys
from tillhouse.operators.joins import lookup_join, materialize_and_broadcast_if_small
from tillhouse.plans.validation import parse_transaction_id, get_valid_rows
from tillhouse.reports.purchases import denormalize_sales, with_catalog_prices
from tillhouse.schema import FEED_FIELDS, NAME_FIELDS, SALE_KEY
from tillhouse.sources.folders import checkpointed
from tillhouse.sources.tables import Tables


def audit_files(archive: DataFrame) -> DataFrame:
    """Report each received file's status, record counts and the file it duplicates, if any.

    A record is ragged if its field count differs from the header's. Duplicate files are detected
    by SHA-256 digest to avoid shuffling file contents.
    """
    headers = archive.withColumn(
        "names", csv_text.column_names(csv_text.first_record("csv_text"))
    )
    files = headers.select(
        "file_id",
        "csv_text",
        (F.col("csv_text") == "").alias("is_empty"),
        F.size("names").alias("width"),
        csv_text.missing_fields(F.col("names")).alias("missing_columns"),
    )
    records = files.select(
        "*",
        F.posexplode_outer(csv_text.split_records("csv_text")).alias(
            "record_no", "record"
        ),
    )
    is_ragged = F.size(csv_text.split_fields(F.col("record"))) != F.col("width")
    record_counts = records.groupBy("file_id", "is_empty", "missing_columns").agg(
        F.count_if(F.col("record_no") > 0).alias("n_records"),
        F.count_if(is_ragged).alias("n_ragged"),
    )

    digests = archive.select("file_id", F.sha2("csv_text", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("original"))
    has_required_columns = F.col("missing_columns") == ""
    status = (
        F.when(F.col("is_empty"), "empty")
        .when(has_required_columns, "ok")
        .otherwise("refused")
    )
    return record_counts.join(
        lookup_join(digests, originals, ["digest"]), "file_id"
    ).select(
        "file_id",
        status.alias("status"),
        "missing_columns",
        F.when(has_required_columns, F.col("n_records")).alias("n_records"),
        F.when(has_required_columns, F.col("n_ragged")).alias("n_ragged"),
        F.nullif("original", "file_id").alias("copy_of"),
    )


def audit_uploads(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Count the rejected, already staged, duplicate and new rows in each upload.

    `first_date` and `last_date` give the date range of the new sales.
    """
    staged_ids = staging.select(*SALE_KEY, F.lit(True).alias("staged"))
    valid_rows = get_valid_rows(raw).select(
        *SALE_KEY, "upload_id", "row_no", "transaction_date"
    )
    flagged_rows = checkpointed(lookup_join(valid_rows, staged_ids, SALE_KEY, "left"))
    valid_counts = flagged_rows.groupBy("upload_id").agg(
        F.count("*").alias("n_valid"), F.count("staged").alias("n_staged")
    )
    first_row_aggs = (
        F.min_by(name, "row_no").alias(name)
        for name in ("upload_id", "transaction_date")
    )
    new_sale_stats = (
        flagged_rows.filter(F.isnull("staged"))
        .groupBy(SALE_KEY)
        .agg(*first_row_aggs)
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("n_new"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    total_counts = raw.groupBy("upload_id").agg(F.count("*").alias("n_rows"))
    counts = (
        total_counts.join(valid_counts, "upload_id", "left")
        .join(new_sale_stats, "upload_id", "left")
        .fillna(0)
    )
    return counts.select(
        "upload_id",
        "n_rows",
        (F.col("n_rows") - F.col("n_valid")).alias("n_rejected"),
        "n_staged",
        (F.col("n_valid") - F.col("n_staged") - F.col("n_new")).alias("n_repeated"),
        "n_new",
        "first_date",
        "last_date",
    )


def find_unapplied_corrections(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the fields where a valid raw row differs from the version retained for its id.

    The retained version is the staged row, or else the id's first valid row. Most ids are unique,
    so duplicates are found from the id column alone and only their rows are parsed and compared.
    """
    fields = [field for field in FEED_FIELDS if field not in SALE_KEY]
    raw = raw.select("row_no", parse_transaction_id(), *fields)
    ids = raw.select(SALE_KEY).union(staging.select(SALE_KEY))
    duplicate_ids = materialize_and_broadcast_if_small(
        find_duplicate_keys(ids, SALE_KEY)
    )
    incoming_rows = checkpointed(
        get_valid_rows(
            lookup_join(raw, duplicate_ids, SALE_KEY, "left_semi")
        ).distinct()
    )
    staged_rows = staging.join(duplicate_ids, SALE_KEY, "left_semi")
    # Staged rows take precedence because their `row_no` is null and nulls sort first.
    versions = incoming_rows.unionByName(staged_rows, allowMissingColumns=True)
    retained_rows = versions.groupBy(SALE_KEY).agg(
        F.min(F.struct("row_no", *fields)).alias("kept")
    )
    joined = lookup_join(incoming_rows, retained_rows, SALE_KEY)
    comparisons = [
        F.struct(
            F.lit(field).alias("column_name"),
            *SALE_KEY,
            F.col("kept")[field].cast("string").alias("kept_value"),
            F.col(field).cast("string").alias("dropped_value"),
        )
        for field in fields
    ]
    value_pairs = joined.select("row_no", F.inline(F.array(*comparisons)))
    return value_pairs.filter(F.col("kept_value") != F.col("dropped_value"))


def reconcile_staging(tables: Tables) -> DataFrame:
    """Reconcile staged sales against the fact table, returning a `status` for each.

    The status is "pending" if the sale is not loaded, "unresolved" if a foreign key has no
    dimension row, "different" if its date or a name differs from staging, and otherwise "equal".
    """
    compare_columns = ("transaction_date", *NAME_FIELDS)
    loaded_sales = tables.sales.join(tables.staging, SALE_KEY, "left_semi")
    loaded_values = denormalize_sales(loaded_sales, tables, "left").select(
        *SALE_KEY, F.struct(*compare_columns).alias("loaded")
    )
    status = (
        F.when(F.col("loaded").isNull(), "pending")
        .when(
            reduce(or_, (F.col("loaded")[name].isNull() for name in NAME_FIELDS)),
            "unresolved",
        )
        .when(F.col("loaded") != F.struct(*compare_columns), "different")
        .otherwise("equal")
    )
    joined = tables.staging.join(loaded_values, SALE_KEY, "left")
    return joined.select(*SALE_KEY, "store_name", status.alias("status"))


def find_legacy_dropped_sales(tables: Tables) -> DataFrame:
    """Return the pending sales that the legacy loader would drop because of two known bugs.

    `rep_blocked`: it looks up new representatives in the store dimension, so one who shares a
    store's name is never inserted. `product_blocked`: it looks up products by name alone, so one
    that already exists at another store is never inserted.
    """
    store_names = tables.stores.select("store_name").union(
        tables.staging.select("store_name")
    )
    blocked_reps = (
        store_names.distinct()
        .toDF("sales_representative_name")
        .join(tables.representatives, "sales_representative_name", "left_anti")
        .withColumn("rep_blocked", F.lit(True))
    )
    product_key = ["store_name", "product_name"]
    blocked_products = (
        tables.staging.select(product_key)
        .distinct()
        .join(tables.products, "product_name", "left_semi")
        .join(tables.products.join(tables.stores, "store_id"), product_key, "left_anti")
        .withColumn("product_blocked", F.lit(True))
    )
    flagged = lookup_join(
        tables.staging,
        materialize_and_broadcast_if_small(blocked_reps),
        ["sales_representative_name"],
        "left",
    )
    flagged = lookup_join(
        flagged,
        materialize_and_broadcast_if_small(blocked_products),
        product_key,
        "left",
    ).fillna(False)
    blocked_sales = flagged.filter(F.col("rep_blocked") | F.col("product_blocked"))
    pending_sales = blocked_sales.join(tables.sales, SALE_KEY, "left_anti")
    return pending_sales.select(
        *SALE_KEY, *product_key, "price", "rep_blocked", "product_blocked"
    )


def compare_paid_to_catalog(tables: Tables) -> DataFrame:
    """Compare what each client paid for loaded sales with the catalog prices used in reports."""
    paid_prices = tables.staging.select(
        *SALE_KEY, to_cents(F.col("price")).alias("paid")
    )
    sales = with_catalog_prices(
        tables.sales.join(paid_prices, SALE_KEY), tables.products
    )
    return sales.groupBy("client_id").agg(
        F.count("*").alias("n_sales"),
        F.count_if(F.col("paid") != F.col("cents")).alias("n_different"),
        total_amount("paid").alias("paid_total"),
        total_amount("cents").alias("catalog_total"),
        total_amount(F.col("paid") - F.col("cents")).alias("gap"),
    )
