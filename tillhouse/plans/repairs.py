"""Warehouse repairs: apply corrections, retract uploads, reload rejected rows and restore members.

Parent rows are inserted before sales reference them and deleted only once unreferenced. Repairs
are idempotent: rerunning completes an interrupted repair and is a no-op for a finished one.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strip_text
from tillhouse.operators.grouping import last_per_key, mode_per_key
from tillhouse.operators.joins import (
    KeyHashFilter,
    filter_by_keys,
    lookup_join,
    materialize_and_broadcast_if_small,
    should_prefilter,
)
from tillhouse.plans.loading import SalesLoader, LoadSettings, get_max_referenced_ids
from tillhouse.plans.staging import (
    BY_ROW_NO,
    BY_UPLOAD,
    get_first_valid_rows,
    prefilter_by_transaction_ids,
)
from tillhouse.plans.upload import upload_rows
from tillhouse.plans.validation import (
    validate_rows,
    parse_transaction_id,
    get_valid_rows,
)
from tillhouse.schema import (
    CLIENTS,
    DIMENSIONS,
    FEED_FIELDS,
    NAME_DIMENSIONS,
    PRODUCTS,
    REJECTED_ROWS,
    SALE_KEY,
    SALES,
    STAGING,
    STORES,
    Dimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import checkpointed, temporary_table
from tillhouse.sources.warehouse import Warehouse

# Rules for normalizing alternative date and price formats: (field, pattern, replacement).
_REPAIR_RULES = (
    ("transaction_date", r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
    ("transaction_date", r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
    ("transaction_date", r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ T].*", "$1"),
    ("price", r"\A\$", ""),
    ("price", r",([0-9]{2})\z", ".$1"),
)


def find_changed_sales(sales: DataFrame, staging: DataFrame) -> DataFrame:
    """Return typed sales that differ from their staged row, with that row as a `staged` struct."""
    sale = F.struct(*FEED_FIELDS)
    joined = sales.join(staging.select(*SALE_KEY, sale.alias("staged")), SALE_KEY)
    return joined.filter(sale != F.col("staged")).select(*FEED_FIELDS, "staged")


def _sale_digest() -> Column:
    """Return the first 128 bits of a typed sale's SHA-256. Length prefixes delimit the fields."""
    string_columns = [F.col(field).cast("string") for field in FEED_FIELDS]
    serialized = F.concat_ws(
        "|",
        *(
            part
            for column in string_columns
            for part in (F.octet_length(column), column)
        ),
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32)).alias("digest")


def _build_changed_id_filter(sales: DataFrame, staging: DataFrame) -> KeyHashFilter:
    """Build a hash filter for the ids of typed sales that have no identical row in staging."""
    if not should_prefilter(staging):
        return KeyHashFilter(SALE_KEY)
    incoming_hashes = sales.select(
        _sale_digest(), F.xxhash64(*SALE_KEY).alias("id_hash")
    )
    unmatched = incoming_hashes.join(
        staging.select(_sale_digest()), "digest", "left_anti"
    )
    return KeyHashFilter.of_hashes(SALE_KEY, unmatched.select("id_hash").distinct())


def apply_corrections(
    warehouse: Warehouse, raw: DataFrame, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Update staged and loaded sales from the valid row with the highest `row_no` per id.

    Returns the previous staged version of each changed sale. Staging is updated last because it is
    used to detect which corrections are still pending.
    """
    staged = prefilter_by_transaction_ids(raw, warehouse.staging)
    changed_id_filter = _build_changed_id_filter(get_valid_rows(raw), staged)
    candidates = get_valid_rows(
        changed_id_filter.caught(
            raw.withColumn("transaction_id", parse_transaction_id())
        )
    )
    latest_rows = last_per_key(candidates, SALE_KEY, BY_ROW_NO)
    with temporary_table(
        find_changed_sales(latest_rows, changed_id_filter.caught(staged))
    ) as changes:
        corrections = changes.drop("staged")
        ids = changes.select(SALE_KEY)
        if n_ids := ids.count():
            loader = SalesLoader(
                warehouse,
                corrections,
                settings,
                ids_in_use=get_max_referenced_ids(warehouse),
            )
            loader.add_dimensions()
            outdated_facts = filter_by_keys(warehouse.sales, ids, "left_semi", n_ids)
            corrected_facts = loader.keyed_sales().join(
                outdated_facts, SALE_KEY, "semi"
            )
            for table, corrected in (SALES, corrected_facts), (STAGING, corrections):
                unchanged = filter_by_keys(
                    warehouse.table(table), ids, "left_anti", n_ids
                )
                warehouse.replace(table, unchanged.unionByName(corrected))
        return checkpointed(changes.select("staged.*"))


def retract_upload(
    warehouse: Warehouse,
    raw: DataFrame,
    upload_id: int | str,
    settings: LoadSettings = LoadSettings(),
) -> None:
    """Roll back one upload in a warehouse that was loaded from the uploads in `raw`.

    Each of its sales falls back to the next valid row or is deleted. Prices are recomputed from the
    remaining uploads. Dimension members without sales are deleted; the rest keep their ids.
    """
    if raw.filter(F.col("upload_id") == upload_id).isEmpty():
        return
    remaining_rows = raw.filter(F.col("upload_id") != upload_id)
    with temporary_table(
        get_first_valid_rows(remaining_rows, BY_UPLOAD)
    ) as deduplicated:
        loader = SalesLoader(warehouse, deduplicated, settings, ["upload_id"])
        loader.add_dimensions()
        warehouse.replace(STAGING, deduplicated)
        warehouse.replace(SALES, loader.keyed_sales())
        catalog = warehouse.products
        repriced_products = loader.unseen(PRODUCTS, catalog.limit(0))
        product_key = [*PRODUCTS.scope, PRODUCTS.name]
        warehouse.replace(
            PRODUCTS.table, repriced_products.join(catalog.drop("price"), product_key)
        )
        client_ids = warehouse.sales.select(CLIENTS.id).distinct()
        for dimension in NAME_DIMENSIONS:
            referenced_ids = (
                client_ids if dimension is CLIENTS else loader.staff_ids(dimension)
            )
            members = warehouse.table(dimension.table)
            warehouse.replace(
                dimension.table, members.join(referenced_ids, dimension.id, "semi")
            )


def reload_quarantine(
    warehouse: Warehouse, settings: LoadSettings = LoadSettings()
) -> DataFrame:
    """Reload rejected rows that become valid after normalizing date and price formats.

    Returns every rejected row, typed if it is now valid, with its `status`: `invalid`, `repeated`
    or `loaded`. All rows stay in quarantine as an audit trail of what was received.
    """
    warehouse.create_tables(REJECTED_ROWS)
    rejected = (
        warehouse.table(REJECTED_ROWS).select(*BY_UPLOAD, *FEED_FIELDS).distinct()
    )
    normalized = rejected.withColumns(
        {field: strip_text(field) for field in FEED_FIELDS}
    )
    for field, pattern, replacement in _REPAIR_RULES:
        normalized = normalized.withColumn(
            field, F.regexp_replace(field, pattern, replacement)
        )
    with temporary_table(validate_rows(normalized)) as validated:
        recovered = validated.filter("is_valid").select(*BY_UPLOAD, *FEED_FIELDS)
        existing_sales = prefilter_by_transaction_ids(recovered, warehouse.sales)
        new_sales = get_first_valid_rows(recovered, BY_ROW_NO).join(
            existing_sales, SALE_KEY, "anti"
        )
        loaded_statuses = new_sales.select(*BY_UPLOAD, F.lit("loaded").alias("status"))
        status = F.coalesce(
            "status", F.when(F.col("is_valid"), "repeated").otherwise("invalid")
        )
        sale = F.when(F.col("is_valid"), F.col("sale")).alias("sale")
        with_status = validated.join(loaded_statuses, list(BY_UPLOAD), "left")
        results = checkpointed(
            with_status.select(*BY_UPLOAD, status.alias("status"), sale)
        )
        upload_rows(warehouse, recovered, settings, BY_ROW_NO)
    return results.select(*BY_UPLOAD, "status", "sale.*")


def restore_missing_members(warehouse: Warehouse) -> DataFrame:
    """Rebuild the dimension rows for orphaned foreign keys from the matching staged sales.

    Returns each missing `id` with its most frequent staged values, `n_sales` and a `status`:
    `no_evidence`, `name_taken` (by an existing member or a lower missing id) or `restored`.
    """
    dimension_reports = run_concurrently(
        warehouse.spark,
        *(
            partial(_restore_dimension, warehouse, dimension)
            for dimension in DIMENSIONS
        ),
    )
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dimension_reports
    )
    return report.select(
        "table_name", "id", "name", "store_id", "price", "n_sales", "status"
    )


def _restore_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    members = warehouse.table(dimension.table)
    surrogate_key = [dimension.id]
    references = warehouse.sales.select(*surrogate_key, F.lit(1).alias("n"))
    if dimension is STORES:
        references = references.union(
            warehouse.products.select(*surrogate_key, F.lit(0))
        )
    missing = (
        references.groupBy(surrogate_key)
        .agg(F.sum("n").alias("n_sales"))
        .join(members, surrogate_key, "anti")
    )
    missing = checkpointed(missing)
    orphans = lookup_join(
        warehouse.sales,
        materialize_and_broadcast_if_small(missing.select(surrogate_key)),
        surrogate_key,
        "semi",
    )
    orphans = materialize_and_broadcast_if_small(
        orphans.select(*SALE_KEY, *surrogate_key, *dimension.scope)
    )
    staged_orphans = checkpointed(warehouse.staging.join(orphans, SALE_KEY))
    for column in members.drop(*surrogate_key).columns:
        missing = missing.join(
            mode_per_key(staged_orphans, surrogate_key, column).select(
                *surrogate_key, column
            ),
            surrogate_key,
            "left",
        )

    natural_key = [*dimension.scope, dimension.name]
    min_ids = missing.groupBy(natural_key).agg(F.min(dimension.id).alias("claimant"))
    status = (
        F.when(F.col(dimension.name).isNull(), "no_evidence")
        .when(F.col("claimant") == F.col(dimension.id), "restored")
        .otherwise("name_taken")
    )
    classified = missing.join(
        min_ids.join(members, natural_key, "anti"), natural_key, "left"
    )
    classified = checkpointed(classified.withColumn("status", status))
    warehouse.append(dimension.table, classified.filter(F.col("status") == "restored"))
    report = classified.withColumnsRenamed({dimension.id: "id", dimension.name: "name"})
    return report.withColumn("table_name", F.lit(dimension.table))
