"""Validate, deduplicate and stage raw rows, quarantining those that cannot be loaded.

Raw rows contain the seven feed fields plus `upload_id` (the source file) and `row_no`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import first_per_key
from tillhouse.operators.joins import (
    KeyHashFilter,
    absent_from,
    lookup_join,
    prefilter_by_keys,
)
from tillhouse.plans.validation import (
    validate_for_storage,
    parse_transaction_id,
    get_invalid_rows,
    get_valid_rows,
)
from tillhouse.schema import (
    FEED_FIELDS,
    RECEIVED_UPLOADS,
    REJECTED_ROWS,
    REPEATED_ROWS,
    SALE_KEY,
    STAGING,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import checkpointed, temporary_table
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Arrival order columns, for rows numbered per upload and across all uploads respectively.
BY_UPLOAD = ("upload_id", "row_no")
BY_ROW_NO = ("row_no",)


def get_first_valid_rows(raw: DataFrame, arrival: Sequence[str]) -> DataFrame:
    """Return the first valid row per transaction id in `arrival` order, ignoring invalid rows.

    `raw` is read more than once so that only rows with duplicate ids need a shuffle.
    """
    with_ids = raw.withColumn("transaction_id", parse_transaction_id())
    duplicate_filter = KeyHashFilter.of_repeats(SALE_KEY, with_ids)
    first_rows = first_per_key(
        get_valid_rows(duplicate_filter.caught(with_ids)), SALE_KEY, arrival
    )
    return first_rows.unionByName(get_valid_rows(duplicate_filter.passed(with_ids)))


def quarantine(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    """Append rows to a quarantine table, skipping those written by an earlier run."""
    warehouse.create_tables(table)
    fingerprint = F.sha2(F.to_json(F.struct(*df.columns)), 256)
    with temporary_table(df.withColumn("fingerprint", fingerprint)) as fingerprinted:
        if n_rows := fingerprinted.count():
            log.warning("%d rows set aside in %s.%s", n_rows, warehouse.database, table)
            warehouse.append(
                table,
                absent_from(fingerprinted, warehouse.table(table), ["fingerprint"]),
            )


def quarantine_invalid(warehouse: Warehouse, raw: DataFrame) -> None:
    """Quarantine invalid raw rows, each with its first validation error."""
    quarantine(
        warehouse, REJECTED_ROWS, get_invalid_rows(raw.select(*BY_UPLOAD, *FEED_FIELDS))
    )


def stage_rows(
    warehouse: Warehouse, raw: DataFrame, arrival: Sequence[str] = BY_UPLOAD
) -> None:
    """Stage the first valid row for each new id, log duplicates and quarantine invalid rows."""
    with staged_batch(warehouse, raw, arrival):
        pass


@contextmanager
def staged_batch(
    warehouse: Warehouse, raw: DataFrame, arrival: Sequence[str] = BY_UPLOAD
) -> Iterator[DataFrame]:
    """Stage as in `stage_rows`, then yield each valid id's staged sale with its first `upload_id`.

    All steps share one materialized copy of the validated rows. Rows with a new, unique id are
    staged without a shuffle.
    """
    sale = F.struct(*FEED_FIELDS)
    staging = prefilter_by_transaction_ids(raw, warehouse.staging)
    digest = F.xxhash64("row_no", *FEED_FIELDS).alias("digest")
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        validated = materialize(
            validate_for_storage(raw.select(*BY_UPLOAD, *FEED_FIELDS, digest))
        )
        valid_rows = get_valid_rows(validated).drop("digest")
        duplicate_filter = KeyHashFilter.of_repeats(SALE_KEY, valid_rows, staging)
        duplicate_candidates, unique_rows = duplicate_filter.caught(
            valid_rows
        ), duplicate_filter.passed(valid_rows)
        if duplicate_filter.hashes is not None:
            # Three steps read the candidates. Without hashes, every valid row is a candidate,
            # and those rows are already materialized.
            duplicate_candidates = materialize(duplicate_candidates)
        staged = duplicate_filter.caught(staging).select(
            *SALE_KEY, sale.alias("staged")
        )
        first_rows = first_per_key(duplicate_candidates, SALE_KEY, arrival).join(
            staged, SALE_KEY, "left"
        )
        first_rows = first_rows.withColumn("kept", F.coalesce("staged", sale))
        deduplicated = materialize(
            first_rows.select(*BY_UPLOAD, "kept.*", F.isnull("staged").alias("is_new"))
        )
        uploads = _compute_upload_totals(validated, duplicate_candidates, deduplicated)
        run_concurrently(
            warehouse.spark,
            lambda: _log_uploads(
                warehouse,
                uploads,
                _get_skipped_duplicates(duplicate_candidates, deduplicated),
            ),
            lambda: quarantine_invalid(warehouse, validated.filter(~F.col("is_valid"))),
        )
        batch = deduplicated.unionByName(unique_rows.withColumn("is_new", F.lit(True)))
        warehouse.append(STAGING, batch.filter("is_new"))
        yield batch


def _compute_upload_totals(
    validated: DataFrame, duplicate_candidates: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Compute each upload's `digest`, `n_records` and `n_staged` in one pass over its rows.

    `n_staged` is the valid row count, minus duplicate candidates, plus the new rows retained by
    deduplication. It is zero for rows with a null `upload_id`.
    """
    received = validated.select(
        "upload_id", "digest", F.col("is_valid").cast("int").alias("staged")
    )
    decrements = duplicate_candidates.select("upload_id", F.lit(-1).alias("staged"))
    increments = deduplicated.filter("is_new").select(
        "upload_id", F.lit(1).alias("staged")
    )
    count_deltas = received.unionByName(
        decrements.union(increments), allowMissingColumns=True
    )
    return count_deltas.groupBy("upload_id").agg(
        F.bit_xor("digest").alias("digest"),
        F.count("digest").alias("n_records"),
        F.when(F.isnull("upload_id"), 0).otherwise(F.sum("staged")).alias("n_staged"),
    )


def _get_skipped_duplicates(
    valid_rows: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return valid rows skipped as duplicates, flagged `changed` if unlike the retained sale."""
    sale = F.struct(*FEED_FIELDS)
    position = F.struct(*BY_UPLOAD)
    retained_position = F.when(F.col("is_new"), position).alias("winner")
    joined = lookup_join(
        valid_rows,
        deduplicated.select(*SALE_KEY, sale.alias("kept"), retained_position),
        SALE_KEY,
    )
    duplicates = joined.filter(~position.eqNullSafe(F.col("winner")))
    return duplicates.select(
        *BY_UPLOAD, *FEED_FIELDS, (sale != F.col("kept")).alias("changed")
    )


def _log_uploads(
    warehouse: Warehouse, uploads: DataFrame, duplicates: DataFrame
) -> None:
    """Log the skipped duplicates, then record each upload as received.

    Both writes happen before staging and skip uploads already received with the same rows.
    Otherwise, a rerun would report the rows it previously staged as duplicates.
    """
    warehouse.create_tables(RECEIVED_UPLOADS)
    known_uploads = warehouse.table(RECEIVED_UPLOADS)["upload_id", "digest"].toDF(
        "known", "known_digest"
    )
    is_known = F.col("upload_id").cast("string") == F.col("known")
    new_uploads = uploads.join(
        known_uploads,
        is_known & (F.col("digest") == F.col("known_digest")),
        "left_anti",
    )
    new_uploads = checkpointed(new_uploads)
    quarantine(
        warehouse, REPEATED_ROWS, duplicates.join(new_uploads, "upload_id", "semi")
    )
    warehouse.append(RECEIVED_UPLOADS, new_uploads)


def prefilter_by_transaction_ids(raw: DataFrame, table: DataFrame) -> DataFrame:
    """Prefilter a large table by the transaction ids of a small batch; see `prefilter_by_keys`."""
    return prefilter_by_keys(table, raw.select(parse_transaction_id()))
