"""Constraint checks for column rules, unique keys and foreign keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strip_text
from tillhouse.operators.grouping import find_duplicate_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.validation import COLUMN_RULES
from tillhouse.schema import DIMENSIONS, PRODUCTS, SALES, STORES, Dimension
from tillhouse.sources.tables import Tables


def count_violations(violations: DataFrame) -> DataFrame:
    """Return `n_violations` and `first_row_no` for every column rule, even if never violated."""
    rules = [
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))
        for column, rule in COLUMN_RULES
    ]
    all_rules = violations.sparkSession.tvf.inline(F.array(*rules))
    return (
        violations.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("column_name", "rule")
        .agg(
            F.count("row_no").alias("n_violations"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def find_duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Find duplicate stripped ids across the feed (`scope` "feed") or within one "upload"."""
    ids = raw.select(
        "upload_id", "row_no", strip_text("transaction_id").alias("transaction_id")
    )
    ids = ids.filter(F.col("transaction_id") != "")
    row_range_aggs = F.min("row_no").alias("first_row_no"), F.max("row_no").alias(
        "last_row_no"
    )
    upload_duplicates = find_duplicate_keys(
        ids, ["upload_id", "transaction_id"], *row_range_aggs
    )
    feed_duplicates = find_duplicate_keys(
        ids, ["transaction_id"], F.min("upload_id").alias("upload_id"), *row_range_aggs
    )
    return upload_duplicates.select(F.lit("upload").alias("scope"), "*").unionByName(
        feed_duplicates.withColumn("scope", F.lit("feed"))
    )


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Return one row for each foreign key of a sale or product that has no parent row."""
    sales_orphans = _find_orphans(tables, SALES, "transaction_id", *DIMENSIONS)
    return sales_orphans.unionByName(
        _find_orphans(tables, PRODUCTS.table, PRODUCTS.id, STORES)
    )


def _find_orphans(
    tables: Tables, child_table: str, row_key: str, *parents: Dimension
) -> DataFrame:
    """Check all foreign keys of the child table in a single scan."""
    rows = tables.table(child_table)
    for parent in parents:
        parent_ids = tables.table(parent.table).select(
            parent.id, F.lit(True).alias(f"has_{parent.id}")
        )
        rows = lookup_join(rows, parent_ids, [parent.id], "left")

    def get_missing_id(parent: Dimension) -> Column:
        return F.when(F.col(f"has_{parent.id}").isNull(), F.col(parent.id)).alias(
            parent.id
        )

    missing_ids = rows.select(
        F.col(row_key).cast("string").alias("row_key"), *map(get_missing_id, parents)
    )
    orphans = missing_ids.unpivot("row_key", None, "column_name", "missing_id").dropna()
    return orphans.select(
        F.lit(child_table).alias("table_name"), "column_name", "row_key", "missing_id"
    )
