"""Parse and validate raw feed rows, and report why invalid rows are rejected.

A raw row has the seven feed fields as strings. Any other columns pass through unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_number, parse_date, parse_price
from tillhouse.functions.text import strip_text
from tillhouse.schema import FEED_FIELDS, MAX_LENGTHS

# All column validation rules, as (column, rule) pairs.
COLUMN_RULES = (
    *((field, "missing") for field in FEED_FIELDS),
    *((field, "too_long") for field in MAX_LENGTHS),
    ("transaction_date", "unreadable"),
    ("price", "unreadable"),
    ("price", "out_of_range"),
)


def validate_rows(raw: DataFrame) -> DataFrame:
    """Add a `sale` struct of stripped, typed fields (null where invalid) and an `is_valid` flag."""
    stripped = raw.withColumns(
        {f"_{field}": strip_text(field) for field in FEED_FIELDS}
    )
    sale = F.struct(
        *(_parse_field(field, F.col(f"_{field}")).alias(field) for field in FEED_FIELDS)
    )
    # Predicate pushdown would duplicate the parsing expressions in the filter, making the generated
    # method too large to JIT-compile. The explode prevents the filter from being pushed down.
    parsed = stripped.select(*raw.columns, F.explode(F.array(sale)).alias("sale"))
    is_valid = reduce(and_, (F.col("sale")[field].isNotNull() for field in FEED_FIELDS))
    return parsed.withColumn("is_valid", is_valid)


def validate_for_storage(raw: DataFrame) -> DataFrame:
    """Apply `validate_rows`, keeping the raw field values only for invalid rows."""
    raw_if_invalid = {
        field: F.when(~F.col("is_valid"), F.col(field)) for field in FEED_FIELDS
    }
    return validate_rows(raw).withColumns(raw_if_invalid)


def parse_transaction_id() -> Column:
    """Return the stripped `transaction_id`, or null if it is invalid."""
    return _parse_field("transaction_id", strip_text("transaction_id")).alias(
        "transaction_id"
    )


def _parse_field(field: str, text: Column) -> Column:
    if field == "transaction_date":
        return parse_date(text)
    if field == "price":
        return parse_price(text)
    return F.when((text != "") & (F.length(text) <= MAX_LENGTHS[field]), text)


def get_valid_rows(raw: DataFrame) -> DataFrame:
    """Return the valid rows, stripped and typed, without deduplicating rows or ids.

    Rows already processed by `validate_rows` are not parsed again.
    """
    if {"sale", "is_valid"} <= set(raw.columns):
        validated, raw = raw, raw.drop("sale", "is_valid")
    else:
        validated = validate_rows(raw)
    return validated.filter("is_valid").select(*_non_feed_columns(raw), "sale.*")


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values.

    `column_name` is the first invalid field, `raw_value` its value, and `reason` one of `missing`,
    `too_long`, `bad_date` and `bad_price`.
    """
    invalid_rows = (
        validate_rows(raw)
        .filter(~F.col("is_valid"))
        .withColumn("fault", F.coalesce(*_field_errors()))
    )
    reason = (
        F.when(_is_blank("raw_value"), "missing")
        .when(F.col("column_name") == "transaction_date", "bad_date")
        .when(F.col("column_name") == "price", "bad_price")
        .otherwise("too_long")
    )
    return invalid_rows.select(*raw.columns, "fault.*").withColumn("reason", reason)


def get_rule_violations(raw: DataFrame) -> DataFrame:
    """Return one row per invalid field, with its `column_name` and the violated `rule`."""
    invalid_rows = validate_rows(raw).filter(~F.col("is_valid"))
    violations = invalid_rows.select(
        *_non_feed_columns(raw), F.inline(F.array_compact(F.array(*_field_errors())))
    )
    column = F.col("column_name")
    rule = (
        F.when(_is_blank("raw_value"), "missing")
        .when(column.isin(*MAX_LENGTHS), "too_long")
        .when((column == "price") & is_number(strip_text("raw_value")), "out_of_range")
        .otherwise("unreadable")
    )
    return violations.withColumn("rule", rule).drop("raw_value")


def _field_errors() -> list[Column]:
    return [
        F.when(
            F.col("sale")[field].isNull(),
            F.struct(
                F.lit(field).alias("column_name"), F.col(field).alias("raw_value")
            ),
        )
        for field in FEED_FIELDS
    ]


def _is_blank(column: str) -> Column:
    return F.col(column).isNull() | (strip_text(column) == "")


def _non_feed_columns(raw: DataFrame) -> list[str]:
    return [column for column in raw.columns if column not in FEED_FIELDS]
