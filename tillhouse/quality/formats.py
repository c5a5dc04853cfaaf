"""Profile the formats of raw feed values and how they are parsed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strip_text
from tillhouse.schema import FEED_FIELDS


def find_padded_fields(raw: DataFrame) -> DataFrame:
    """Return one row per whitespace-padded field, with its `raw_value` and `stripped_value`."""
    fields = raw.unpivot("row_no", list(FEED_FIELDS), "column_name", "raw_value")
    stripped = fields.withColumn("stripped_value", strip_text("raw_value"))
    return stripped.filter(F.col("stripped_value") != F.col("raw_value"))


def profile_field_values(
    raw: DataFrame, field: str, parse: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct `raw_value` with its `n_rows` and parsed value (null if invalid)."""
    value_counts = raw.groupBy(F.col(field).alias("raw_value")).agg(
        F.count("*").alias("n_rows")
    )
    return value_counts.withColumn(field, parse(strip_text("raw_value")))
