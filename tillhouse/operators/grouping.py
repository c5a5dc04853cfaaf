"""Deduplication and aggregation by key.

These use aggregates instead of window functions, so hot keys are partially aggregated in each
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, breaking ties on the remaining columns."""
    return _deduplicate_by_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`, breaking ties on the remaining columns."""
    return _deduplicate_by_key(df, key, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [column for column in df.columns if column not in (*key, *order_by)]
    deduped = df.groupBy(*key).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("picked")
    )
    return deduped.select(*key, "picked.*").select(*df.columns)


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the values of a single or composite key that occur more than once.

    The result includes `n_rows` and any `extra_aggs`. As in a unique index, keys that contain a
    null are never considered duplicates.
    """
    grouped = df.dropna(subset=list(key)).groupBy(*key)
    key_counts = grouped.agg(F.count("*").alias("n_rows"), *extra_aggs)
    return key_counts.filter(F.col("n_rows") > 1)


def mode_per_key(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent value of `value_col` per key, choosing the smallest on a tie.

    `n_votes` is the mode's frequency, `n_rows` is the group size, and `tied` indicates whether
    another value is equally frequent.
    """
    value_counts = df.groupBy(*key, value_col).agg(F.count("*").alias("n_votes"))
    min_mode = F.min_by(value_col, F.struct(-F.col("n_votes"), value_col))
    max_mode = F.max_by(value_col, F.struct("n_votes", value_col))
    return value_counts.groupBy(*key).agg(
        min_mode.alias(value_col),
        F.max("n_votes").alias("n_votes"),
        F.sum("n_votes").alias("n_rows"),
        (min_mode != max_mode).alias("tied"),
    )
