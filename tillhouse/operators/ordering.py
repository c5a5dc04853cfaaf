"""Distributed row numbering that avoids sending a whole table or group to a single task.

Rows are range-partitioned into partitions of roughly equal size. Each partition is numbered
independently, then offset by the row count of the preceding partitions. A skewed group simply
spans several partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.folders import checkpointed

RANGE_ID = "_range"
RANGE_OFFSET = "_place"
ROWS_PER_SORT = 500_000

# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def repartition_for_sort(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition at most `n_rows` rows by key so that each task sorts about `ROWS_PER_SORT`.

    Adaptive query execution sizes tasks by compressed bytes. Sorting narrow rows takes many times
    that in memory, and windows with different orderings each hold their own copy.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(2, n_cores, ceil(n_rows / ROWS_PER_SORT)), *key)


def range_partition_and_sort(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort rows and add their zero-based partition (`RANGE_ID`) and offset in it (`RANGE_OFFSET`).

    The sort key should be unique, since ties cannot be split across partitions. Range boundaries
    are sampled, so the result is checkpointed to keep them consistent for all consumers.
    """
    offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_rows = rows.orderBy(*order_by).withColumns(
        {RANGE_ID: F.spark_partition_id(), RANGE_OFFSET: offset}
    )
    return checkpointed(sorted_rows)


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add column `name` with consecutive global row numbers in sort order, beginning at `start`."""
    sorted_rows = range_partition_and_sort(rows, *order_by)
    range_sizes = dict(sorted_rows.groupBy(RANGE_ID).count().collect())
    preceding_ranges = range(max(range_sizes, default=0))
    range_starts = list(
        accumulate((range_sizes.get(i, 0) for i in preceding_ranges), initial=start)
    )
    row_number = F.get(F.lit(range_starts), RANGE_ID) + F.col(RANGE_OFFSET)
    return sorted_rows.select(*rows.columns, row_number.alias(name))


def summarize_group_ranges(
    sorted_rows: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one summary row per group and range partition, including any `extra_aggs`.

    The input must be range-partitioned and sorted with `group_by` as the leading columns. Adding
    `shift` to a row's `RANGE_OFFSET` gives its one-based row number within the group.
    """
    range_stats = sorted_rows.groupBy(*group_by, RANGE_ID).agg(
        F.count("*").alias("size"),
        F.min(RANGE_OFFSET).alias("first_place"),
        *extra_aggs,
    )
    n_preceding = F.sum("size").over(
        Window.partitionBy(*group_by).orderBy(RANGE_ID)
    ) - F.col("size")
    shift = n_preceding + 1 - F.col("first_place")
    return range_stats.withColumn("shift", shift).drop("size", "first_place")


def number_rows_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add column `name` with the one-based row number within each group, in sort order."""
    sorted_rows = range_partition_and_sort(rows, *group_by, *order_by)
    joined = sorted_rows.join(
        summarize_group_ranges(sorted_rows, group_by), [*group_by, RANGE_ID]
    )
    return joined.select(
        *rows.columns, (F.col(RANGE_OFFSET) + F.col("shift")).alias(name)
    )


def with_preceding_max(
    rows: DataFrame, group_by: Sequence[str], order_by: str, value_col: str, name: str
) -> DataFrame:
    """Add column `name` with the maximum of `value_col` over the group's preceding rows."""
    sorted_rows = range_partition_and_sort(rows, *group_by, order_by)
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_ranges_max = F.max(F.max(value_col)).over(
        preceding.partitionBy(*group_by).orderBy(RANGE_ID)
    )
    local_max = F.max(value_col).over(
        preceding.partitionBy(*group_by, RANGE_ID).orderBy(RANGE_OFFSET)
    )
    range_stats = sorted_rows.groupBy(*group_by, RANGE_ID).agg(
        prior_ranges_max.alias("carried")
    )
    joined = sorted_rows.join(range_stats, [*group_by, RANGE_ID])
    return joined.select(
        *rows.columns, F.greatest(F.col("carried"), local_max).alias(name)
    )
