"""New dimension member detection and surrogate key lookup for staged sales."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import NameMatching
from tillhouse.operators.joins import lookup_join, prefilter_by_keys
from tillhouse.operators.ordering import number_rows
from tillhouse.schema import DIMENSIONS, PRODUCTS, Dimension
from tillhouse.sources.tables import Tables

_NAME_KEY = "_name_key"


def find_new_members(
    staged: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    matching: NameMatching = NameMatching.EXACT,
    upload_order: Sequence[str] = (),
) -> DataFrame:
    """Return one row, without an id, for each name in `staged` that has no match in `members`.

    The spelling that sorts first is kept, and products take the price from their lowest
    transaction id. If `upload_order` columns are given, both come from the earliest upload.
    """
    key = [*dimension.scope, _NAME_KEY]
    first_spelling = F.min_by(dimension.name, F.struct(*upload_order, dimension.name))
    canonical_name = (
        F.col(_NAME_KEY) if matching is NameMatching.EXACT else first_spelling
    )
    aggs = [canonical_name.alias(dimension.name)]
    if dimension is PRODUCTS:
        aggs.append(
            F.min_by("price", F.struct(*upload_order, "transaction_id")).alias("price")
        )
    candidates = _with_name_key(staged, dimension, matching).groupBy(key).agg(*aggs)
    existing = _with_name_key(members, dimension, matching)
    return lookup_join(candidates, existing, key, "left_anti").drop(_NAME_KEY)


def assign_surrogate_ids(
    df: DataFrame, dimension: Dimension, *existing_tables: DataFrame
) -> DataFrame:
    """Assign consecutive ids in natural key order, after the maximum id in `existing_tables`.

    The ids are deterministic regardless of input order and partitioning.
    """
    numbered = number_rows(df, [*dimension.scope, dimension.name], dimension.id)
    if numbered.isEmpty():
        return numbered
    ids = reduce(
        DataFrame.union, (table.select(dimension.id) for table in existing_tables)
    )
    max_id = ids.agg(F.max(dimension.id)).first()[0] or 0
    return numbered.withColumn(dimension.id, F.col(dimension.id) + max_id)


def with_dimension_id(
    staged: DataFrame,
    members: DataFrame,
    dimension: Dimension,
    matching: NameMatching = NameMatching.EXACT,
) -> DataFrame:
    """Look up each row's dimension id by name, using the lowest id if several spellings match."""
    key = [*dimension.scope, _NAME_KEY]
    ids = _with_name_key(members, dimension, matching).select(*key, dimension.id)
    if matching is not NameMatching.EXACT:
        ids = ids.groupBy(key).agg(F.min(dimension.id).alias(dimension.id))
    return lookup_join(_with_name_key(staged, dimension, matching), ids, key).drop(
        _NAME_KEY
    )


def keyed_sales(staged: DataFrame, tables: Tables) -> DataFrame:
    """Convert staged sales to fact rows, keeping only those that match all four dimensions."""
    for dimension in DIMENSIONS:
        staged = with_dimension_id(staged, tables.table(dimension.table), dimension)
    return staged.select(tables.sales.columns)


def prefilter_members(
    staged: DataFrame, members: DataFrame, dimension: Dimension, matching: NameMatching
) -> DataFrame:
    """Prefilter a large dimension to the names in a small batch; see `prefilter_by_keys`."""
    names = _with_name_key(staged, dimension, matching).select(_NAME_KEY)
    return prefilter_by_keys(_with_name_key(members, dimension, matching), names).drop(
        _NAME_KEY
    )


def _with_name_key(
    df: DataFrame, dimension: Dimension, matching: NameMatching
) -> DataFrame:
    return df.withColumn(_NAME_KEY, matching.key(dimension.name))
