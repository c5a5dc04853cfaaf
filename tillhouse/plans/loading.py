"""Load staged sales into the dimension and fact tables.

Each step inserts only missing rows, and parent tables are written before child tables.
An interrupted load can therefore be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import NameMatching
from tillhouse.operators.joins import absent_from
from tillhouse.plans.dimensions import (
    prefilter_members,
    find_new_members,
    with_dimension_id,
    assign_surrogate_ids,
)
from tillhouse.plans.pricing import apply_overrides
from tillhouse.schema import (
    CLIENTS,
    DIMENSIONS,
    FINISHED_LOADS,
    PRODUCTS,
    REPRESENTATIVES,
    SALE_KEY,
    SALES,
    STAGING,
    STORES,
    Dimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import checkpointed, temporary_table
from tillhouse.sources.warehouse import Warehouse, sort_by_store

log = logging.getLogger(__name__)

_DIMENSION_ID_COLUMNS = [dimension.id for dimension in DIMENSIONS]


@dataclass(frozen=True)
class LoadSettings:
    """Options for loading staged sales into the warehouse.

    `price_overrides` maps `product_name` to the `price` used for new catalog rows in every store.
    """

    price_overrides: DataFrame | None = None
    name_matching: NameMatching = NameMatching.EXACT


@dataclass(frozen=True)
class SalesLoader:
    """Loads a materialized set of staged sales into the warehouse.

    If `turn` lists upload ordering columns, the result matches loading the uploads sequentially.
    `ids_in_use`, if given, replaces the fact table when looking up the maximum ids.
    """

    warehouse: Warehouse
    staged: DataFrame
    settings: LoadSettings = LoadSettings()
    turn: Sequence[str] = ()
    ids_in_use: DataFrame | None = None

    def run(self) -> int:
        """Load the dimensions, then the fact table, and return the number of sales loaded."""
        if n_sales := self._staff.agg(F.sum("count")).first()[0] or 0:
            self.add_dimensions()
            self.add_sales()
        log.info("%d sales loaded into %s", n_sales, self.warehouse.database)
        return n_sales

    def add_dimensions(self) -> None:
        """Insert new members into all four dimensions."""
        store_rep_loader = replace(self, staged=self._staff)

        def add_stores_and_products() -> None:
            store_rep_loader.add_members(STORES)
            self.add_members(PRODUCTS)

        run_concurrently(
            self.warehouse.spark,
            add_stores_and_products,
            lambda: store_rep_loader.add_members(REPRESENTATIVES),
            lambda: self.add_members(CLIENTS),
        )

    def add_members(self, *dimensions: Dimension) -> None:
        """Insert new members into the given dimensions sequentially."""
        for dimension in dimensions:
            new_members = self.unseen(dimension, self._members(dimension))
            inserts = assign_surrogate_ids(
                new_members, dimension, *self._tables_with_id(dimension)
            )
            if not inserts.isEmpty():
                self.warehouse.append(dimension.table, inserts)

    def unseen(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Return the dimension rows, without ids, that the sales need and `members` lacks."""
        staged = self.staged
        if dimension is PRODUCTS:
            staged = apply_overrides(
                self._with_id(staged, STORES), self.settings.price_overrides
            )
        return find_new_members(
            staged, members, dimension, self.settings.name_matching, self.turn
        )

    def staff_ids(self, dimension: Dimension) -> DataFrame:
        """Return the distinct store or representative ids referenced by the staged sales."""
        return self._with_id(self._staff, dimension).select(dimension.id).distinct()

    def keyed_sales(self) -> DataFrame:
        """Return fact rows for the sales that match a member of all four dimensions."""
        keyed = self.staged
        for dimension in DIMENSIONS:
            keyed = self._with_id(keyed, dimension)
        return keyed.select(*SALE_KEY, "transaction_date", *_DIMENSION_ID_COLUMNS)

    def add_sales(self) -> None:
        """Append the keyed sales to the fact table. They must not already be loaded."""
        self.warehouse.append(SALES, sort_by_store(self.keyed_sales()))

    @cached_property
    def _staff(self) -> DataFrame:
        """Sales `count` by store and representative; one scan for both dimensions and the total."""
        # Upload order only matters when choosing between spelling variants.
        order_columns = (
            () if self.settings.name_matching is NameMatching.EXACT else self.turn
        )
        counts = checkpointed(
            self.staged.groupBy(
                STORES.name, REPRESENTATIVES.name, *order_columns
            ).count()
        )
        # Spark loses track of a checkpoint being single-partition and would shuffle at every step.
        return counts.coalesce(1) if counts.rdd.getNumPartitions() == 1 else counts

    def _with_id(self, staged: DataFrame, dimension: Dimension) -> DataFrame:
        return with_dimension_id(
            staged, self._members(dimension), dimension, self.settings.name_matching
        )

    def _members(self, dimension: Dimension) -> DataFrame:
        members = self.warehouse.table(dimension.table)
        if dimension is not CLIENTS:
            return members
        return prefilter_members(
            self.staged, members, CLIENTS, self.settings.name_matching
        )

    def _tables_with_id(self, dimension: Dimension) -> list[DataFrame]:
        # An orphaned foreign key is still in use and must not be assigned to a new member.
        sales = self.warehouse.sales if self.ids_in_use is None else self.ids_in_use
        tables = [sales, *map(self.warehouse.table, {dimension.table, PRODUCTS.table})]
        return [table for table in tables if dimension.id in table.columns]


def get_max_referenced_ids(warehouse: Warehouse) -> DataFrame:
    """Return one row of the fact table's maximum dimension ids, for `SalesLoader.ids_in_use`."""
    return warehouse.highest(SALES, _DIMENSION_ID_COLUMNS)


@contextmanager
def pending_load(
    warehouse: Warehouse, staged: DataFrame, settings: LoadSettings = LoadSettings()
) -> Iterator[SalesLoader]:
    """Yield a loader for the rows of a full or filtered staging table that are not yet loaded."""
    with temporary_table(
        absent_from(staged, warehouse.sales, SALE_KEY, by_place=True)
    ) as pending:
        yield SalesLoader(warehouse, pending, settings)


def load_pending(warehouse: Warehouse, settings: LoadSettings = LoadSettings()) -> int:
    """Load all staged sales missing from the fact table and return the number loaded.

    Each completed load records the staging files it processed; the first also records the maximum
    ids already referenced by the fact table. Later loads read only unprocessed staging files and
    scan the fact table once, to check for their own transaction ids.
    """
    warehouse.create_tables(FINISHED_LOADS)
    finished_loads = warehouse.table(FINISHED_LOADS)
    processed_files = {
        name
        for (names,) in finished_loads.select("staging_files").collect()
        for name in names
    }
    staged = warehouse.added_since(STAGING, processed_files)
    if staged.isEmpty():
        return 0
    max_id_exprs = (F.max(column).alias(column) for column in _DIMENSION_ID_COLUMNS)
    ids_in_use = (
        checkpointed(finished_loads.agg(*max_id_exprs))
        if processed_files
        else get_max_referenced_ids(warehouse)
    )
    with pending_load(warehouse, staged, settings) as loader:
        n_sales = replace(loader, ids_in_use=ids_in_use).run()
    new_files = F.split(
        F.lit("/".join(sorted(warehouse.file_names(STAGING) - processed_files))), "/"
    )
    warehouse.append(FINISHED_LOADS, ids_in_use.withColumn("staging_files", new_files))
    return n_sales
