"""Tests for warehouse tables and crash-safe writes."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    InjectedFailure,
    assert_same_rows,
    create_df,
    fetch_sql_rows,
    stop_before,
)
from tillhouse.plans import jobs
from tillhouse.reports.jobs import report_all_pairs
from tillhouse.schema import WAREHOUSE_SCHEMAS
from tillhouse.sources.committed import (
    AppendTable,
    UpsertTable,
    publish,
    read_published,
)
from tillhouse.sources.folders import find_paths, get_shared_folder, temporary_table
from tillhouse.sources.warehouse import Warehouse

STORES = WAREHOUSE_SCHEMAS["dim_stores"]


def failing_stores(spark):
    """Return a stores DataFrame whose last partition raises an error when evaluated."""
    name = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise("new")
    return spark.range(0, 100, 1, 4).select(
        F.col("id").alias("store_id"), name.alias("store_name")
    )


def test_repeated_setup_preserves_rows(spark, data_dir):
    expected = [
        (table, *column.split()[:1], position, column.split()[1], count)
        for table, columns in WAREHOUSE_SCHEMAS.items()
        for (count,) in fetch_sql_rows(data_dir, f"SELECT count(*) FROM {table}")
        for position, column in enumerate(columns.split(", "), start=1)
    ]
    assert_same_rows(jobs.setup_warehouse(spark, data_dir), expected)


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="not a valid database name"):
        Warehouse(spark, "sales`; DROP DATABASE default")


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.append("dim_stores", create_df(spark, STORES, [(1, "old")]))
    with pytest.raises(SparkRuntimeException, match="lost"):
        warehouse.replace("dim_stores", failing_stores(spark))
    assert_same_rows(warehouse.stores, [(1, "old")])


def test_replace_failing_before_catalog_update_loses_no_rows(spark, warehouse):
    with stop_before(Warehouse, "create_tables"), pytest.raises(InjectedFailure):
        warehouse.replace("dim_stores", create_df(spark, STORES, [(1, "new")]))
    warehouse.insert_new(
        "dim_stores", create_df(spark, STORES, [(2, "b"), (2, "a")]), ["store_id"]
    )
    for name in (warehouse.database, f"{warehouse.database}_again"):
        Warehouse(spark, name).setup(warehouse.location)
        assert_same_rows(spark.table(f"{name}.dim_stores"), [(1, "new"), (2, "a")])


def test_jobs_leave_only_named_databases_in_catalog(spark, empty_dir):
    before = {database.name for database in spark.catalog.listDatabases()}
    jobs.load_stores(spark, empty_dir)
    jobs.setup_warehouse(spark, empty_dir)
    jobs.setup_warehouse(spark, empty_dir, "shop")
    assert {database.name for database in spark.catalog.listDatabases()} - before == {
        "shop"
    }


def test_uncommitted_append_files_are_not_published(spark, warehouse):
    # Simulate the output left by a job that was killed after one of its tasks finished.
    uncommitted_path = (
        f"{warehouse.location}/dim_stores/initial/_temporary/0/task_1_0000_m_000000"
    )
    create_df(spark, STORES, [(1, "from the killed job")]).write.parquet(
        uncommitted_path
    )
    warehouse.insert_new(
        "dim_stores", create_df(spark, STORES, [(1, "from the rerun")]), ["store_id"]
    )
    assert_same_rows(warehouse.stores, [(1, "from the rerun")])


def test_reopened_warehouse_reads_replaced_and_appended_rows(spark, warehouse):
    warehouse.append("dim_stores", create_df(spark, STORES, [(1, "old")]))
    warehouse.replace(
        "dim_stores", warehouse.stores.withColumn("store_name", F.lit("renamed"))
    )
    warehouse.insert_new(
        "dim_stores", create_df(spark, STORES, [(1, "x"), (2, "added")]), ["store_id"]
    )
    reopened = Warehouse(spark, f"{warehouse.database}_again").setup(warehouse.location)
    assert_same_rows(reopened.stores, [(1, "renamed"), (2, "added")])


def test_republishing_replaces_table_atomically(spark, odd_dir, tmp_path):
    path = str(tmp_path / "wide sales")
    expected = jobs.star_join(spark, odd_dir, path).collect()
    jobs.star_join(spark, odd_dir, path)
    with pytest.raises(SparkRuntimeException, match="lost"):
        publish(failing_stores(spark), path)
    assert_same_rows(read_published(spark, path), expected)


def test_published_report_is_partitioned_by_store(spark, odd_dir, tmp_path):
    report = report_all_pairs(spark, odd_dir, str(tmp_path))
    (partition_dir,) = tmp_path.glob("*/store_id=0")
    expected = report.filter("store_name = 'King St'").collect()
    assert_same_rows(spark.read.parquet(str(partition_dir)), expected)


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), STORES)
    assert table.read().isEmpty()
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.append(failing_stores(spark), 0)
    table.append(create_df(spark, STORES, [(1, "a")]), 0)
    table.append(create_df(spark, STORES, [(2, "b")]), 1)
    assert_same_rows(
        table.append(create_df(spark, STORES, [(3, "retried")]), 1), [(2, "b")]
    )
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_appended_batches_are_compacted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), STORES, fan_in=2)
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5, 6]:
        assert_same_rows(
            table.append(create_df(spark, STORES, [(batch_id, "a")]), batch_id),
            [(batch_id, "a")],
        )
    assert_same_rows(table.read(), [(batch_id, "a") for batch_id in range(7)])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 3


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), STORES, ["store_id"], max_changes=2)
    expected = {}
    for batch_id in range(6):
        row_indices = range(2 - batch_id % 2)
        updates = {
            key: [(key, f"{batch_id}.{i}") for i in row_indices]
            for key in (batch_id, 9)
        }
        table.upsert(create_df(spark, STORES, sum(updates.values(), [])), batch_id)
        table.upsert(create_df(spark, STORES, [(9, "retried")]), batch_id)
        expected |= updates
        assert_same_rows(table.read(), sum(expected.values(), []))
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 2


def test_temporary_table_uses_shared_folder_and_is_cleaned_up(spark):
    with temporary_table(spark.range(3)) as df:
        assert df.count() == 3
        folder = df.inputFiles()[0].split("/")[-2]
        assert find_paths(spark, get_shared_folder(spark), folder)
    assert not find_paths(spark, get_shared_folder(spark), folder)


def test_shared_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared folder"))
    assert get_shared_folder(session).startswith(f"file:{tmp_path}/shared folder/")
    assert get_shared_folder(session) == get_shared_folder(session)


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.sparkContext.master = "local[4]"
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
