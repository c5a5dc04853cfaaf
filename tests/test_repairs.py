"""Test that repairs recover from failures and are idempotent. All sales data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    InjectedFailure,
    assert_same_rows,
    create_df,
    collect_rows,
    stop_before,
)
from tillhouse.plans import jobs, repairs
from tillhouse.plans.upload import upload_in_turn
from tillhouse.quality.constraints import find_foreign_key_violations
from tillhouse.reports.jobs import run_query
from tillhouse.reports.purchases import build_sales_ledger
from tillhouse.schema import INPUT_SCHEMAS, WAREHOUSE_SCHEMAS
from tillhouse.sources.committed import read_published
from tillhouse.sources.tables import Snapshot
from tillhouse.sources.warehouse import Warehouse, working_copy

FEED = [
    (1, "a|2025-02-03|tea|9|Quay|Ida|Zed"),
    (1, "b|2025-02-03|chai|4|Arch|Per|Abe"),
    (2, "a|2025-02-04|tea|2|Quay|Ida|Mia"),
    (2, "c|2025-02-04|tea|3|Quay|Ida|Zed"),
    (2, "d|05/02/2025|tea|$2,50|Quay|Ida|Zed"),
    (2, "e|soon|tea|2|Quay|Ida|Zed"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (n, upload, datetime.min, *line.split("|"))
        for n, (upload, line) in enumerate(FEED)
    ]
    return create_df(spark, INPUT_SCHEMAS["feed_rows"], rows)


@pytest.fixture(scope="module")
def original(spark, empty_dir, raw):
    warehouse = working_copy(Snapshot(spark, empty_dir))
    upload_in_turn(warehouse, raw)
    return warehouse


@pytest.fixture
def loaded(original):
    return working_copy(original, *original.table_names())


def select_sale_details(warehouse):
    sales = build_sales_ledger(warehouse.sales, warehouse)
    return sales.select("transaction_id", "client_name", "catalog_price")


def assert_recovers_after_failure(warehouse, failing_table, repair):
    with stop_before(Warehouse, "replace", lambda _, name, df: name == failing_table):
        with pytest.raises(InjectedFailure):
            repair()
    assert find_foreign_key_violations(warehouse).isEmpty()
    repair()
    repaired_tables = {
        name: collect_rows(warehouse.table(name)) for name in WAREHOUSE_SCHEMAS
    }
    repair()
    for name, rows in repaired_tables.items():
        assert_same_rows(warehouse.table(name), rows)


def test_correction_updates_sale_but_not_catalog_price(loaded, raw):
    assert_recovers_after_failure(
        loaded, "staging_rows", lambda: repairs.apply_corrections(loaded, raw)
    )
    assert_same_rows(
        select_sale_details(loaded), [("a", "Mia", 9), ("b", "Abe", 4), ("c", "Zed", 9)]
    )


def test_retraction_rolls_back_dimension_members_and_prices(loaded, raw):
    assert_recovers_after_failure(
        loaded, "dim_products", lambda: repairs.retract_upload(loaded, raw, 1)
    )
    assert_same_rows(select_sale_details(loaded), [("a", "Mia", 2), ("c", "Zed", 2)])
    assert_same_rows(loaded.clients, [(2, "Zed"), (3, "Mia")])


def test_repaired_quarantine_row_is_loaded_once(loaded):
    for status in ("loaded", "repeated"):
        outcomes = repairs.reload_quarantine(loaded).select("row_no", "status")
        assert_same_rows(outcomes, [(4, status), (5, "invalid")])
        assert loaded.sales.count() == 4 and loaded.table("rejected_rows").count() == 2


def test_missing_dimension_member_is_restored_once(loaded, original):
    loaded.replace("dim_clients", loaded.clients.filter("client_name = 'Abe'"))
    assert [repairs.restore_missing_members(loaded).count() for _ in range(2)] == [1, 0]
    assert_same_rows(loaded.clients, original.clients.collect())


def test_majority_price_repair_publishes_overrides_and_staging(
    spark, odd_dir, tmp_path
):
    changes = jobs.majority_price_repair(spark, odd_dir, str(tmp_path))
    prices = changes.select("product_name", "new_price").distinct().collect()
    assert_same_rows(read_published(spark, f"{tmp_path}/price_overrides"), prices)
    staged = read_published(spark, f"{tmp_path}/staging_rows").collect()
    assert len(staged) == Snapshot(spark, odd_dir).staging.count()
    assert all(
        dict(prices).get(row.product_name, row.price) == row.price for row in staged
    )


def test_rejected_requests_are_logged_as_errors(spark, sample_dir, caplog):
    run_query(spark, sample_dir)
    rejections = [
        record for record in caplog.records if "is not a report" in record.getMessage()
    ]
    assert rejections and {record.levelname for record in rejections} == {"ERROR"}
