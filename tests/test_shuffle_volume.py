"""Test that loads and repairs shuffle full rows only for matching IDs. Sales data is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, fetch_sql_rows, write_snapshot
from tillhouse.operators import joins
from tillhouse.plans import jobs, repairs, sql
from tillhouse.plans.loading import pending_load
from tillhouse.plans.staging import BY_UPLOAD, get_first_valid_rows, stage_rows
from tillhouse.schema import REPEATED_ROWS, SALES, STAGING
from tillhouse.sources.tables import Snapshot
from tillhouse.sources.warehouse import working_copy

N_SALES = 4000
NAME_BYTES = 120
# Client names are random, so a shuffle of one table's names cannot compress below this size.
TOTAL_NAME_BYTES = N_SALES * NAME_BYTES
DAY = date(2025, 2, 3)


@pytest.fixture(autouse=True)
def small_tables_count_as_large(monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SIFT", 0, raising=False)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 5)


def sale(index, price=2):
    client_name = random.Random(index).randbytes(NAME_BYTES).hex()
    return f"t{index}", DAY, "tea", price, "Quay", "Ida", client_name


def make_feed_rows(sales):
    return [(n, 1, datetime.min, *map(str, fields)) for n, fields in enumerate(sales)]


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_correction_does_not_shuffle_unchanged_sales(spread_spark, tmp_path):
    sales = [sale(n) for n in range(N_SALES)]
    corrections = [sale(n, price=3) for n in range(8)]
    data_dir = write_snapshot(
        tmp_path, staging_rows=sales, feed_rows=make_feed_rows(sales + corrections)
    )
    snapshot = Snapshot(spread_spark, data_dir)
    warehouse = working_copy(snapshot, STAGING, SALES)
    bytes_before = get_shuffle_write_bytes(spread_spark)
    repairs.apply_corrections(warehouse, snapshot.feed_rows)
    assert 0 < get_shuffle_write_bytes(spread_spark) - bytes_before < TOTAL_NAME_BYTES
    assert_same_rows(warehouse.staging, corrections + sales[8:])


def test_corrections_on_large_tables_match_reference_sql(spark, odd_dir):
    assert_same_rows(
        jobs.apply_corrections(spark, odd_dir),
        fetch_sql_rows(odd_dir, sql.CORRECTED_SALES),
    )


@pytest.mark.parametrize("max_packed", [20, 19])
def test_filter_by_keys_is_exact_at_and_above_packing_limit(
    spread_spark, monkeypatch, max_packed
):
    monkeypatch.setattr(joins, "MAX_PACKED_NUMBERS", max_packed)
    table = spread_spark.range(100)
    keys = spread_spark.range(90, 110)
    assert_same_rows(
        joins.filter_by_keys(table, keys, "left_semi"), zip(range(90, 100))
    )
    assert_same_rows(joins.filter_by_keys(table, keys, "left_anti"), zip(range(90)))


def test_staging_shuffles_only_rows_with_duplicate_ids(spread_spark, tmp_path):
    existing, new = (
        [sale(n) for n in range(start, start + N_SALES)] for start in (0, N_SALES)
    )
    duplicates = [sale(0, price=3), sale(1), sale(N_SALES, price=3), sale(N_SALES + 1)]
    data_dir = write_snapshot(
        tmp_path, staging_rows=existing, feed_rows=make_feed_rows(new + duplicates)
    )
    snapshot = Snapshot(spread_spark, data_dir)
    warehouse = working_copy(snapshot, STAGING)
    bytes_before = get_shuffle_write_bytes(spread_spark)
    stage_rows(warehouse, snapshot.feed_rows)
    assert 0 < get_shuffle_write_bytes(spread_spark) - bytes_before < TOTAL_NAME_BYTES
    assert_same_rows(warehouse.staging, existing + new)
    logged = warehouse.table(REPEATED_ROWS).select("transaction_id", "changed")
    assert_same_rows(logged, [(id_, price == 3) for id_, _, _, price, *_ in duplicates])


def test_finding_pending_sales_does_not_shuffle_client_names(spread_spark, tmp_path):
    sales = [sale(n) for n in range(N_SALES + 100)]
    loaded = set(random.Random(1).sample(sales, N_SALES // 2))
    facts = [(id_, DAY, 1, 1, 1, 1) for id_, *_ in loaded]
    data_dir = write_snapshot(
        tmp_path, staging_rows=sales[:N_SALES], fact_transactions=facts
    )
    warehouse = working_copy(Snapshot(spread_spark, data_dir), STAGING, SALES)
    (tmp_path / "later").mkdir()
    incremental_dir = write_snapshot(tmp_path / "later", staging_rows=sales[N_SALES:])
    warehouse.fill_from(Snapshot(spread_spark, incremental_dir), [STAGING])
    bytes_before = get_shuffle_write_bytes(spread_spark)
    with pending_load(
        warehouse, warehouse.staging.filter("transaction_id != 't0'")
    ) as load:
        assert (
            0 < get_shuffle_write_bytes(spread_spark) - bytes_before < TOTAL_NAME_BYTES
        )
        assert_same_rows(load.staged, set(sales[1:]) - loaded)


def test_incremental_upload_into_large_tables_matches_reference_sql(spark, odd_dir):
    expected = fetch_sql_rows(odd_dir, sql.INCREMENTAL_UPLOAD)
    assert_same_rows(jobs.upload_incremental(spark, odd_dir), expected)


def test_deduplication_shuffles_only_rows_with_duplicate_ids(spread_spark, tmp_path):
    sales = [sale(n) for n in range(N_SALES)]
    feed = make_feed_rows(
        [sale(0, price="free"), *sales, (" t1 ", *sale(1, price=3)[1:])]
    )
    raw = Snapshot(spread_spark, write_snapshot(tmp_path, feed_rows=feed)).feed_rows
    bytes_before = get_shuffle_write_bytes(spread_spark)
    assert_same_rows(
        get_first_valid_rows(raw, BY_UPLOAD).drop(*BY_UPLOAD, "received_at"), sales
    )
    assert 0 < get_shuffle_write_bytes(spread_spark) - bytes_before < TOTAL_NAME_BYTES


def test_retraction_from_large_tables_matches_reference_sql(spark, odd_dir):
    expected = fetch_sql_rows(odd_dir, sql.SALES_AFTER_RETRACTION)
    assert_same_rows(jobs.retract_upload(spark, odd_dir), expected)
