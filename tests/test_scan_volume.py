"""Test that loads and repairs limit scans and keep edge-case rows. All sales data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import SCHEMAS, create_arrow_table, assert_same_rows, write_snapshot
from tillhouse.functions.text import NameMatching
from tillhouse.operators import joins
from tillhouse.plans import jobs, repairs
from tillhouse.plans.loading import SalesLoader, LoadSettings, load_pending
from tillhouse.plans.staging import BY_ROW_NO, stage_rows
from tillhouse.plans.upload import upload_in_turn
from tillhouse.schema import (
    FEED_FIELDS,
    RECEIVED_UPLOADS,
    REJECTED_ROWS,
    REPEATED_ROWS,
    SALES,
    STAGING,
)
from tillhouse.sources.tables import Snapshot
from tillhouse.sources.warehouse import Warehouse, working_copy

N_SALES = 4000
DAY = date(2025, 2, 3)


@pytest.fixture
def sifted(monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SIFT", 0)


@pytest.fixture(params=[0, joins.MIN_BYTES_TO_SIFT], ids=["sifted", "whole"])
def sifted_or_not(request, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_SIFT", request.param)


def sale(
    transaction_id,
    product="tea",
    price=2,
    store="Quay",
    representative="Ida",
    client="Zed",
):
    return transaction_id, DAY, product, price, store, representative, client


def generate_sales():
    return [sale(f"t{n}") for n in range(N_SALES)]


def make_feed_rows(*rows):
    """Build sequentially numbered feed rows from (upload_id, sale) pairs."""
    return [
        (
            n,
            upload_id,
            datetime.min,
            *(None if field is None else str(field) for field in fields),
        )
        for n, (upload_id, fields) in enumerate(rows)
    ]


def count_scans(spark, action) -> int:
    """Count the rows `action` reads from files and checkpoints, in multiples of `N_SALES`."""
    context = spark.sparkContext._jsc.sc()
    first_stage = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage, context.dagScheduler().nextStageId())
    n_rows = sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )
    return round(n_rows / N_SALES)


def test_corrections_with_new_dimension_members_add_no_fact_scan(
    spark, tmp_path, sifted
):
    orphans = [(f"t{n}", DAY, n + 1, n + 2, n + 3, n + 4) for n in range(N_SALES)]
    feed = make_feed_rows((1, sale("t0", price=3)))
    tables = {
        "staging_rows": [sale("t0")],
        "fact_transactions": orphans,
        "feed_rows": feed,
    }
    snapshot = Snapshot(spark, write_snapshot(tmp_path, **tables))
    warehouse = working_copy(snapshot, STAGING, SALES)
    original_conf = spark.conf.getAll
    assert (
        0
        < count_scans(
            spark, lambda: repairs.apply_corrections(warehouse, snapshot.feed_rows)
        )
        <= 2
    )
    assert_same_rows(
        warehouse.sales, [("t0", DAY, *range(N_SALES + 1, N_SALES + 5)), *orphans[1:]]
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("store_id", "has_statistics"), [(None, True), (6, False), (6, True)]
)
def test_column_max_with_and_without_parquet_statistics(
    spark, tmp_path, store_id, has_statistics
):
    warehouse = Warehouse(spark, folder=str(tmp_path))
    columns = ["product_id", "store_id"]
    warehouse.create_tables(SALES)
    assert_same_rows(warehouse.highest(SALES, columns), [(None, None)])
    warehouse.append(SALES, warehouse.sales)
    sales = create_arrow_table(
        SCHEMAS[SALES], [(None, DAY, n, store_id, 1, 1) for n in (3, 5, -9)]
    )
    parquet_path = tmp_path / SALES / "initial" / "sales.parquet"
    pq.write_table(
        sales, parquet_path, row_group_size=1, write_statistics=has_statistics
    )
    assert_same_rows(warehouse.highest(SALES, columns), [(5, store_id)])


def test_corrections_handle_nulls_and_duplicate_ids(spark, tmp_path, sifted_or_not):
    data_dir = write_snapshot(
        tmp_path,
        staging_rows=[
            sale("a"),
            sale("b", client=None),
            sale("c"),
            sale("c", price=5),
            sale(None),
        ],
        fact_transactions=[(id_, DAY, 1, 1, 1, 1) for id_ in ("a", "a", "b", "c")],
        feed_rows=make_feed_rows(
            (1, sale("\ta ", price=3)),
            (1, sale("a", price=None)),
            (1, sale(None, price=4)),
            (1, sale("b")),
            (1, sale("c", price=7)),
        ),
    )
    corrected = jobs.apply_corrections(spark, data_dir)[
        "transaction_id", "staged_price"
    ]
    # An ID staged twice fans out to one row per combination of old row, new row and sale.
    assert_same_rows(corrected, [("a", 3), ("b", 2), *[("c", 7)] * 8])


def test_staging_evaluates_each_raw_row_once(spark, tmp_path, sifted):
    feed = make_feed_rows(
        *((1, fields) for fields in generate_sales()), (2, sale("t0")), (2, sale(None))
    )
    snapshot = Snapshot(spark, write_snapshot(tmp_path, feed_rows=feed))
    warehouse = working_copy(snapshot)
    n_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_evaluated.add(batch.num_rows)
            yield batch

    raw = snapshot.feed_rows.mapInArrow(count_rows, snapshot.feed_rows.schema)
    assert 0 < count_scans(spark, lambda: stage_rows(warehouse, raw)) <= 6
    assert n_evaluated.value == len(feed)
    assert_same_rows(warehouse.staging, generate_sales())


def test_staging_tracks_nulls_and_duplicate_rows_and_ids(
    spark, tmp_path, sifted_or_not
):
    feed = make_feed_rows(
        (1, sale("a")),
        (1, sale("b")),
        (1, sale("old")),
        (2, sale(" a ", price=3)),
        (2, sale("c", price=" free ")),
        (2, sale("c")),
        (3, sale(None)),
        (None, sale("d")),
    )
    feed += [feed[0], feed[4]]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, feed_rows=feed, staging_rows=[sale("old")])
    )
    warehouse = working_copy(snapshot, STAGING)
    stage_rows(warehouse, snapshot.feed_rows, BY_ROW_NO)

    assert_same_rows(warehouse.staging, map(sale, ["old", "a", "b", "c", "d"]))
    assert_same_rows(
        warehouse.table(REPEATED_ROWS)["row_no", "changed"], [(2, False), (3, True)]
    )
    rejected = warehouse.table(REJECTED_ROWS).select("row_no", "price", "reason")
    assert_same_rows(rejected, [(4, " free ", "bad_price")] * 2 + [(6, "2", "missing")])
    received = warehouse.table(RECEIVED_UPLOADS)
    assert_same_rows(
        received.drop("digest"), [("1", 4, 2), ("2", 4, 1), ("3", 1, 0), (None, 1, 0)]
    )
    by_upload = snapshot.feed_rows.groupBy(F.col("upload_id").cast("string"))
    digests = by_upload.agg(F.bit_xor(F.xxhash64("row_no", *FEED_FIELDS)))
    assert_same_rows(received["upload_id", "digest"], digests.collect())


def test_load_uses_at_most_four_scans_and_counts_edge_case_rows(spark, tmp_path):
    edge_cases = [
        sale("t0"),
        sale(None),
        sale("x", store=None),
        sale("y", representative=None),
    ]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, staging_rows=generate_sales() + edge_cases)
    )
    warehouse, counts = working_copy(snapshot), []
    assert (
        0
        < count_scans(
            spark, lambda: counts.append(SalesLoader(warehouse, snapshot.staging).run())
        )
        <= 4
    )
    assert counts == [N_SALES + 4] and warehouse.sales.count() == N_SALES + 2
    assert_same_rows(warehouse.stores, [(1, None), (2, "Quay")])
    assert_same_rows(warehouse.representatives, [(1, None), (2, "Ida")])
    assert SalesLoader(warehouse, snapshot.staging.limit(0)).run() == 0


def test_first_upload_sets_canonical_store_and_representative_names(spark, tmp_path):
    feed = make_feed_rows(
        (2, sale("a")), (1, sale("b", store="quay", representative="ida"))
    )
    snapshot = Snapshot(spark, write_snapshot(tmp_path, feed_rows=feed))
    warehouse = working_copy(snapshot)
    settings = LoadSettings(name_matching=NameMatching.IGNORE_CASE_AND_ACCENTS)
    assert upload_in_turn(warehouse, snapshot.feed_rows, settings) == 2
    assert_same_rows(warehouse.stores, [(1, "quay")])
    assert_same_rows(warehouse.representatives, [(1, "ida")])


def test_first_load_scans_fact_table_once(spark, tmp_path):
    orphans = [(f"t{n}", DAY, n + 1, n + 2, n + 3, n + 4) for n in range(N_SALES)]
    data_dir = write_snapshot(
        tmp_path, staging_rows=[sale("new")], fact_transactions=orphans
    )
    warehouse = working_copy(Snapshot(spark, data_dir), STAGING, SALES)
    assert count_scans(spark, lambda: load_pending(warehouse)) == 1
    inserted = warehouse.sales.filter("transaction_id = 'new'")
    assert_same_rows(inserted, [("new", DAY, *range(N_SALES + 1, N_SALES + 5))])


def test_selecting_upload_to_retract_adds_no_scan(spark, tmp_path, monkeypatch):
    feed = make_feed_rows(
        *((n // 40, fields) for n, fields in enumerate(generate_sales())),
        (7, sale("a")),
    )
    data_dir = write_snapshot(tmp_path, feed_rows=feed)
    retracted_ids = []
    monkeypatch.setattr(jobs, "upload_in_turn", lambda *_: 0)
    monkeypatch.setattr(
        repairs, "retract_upload", lambda *args: retracted_ids.append(args[2])
    )
    assert count_scans(spark, lambda: jobs.retract_upload(spark, data_dir)) == 1
    assert retracted_ids == [7]


def test_retraction_drops_stores_and_representatives_without_extra_scan(
    spark, tmp_path
):
    bad_sale = sale("t0", store="Arch", representative="Per", client="Abe")
    feed = make_feed_rows((1, bad_sale), *((2, fields) for fields in generate_sales()))
    snapshot = Snapshot(spark, write_snapshot(tmp_path, feed_rows=feed))
    warehouse = working_copy(snapshot)
    upload_in_turn(warehouse, snapshot.feed_rows)
    assert (
        0
        < count_scans(
            spark, lambda: repairs.retract_upload(warehouse, snapshot.feed_rows, 1)
        )
        <= 9
    )
    assert_same_rows(warehouse.stores, [(2, "Quay")])
    assert_same_rows(warehouse.representatives, [(1, "Ida")])
    assert_same_rows(warehouse.clients, [(2, "Zed")])


@pytest.mark.parametrize(
    ("upload_id", "actions"),
    [
        (None, ["replaced", "removed", "kept", "kept"]),
        (2, ["kept", "kept", "removed", "removed"]),
        (9, ["kept"] * 5),
    ],
)
def test_retraction_handles_ties_nulls_and_duplicates(
    spark, tmp_path, upload_id, actions
):
    ids = {2: ["a", "c", "d", None], 1: ["a", "b"], None: ["b", "e"]}
    feed = make_feed_rows(
        *((upload, sale(id_)) for upload in ids for id_ in ids[upload])
    )
    data_dir = write_snapshot(tmp_path, feed_rows=[*feed, feed[1]])
    outcomes = jobs.retract_upload(spark, data_dir, upload_id)
    assert_same_rows(outcomes["transaction_id", "action"], zip("abcde", actions))
