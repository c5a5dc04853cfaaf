"""End-to-end tests for setup, upload and query. All people and sales are synthetic."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date
from decimal import Decimal
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

import tillhouse
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    create_df,
    collect_rows,
    stop_before,
)
from tillhouse import cli
from tillhouse.operators import joins
from tillhouse.plans import loading
from tillhouse.plans.clients import ClientSummary, merge_matching_clients
from tillhouse.plans.pricing import upsert_catalog_prices
from tillhouse.quality.constraints import find_foreign_key_violations
from tillhouse.reports.purchases import with_catalog_prices, build_sales_ledger
from tillhouse.schema import FEED_FIELDS, INPUT_SCHEMAS, SALES, WAREHOUSE_SCHEMAS
from tillhouse.sources.committed import UpsertTable
from tillhouse.sources.warehouse import Warehouse, working_copy
from tillhouse.streaming.uploads import UploadStream

RECORDS = """
m1,2025-03-03,mocha,5.00,Mill Rd,Ida,Gus
m2,2025-03-03,ristretto,3.00,Mill Rd,Ida,Mia
m3,2025-03-04,mocha,5.00,Mill Rd,Ida,Ana
m4,2025-03-04,mocha,5.00,Mill Rd,Ida,Joe
m5,2025-03-05,mocha,5.00,Mill Rd,Ida,Mia
m6,2025-03-06,ristretto,3.00,Mill Rd,Ida,Joe
m7,2025-03-07,mocha,5.00,Mill Rd,Ida,Tam
m8,2025-03-07,mocha,5.00,Mill Rd,Ida,Tam
m9,2025-03-07,ristretto,3.00,Mill Rd,Ida,Tam
o1,2025-03-03,mocha,4.00,"O'Neil St, ""Upper"" Deck",Per,Lou
o2,2025-03-03,chai,2.95,"O'Neil St, ""Upper"" Deck",Per,Ana
o3,2025-03-08,chai,2.95,"O'Neil St, ""Upper"" Deck",Per,Ana
"""


def write_sales_file(folder, name, records):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(",".join(FEED_FIELDS) + "\n" + records, encoding="utf-8")
    return str(folder / name)


def upload(warehouse, path, **settings):
    load_settings = tillhouse.LoadSettings(**settings)
    return tillhouse.upload(warehouse.spark, warehouse.database, path, load_settings)


def collect_warehouse_rows(warehouse):
    tables = {
        name: collect_rows(warehouse.table(name)) for name in warehouse.table_names()
    }
    return {name: Counter(map(repr, rows)) for name, rows in tables.items()}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Provide a report runner over `RECORDS` that returns (client, day of month, ...) tuples."""
    warehouse = tillhouse.setup(spark, f"test_{uuid4().hex}")
    overrides = create_df(
        spark, INPUT_SCHEMAS["price_overrides"], [("mocha", Decimal("5.00"))]
    )
    path = write_sales_file(tmp_path_factory.mktemp("inbox"), "sales.csv", RECORDS)
    assert upload(warehouse, path, price_overrides=overrides) == 12

    def run_report(*query_args):
        rows = collect_rows(tillhouse.query(spark, warehouse.database, *query_args))
        return [
            (name, sale_date.day, *map(str, rest)) for _, name, sale_date, *rest in rows
        ]

    return run_report


@pytest.mark.parametrize("report", ["get_customers_sort", "get_customers_sort_optim"])
def test_product_filter_applies_to_latest_purchase_and_spend_covers_all_stores(
    ask, report
):
    expected = [("Ana", 4, "10.90"), ("Mia", 5, "8.00"), ("Gus", 3, "5.00")]
    assert ask(report, "Mill Rd", "mocha") == expected
    assert ask(report, 'O\'Neil St, "Upper" Deck', "mocha") == [("Lou", 3, "5.00")]


def test_last_day_reports_keep_ties(ask):
    assert ask("get_customers_sort_ties", "Mill Rd", "mocha")[:3] == [
        ("Tam", 7, "13.00"),
        ("Tam", 7, "13.00"),
        ("Ana", 4, "10.90"),
    ]
    with_product = ask("get_customers", "Mill Rd", "ristretto", True)
    assert sorted(with_product) == [("Joe", 6, "ristretto"), ("Tam", 7, "ristretto")]


def test_query_parameters_are_treated_as_literals(ask):
    assert ask("get_customers", "x' OR 'a'='a", "mocha") == []
    assert ask("get_customers_sort", "Mill Rd", "%") == []
    with pytest.raises(tillhouse.UnknownReportError):
        ask("insert_stores")


def test_invalid_rows_and_files_are_quarantined_once(warehouse, tmp_path):
    invalid_record = "a,2025-02-30,tea,1,S,R,Invalid\n"
    valid_records = "a,2025-02-03,tea,1,S,R,First\na,2025-02-03,tea,1,S,R,Again\n"
    write_sales_file(
        tmp_path / "inbox", "1.csv", invalid_record + invalid_record + valid_records
    )
    write_sales_file(
        tmp_path / "inbox", "2.csv", "a,2025-02-03,tea,1,S,R,Another file\nb,2025-02-03"
    )
    (tmp_path / "inbox" / "3.csv").write_text(",".join(FEED_FIELDS[:-1]))

    assert upload(warehouse, str(tmp_path / "inbox")) == 1
    assert_same_rows(warehouse.clients, [(1, "First")])
    rejected = warehouse.table("rejected_rows").select("row_no", "reason")
    assert_same_rows(rejected, [(1, "bad_date"), (2, "bad_date"), (2, "missing")])
    assert_same_rows(
        warehouse.table("refused_files").select("missing_columns"), [("client_name",)]
    )
    duplicates = warehouse.table("repeated_rows").select(
        "row_no", "client_name", "changed"
    )
    assert_same_rows(duplicates, [(4, "Again", True), (1, "Another file", True)])

    before = collect_warehouse_rows(warehouse)
    assert upload(warehouse, str(tmp_path / "inbox")) == 0
    assert collect_warehouse_rows(warehouse) == before
    reopened = tillhouse.setup(
        warehouse.spark, f"{warehouse.database}_again", warehouse.location
    )
    assert collect_warehouse_rows(reopened) == before


def test_incremental_upload_preserves_ids_and_prices(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    upload(
        warehouse,
        write_sales_file(tmp_path, "1.csv", "b,2025-02-03,tea,2,Quay,Ida,Zed"),
    )
    later_records = (
        "a,2025-02-04,tea,9,Quay,Ida,Zed\nc,2025-02-04,tea,3,Arch,Quay,Abe\n"
    )
    later_records += " b ,2025-02-04,x,1,x,x,x"
    assert upload(warehouse, write_sales_file(tmp_path, "2.csv", later_records)) == 2
    assert_same_rows(warehouse.clients, [(1, "Zed"), (2, "Abe")])
    assert_same_rows(warehouse.representatives, [(1, "Ida"), (2, "Quay")])
    assert_same_rows(warehouse.products, [(1, "tea", 2, 1), (2, "tea", 3, 2)])


def test_incremental_load_reads_only_new_staging_files_and_reads_sales_once(
    warehouse, tmp_path
):
    upload(warehouse, write_sales_file(tmp_path, "1.csv", RECORDS))
    with (
        mock.patch.object(
            loading, "absent_from", wraps=loading.absent_from
        ) as absent_from_spy,
        mock.patch.object(
            Warehouse, "table", autospec=True, side_effect=Warehouse.table
        ) as table_spy,
    ):
        assert (
            upload(
                warehouse,
                write_sales_file(tmp_path, "2.csv", "n,2025-02-03,tea,2,S,R,C"),
            )
            == 1
        )
    assert absent_from_spy.call_args.args[0].count() == 1
    assert [call.args[1] for call in table_spy.call_args_list].count(SALES) == 1


def test_new_dimension_rows_do_not_reuse_orphaned_foreign_keys(
    spark, warehouse, tmp_path
):
    orphan = ("old", date(2020, 1, 1), 1, 1, 1, 1)
    warehouse.append(SALES, create_df(spark, WAREHOUSE_SCHEMAS[SALES], [orphan]))
    upload(
        warehouse,
        write_sales_file(tmp_path, "1.csv", "a,2025-02-03,tea,2,Quay,Ida,Zed"),
    )
    assert find_foreign_key_violations(warehouse).count() == 4


def test_name_variants_share_a_dimension_row_across_uploads(warehouse, tmp_path):
    name_matching = tillhouse.NameMatching.IGNORE_CASE_AND_ACCENTS
    first_records = "a,2025-02-03,tea,2,café,Ida,zoë\nb,2025-02-03,Tea,3,Cafe,Ida,Zoe"
    upload(
        warehouse,
        write_sales_file(tmp_path, "1.csv", first_records),
        name_matching=name_matching,
    )
    second_path = write_sales_file(tmp_path, "2.csv", "c,2025-02-04,TEA,4,CAFÉ,IDA,ZOE")
    assert [
        upload(warehouse, second_path, name_matching=name_matching) for _ in range(2)
    ] == [1, 0]
    ledger = build_sales_ledger(warehouse.sales, warehouse).drop(
        "transaction_id", "transaction_date"
    )
    assert_same_rows(ledger, [("Tea", "Cafe", "Ida", "Zoe", 2)] * 3)


def test_upload_recovers_from_failure_at_each_write(warehouse, tmp_path):
    path = write_sales_file(tmp_path, "sales.csv", RECORDS)
    for table in ("staging_rows", "dim_stores", "dim_products", "fact_transactions"):
        with (
            stop_before(Warehouse, "append", lambda _, name, df: name == table),
            pytest.raises(InjectedFailure),
        ):
            upload(warehouse, path)
    after_failure = collect_warehouse_rows(warehouse)
    assert upload(warehouse, path) == 12
    after_retry = collect_warehouse_rows(warehouse)
    assert (
        after_retry.pop("fact_transactions").total()
        == after_retry["staging_rows"].total()
        == 12
    )
    assert (
        after_retry.pop("finished_loads").total() == 1
        and not after_retry["repeated_rows"]
    )
    assert after_retry.items() <= after_failure.items()
    assert find_foreign_key_violations(warehouse).isEmpty()


def test_failed_client_merge_does_not_orphan_sales(spark, odd_dir):
    snapshot = tillhouse.Snapshot(spark, odd_dir)
    interrupted, baseline = (
        working_copy(snapshot, "dim_clients", "fact_transactions") for _ in range(2)
    )
    with stop_before(Warehouse, "replace", lambda _, name, df: name == "dim_clients"):
        with pytest.raises(InjectedFailure):
            merge_matching_clients(interrupted)
    orphans = [
        tables.sales.join(tables.clients, "client_id", "left_anti")
        for tables in (interrupted, snapshot)
    ]
    assert_same_rows(orphans[0], orphans[1].collect())
    merge_matching_clients(interrupted)
    merge_matching_clients(baseline)
    assert collect_warehouse_rows(interrupted) == collect_warehouse_rows(baseline)


def test_catalog_price_upsert_is_idempotent(spark, odd_dir):
    snapshot = tillhouse.Snapshot(spark, odd_dir)
    warehouse = working_copy(snapshot, "dim_stores", "dim_products")
    upsert_catalog_prices(warehouse, snapshot.staging)
    expected = warehouse.products.collect()
    upsert_catalog_prices(warehouse, snapshot.staging)
    assert_same_rows(warehouse.products, expected)


def test_client_summary_batch_retry_is_idempotent(spark, odd_dir, tmp_path):
    snapshot = tillhouse.Snapshot(spark, odd_dir)
    priced_sales = with_catalog_prices(snapshot.sales, snapshot.products)
    for batch_id, condition in [
        (0, "sales_repr_id < 2"),
        *[(1, "sales_repr_id >= 2")] * 2,
    ]:
        ClientSummary(spark, str(tmp_path)).add(
            priced_sales.filter(condition), batch_id
        )
    summary = ClientSummary(spark, str(tmp_path)).read(since_batch=1).collect()
    assert sum(row.n_sales for row in summary) == priced_sales.count()


def test_cli_end_to_end(spark, tmp_path, odd_dir, capsys):
    db_args = ["--database", "from_shell", "--location", str(tmp_path / "o'clock db")]
    path = write_sales_file(tmp_path, "sales.csv", RECORDS)
    with pytest.raises(SystemExit, match="run setup first"):
        cli.main(["upload", path, *db_args])
    cli.main(["setup", *db_args])
    cli.main(["upload", path, "--price", "chai=3.05", *db_args])

    db_args[1] = "from_another_shell"
    cli.main(
        [
            "query",
            "--report=get_customers_sort",
            "--store=Mill Rd",
            "--product=mocha",
            *db_args,
        ]
    )
    assert "11.10" in capsys.readouterr().out
    cli.main(["job", "majority_price", odd_dir, "--output", str(tmp_path / "prices")])
    assert not spark.read.parquet(str(tmp_path / "prices")).isEmpty()


def test_running_watch_ingests_underscore_prefixed_file(spark, warehouse, tmp_path):
    write_sales_file(tmp_path / "inbox", "_m.csv", "b,2025-02-03,tea,2,Quay,Ida,Zed")
    job = UploadStream(warehouse, str(tmp_path / "inbox"), str(tmp_path / "progress"))
    with stop_before(UpsertTable, "upsert"), pytest.raises(StreamingQueryException):
        job.watch(every="1 second")
    assert warehouse.sales.count() == 1
    job.watch()
    assert warehouse.sales.count() == 1 and warehouse.table("repeated_rows").isEmpty()


def test_watch_ingests_each_file_once(warehouse, tmp_path):
    inbox = tmp_path / "in box"
    watch_args = [
        "watch",
        str(inbox),
        str(tmp_path / "progress"),
        "--database",
        warehouse.database,
    ]
    write_sales_file(inbox, "m.csv", "b,2025-02-03,tea,2,Quay,Ida,Zed")
    cli.main(watch_args)
    os.utime(
        write_sales_file(inbox, "a.csv", "a,2025-02-04,tea,9,Quay,Ida,Zed"), (0, 0)
    )
    write_sales_file(inbox, "_z.csv", "c,2025-02-04,tea,9,Quay,Ida,Zed")
    cli.main(watch_args)
    ledger = build_sales_ledger(warehouse.sales, warehouse).select(
        "transaction_id", "catalog_price"
    )
    assert_same_rows(ledger, [("a", 2), ("b", 2), ("c", 2)])
