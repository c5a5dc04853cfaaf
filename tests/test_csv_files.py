"""Test CSV parsing against the standard library reader. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import random
import re

import pytest

from tests.support import (
    read_archived_files,
    assert_same_rows,
    parse_csv_records,
    expected_records,
    write_feed_snapshot_from_files,
    create_df,
    fetch_sql_rows,
)
from tillhouse.plans import jobs, sql
from tillhouse.quality.jobs import file_audit
from tillhouse.schema import FEED_FIELDS
from tillhouse.sources import csv_files, csv_pages
from tillhouse.sql_views import FEED_CTES

HEADER = ",".join(FEED_FIELDS)


def generate_malformed_files():
    rng = random.Random(1)
    fragments = [
        "a",
        "é",
        " ",
        "\\",
        ",",
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "NULL",
    ]
    headers = [
        HEADER,
        f'\n\r\n"note\nto self",price,{HEADER}',
        HEADER.replace(",", ";"),
        "price",
    ]
    texts = [
        f"{header}\n" + "".join(rng.choices(fragments, k=600)) for header in headers * 3
    ]
    return list(
        enumerate([*texts, "", "\n", HEADER, f'{HEADER}\r\n""\n \n"' + '""x\n' * 500])
    )


@pytest.mark.parametrize("page_bytes", [csv_files.PAGE_BYTES, 101])
def test_whole_file_and_paged_reads_match_reference_parser(spark, tmp_path, page_bytes):
    files = generate_malformed_files()
    input_dir = tmp_path / "in box"
    csv_files.unpack_archive(
        create_df(spark, "file_id bigint, csv_text string", files), str(input_dir)
    )
    file_id = csv_files.archived_file_id("file")
    scan = csv_files.scan_csv(spark, str(input_dir), page_bytes).withColumn(
        "file", file_id
    )
    assert_same_rows(csv_files.get_data_records(scan), expected_records(files))
    rejected_files = csv_files.refused_files(scan).filter("record_no = 0")
    missing_columns = dict(rejected_files.select("file", "missing_columns").collect())
    assert missing_columns.keys() == {2, 3, 6, 7, 10, 11, 12, 13}
    assert (missing_columns[2], missing_columns[3]) == (
        HEADER,
        HEADER.replace("price,", ""),
    )


def test_large_file_pages_are_not_shuffled(spark, tmp_path, capsys, monkeypatch):
    (tmp_path / "long.csv").write_text(f"{HEADER}\n" + 'a,"b\nc"\n' * 200)
    original_checkpointed = csv_pages.checkpointed
    monkeypatch.setattr(
        csv_pages,
        "checkpointed",
        lambda df: df.explain("formatted") or original_checkpointed(df),
    )
    records = csv_files.get_data_records(
        csv_files.scan_csv(spark, str(tmp_path), page_bytes=301)
    )
    records.explain("formatted")
    plans = capsys.readouterr().out
    shuffled_columns = re.findall(r"\) Exchange\nInput .*: \[(.*)]", plans)
    assert shuffled_columns and not re.findall(
        r"\b(text|records?|outside|inside)#", " ".join(shuffled_columns)
    )
    assert records.count() == 200


def test_handles_page_boundary_after_every_line(spark, tmp_path):
    files = [
        *generate_malformed_files(),
        (-1, f'{HEADER}\r\na\r\n\r\n"b\r\n\r\n"\r\n\r\nc'),
    ]
    csv_files.unpack_archive(
        create_df(spark, "file_id bigint, csv_text string", files), str(tmp_path)
    )
    records = csv_files.get_data_records(
        csv_files.scan_csv(spark, str(tmp_path), page_bytes=1)
    )
    file_id = csv_files.archived_file_id("file")
    assert_same_rows(records.withColumn("file", file_id), expected_records(files))


@pytest.mark.parametrize("page_bytes", [csv_files.PAGE_BYTES, 40])
def test_files_are_read_or_rejected_regardless_of_name_or_size(
    spark, tmp_path, page_bytes
):
    valid_csv = f"{HEADER}\na\nb\n".encode()
    readable_files = [
        "_march.csv",
        ".april.csv",
        "sales[1].csv",
        "sales1.csv",
        "deep/100% é.csv",
    ]
    invalid_files = {
        "mark.csv": (b"\xef\xbb\xbf" + valid_csv, "bad_header"),
        "packed.csv.gz": (gzip.compress(valid_csv), "not_utf8"),
        "latin.csv": (valid_csv + "José".encode("latin-1"), "not_utf8"),
        "none.csv": (b"", "empty"),
        "open.csv": (valid_csv + b'"c\n' + b"d\n" * 99, "unclosed_quote"),
    }
    contents = dict.fromkeys([*readable_files, "_SUCCESS", "half.csv.tmp"], valid_csv)
    (tmp_path / "deep").mkdir()
    for name, content in (
        contents | {name: case[0] for name, case in invalid_files.items()}
    ).items():
        (tmp_path / name).write_bytes(content)

    scan = csv_files.scan_csv(spark, str(tmp_path), page_bytes)
    counts = csv_files.get_data_records(scan).groupBy("file").count()
    assert_same_rows(
        counts,
        [(f"file:{tmp_path}/{name}", 2) for name in [*readable_files, "open.csv"]],
    )
    reasons = [
        (f"file:{tmp_path}/{name}", reason)
        for name, (_, reason) in invalid_files.items()
    ]
    assert_same_rows(csv_files.refused_files(scan).select("file", "reason"), reasons)
    scanned_files = (
        csv_files.scan_csv(spark, str(tmp_path / "sales[1].csv"))
        .select("file")
        .distinct()
    )
    assert_same_rows(scanned_files, [(f"file:{tmp_path}/sales[1].csv",)])


def test_duplicate_log_contains_all_valid_records_except_first_per_id(
    spark, odd_dir, tmp_path
):
    query = f"""
        WITH {FEED_CTES}
        SELECT v.upload_id,
            v.row_no + 1 - (SELECT min(row_no) FROM feed_rows WHERE upload_id = v.upload_id),
            {", ".join(f"v.{field}" for field in FEED_FIELDS)},
            {" OR ".join(f"v.{field} <> f.{field}" for field in FEED_FIELDS)}
        FROM valid v JOIN firsts f ON v.transaction_id = f.transaction_id AND v.row_no > f.row_no
    """
    expected = fetch_sql_rows(write_feed_snapshot_from_files(odd_dir, tmp_path), query)
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(jobs.upload_repeat_log(spark, odd_dir), expected)


def test_long_field_does_not_cause_stack_overflow(spark, tmp_path):
    (tmp_path / "long.csv").write_text(f'{HEADER}\n"' + '""x,\n' * 200_000 + '"')
    scan = csv_files.scan_csv(spark, str(tmp_path / "long.csv"))
    (record,) = csv_files.get_data_records(scan).collect()
    assert record.transaction_id == '"x,\n' * 200_000


def test_scans_archived_files(spark, data_dir):
    assert_same_rows(
        jobs.csv_scan(spark, data_dir), expected_records(read_archived_files(data_dir))
    )


def test_uploads_archived_files(spark, data_dir, tmp_path):
    feed_dir = write_feed_snapshot_from_files(data_dir, tmp_path)
    assert_same_rows(
        jobs.upload_csv_files(spark, data_dir),
        fetch_sql_rows(feed_dir, sql.UPLOADED_FEED),
    )


def test_audits_archived_files(spark, data_dir):
    expected, first_id_by_text = [], {}
    for file_id, text in read_archived_files(data_dir):
        header, *records = parse_csv_records(text) or [[]]
        missing_columns = ",".join(name for name in FEED_FIELDS if name not in header)
        status = "empty" if not text else "refused" if missing_columns else "ok"
        n_ragged = sum(len(record) != len(header) for record in records)
        counts = (None, None) if missing_columns else (len(records), n_ragged)
        expected.append(
            (file_id, status, missing_columns, *counts, first_id_by_text.get(text))
        )
        first_id_by_text.setdefault(text, file_id)
    assert_same_rows(file_audit(spark, data_dir), expected)
