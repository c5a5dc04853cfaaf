"""Check jobs on the sample corpus against SQL and Python references and held-out labels."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from statistics import mean

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import row_multiset, index_by_id
from tests.llm.test_sanitising import plain_identifiers
from tillhouse.llm import jobs, sql
from tillhouse.llm.tokenizing import read_tokenizer


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS),
        (jobs.nearest_vectors, sql.NEAREST_VECTORS),
    ],
    ids=["near_duplicate_groups", "nearest_vectors"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
    expected = conn.sql(statement)
    actual = job(spark, sample_dir)
    assert actual.columns == list(expected.columns)
    assert row_multiset(actual) == Counter(expected.fetchall())


def test_flags_documents_containing_benchmark_items(spark, sample_dir, texts):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise(item)
        for item in read_column_by_id(sample_dir, "benchmark", "text").values()
    ]
    expected = {
        doc_id: any(map(normalise(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    flags = index_by_id(jobs.benchmark_contamination(spark, sample_dir))
    assert any(expected.values())
    assert {doc_id: row.contaminated for doc_id, row in flags.items()} == expected


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "documents", "lang")
    predictions = index_by_id(jobs.document_languages(spark, sample_dir))
    assert all(
        predictions[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id in labels
    )
    assert (
        mean(
            row.lang_pred == labels[doc_id]
            for doc_id, row in predictions.items()
            if row.held_out
        )
        >= 0.98
    )


def test_toxicity_f1_on_held_out_documents(spark, sample_dir, texts):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    predictions = index_by_id(jobs.toxicity_scores(spark, sample_dir))
    assert all(
        predictions[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id in texts
    )
    confusion = Counter(
        (y, predictions[doc_id].predicted)
        for doc_id, y in labels.items()
        if predictions[doc_id].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_source_mix_is_150_percent_of_corpus_size(spark, sample_dir, texts):
    plan = index_by_id(jobs.source_mix(spark, sample_dir))
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert {doc_id: row.size for doc_id, row in plan.items()} == sizes
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan.values())
    assert sum(row.taken for row in plan.values()) == pytest.approx(
        1.5 * sum(sizes.values()), 0.03
    )


def test_exported_tokens_match_tokenizer_output(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer(jobs.TOKENIZER_FILE))
    offset = 0
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert row_multiset(jobs.token_export(spark, sample_dir)) == Counter(expected)


def test_pii_report_lists_all_identifiers_and_no_spans_for_clean_texts(
    spark, sample_dir, texts
):
    report = index_by_id(jobs.personal_data_report(spark, sample_dir))
    assert report.keys() == texts.keys()
    for doc_id, row in report.items():
        spans = plain_identifiers(texts[doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        kinds = [span[0] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert any("generalised" in row.spans for row in report.values())
