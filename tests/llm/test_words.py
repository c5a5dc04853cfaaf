from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import row_multiset, create_df
from tillhouse.llm.batches import slice_by_bytes
from tillhouse.llm.hash_filter import BloomFilter
from tillhouse.llm.tables import MAX_LABELS, deduplicate_by_id, sample_per_label
from tillhouse.llm.words import plain_words, spaced_words

TEXTS = st.lists(st.text("aB1 \t\n\x0b\x1c.é—\xa0中😀", max_size=12), max_size=6)


def to_word_lists(words):
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    spans = words.spans().tolist()
    word_spans = [(word, *span) for word, span in zip(decoded_words, spans)]
    return [word_spans[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    for tokenize, pattern in (spaced_words, r"[^\x20\x09-\x0D]+"), (
        plain_words,
        r"中|[aB1é]+",
    ):
        expected = [
            [(m[0].lower(), *m.span()) for m in re.finditer(pattern, t)] for t in texts
        ]
        assert to_word_lists(tokenize(sliced)) == expected


def test_plain_words_normalizes_case_and_unicode_but_spaced_words_only_ascii_case():
    texts = pa.array(["CAFÉ café café"])
    assert len(set(plain_words(texts).hashes())) == 1
    assert len(set(spaced_words(texts).hashes())) == 3


def test_slices_cover_all_rows_and_exceed_byte_limit_by_at_most_one_text():
    texts = pa.array(["x" * size for size in (0, 5000, 10, 10, 900, 900, 0, 3000)])
    slices = slice_by_bytes(texts, 2000)
    assert [text for row_slice in slices for text in texts[row_slice]] == list(texts)
    assert all(
        sum(map(len, texts[row_slice].to_pylist()[:-1])) <= 2000 for row_slice in slices
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(4000).select(F.xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter.of(hashes, "hash")
    members = hashes.toArrow()["hash"].to_numpy()
    assert bloom_filter.may_hold(members).all()
    assert bloom_filter.may_hold(members * 31 + 7).mean() < 0.01
    assert not BloomFilter.of(hashes.limit(0), "hash").may_hold(members).any()


def test_sample_per_label_caps_common_labels_and_keeps_all_rare_rows(spark):
    label = F.when(F.col("id") < 7, "rare").when(F.col("id") < 9000, "common")
    df = spark.range(10_000).select(F.col("id").alias("doc_id"), label.alias("label"))
    counts = dict(sample_per_label(df, "label", 500).groupBy("label").count().collect())
    assert counts.keys() == {"rare", "common"}
    assert counts["rare"] == 7 and 450 <= counts["common"] <= 500
    with pytest.raises(ValueError, match="different values"):
        sample_per_label(
            df.withColumn("label", F.col("doc_id") % (MAX_LABELS + 1)), "label", 5
        )


def test_deduplicate_by_id_keeps_minimum_value(spark):
    df = create_df(
        spark,
        [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, None)],
        "id long, v string",
    )
    assert set(row_multiset(deduplicate_by_id(df, "id")).items()) == {
        ((1, "a"), 1),
        ((2, None), 1),
    }
