from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    ODD_TEXTS,
    row_multiset,
    documents,
    create_df,
    generate_text,
)
from tillhouse.llm.token_shards import TokenStore, write_token_shards
from tillhouse.llm.tokenizing import BatchEncoder, read_tokenizer
from tillhouse.llm.wavelet import BitPlane, WaveletMatrix

TEXT_FRAGMENTS = [
    *"aZ9 \n\t\r.'<|é中😀\xa0\x85\x1c\x00 　́",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), max_size=30)
END = 2


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_batch_encoding_matches_per_text_encoding(name, specials_as_text):
    encoder = BatchEncoder(read_tokenizer(name), specials_as_text)
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    tokenizer.encode_special_tokens = specials_as_text

    @settings(deadline=None, database=None, max_examples=200)
    @given(TEXTS)
    def assert_encodings_match(texts):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


@pytest.mark.parametrize(
    "length, limit", [(0, 1), (1, 1), (512, 2), (1500, 7), (3000, 200_000)]
)
def test_deserialized_wavelet_matrix_matches_linear_scan(length, limit):
    tokens = np.random.default_rng(length).integers(limit, size=length, dtype=np.uint32)
    serialized = [plane.to_bytes() for plane in WaveletMatrix.of(tokens).planes]
    matrix = WaveletMatrix(length, tuple(map(BitPlane.from_bytes, serialized)))
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in {*tokens[:5].tolist(), 0, limit, 1 << 30}:
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        ranks = matrix.rank(token, np.arange(length + 1))
        assert ranks.tolist() == [0, *np.cumsum(tokens == token)]


def test_store_round_trips_and_searches_token_stream(
    spread_spark, definition, tmp_path
):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(definition)
    texts = [
        generate_text(rng, rng.randint(0, 90), "bb") for _ in range(60)
    ] + ODD_TEXTS
    doc_tokens = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in texts
    ]
    stream = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(doc_tokens)
        for offset, token in enumerate(ids)
    ]
    write_token_shards(
        documents(spread_spark, texts), str(tmp_path), definition, END, 1000
    )

    store = TokenStore(spread_spark, str(tmp_path))
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 6
    starts = np.cumsum([0, *map(len, doc_tokens)])
    assert sorted(map(tuple, store.documents().collect())) == list(
        zip(range(99), starts, doc_tokens)
    )
    assert row_multiset(store.tokens_between(900, 2500)) == {
        (pos, stream[pos][2]): 1 for pos in range(900, 2500)
    }
    token, counts = doc_tokens[0][3], Counter(token for *_, token in stream)
    query_tokens = [token, END, 50_000]
    assert dict(store.token_counts(query_tokens).collect()) == {
        token_id: counts[token_id] for token_id in query_tokens
    }
    occurrences = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token_id) in enumerate(stream)
        if token_id == token
    ]
    assert row_multiset(store.occurrences(token)) == Counter(occurrences)


def test_duplicate_and_null_ids_are_written_in_order(
    spread_spark, definition, tmp_path
):
    rows = [(5, "a", 1, 1)] * 40 + [
        (None, "b", 2, 2),
        (-3, None, 3, 3),
        (9, "c", None, None),
    ]
    docs = create_df(
        spread_spark, rows, "doc_id long, text string, part int, origin int"
    )
    result_df = (
        write_token_shards(docs, str(tmp_path), definition, END)
        .documents()
        .sort("start")
    )
    expected = [(None, 0), (-3, 2), *((5, start) for start in range(3, 83, 2)), (9, 83)]
    assert [(row.doc_id, row.start) for row in result_df.collect()] == expected


def test_empty_input_creates_empty_store(spark, definition, tmp_path):
    store = write_token_shards(documents(spark, []), str(tmp_path), definition, END)
    assert store.documents().count() == store.occurrences(END).count() == 0
