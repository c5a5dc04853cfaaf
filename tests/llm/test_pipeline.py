from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    ODD_TEXTS,
    row_multiset,
    apply_random_edits,
    create_df,
    generate_text,
)
from tillhouse.llm.jobs import TOKENIZER_FILE
from tillhouse.llm.tables import SCHEMAS
from tillhouse.llm.token_shards import TokenStore
from tillhouse.llm.tokenizing import read_tokenizer

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a test corpus and return its directory and texts.

    It has 60 clean documents, followed by two with no letters, an exact duplicate, a near-duplicate
    and one contaminated with a benchmark item.
    """
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    item = generate_text(rng, 30)
    languages = ["aa", "bb"] * 30 + ["aa"] * 5
    texts = [generate_text(rng, 200, language) for language in languages[:60]]
    texts += [None, "1 2 3", texts[0], apply_random_edits(rng, texts[2], 2)]
    texts.append(f"{generate_text(rng, 99)} {apply_random_edits(rng, item, 3)}")
    rows = [
        (n, text, languages[n], f"s{n % 3}", len(text or ""))
        for n, text in enumerate(texts)
    ]
    create_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, [(1, item)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir), texts


def test_token_shards_reflect_all_pipeline_stages(spark, corpus, tmp_path):
    corpus_dir, texts = corpus
    manifest = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    *filtered_counts, mixed_counts, written_counts = (
        Counter(
            row.doc_id for row in spark.read.parquet(f"{tmp_path}/{name}").collect()
        )
        for name in STAGES
    )
    assert filtered_counts == [
        Counter([*range(60), *extra_ids]) for extra_ids in ([62, 63, 64], [64], [])
    ]
    assert [
        sum(mixed_counts[n] for n in range(source, 60, 3)) for source in range(3)
    ] == pytest.approx([40, 50 / 3, 100 / 3], abs=1)
    assert written_counts == mixed_counts and manifest.count() == mixed_counts.total()
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER_FILE))
    for row in TokenStore(spark, f"{tmp_path}/tokens").documents().collect():
        assert tokenizer.decode(row.token_ids[:-1]) == texts[row.doc_id]


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("language_id", 7),
        ("jaccard_join", 10),
        ("decontamination", 12),
        ("source_mixing", None),
    ],
)
def test_stage_returns_edge_case_rows_unchanged(spark, corpus, name, n_rows):
    rows = [(n, text, "aa", None, None, 1.5, "r") for n, text in enumerate(ODD_TEXTS)]
    rows += [(None, "word word", None, "s", 0, None, None)]
    rows += [(50, "ther on", "aa", "s", 1, 0.0, "r")] * 2
    docs = create_df(spark, rows, f"{SCHEMAS['documents']}, score double, row string")
    result = STAGES[name](spark, docs, corpus[0])
    output_rows = row_multiset(result)
    assert (
        result.dtypes == docs.dtypes and output_rows and set(output_rows) <= set(rows)
    )
    assert n_rows in (None, output_rows.total())
    assert (
        corpus_pipeline.write_tokens(spark, result, corpus[0]).count()
        == output_rows.total()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus, name):
    assert (
        STAGES[name](
            spark, create_df(spark, [], SCHEMAS["documents"]), corpus[0]
        ).count()
        == 0
    )
