from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    ODD_TEXTS,
    SYLLABLES,
    row_multiset,
    index_by_id,
    documents,
    create_df,
    generate_text,
)
from tillhouse.llm.language_id import (
    fit_language_model,
    build_ngram_matrix,
    identify_language,
    filter_by_language,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 80, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 50)
    ]
    edge_cases = [
        (200, None, "aa"),
        (201, "123", "zz"),
        (202, "ther", None),
        (None, "onthing", "aa"),
    ]
    return fit_language_model(
        create_df(spark, rows + edge_cases + edge_cases, LABELLED_SCHEMA),
        n_landmarks=150,
    )


def test_ngram_dot_products_match_blended_spectrum_kernel():
    def extract_ngrams(text):
        padded = f"   {text}   "
        return {
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        }

    texts = ["banana", "bandana band", "ünï кот", "x"]
    ngram_matrix, _ = build_ngram_matrix(pa.array(texts), 3)
    for a, row in zip(map(extract_ngrams, texts), ngram_matrix @ ngram_matrix.T):
        expected = [
            len(a & b) / math.sqrt(len(a) * len(b)) for b in map(extract_ngrams, texts)
        ]
        assert row == pytest.approx(expected, abs=1e-6)


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (lang, generate_text(rng, n, lang))
        for lang in SYLLABLES
        for n in (3, 10, 100, 3000) * 3
    ]
    predictions = index_by_id(
        identify_language(documents(spark, [text.upper() for _, text in cases]), model)
    )
    assert model.languages == tuple(SYLLABLES)
    assert [predictions[n].lang_pred for n in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text_and_ignores_other_rows_in_batch(model):
    rng = random.Random(3)
    mixed_text = f"{generate_text(rng, 3000, 'bb')} {generate_text(rng, 9000, 'aa')}"
    languages, scores = model.predict(pa.array(["кони", mixed_text, "", mixed_text]))
    assert languages.to_pylist() == ["cc", "aa", "und", "aa"]
    assert 0.6 < scores[1] < 0.85 and scores[3] == pytest.approx(scores[1], abs=2e-4)


def test_preserves_edge_case_rows_and_overwrites_existing_output_columns(spark, model):
    rows = [(None, text, "old", 9, "kept") for text in ODD_TEXTS * 2]
    docs = create_df(
        spark,
        rows,
        "doc_id long, text string, lang_pred string, score int, keep string",
    )
    predictions = identify_language(docs, model)
    assert predictions.columns == docs.columns
    assert row_multiset(predictions.select("text", "keep")) == row_multiset(
        docs.select("text", "keep")
    )
    for row in predictions.collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letters else ["und"])
        assert 0 <= row.score <= has_letters


def test_filter_drops_unselected_and_unknown_languages(spark, model):
    rng = random.Random(4)
    greek = "το γρήγορο καφέ αλεπουδάκι πηδάει πάνω από τον τεμπέλη σκύλο"
    docs = documents(
        spark,
        [
            generate_text(rng, 30, "aa"),
            generate_text(rng, 30, "bb"),
            greek,
            "1 2 3",
            None,
        ],
    )
    assert set(index_by_id(filter_by_language(docs, model))) == {0, 1}
    assert set(index_by_id(filter_by_language(docs, model, ["bb"]))) == {1}


def test_untrained_model_predicts_undetermined(spark, model):
    untrained_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    predictions = identify_language(documents(spark, ["ther"]), untrained_model)
    assert row_multiset(predictions) == {(0, "ther", "und", 0): 1}
    assert identify_language(documents(spark, []), model).count() == 0
