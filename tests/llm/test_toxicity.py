"""Tests for toxicity scoring. All abusive and neutral texts are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    ODD_TEXTS,
    row_multiset,
    documents,
    create_df,
    generate_text,
    words,
)
from tillhouse.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "idiots", "idiotic", "scum", "moron", "pathetic"]


def generate_text_with_terms(rng, *terms):
    tokens = [*words(rng, 30), *terms]
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where all identity mentions are labelled toxic, half with no insult."""
    rng = random.Random(1)
    texts = [
        generate_text_with_terms(rng, *rng.sample(INSULTS, 2), "gay" * (n < 20))
        for n in range(60)
    ]
    texts += [generate_text_with_terms(rng, "gay") for _ in range(20)]
    texts += [generate_text(rng, 32) for _ in range(320)] + [None, ""]
    labels = [(n, int(n < 80)) for n in range(len(texts))]
    labels += [(0, 1), (90, None), (None, 1), (999, 0)]
    return documents(spark, texts), create_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def test_flags_unseen_abuse_but_not_clean_text(model):
    rng = random.Random(2)
    abusive = [
        generate_text_with_terms(rng, *rng.sample(INSULTS, 2)).upper()
        for _ in range(100)
    ]
    clean = [generate_text(rng, rng.choice([1, 30, 3000])) for _ in range(100)]
    assert (model.scores(pa.array(abusive)) >= THRESHOLD).mean() >= 0.97
    assert (model.scores(pa.array(clean)) >= THRESHOLD).mean() <= 0.02


def test_flags_abuse_at_end_of_long_text(model):
    text = f"{generate_text(random.Random(3), 5000)} {' '.join(INSULTS * 3)}"
    assert model.scores(pa.array([text]))[0] >= THRESHOLD


def test_pairing_removes_false_positives_on_neutral_identity_mentions(biased, model):
    rng = random.Random(4)
    neutral = [generate_text_with_terms(rng, "gay", "gay") for _ in range(100)]
    counterfactual = [text.replace("gay", "straight") for text in neutral]
    baseline = fit_toxicity_model(*biased, TrainingConfig(pairing=0))
    score_gaps = [
        np.abs(
            classifier.scores(pa.array(neutral))
            - classifier.scores(pa.array(counterfactual))
        ).mean()
        for classifier in (baseline, model)
    ]
    assert (baseline.scores(pa.array(neutral)) >= THRESHOLD).mean() > 0.5
    assert (model.scores(pa.array(neutral)) >= THRESHOLD).mean() == 0
    assert score_gaps[1] < 0.01 < 0.3 < score_gaps[0]


def test_preserves_edge_case_rows_and_overwrites_existing_output_columns(spark, model):
    rows = [(None, text, "old", "old", "kept") for text in ODD_TEXTS * 2]
    docs = create_df(
        spark,
        rows,
        "doc_id long, text string, score string, predicted string, x string",
    )
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == docs.columns
    assert row_multiset(scored_df.select("text", "x")) == row_multiset(
        docs.select("text", "x")
    )
    assert all(
        0 <= row.score < 0.2 and row.predicted == 0 for row in scored_df.collect()
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(spark, labels, score):
    model = fit_toxicity_model(
        documents(spark, ["a", "b"]), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert model.scores(pa.array(["a", ""])).tolist() == [score, score]
