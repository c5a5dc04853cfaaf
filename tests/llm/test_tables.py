from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.support import row_multiset, create_df, generate_text
from tillhouse.llm.language_id import fit_language_model, filter_by_language
from tillhouse.llm.tables import sample_per_label


@pytest.mark.parametrize("hot_id", [None, 7])
def test_hot_id_is_sampled_at_most_once_per_label(spark, hot_id):
    rows = (
        [(hot_id, "mixed")] * 200
        + [(n, "mixed") for n in range(400)]
        + [(hot_id, "hot")] * 200
    )
    sample = row_multiset(
        sample_per_label(create_df(spark, rows, "doc_id long, kind string"), "kind", 50)
    )
    label_counts = Counter(kind for _, kind in sample.elements())
    assert label_counts["hot"] == 1 and 40 <= label_counts["mixed"] <= 50
    assert set(sample.values()) == {1}


def test_learns_language_when_null_id_rows_exceed_sample_size(spark):
    rng = random.Random(1)
    rows = [(None, generate_text(rng, 60, "cc"), "cc") for _ in range(90)]
    rows += [(n, generate_text(rng, 60, "aa"), "aa") for n in range(90)]
    docs = create_df(spark, rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs, max_texts_per_language=30, n_landmarks=64)
    assert model.languages == ("aa", "cc")
    assert filter_by_language(docs, model, ["cc"]).count() == 90
