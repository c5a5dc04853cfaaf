from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import ODD_TEXTS, row_multiset, create_df
from tillhouse.llm.mixing import MixConfig, mix_sources, plan_mix

DOCS_SCHEMA = "doc_id long, text string, source string"
MIX = MixConfig((3, 1, 2), total_share=1.5, max_epochs=2)


def reference_targets(sizes, weights, budget, max_epochs):
    targets, remaining = {}, dict(weights)
    while remaining:
        shares = {
            source: budget * weight / sum(remaining.values())
            for source, weight in remaining.items()
        }
        capped_sources = [
            source
            for source in remaining
            if shares[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del remaining[source]
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["B", "a10", "a9", "é", None] * 150 + ["tiny"]
    non_blank_rows = [
        (n, "w\xa0x\t" * rng.randint(1, 60), source) for n, source in enumerate(sources)
    ]
    return [*non_blank_rows, (-1, None, "blank"), (-2, " \n", "hot")]


def test_each_source_meets_target_within_one_document(spread_spark, rows):
    plan = plan_mix(create_df(spread_spark, rows, DOCS_SCHEMA), MIX).collect()
    assert {row.doc_id: row.size for row in plan} == {
        n: (t or "").count("\t") for n, t, _ in rows
    }
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = dict(zip([*sorted(filter(None, sizes)), None], [3, 1, 2] * 3))
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source, source_rows in by_source.items():
        rate = targets[source] / max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, spread_spark, rows):
    docs = create_df(spark, rows, DOCS_SCHEMA)
    mixed_counts = row_multiset(mix_sources(docs, MIX).select("doc_id"))
    plan = plan_mix(
        create_df(spread_spark, rows[::-1], DOCS_SCHEMA).repartition(7), MIX
    )
    assert mixed_counts == Counter(
        {(row.doc_id,): row.copies for row in plan.collect()}
    )
    assert mixed_counts != row_multiset(
        mix_sources(docs, MixConfig((3, 1, 2), 1.5, 2, seed=1)).select("doc_id")
    )


def test_named_weights_exclude_other_sources_and_plan_has_no_python_udfs(spark, rows):
    plan = plan_mix(
        create_df(spark, rows, DOCS_SCHEMA),
        MixConfig({"hot": 3, None: 1}, total_share=0.2),
    )
    targets = dict(
        plan.select("source", "target").where("taken > 0").distinct().collect()
    )
    assert targets.keys() == {"hot", None} and targets["hot"] == pytest.approx(
        3 * targets[None]
    )
    physical_plan = plan._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in physical_plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_and_duplicate_rows_are_returned_unchanged(spark):
    rows = [(n, text, None, "k", 7) for n, text in enumerate(ODD_TEXTS)]
    rows += [(None, "a b", "s", None, None)] * 2 + [
        (3, "c", "s", "k", 8),
        (3, "d e", "s", "k", 9),
    ]
    docs = create_df(spark, rows, f"{DOCS_SCHEMA}, key string, copies long")
    mixed_df = mix_sources(docs, MixConfig([1], total_share=5, max_epochs=2))
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df) == Counter(
        [row for row in rows if (row[1] or "").strip()] * 2
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert mix_sources(create_df(spark, [], DOCS_SCHEMA), MIX).count() == 0
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            MixConfig(weights)
