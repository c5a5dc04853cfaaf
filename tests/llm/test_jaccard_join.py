from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    ODD_TEXTS,
    row_multiset,
    documents,
    apply_random_edits,
    create_df,
    generate_text,
)
from tillhouse.llm import signature_tree
from tillhouse.llm.batches import lengths_to_offsets
from tillhouse.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from tillhouse.operators import joins

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=20)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    overlaps = ((i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a and b)
    return {link for link in overlaps if link[2] >= threshold * link[3]}


def reference_components(n_nodes, links):
    labels = list(range(n_nodes))
    for a, b, *_ in links:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def signature_tree_pairs(sets, threshold, **options):
    tokens = np.array([token for token_set in sets for token in token_set])
    pairs = signature_tree.find_similar_sets(
        tokens, lengths_to_offsets([*map(len, sets)]), threshold, **options
    )
    return sorted((min(a, b), max(a, b), *sizes) for a, b, *sizes in pairs)


@settings(deadline=None, database=None)
@given(SETS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]))
def test_signature_tree_matches_brute_force(sets, threshold):
    expected = sorted(brute_force_pairs(sets, threshold))
    set_ids = np.arange(len(sets))
    assert signature_tree_pairs(sets, threshold) == expected
    bipartite_links = [
        link for link in expected if (link[0] % 3 == 0) != (link[1] % 3 == 0)
    ]
    assert (
        signature_tree_pairs(sets, threshold, on_left=set_ids % 3 == 0)
        == bipartite_links
    )
    spanning_links = signature_tree_pairs(sets, threshold, group_of=set_ids)
    assert reference_components(len(sets), spanning_links) == reference_components(
        len(sets), expected
    )


@pytest.mark.parametrize("n_own, n_links", [(1, 999), (30, 0)])
def test_signature_tree_prunes_most_near_duplicate_and_boilerplate_pairs(
    monkeypatch, n_own, n_links
):
    comparison_counts = []
    original_best_case = signature_tree._best_case
    monkeypatch.setattr(
        signature_tree,
        "_best_case",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_best_case(*args),
    )
    sets = [[*range(100), *range(100 * n, 100 * n + n_own)] for n in range(1, 1001)]
    assert (
        len(signature_tree_pairs(sets, Fraction(9, 10), group_of=np.arange(1000)))
        == n_links
    )
    assert sum(comparison_counts) < 1000 * 999 / 2 / 4


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_text, other_text, boilerplate, chained_text = (
        generate_text(rng, n) for n in (120, 120, 60, 150)
    )
    result = [
        apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(70)
    ] + [base_text.upper()] * 9
    result += [
        apply_random_edits(rng, f"{base_text} {other_text[:150]}", rng.randint(0, 2))
        for _ in range(20)
    ]
    result += [
        f"{generate_text(rng, rng.randint(0, 40))}\n{boilerplate}" for _ in range(40)
    ]
    result += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(15)
    ]
    result += [" ".join(other_text.split()[:n]) for n in range(1, 25)]
    result += [*ODD_TEXTS, *ODD_TEXTS, "É b", "é b", "é\tB", "é\xa0b", "word " * 5]
    rng.shuffle(result)
    return result


@pytest.mark.parametrize(
    "rules",
    [JaccardConfig(3, 0.9), JaccardConfig(3, 0.9, 6000), JaccardConfig(5, 0.8, 9000)],
)
def test_groups_match_brute_force_for_any_block_size(spread_spark, texts, rules):
    sets = [shingles(text, rules.shingle_words) for text in texts]
    group_ids = reference_components(
        len(sets), brute_force_pairs(sets, rules.threshold)
    )
    groups = find_duplicate_groups(documents(spread_spark, texts), rules)
    assert sorted(row_multiset(groups).elements()) == [
        (n, len(s), group_ids[n]) for n, s in enumerate(sets)
    ]


def test_similar_pairs_include_all_links_between_distinct_sets(spark, texts):
    sets = [shingles(text, 3) for text in texts]
    canonical_ids = [sets.index(s) if s else n for n, s in enumerate(sets)]
    members, links = find_similar_pairs(
        documents(spark, texts), JaccardConfig(3, 0.9, 8000)
    )
    assert sorted(row_multiset(members).elements()) == [
        (n, len(s), canonical_ids[n]) for n, s in enumerate(sets)
    ]
    expected = [
        link
        for link in brute_force_pairs(sets, Fraction(9, 10))
        if {*link[:2]} <= {*canonical_ids}
    ]
    assert sorted(row_multiset(links).elements()) == sorted(expected)


def test_link_counts_match_brute_force(spark, texts):
    links = brute_force_pairs([shingles(text, 5) for text in texts], Fraction(4, 5))
    expected = Counter(doc_id for link in links for doc_id in link[:2])
    counts = (
        find_similar_pairs(documents(spark, texts))
        .link_counts()
        .select("doc_id", "n_links")
    )
    assert sorted(row_multiset(counts).elements()) == [
        (n, expected[n]) for n in range(len(texts))
    ]


def test_deduplication_with_packed_ids_matches_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    links = brute_force_pairs([shingles(text, 5) for text in texts], Fraction(4, 5))
    group_ids = reference_components(len(texts), links)
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == sorted({*group_ids})


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    expected_rows = [
        (1, "a b", "x", 1),
        (3, None, None, None),
        (4, None, "y", 2),
        (5, "c", "z", 3),
    ]
    dropped_rows = [
        (2, "A  B", "x", 1),
        (None, "d", "x", 1),
        (5, "c", "z", 3),
        (5, "e", "a", 0),
    ]
    docs = create_df(
        spark,
        expected_rows + dropped_rows,
        "doc_id long, text string, row string, copy long",
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns and row_multiset(result) == dict.fromkeys(
        expected_rows, 1
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0
