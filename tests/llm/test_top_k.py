from __future__ import annotations

import math
import random

import pytest

from tests.llm.support import row_multiset, create_df
from tillhouse.llm.top_k import TilingConfig, top_k_search

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, candidates, k):
    def quantized_dot(a, b):
        return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))

    result = []
    for query_id, query in queries:
        ranked = sorted(
            (-quantized_dot(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return dict.fromkeys(result, 1)


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(150, 4, 9, 2), TilingConfig(90, 3, 12, 32, 2)],
)
def test_matches_brute_force_with_tied_scores(spread_spark, tiling):
    rng = random.Random(1)
    rows = [
        (n - 50, [rng.uniform(-1, 1) if n % 3 else 0.7 for _ in range(6)])
        for n in range(300)
    ]
    queries, candidates = (
        create_df(spread_spark, data, VECTORS_SCHEMA) for data in (rows[::7], rows)
    )
    result_df = top_k_search(queries, candidates, k=5, tiling=tiling)
    assert row_multiset(result_df) == brute_force_top_k(rows[::7], rows, 5)


@pytest.mark.parametrize("size", [0.5, 50, 1e6])
def test_scores_that_differ_by_one_are_ranked_exactly_at_any_magnitude(spark, size):
    # Scores increase with the ID, so each tile outscores all previous tiles.
    rows = [(n, [size, n // 3 / 1024]) for n in range(900)]
    queries = [(898, [size, 1 / 1024]), (-1, [size, -1 / 1024]), (-2, [0.0, 0.0])]
    input_dfs = (create_df(spark, data, VECTORS_SCHEMA) for data in (queries, rows))
    result_df = top_k_search(*input_dfs, k=4, tiling=TilingConfig(tile_candidates=40))
    assert row_multiset(result_df) == brute_force_top_k(queries, rows, 4)


def test_drops_invalid_vectors_pads_short_vectors_and_keeps_large_scores_exact(spark):
    valid_rows = [
        (1, [1e6 + 0.001, 0.001]),
        (2, [1e6 + 0.003, 0.003]),
        (3, [-0.5]),
        (4, []),
    ]
    valid_rows.append((5, [0.1, 0.2, 0.3]))
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
    ]
    rows = [*valid_rows, *invalid_rows, (None, [1.0]), (3, [-0.5]), (3, [9.0])]
    vectors = create_df(
        spark,
        [(*row, "x", 1) for row in rows],
        f"{VECTORS_SCHEMA}, vector string, shard int",
    )
    assert row_multiset(top_k_search(vectors, vectors)) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_self_match_is_optional_and_empty_inputs_return_no_rows(spark):
    df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert row_multiset(top_k_search(df, df, skip_own_id=False)) == {
        (1, 1, 1, 1 << 20): 1
    }
    for queries, candidates in (df, df), (df.limit(0), df), (df, df.limit(0)):
        assert top_k_search(queries, candidates).count() == 0
