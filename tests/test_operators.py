"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tillhouse.operators import joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import (
    first_per_key,
    mode_per_key,
    find_duplicate_keys,
)
from tillhouse.operators.ordering import (
    with_preceding_max,
    number_rows,
    number_rows_per_group,
)
from tillhouse.quality.names import cluster_by_edit_distance


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def at_most_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def skewed():
    """Return (group, step, value) rows, most of which belong to a single group."""
    rng = random.Random(2)
    steps = rng.sample(range(1000), 300)
    return [(rng.choice("abmmmmmmyz"), step, rng.randrange(step + 1)) for step in steps]


SKEWED_SCHEMA = "group string, step bigint, value bigint"


def test_row_numbers_do_not_depend_on_partitioning(spark, spread_spark, skewed):
    sorted_rows = sorted(skewed, key=lambda row: row[1])
    for session in (spark, spread_spark):
        numbered = number_rows(
            create_df(session, SKEWED_SCHEMA, skewed), ["step"], "id", start=2**40
        )
        assert_same_rows(
            numbered, [(*row, i) for i, row in enumerate(sorted_rows, start=2**40)]
        )


def test_group_row_numbers_continue_across_range_partitions(spread_spark, skewed):
    df = create_df(spread_spark, SKEWED_SCHEMA, skewed)
    expected = [
        (g, s, v, sum(h == g and t >= s for h, t, _ in skewed)) for g, s, v in skewed
    ]
    assert_same_rows(
        number_rows_per_group(df, ["group"], [F.desc("step")], "number"), expected
    )


def test_running_max_carries_across_range_partitions(spread_spark, skewed):
    df = create_df(spread_spark, SKEWED_SCHEMA, skewed)
    expected = [
        (g, s, v, max((w for h, t, w in skewed if h == g and t < s), default=None))
        for g, s, v in skewed
    ]
    assert_same_rows(
        with_preceding_max(df, ["group"], "step", "value", "before"), expected
    )


def test_first_row_duplicates_and_mode_per_key(spark):
    rows = [
        ("a", 2, 7),
        ("a", 1, 9),
        ("a", 1, 9),
        ("a", 3, 7),
        ("b", 1, 5),
        *[(None, 1, 1)] * 2,
    ]
    df = create_df(spark, SKEWED_SCHEMA, rows)
    first_rows = first_per_key(df, ["group"], ["step"])
    assert_same_rows(first_rows, [("a", 1, 9), ("b", 1, 5), (None, 1, 1)])
    assert_same_rows(find_duplicate_keys(df, ["group", "step"]), [("a", 1, 2)])
    assert_same_rows(
        mode_per_key(df.dropna(), ["group"], "value"),
        [("a", 7, 2, 4, True), ("b", 5, 1, 1, False)],
    )


@pytest.mark.parametrize(
    ("max_rows", "max_packed", "rows_left"), [(10, 10, 5), (9, 10, 5), (9, 9, 100)]
)
def test_prefilter_requires_small_batch(
    spark, monkeypatch, max_rows, max_packed, rows_left
):
    monkeypatch.setattr(joins, "MIN_BYTES_TO_NARROW", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(joins, "MAX_PACKED_NUMBERS", max_packed)
    table = spark.range(100)
    batch = spark.range(95, 105)
    assert joins.prefilter_by_keys(table, batch).count() == rows_left
    assert_same_rows(
        joins.absent_from(batch, table, ["id"]), [(id_,) for id_ in range(100, 105)]
    )


def test_connected_components_of_long_chain_star_and_cycle(spread_spark):
    nodes = random.Random(3).sample(range(-200, 200), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:390]),
    ]
    edges += [
        *zip(nodes[390:], nodes[391:] + nodes[390:391]),
        edges[0],
        (nodes[0], nodes[0]),
    ]
    components = connected_components(
        create_df(spread_spark, "a bigint, b bigint", edges)
    )
    assert_same_rows(components, reference_components(nodes, edges).items())


def test_edit_distance_clusters_match_brute_force(spread_spark):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("abcAé 🌿", k=rng.randrange(4, 8))) for _ in range(500)
    ]
    names += ["", "z", "xy", "yx", "Q" * 255, "q" * 254, "q" * 100 + "r" + "q" * 154]
    edges = [
        (a, b)
        for a, b in combinations(range(len(names)), 2)
        if at_most_one_edit_apart(names[a].lower(), names[b].lower())
    ]
    clusters = reference_components(range(len(names)), edges)
    sizes = [list(clusters.values()).count(cluster) for cluster in clusters.values()]
    clients = create_df(
        spread_spark, "client_id bigint, client_name string", enumerate(names)
    )
    assert_same_rows(
        cluster_by_edit_distance(clients), zip(clusters, clusters.values(), sizes)
    )
    assert cluster_by_edit_distance(clients.filter("false")).isEmpty()
