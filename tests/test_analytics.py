"""Test analytics jobs with no SQL equivalent against brute-force results or their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, fetch_sql_rows
from tillhouse.analytics import jobs, sketches
from tillhouse.analytics.sql import BASKET_ITEMS
from tillhouse.sql_views import PRICED_SALES_CTE


def test_frequent_baskets(spark, data_dir):
    query = f"WITH {BASKET_ITEMS} SELECT list(product_name) FROM items GROUP BY basket"
    baskets = [sorted(items) for (items,) in fetch_sql_rows(data_dir, query)]
    basket_ids_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            basket_ids_by_item[item].add(basket_id)

    def mine_itemsets(prefix, basket_ids):
        for item in sorted(basket_ids_by_item):
            common_ids = basket_ids & basket_ids_by_item[item]
            if all(item > other for other in prefix) and len(common_ids) >= max(
                5, len(baskets) / 1000
            ):
                yield (*prefix, item), len(prefix) + 1, len(common_ids)
                yield from mine_itemsets((*prefix, item), common_ids)

    expected = [
        row for row in mine_itemsets((), set(range(len(baskets)))) if row[1] > 1
    ]
    rows = jobs.frequent_baskets(spark, data_dir).collect()
    actual = [(tuple(names), *rest) for names, *rest in rows]
    assert sorted(actual) == expected


@pytest.mark.parametrize("store", ["King St", "Nowhere"])
def test_lookalike_scores(spark, data_dir, store):
    edges = fetch_sql_rows(
        data_dir,
        f"""WITH {PRICED_SALES_CTE}
        SELECT client_id, product_id, count(*),
            bool_or(store_name = '{store}' AND product_name = 'cappuccino')
        FROM priced LEFT JOIN dim_stores USING (store_id) GROUP BY ALL""",
    )
    seeds = {client for client, _, _, is_seed in edges if is_seed}
    client_degrees = Counter()
    product_degrees = Counter()
    for client, product, weight, _ in edges:
        client_degrees[client] += weight
        product_degrees[product] += weight
    scores = initial_scores = {
        client: (client in seeds) / max(len(seeds), 1) for client in client_degrees
    }
    for _ in range(10):
        product_scores, propagated_scores = Counter(), Counter()
        for client, product, weight, _ in edges:
            product_scores[product] += scores[client] * weight / client_degrees[client]
        for client, product, weight, _ in edges:
            propagated_scores[client] += (
                product_scores[product] * weight / product_degrees[product]
            )
        scores = {
            client: 0.85 * propagated_scores[client] + 0.15 * initial_scores[client]
            for client in initial_scores
        }
    expected = [(client, client in seeds, score) for client, score in scores.items()]
    assert_same_rows(jobs.lookalike_clients(spark, data_dir, store), expected)


def test_distinct_clients(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT ['store_month', 'store', 'month', 'all'][grouping(store_id, month) + 1],
            store_id, month, count(*), count(DISTINCT client_id)
        FROM (SELECT *, date_trunc('month', transaction_date)::date AS month FROM fact_transactions)
        GROUP BY CUBE (store_id, month) HAVING count(*) > 0""",
    )
    estimates = {
        row[:-1]: row[-1]
        for row in collect_rows(jobs.approx_distinct_clients(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=2
    )


def test_spend_percentiles(spark, data_dir):
    query = f"""WITH {PRICED_SALES_CTE}
        SELECT store_id, list(spend ORDER BY spend)
        FROM (SELECT store_id, client_id, sum(price) AS spend FROM priced GROUP BY ALL)
        GROUP BY ALL"""
    spends_by_store = dict(fetch_sql_rows(data_dir, query))
    estimates = collect_rows(jobs.approx_spend_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(spends_by_store)
    for store, percentile, n, spend in estimates:
        assert n == len(spends_by_store[store])
        sorted_spends = spends_by_store[store]
        ranks = range(
            bisect_left(sorted_spends, spend) + 1,
            bisect_right(sorted_spends, spend) + 1,
        )
        assert any(abs(rank - n * percentile / 100) <= 1 + n / 200 for rank in ranks)


def test_heavy_hitters(spark, data_dir):
    query = """SELECT (name, value), count(*)
        FROM (UNPIVOT fact_transactions ON product_id, store_id, client_id, sales_repr_id)
        GROUP BY ALL"""
    exact = dict(fetch_sql_rows(data_dir, query))
    total = sum(exact.values()) / 4
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(jobs.approx_heavy_hitters(spark, data_dir))
    }
    assert {key for key, n in exact.items() if n >= total / 200} <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= total / 400
        assert abs(estimate - exact[key]) <= total / 1000


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    client_id = F.when(row_id < 2000, -1).when(row_id < 2999, -2).otherwise(row_id)
    sales = spark.range(0, 400_000, 1, 100).select(client_id.alias("client_id"))
    ((_, heavy_hitter, estimate),) = sketches.find_heavy_hitters(
        sales, ["client_id"]
    ).collect()
    assert (heavy_hitter, estimate) == (-1, pytest.approx(2000, abs=400))


def test_store_overlap(spark, data_dir):
    query = "SELECT store_id, list(client_id) FROM fact_transactions GROUP BY ALL ORDER BY 1"
    expected = [
        (
            store_a,
            store_b,
            len({*clients_a} & {*clients_b}) / len({*clients_a, *clients_b}),
        )
        for (store_a, clients_a), (store_b, clients_b) in combinations(
            fetch_sql_rows(data_dir, query), 2
        )
    ]
    assert_same_rows(jobs.approx_store_overlap(spark, data_dir), expected)


def test_store_overlap_when_cardinality_exceeds_sketch_capacity(spread_spark):
    stores = F.explode(F.lit([0, 1, 2, 5])).alias("store_id")
    sales = spread_spark.range(400_000).select("id", stores)
    sales = sales.withColumn("client_id", F.col("id") + 100_000 * F.col("store_id"))
    estimates = {
        row[:2]: row[2] for row in collect_rows(sketches.estimate_store_overlap(sales))
    }
    exact = {
        (0, 1): 3 / 5,
        (1, 2): 3 / 5,
        (0, 2): 1 / 3,
        (2, 5): 1 / 7,
        (0, 5): 0,
        (1, 5): 0,
    }
    assert estimates == pytest.approx(exact, abs=0.01)
