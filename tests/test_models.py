"""Test that models beat simple baselines on held-out sales without leaking post-cutoff data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
import random
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    fetch_sql_rows,
    write_snapshot,
)
from tillhouse.models import jobs
from tillhouse.models.price_anomalies import score_prices
from tillhouse.schema import WAREHOUSE_SCHEMAS
from tillhouse.sources.committed import read_published
from tillhouse.sql_views import PRICED_SALES_CTE

# Maps each forecast job to its training cutoff and ground-truth column.
FORECASTS = {
    jobs.next_product_prediction: (jobs.CLIENT_CUTOFF, "actual_product"),
    jobs.client_return_prediction: (jobs.CLIENT_CUTOFF, "returned"),
    jobs.client_spend_forecast: (jobs.CLIENT_CUTOFF, "actual_spend"),
    jobs.product_recommendations: (jobs.CLIENT_CUTOFF, ""),
    jobs.store_demand_forecast: (jobs.DEMAND_CUTOFF, "actual_sales"),
}
OTHER_MODELS = (
    jobs.client_taste_segments,
    jobs.unusual_price_scores,
    jobs.split_namesake_clients,
)
TRAINING_FILTER = "transaction_date < '2024-10-01'"
HORIZON_FILTER = "transaction_date BETWEEN '2024-10-01' AND '2024-12-29'"


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (~labels).sum()
    )


def aggregate_by_client(data_dir, agg_sql, table="priced"):
    return fetch_sql_rows(
        data_dir,
        f"""WITH {PRICED_SALES_CTE}
        SELECT client_id, {agg_sql} FROM {table} GROUP BY 1 HAVING bool_or({TRAINING_FILTER})""",
    )


def test_next_product(spark, sample_dir):
    rows = jobs.next_product_prediction(spark, sample_dir).collect()
    label_sql = f"""first(product_name ORDER BY transaction_date, transaction_id)
        FILTER (NOT {TRAINING_FILTER})"""
    assert sorted(row[::2] for row in rows) == sorted(
        aggregate_by_client(sample_dir, label_sql)
    )
    hits = sum(row.predicted_product == row.actual_product for row in rows)
    assert hits >= 2 * sum(row.actual_product == "cappuccino" for row in rows)


def test_return_probability(spark, sample_dir):
    result = jobs.client_return_prediction(spark, sample_dir)
    expected = aggregate_by_client(
        sample_dir, f"bool_or({HORIZON_FILTER})", "fact_transactions"
    )
    assert_same_rows(result.drop("return_probability"), expected)
    clients = result.toPandas()
    assert clients.return_probability.between(0, 1).all()
    assert roc_auc(clients.return_probability, clients.returned) >= 0.88
    brier_score = ((clients.return_probability - clients.returned) ** 2).mean()
    assert brier_score <= 0.6 * clients.returned.var()


def test_spend_forecast(spark, sample_dir):
    result = jobs.client_spend_forecast(spark, sample_dir)
    spend_sql = f"""coalesce(sum(price) FILTER (transaction_date >= '2024-07-03' AND {TRAINING_FILTER}), 0),
        coalesce(sum(price) FILTER ({HORIZON_FILTER}), 0)"""
    assert_same_rows(
        result.drop("predicted_spend"), aggregate_by_client(sample_dir, spend_sql)
    )
    clients = result.toPandas().astype(float)
    mae = clients.sub(clients.actual_spend, axis="index").abs().mean(skipna=False)
    assert mae.predicted_spend <= 0.9 * mae.previous_spend


def test_recommendations(spark, sample_dir):
    products_sql = f"list(product_name) FILTER ({TRAINING_FILTER}), list(product_name)"
    purchases = {
        client: ({*train_items}, {*all_items})
        for client, train_items, all_items in aggregate_by_client(
            sample_dir, products_sql
        )
    }
    buyer_counts = Counter(
        name for train_items, _ in purchases.values() for name in train_items
    )
    recommended = defaultdict(dict)
    for client, rank, name in jobs.product_recommendations(spark, sample_dir).collect():
        recommended[client][name] = rank

    hits = baseline_hits = 0
    for client, (train_items, all_items) in purchases.items():
        popular = sorted(
            buyer_counts.keys() - train_items,
            key=lambda name: (-buyer_counts[name], name),
        )[:3]
        assert sorted(recommended[client].values()) == [1, 2, 3][: len(popular)]
        assert recommended[client].keys() <= buyer_counts.keys() - train_items
        hits += not all_items.isdisjoint(recommended[client])
        baseline_hits += not all_items.isdisjoint(popular)
    assert hits >= 1.1 * baseline_hits


def test_demand_forecast(spark, sample_dir):
    query = """SELECT (store_id, transaction_date - DATE '2024-12-01'), count(*)
        FROM fact_transactions GROUP BY ALL"""
    counts = Counter(dict(fetch_sql_rows(sample_dir, query)))
    rows = collect_rows(jobs.store_demand_forecast(spark, sample_dir))
    assert len(rows) == 28 * len({store for store, day in counts if day < 0})
    model_sse = baseline_sse = 0
    for store, sale_date, predicted, actual in rows:
        assert predicted >= 0 and actual == counts[store, sale_date.day - 1]
        model_sse += (predicted - actual) ** 2
        baseline_sse += (counts[store, (sale_date.day - 1) % 7 - 7] - actual) ** 2
    assert model_sse**0.5 <= 0.8 * baseline_sse**0.5


def test_taste_segments(spark, sample_dir, tmp_path):
    result = jobs.client_taste_segments(spark, sample_dir, str(tmp_path))
    segments = result.toPandas().set_index("client_id").sort_index().segment
    query = f"WITH {PRICED_SALES_CTE} SELECT client_id, product_name FROM priced"
    sales = pd.DataFrame(fetch_sql_rows(sample_dir, query))
    counts = pd.crosstab(sales[0], sales[1])
    shares = counts.div(counts.sum(axis=1), axis="index")[counts.sum(axis=1) >= 5]
    assert list(segments.index) == list(shares.index) and set(segments) == set(range(6))

    centroids = shares.groupby(segments).mean()
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (sq_distances.argmin(axis=1) == segments).mean() >= 0.98
    assigned_sq_distances = sq_distances[np.arange(len(shares)), segments]
    assert (
        assigned_sq_distances.sum()
        <= 0.75 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    for row in read_published(spark, str(tmp_path / "centres")).collect():
        assert row.share == pytest.approx(centroids.at[row.segment, row.product_name])


def test_injected_price_anomalies_score_highest(spark, sample_dir):
    # Inject synthetic price anomalies into 2% of sales.
    factors = {
        "given_away": "0",
        "wrong_sign": "-1",
        "misplaced_point": "10",
        "discount": "0.5",
    }
    rng = random.Random(5)
    sales = list(
        map(
            list,
            fetch_sql_rows(
                sample_dir, "FROM staging_rows WHERE price BETWEEN 1 AND 99"
            ),
        )
    )
    injected = {}
    for sale in rng.sample(sales, len(sales) // 50):
        injected[sale[0]] = rng.choice(list(factors))
        sale[3] = round(sale[3] * Decimal(factors[injected[sale[0]]]), 2)

    scored = score_prices(
        create_df(spark, WAREHOUSE_SCHEMAS["staging_rows"], sales)
    ).toPandas()
    anomaly_type = scored.transaction_id.map(injected)
    assert len(scored) == len(sales)
    assert roc_auc(scored.score, anomaly_type.notna()) >= 0.98
    assert (scored.finding == anomaly_type).sum() >= 0.95 * len(injected)
    assert scored.finding[anomaly_type.isna()].notna().mean() <= 0.05


def test_splits_two_clients_sharing_one_id(spark, sample_dir, tmp_path):
    # Simulate same-name clients by merging the IDs of regulars from different stores.
    regulars = fetch_sql_rows(
        sample_dir,
        """SELECT min(client_id) FROM (
            SELECT client_id, mode(store_id) AS home FROM fact_transactions SEMI JOIN dim_clients
            USING (client_id) GROUP BY 1 HAVING count(*) BETWEEN 40 AND 400
        ) GROUP BY home ORDER BY 1""",
    )
    client_id_map = {
        second: first for (first,), (second,) in zip(regulars[::2], regulars[1::2])
    }
    sales = fetch_sql_rows(sample_dir, "FROM fact_transactions")
    data_dir = write_snapshot(
        tmp_path,
        fact_transactions=[
            (*sale, client_id_map.get(client, client), seller)
            for *sale, client, seller in sales
        ],
        dim_clients=fetch_sql_rows(sample_dir, "FROM dim_clients"),
        dim_products=fetch_sql_rows(sample_dir, "FROM dim_products"),
    )
    split = (
        jobs.split_namesake_clients(spark, data_dir).where("n_people > 1").toPandas()
    )
    detected_ids = set(split.client_id)
    merged_ids = set(client_id_map.values())
    assert len(detected_ids & merged_ids) >= 0.8 * len(merged_ids)
    assert len(detected_ids - merged_ids) <= 0.002 * len({sale[4] for sale in sales})

    split["truth"] = split.transaction_id.map({sale[0]: sale[4] for sale in sales})
    by_person = (
        split[split.client_id.isin(merged_ids)]
        .groupby(["client_id", "person_no"])
        .truth
    )
    assert (
        by_person.agg(lambda ids: ids.value_counts().max()).sum()
        >= 0.9 * by_person.size().sum()
    )


def test_store_catalog_differences_do_not_split_client(spark, tmp_path):
    # Client 1 buys coffee at store 2, which sells no tea. Client 2 chooses it over tea at store 3.
    catalog = [(1, "tea"), (1, "coffee"), (2, "coffee"), (3, "tea"), (3, "coffee")]
    purchase_patterns = [(1, 0), (1, 2), (2, 0), (2, 4)]
    data_dir = write_snapshot(
        tmp_path,
        dim_products=[
            (i, name, Decimal(3), store) for i, (store, name) in enumerate(catalog)
        ],
        fact_transactions=[
            (
                f"{client}.{item}.{day}",
                date(2024, 1, day),
                item,
                catalog[item][0],
                client,
                1,
            )
            for client, item in purchase_patterns
            for day in range(1, 30 - item)
        ],
    )
    result = jobs.split_namesake_clients(spark, data_dir)
    assert_same_rows(
        result.groupBy("client_id", "store_id", "person_no", "n_people").count(),
        [(1, 1, 1, 1, 29), (1, 2, 1, 1, 27), (2, 1, 1, 2, 29), (2, 3, 2, 2, 25)],
    )


def test_splits_namesakes_at_same_store_in_different_periods(spark, tmp_path):
    # Client 1 and the walk-ins buy tea in January and coffee in September. Client 3 only buys tea.
    purchase_patterns = [
        (1, 1, 0),
        (1, 9, 1),
        (2, 1, 0),
        (2, 9, 1),
        (3, 1, 0),
        (3, 9, 0),
    ]
    data_dir = write_snapshot(
        tmp_path,
        dim_clients=[(2, "Walk-in Guest")],
        dim_products=[(0, "tea", Decimal(3), 1), (1, "coffee", Decimal(3), 1)],
        fact_transactions=[
            (f"{client}.{month}.{day}", date(2024, month, day), item, 1, client, 1)
            for client, month, item in purchase_patterns
            for day in range(1, 21)
        ],
    )
    by_person = jobs.split_namesake_clients(spark, data_dir).groupBy(
        "client_id", "person_no"
    )
    assert_same_rows(
        by_person.agg(F.bool_and("anonymous"), F.count("*")),
        [(1, 1, False, 20), (1, 2, False, 20), (2, 1, True, 40), (3, 1, False, 40)],
    )


def test_splits_namesakes_at_same_store_in_same_period(spark, tmp_path):
    # Client 1 buys coffee at weekends, client 2 from one representative, and client 3 at random.
    rng, sales = random.Random(1), []
    for day in pd.date_range("2024-01-01", periods=84).date:
        seller = rng.randrange(3)
        buys_coffee = {1: day.weekday() >= 5, 2: seller == 0, 3: rng.random() < 0.4}
        sales += [
            (f"{n}.{day}", day, int(flag), 1, n, seller)
            for n, flag in buys_coffee.items()
        ]
    catalog = [(0, "tea", Decimal(3), 1), (1, "coffee", Decimal(3), 1)]
    data_dir = write_snapshot(tmp_path, dim_products=catalog, fact_transactions=sales)
    assert_same_rows(
        jobs.split_namesake_clients(spark, data_dir).select(
            "transaction_id", "person_no"
        ),
        [
            (sale_id, 1 if client == 3 else item + 1)
            for sale_id, _, item, _, client, _ in sales
        ],
    )


@pytest.mark.parametrize("job", FORECASTS)
def test_post_cutoff_sales_do_not_leak_into_forecasts(
    spread_spark, odd_dir, tmp_path, job
):
    cutoff, label_col = FORECASTS[job]
    pre_cutoff_dir = write_snapshot(
        tmp_path,
        fact_transactions=fetch_sql_rows(
            odd_dir, f"FROM fact_transactions WHERE transaction_date < '{cutoff}'"
        ),
        dim_products=fetch_sql_rows(odd_dir, "FROM dim_products"),
    )
    expected = job(spread_spark, pre_cutoff_dir).drop(label_col).collect()
    assert expected and all(None not in row for row in map(tuple, expected))
    assert_same_rows(job(spread_spark, odd_dir).drop(label_col), expected)


@pytest.mark.parametrize("job", OTHER_MODELS)
def test_edge_case_input_produces_unique_keys(spread_spark, odd_dir, job):
    result = job(spread_spark, odd_dir).toPandas()
    assert result.get("transaction_id", result.get("client_id")).is_unique
    nullable_cols = ["finding", "client_name", "evidence", "confidence"]
    assert result.drop(columns=nullable_cols, errors="ignore").notna().all(axis=None)


@pytest.mark.parametrize("job", [*FORECASTS, *OTHER_MODELS])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
