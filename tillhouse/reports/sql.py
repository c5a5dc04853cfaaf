"""SQL equivalents of the reports, using the default store and product."""

from tillhouse.sql_views import (
    ORDER_BY_LATEST,
    PRICED_SALES_CTE,
    CLIENT_TOTALS_CTES,
    folded,
)

_PAIR = "PARTITION BY client_id, store_id"
_RESULT_COLUMNS = "store_name, product_name, client_id, client_name, transaction_date"
_REPORT_JOINS = """
    JOIN dim_stores USING (store_id) JOIN dim_clients USING (client_id)
    JOIN totals USING (client_id)"""

LAST_DAY_SALES = f"""
SELECT * FROM fact_transactions QUALIFY transaction_date = max(transaction_date) OVER ({_PAIR})
"""

# The `answers` CTE holds the results of all four reports for every store and product.
_REPORT_CTES = f"""{CLIENT_TOTALS_CTES},
last_day AS (
    SELECT {_RESULT_COLUMNS}, total_spent
    FROM ({LAST_DAY_SALES}) {_REPORT_JOINS} JOIN dim_products USING (product_id, store_id)
),
answers AS (
    SELECT 'get_customers_sort_ties' AS query_name, * FROM last_day
    UNION ALL SELECT 'get_customers', {_RESULT_COLUMNS}, NULL FROM last_day
    UNION ALL SELECT 'get_customers_sort', {_RESULT_COLUMNS}, total_spent
    FROM (FROM fact_transactions QUALIFY row_number() OVER ({_PAIR} {ORDER_BY_LATEST}) = 1)
    {_REPORT_JOINS} JOIN dim_products USING (product_id)
    UNION ALL SELECT 'get_customers_sort_optim', {_RESULT_COLUMNS}, total_spent
    FROM (FROM priced QUALIFY row_number() OVER ({_PAIR} {ORDER_BY_LATEST}) = 1) {_REPORT_JOINS}
)"""


def _report_sql(name: str, columns: str) -> str:
    return f"""
    WITH {_REPORT_CTES}
    SELECT client_id, client_name, {columns} FROM answers
    WHERE query_name = '{name}' AND store_name = 'King St' AND product_name = 'cappuccino'
    ORDER BY total_spent DESC, client_id
    """


LAST_DAY_BUYERS = _report_sql("get_customers", "transaction_date")
RANKED_LAST_DAY_BUYERS = _report_sql(
    "get_customers_sort_ties", "transaction_date, total_spent"
)
RANKED_LATEST_BUYERS = _report_sql(
    "get_customers_sort", "transaction_date, total_spent"
)
RANKED_LATEST_PRICED_BUYERS = _report_sql(
    "get_customers_sort_optim", "transaction_date, total_spent"
)

REQUEST_RESULTS = f"""
WITH {_REPORT_CTES}
SELECT request_id, a.query_name, client_id, client_name, transaction_date, total_spent
FROM report_requests r JOIN answers a
    ON a.query_name = coalesce(r.query_name, 'get_customers')
    AND a.store_name = coalesce(r.store_name, 'King St')
    AND a.product_name = coalesce(r.product_name, 'cappuccino')
"""

ALL_PAIRS_REPORT = f"""
WITH {_REPORT_CTES}
SELECT {_RESULT_COLUMNS}, total_spent,
    row_number() OVER (PARTITION BY store_name, product_name ORDER BY total_spent DESC, client_id)
        AS position
FROM answers WHERE query_name = 'get_customers_sort'
"""

LATEST_BUYERS_IGNORING_CASE = f"""
WITH people AS (
    SELECT client_id, min(client_id) OVER namesakes AS person_id,
        arg_min(client_name, client_id) OVER namesakes AS person_name
    FROM dim_clients WINDOW namesakes AS (PARTITION BY {folded("client_name")})
)
SELECT person_id AS client_id, person_name AS client_name, transaction_date,
    (sum(price) OVER (PARTITION BY person_id))::decimal(20, 2) AS total_spent
FROM fact_transactions
JOIN people USING (client_id)
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN dim_products USING (product_id)
QUALIFY row_number() OVER (PARTITION BY person_id, {folded("store_name")} {ORDER_BY_LATEST}) = 1
    AND {folded("store_name")} = 'king st' AND {folded("product_name")} = 'cappuccino'
ORDER BY total_spent DESC, person_id
"""

PRODUCT_SALES_AT_STORE = f"""
WITH {PRICED_SALES_CTE}
SELECT transaction_id, transaction_date, client_id FROM priced JOIN dim_stores USING (store_id)
WHERE store_name = 'King St' AND product_name = 'cappuccino'
"""

SALES_WITH_PRICES = """
SELECT f.*, product_name, price AS catalog_price
FROM fact_transactions f JOIN dim_products USING (product_id)
"""

SALES_WITH_CLIENT_TOTALS = f"""
SELECT *, (sum(catalog_price) OVER (PARTITION BY client_id))::decimal(20, 2) AS total_spent
FROM ({SALES_WITH_PRICES})
"""

LATEST_SALES_WITH_CLIENT_TOTALS = f"""
WITH {CLIENT_TOTALS_CTES}
SELECT client_id, store_id, transaction_date, transaction_id, product_id, total_spent
FROM fact_transactions JOIN totals USING (client_id)
QUALIFY row_number() OVER ({_PAIR} {ORDER_BY_LATEST}) = 1
"""

SPEND_RANKING = f"""
WITH {CLIENT_TOTALS_CTES}
SELECT *, row_number() OVER (ORDER BY total_spent DESC, client_id) AS position
FROM (
    FROM totals UNION ALL SELECT client_id, 0, 0 FROM dim_clients ANTI JOIN totals USING (client_id)
) ORDER BY position
"""

LAST_VISIT_DATES = """
SELECT client_id, store_id, max(transaction_date) AS transaction_date
FROM fact_transactions GROUP BY client_id, store_id
"""

CLIENT_TOTALS = f"""
WITH {CLIENT_TOTALS_CTES}
SELECT client_id, client_name, n_sales, total_spent
FROM totals LEFT JOIN dim_clients USING (client_id) ORDER BY total_spent DESC, client_id
"""

LAST_VISIT_DETAILS = f"""
SELECT client_id, store_id, transaction_date AS last_date, max(transaction_id) AS transaction_id,
    arg_max(product_id, transaction_id) AS product_id, count(*) AS n_last_day
FROM ({LAST_DAY_SALES}) GROUP BY ALL
"""

RECENCY_RANKS = f"""
SELECT transaction_id, client_id, f.store_id, transaction_date,
    row_number() OVER (PARTITION BY client_id, f.store_id {ORDER_BY_LATEST}) AS rn,
    transaction_date = max(transaction_date) OVER (PARTITION BY client_id, f.store_id)
        AS on_last_day,
    coalesce(sum(price) OVER (PARTITION BY client_id), 0)::decimal(20, 2) AS total_spent
FROM fact_transactions f LEFT JOIN dim_products USING (product_id)
"""

AUDIENCE_BY_MONTH_END = f"""
WITH {PRICED_SALES_CTE},
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::date AS month
    FROM priced
),
latest AS (
    SELECT m.month, store_id, product_name FROM months m JOIN priced p ON p.month <= m.month
    QUALIFY row_number() OVER ({_PAIR}, m.month {ORDER_BY_LATEST}) = 1
)
SELECT *, count(*) AS n_clients FROM latest GROUP BY ALL
"""

PRODUCT_BUYERS = f"""
WITH {PRICED_SALES_CTE},
at_store AS (
    SELECT *, row_number() OVER recent - 1 AS n_later, first(product_name) OVER recent AS latest
    FROM priced JOIN dim_stores USING (store_id) WHERE store_name = 'King St'
    WINDOW recent AS (PARTITION BY client_id {ORDER_BY_LATEST})
)
SELECT client_id, client_name, count(*) AS n_bought, sum(price)::decimal(20, 2) AS product_spent,
    max(transaction_date) AS last_bought, min(n_later) AS n_since, latest AS latest_product
FROM at_store JOIN dim_clients USING (client_id) WHERE product_name = 'cappuccino' GROUP BY ALL
"""

AMBIGUOUS_LAST_VISITS = f"""
WITH {PRICED_SALES_CTE},
kept AS (FROM priced QUALIFY transaction_date = max(transaction_date) OVER ({_PAIR}))
SELECT transaction_id, client_id, store_id, transaction_date, product_name,
    count(DISTINCT product_name) OVER ({_PAIR}) AS n_products,
    transaction_id = max(transaction_id) OVER ({_PAIR}) AS chosen
FROM kept QUALIFY n_products > 1
"""

TOP_CLIENTS = f"""
WITH {CLIENT_TOTALS_CTES}
SELECT store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY sum(price) DESC, client_id))::int
        AS position,
    client_id, sum(price)::decimal(20, 2) AS store_spent, total_spent
FROM priced JOIN totals USING (client_id)
GROUP BY store_id, client_id, total_spent QUALIFY position <= 10
"""
