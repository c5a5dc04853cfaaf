"""Reference SQL queries for the exact analyses."""

from tillhouse.sql_views import PRICED_SALES_CTE

REVENUE_CUBE = f"""
WITH {PRICED_SALES_CTE}
SELECT grouping(store_id, product_name, month)::int AS level, store_id, product_name, month,
    count(*) AS n_sales, count(DISTINCT client_id) AS n_clients,
    sum(price)::decimal(20, 2) AS revenue
FROM priced GROUP BY CUBE (store_id, product_name, month) HAVING count(*) > 0
"""

DAILY_REVENUE = f"""
WITH {PRICED_SALES_CTE},
calendar AS (
    SELECT store_id,
        unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::date
            AS transaction_date
    FROM priced GROUP BY store_id
),
days AS (
    SELECT store_id, transaction_date AS sale_date, count(price) AS n_sales,
        coalesce(sum(price), 0)::decimal(20, 2) AS revenue
    FROM calendar LEFT JOIN priced USING (store_id, transaction_date) GROUP BY ALL
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date ROWS 6 PRECEDING))::decimal(20, 2)
        AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date))::decimal(20, 2)
        AS revenue_to_date
FROM days
"""

REPRESENTATIVE_RANKS = f"""
WITH {PRICED_SALES_CTE},
monthly AS (
    SELECT store_id, month, sales_repr_id, count(*) AS n_sales,
        count(DISTINCT client_id) AS n_clients, sum(price)::decimal(20, 2) AS revenue
    FROM priced GROUP BY ALL
)
SELECT m.*,
    (rank() OVER (PARTITION BY m.store_id, m.month ORDER BY m.revenue DESC))::int AS revenue_rank,
    p.revenue AS previous_revenue
FROM monthly m LEFT JOIN monthly p ON p.store_id = m.store_id
    AND p.sales_repr_id = m.sales_repr_id AND p.month + INTERVAL 1 MONTH = m.month
"""

HOME_STORES = """
WITH at_store AS (
    SELECT 'client' AS role, client_id AS person_id, store_id, count(*) AS n
    FROM fact_transactions GROUP BY ALL
    UNION ALL
    SELECT 'representative', sales_repr_id, store_id, count(*) FROM fact_transactions GROUP BY ALL
)
SELECT role, person_id, first(store_id ORDER BY n DESC, store_id) AS store_id, max(n) AS n_home,
    sum(n)::bigint AS n_sales, count(*) AS n_stores
FROM at_store GROUP BY role, person_id
"""

COHORT_RETENTION = """
WITH cohorts AS (
    SELECT client_id, date_trunc('month', min(transaction_date))::date AS cohort_month
    FROM fact_transactions GROUP BY client_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
active AS (
    SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::int AS months_since,
        count(DISTINCT client_id) AS n_active
    FROM fact_transactions JOIN cohorts USING (client_id) GROUP BY ALL
)
SELECT *, n_active / cohort_size AS retention FROM active JOIN sizes USING (cohort_month)
"""

RFM_SCORES = f"""
WITH {PRICED_SALES_CTE},
clients AS (
    SELECT client_id,
        ((SELECT max(transaction_date) FROM priced) - max(transaction_date))::int AS recency_days,
        count(DISTINCT transaction_date) AS n_days, sum(price)::decimal(20, 2) AS total_spent
    FROM priced GROUP BY client_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::int
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY n_days) - 1) // count(*) OVER ())::int AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::int AS spend_score
FROM clients
"""

PRODUCT_TRANSITIONS = f"""
WITH {PRICED_SALES_CTE},
visits AS (
    SELECT client_id, store_id, transaction_date,
        arg_max(product_name, transaction_id) AS from_product
    FROM priced GROUP BY ALL
),
moves AS (
    SELECT from_product,
        lead(from_product) OVER (PARTITION BY client_id, store_id ORDER BY transaction_date)
            AS to_product
    FROM visits QUALIFY to_product IS NOT NULL
)
SELECT *, count(*) AS n_moves, count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS share
FROM moves GROUP BY from_product, to_product
"""

# `items`: the distinct products per visit, excluding walk-in guests.
BASKET_ITEMS = f"""{PRICED_SALES_CTE},
items AS (
    SELECT DISTINCT concat_ws('/', client_id, store_id, transaction_date) AS basket, product_name
    FROM priced
    WHERE client_id NOT IN (SELECT client_id FROM dim_clients WHERE client_name = 'Walk-in Guest')
)"""

BASKET_PAIRS = f"""
WITH {BASKET_ITEMS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_name) AS n FROM items)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS n_both,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.n, b.n
"""
