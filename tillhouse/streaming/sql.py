"""SQL queries that compute the final result of each streaming job over the full input."""

from tillhouse.sql_views import (
    FEED_CTES,
    FEED_COLUMNS_SQL,
    ORDER_BY_LATEST,
    CLIENT_TOTALS_CTES,
)

STAGED_ROWS_SQL = f"WITH {FEED_CTES} SELECT {FEED_COLUMNS_SQL}, row_no FROM firsts"

DAILY_REVENUE_SQL = f"""
WITH {FEED_CTES},
timed AS (SELECT *, received_at::date - transaction_date > 7 AS is_late FROM firsts)
SELECT store_name, transaction_date, count(*) FILTER (NOT is_late) AS n_sales,
    coalesce(sum(price) FILTER (NOT is_late), 0)::decimal(20, 2) AS takings,
    count(*) FILTER (is_late) AS n_late
FROM timed GROUP BY ALL
"""

AUDIENCE_CHANGES_SQL = f"""
WITH {FEED_CTES},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY transaction_date, transaction_id) AS recency FROM firsts
),
membership AS (
    SELECT *,
        arg_max(product_name, recency)
            OVER (PARTITION BY store_name, client_name ORDER BY row_no) = 'cappuccino' AS is_member
    FROM ranked
)
SELECT row_no, store_name, client_name, transaction_date, if(is_member, 'enter', 'leave') AS change
FROM membership
QUALIFY is_member <>
    lag(is_member, 1, false) OVER (PARTITION BY store_name, client_name ORDER BY row_no)
"""

FEED_HEALTH_SQL = f"""
WITH {FEED_CTES},
periods AS (SELECT received_at::date - unnest(range(7))::int AS period_start, fault FROM checked)
SELECT period_start, count(*) AS n_rows, count(fault) AS n_invalid,
    count(fault) / count(*) AS invalid_share
FROM periods GROUP BY period_start
"""

LIVE_REPORT_SQL = f"""
WITH {CLIENT_TOTALS_CTES}
SELECT client_id, store_id, transaction_date, product_name, total_spent
FROM priced JOIN totals USING (client_id)
QUALIFY row_number() OVER (PARTITION BY client_id, store_id {ORDER_BY_LATEST}) = 1
"""

CLIENT_SESSIONS_SQL = """
WITH gaps AS (
    SELECT client_id, transaction_date, count(*) AS n,
        transaction_date
            - lag(transaction_date) OVER (PARTITION BY client_id ORDER BY transaction_date) AS gap
    FROM fact_transactions GROUP BY client_id, transaction_date
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > 14) OVER (PARTITION BY client_id ORDER BY transaction_date) AS spell
    FROM gaps
)
SELECT client_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    sum(n)::bigint AS n_sales
FROM numbered GROUP BY client_id, spell
"""

PRICE_ALERTS_SQL = """
SELECT transaction_id, store_name, product_name, s.price, p.price AS catalog_price,
    CASE
        WHEN store_id IS NULL THEN 'unknown_store'
        WHEN product_id IS NULL THEN 'unknown_product'
        WHEN s.price <> p.price THEN 'price_differs'
    END AS alert
FROM staging_rows s
LEFT JOIN dim_stores USING (store_name)
LEFT JOIN dim_products p USING (store_id, product_name)
WHERE alert IS NOT NULL
"""
