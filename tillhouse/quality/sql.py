"""Reference SQL queries for the data quality checks and audits."""

from tillhouse.schema import DIMENSIONS, FEED_FIELDS, MAX_LENGTHS
from tillhouse.sql_views import (
    FEED_CTES,
    FEED_COLUMNS_SQL,
    NUMBER_PATTERN,
    PRICED_SALES_CTE,
    folded,
)

_PRICE_IS_NUMBER = f"regexp_full_match(price, '{NUMBER_PATTERN}')"
_VIOLATION_CONDITIONS = (
    *((field, "missing", f"coalesce({field}, '') = ''") for field in FEED_FIELDS),
    *(
        (field, "too_long", f"length({field}) > {max_length}")
        for field, max_length in MAX_LENGTHS.items()
    ),
    ("transaction_date", "unreadable", "transaction_date <> '' AND typed_date IS NULL"),
    ("price", "unreadable", f"price <> '' AND NOT {_PRICE_IS_NUMBER}"),
    ("price", "out_of_range", f"{_PRICE_IS_NUMBER} AND typed_price IS NULL"),
)

VIOLATION_COUNTS = f"WITH {FEED_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, '{rule}' AS rule, count(*) AS n_violations,
        min(row_no) AS first_row_no
    FROM checked WHERE {condition}"""
    for column, rule, condition in _VIOLATION_CONDITIONS
)

PADDED_FIELDS = f"WITH {FEED_CTES}" + " UNION ALL ".join(f"""
    SELECT row_no, '{field}' AS column_name, raw.{field} AS raw_value, {field} AS stripped_value
    FROM stripped WHERE raw.{field} <> {field}""" for field in FEED_FIELDS)

DATE_PROFILE = f"""
WITH {FEED_CTES}
SELECT raw.transaction_date AS raw_value, count(*) AS n_rows, typed_date AS transaction_date
FROM checked GROUP BY ALL
"""

PRICE_PROFILE = f"""
WITH {FEED_CTES}
SELECT raw.price AS raw_value, count(*) AS n_rows, typed_price AS price FROM checked GROUP BY ALL
"""

DUPLICATE_IDS = f"""
WITH {FEED_CTES}
SELECT if(grouping(s.upload_id) = 1, 'feed', 'upload') AS scope, min(s.upload_id) AS upload_id,
    transaction_id, count(*) AS n_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM stripped s WHERE transaction_id <> ''
GROUP BY GROUPING SETS ((transaction_id), (s.upload_id, transaction_id)) HAVING count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS = """
SELECT 'dim_products' AS table_name, 'store_id' AS column_name, product_id::varchar AS row_key,
    store_id AS missing_id
FROM dim_products ANTI JOIN dim_stores USING (store_id)
""" + "".join(
    f"""
    UNION ALL SELECT 'fact_transactions', '{parent.id}', transaction_id, {parent.id}
    FROM fact_transactions ANTI JOIN {parent.table} USING ({parent.id})"""
    for parent in DIMENSIONS
)

PRICE_CONFLICTS = """
SELECT if(grouping(s.store_name) = 1, 'chain', 'store') AS scope,
    coalesce(s.store_name, '') AS store_name, product_name, count(DISTINCT price) AS n_prices,
    min(price) AS min_price, max(price) AS max_price, count(*) AS n_sales
FROM staging_rows s
GROUP BY GROUPING SETS ((product_name), (s.store_name, product_name)) HAVING n_prices > 1
"""

MAJORITY_PRICES = """
WITH votes AS (SELECT product_name, price, count(*) AS n_votes FROM staging_rows GROUP BY ALL)
SELECT *, (sum(n_votes) OVER (PARTITION BY product_name))::bigint AS n_sales,
    count(*) OVER (PARTITION BY product_name, n_votes) > 1 AS tied
FROM votes QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY n_votes DESC, price) = 1
"""

NAME_COLLISIONS = " UNION ALL ".join(f"""(
    SELECT '{dimension.table}' AS table_name, {dimension.id} AS id, {dimension.name} AS name,
        min({dimension.id}) OVER matching AS kept_id, count(*) OVER matching AS group_size
    FROM {dimension.table}
    WINDOW matching AS (PARTITION BY {", ".join([*dimension.scope, folded(dimension.name)])})
    QUALIFY group_size > 1)""" for dimension in DIMENSIONS)

UPLOAD_AUDIT = f"""
WITH {FEED_CTES},
classified AS (
    SELECT upload_id, typed_date,
        CASE
            WHEN fault IS NOT NULL THEN 'rejected'
            WHEN transaction_id IN (SELECT transaction_id FROM staging_rows) THEN 'staged'
            WHEN row_number() OVER (PARTITION BY transaction_id, fault ORDER BY row_no) = 1
                THEN 'new'
            ELSE 'repeated'
        END AS class
    FROM checked
)
SELECT upload_id, count(*) AS n_rows,
    count(*) FILTER (class = 'rejected') AS n_rejected,
    count(*) FILTER (class = 'staged') AS n_staged,
    count(*) FILTER (class = 'repeated') AS n_repeated,
    count(*) FILTER (class = 'new') AS n_new,
    min(typed_date) FILTER (class = 'new') AS first_date,
    max(typed_date) FILTER (class = 'new') AS last_date
FROM classified GROUP BY upload_id
"""

UNAPPLIED_CORRECTIONS = f"""
WITH {FEED_CTES},
kept AS (
    FROM staging_rows
    UNION ALL SELECT {FEED_COLUMNS_SQL} FROM firsts ANTI JOIN staging_rows USING (transaction_id)
)""" + " UNION ".join(
    f"""
    SELECT row_no, '{field}' AS column_name, transaction_id,
        k.{field}::varchar AS kept_value, v.{field}::varchar AS dropped_value
    FROM valid v JOIN kept k USING (transaction_id) WHERE k.{field} <> v.{field}"""
    for field in FEED_FIELDS[1:]
)

STAGING_STATUS = """
SELECT transaction_id, s.store_name,
    CASE
        WHEN f.transaction_date IS NULL THEN 'pending'
        WHEN p.product_id IS NULL OR t.store_id IS NULL OR c.client_id IS NULL
            OR r.sales_repr_id IS NULL THEN 'unresolved'
        WHEN f.transaction_date <> s.transaction_date OR p.product_name <> s.product_name
            OR t.store_name <> s.store_name OR c.client_name <> s.client_name
            OR r.sales_representative_name <> s.sales_representative_name THEN 'different'
        ELSE 'equal'
    END AS status
FROM staging_rows s
LEFT JOIN fact_transactions f USING (transaction_id)
LEFT JOIN dim_products p ON p.product_id = f.product_id
LEFT JOIN dim_stores t ON t.store_id = f.store_id
LEFT JOIN dim_clients c ON c.client_id = f.client_id
LEFT JOIN dim_reps r ON r.sales_repr_id = f.sales_repr_id
"""

LEGACY_DROPPED_SALES = """
SELECT transaction_id, store_name, product_name, price,
    sales_representative_name NOT IN (SELECT sales_representative_name FROM dim_reps)
        AND sales_representative_name IN (
            SELECT store_name FROM dim_stores UNION SELECT store_name FROM staging_rows
        ) AS rep_blocked,
    product_name IN (SELECT product_name FROM dim_products)
        AND NOT EXISTS (
            FROM dim_products p JOIN dim_stores t USING (store_id)
            WHERE p.product_name = s.product_name AND t.store_name = s.store_name
        ) AS product_blocked
FROM staging_rows s ANTI JOIN fact_transactions USING (transaction_id)
WHERE rep_blocked OR product_blocked
"""

PAID_VS_CATALOG = f"""
WITH {PRICED_SALES_CTE}
SELECT client_id, count(*) AS n_sales, count(*) FILTER (s.price <> p.price) AS n_different,
    sum(s.price)::decimal(20, 2) AS paid_total, sum(p.price)::decimal(20, 2) AS catalog_total,
    sum(s.price - p.price)::decimal(20, 2) AS gap
FROM priced p JOIN staging_rows s USING (transaction_id) GROUP BY client_id
"""
