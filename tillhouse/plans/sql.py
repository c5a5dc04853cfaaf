"""SQL equivalents of the results returned by the loading and maintenance jobs."""

from tillhouse.schema import (
    CLIENTS,
    DIMENSIONS,
    FEED_FIELDS,
    REPRESENTATIVES,
    STORES,
    Dimension,
)
from tillhouse.sql_views import (
    FEED_CTES,
    FEED_COLUMNS_SQL,
    ORDER_BY_LATEST,
    PRICED_SALES_CTE,
    folded,
)

_NAME_COLUMNS = "product_name, store_name, sales_representative_name, client_name"

PARSED_TRANSACTIONS = f"WITH {FEED_CTES} SELECT row_no, {FEED_COLUMNS_SQL} FROM valid"

REJECTED_ROWS = f"""
WITH {FEED_CTES}
SELECT row_no, upload_id, fault AS column_name,
    CASE
        WHEN coalesce(
            CASE fault {" ".join(f"WHEN '{field}' THEN {field}" for field in FEED_FIELDS)} END, ''
        ) = '' THEN 'missing'
        WHEN fault = 'transaction_date' THEN 'bad_date'
        WHEN fault = 'price' THEN 'bad_price'
        ELSE 'too_long'
    END AS reason,
    CASE fault {" ".join(f"WHEN '{field}' THEN raw.{field}" for field in FEED_FIELDS)}
    END AS raw_value
FROM checked WHERE fault IS NOT NULL
"""

APPENDED_TO_STAGING = f"""
WITH {FEED_CTES} SELECT {FEED_COLUMNS_SQL} FROM firsts ANTI JOIN staging_rows USING (transaction_id)
"""

OVERRIDDEN_PRICES = """
SELECT transaction_id, store_name, product_name, s.price AS staged_price,
    coalesce(o.price, s.price) AS price, coalesce(o.price, s.price) <> s.price AS changed
FROM staging_rows s LEFT JOIN price_overrides o USING (product_name)
"""


def _new_members_sql(dimension: Dimension) -> str:
    return f"""
    SELECT {dimension.name},
        (SELECT coalesce(max({dimension.id}), 0) FROM {dimension.table})
            + row_number() OVER (ORDER BY {dimension.name}) AS {dimension.id}
    FROM (
        SELECT {dimension.name} FROM staging_rows
        EXCEPT SELECT {dimension.name} FROM {dimension.table}
    )"""


def _all_members_sql(dimension: Dimension) -> str:
    return f"""
    SELECT '{dimension.table}' AS table_name, {dimension.name} AS name,
        {dimension.id} AS id, {dimension.id} AS old_id
    FROM {dimension.table}
    UNION ALL SELECT '{dimension.table}', *, NULL FROM ({_new_members_sql(dimension)})"""


NEW_CLIENT_IDS = _new_members_sql(CLIENTS)
LOADED_STORES = _all_members_sql(STORES)
LOADED_REPRESENTATIVES = _all_members_sql(REPRESENTATIVES)
LOADED_CLIENTS = _all_members_sql(CLIENTS)
LOADED_NAMES = (
    f"{LOADED_STORES} UNION ALL {LOADED_REPRESENTATIVES} UNION ALL {LOADED_CLIENTS}"
)

NEW_PRODUCTS = """
SELECT store_id, product_name,
    (SELECT coalesce(max(product_id), 0) FROM dim_products)
        + row_number() OVER (ORDER BY store_id, product_name) AS product_id,
    arg_min(coalesce(o.price, s.price), transaction_id) AS price
FROM staging_rows s
JOIN dim_stores USING (store_name)
LEFT JOIN price_overrides o USING (product_name)
ANTI JOIN dim_products USING (store_id, product_name)
GROUP BY store_id, product_name
"""

KEYED_SALES = """
SELECT transaction_id, transaction_date, product_id, store_id, client_id, sales_repr_id
FROM staging_rows
JOIN dim_stores USING (store_name)
JOIN dim_products USING (store_id, product_name)
JOIN dim_clients USING (client_name)
JOIN dim_reps USING (sales_representative_name)
"""

NEW_SALES = f"{KEYED_SALES} ANTI JOIN fact_transactions USING (transaction_id)"

SALES_WITH_LOAD_ACTION = f"""
SELECT *, 'ignored' AS action
FROM fact_transactions SEMI JOIN ({KEYED_SALES}) USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM ({NEW_SALES})
"""

STAGED_CATALOG_ENTRIES = """
SELECT DISTINCT store_id, product_name, price FROM staging_rows JOIN dim_stores USING (store_name)
"""

UNSEEN_NAMES = " UNION ALL ".join(
    f"""
    SELECT transaction_id, '{dimension.table}' AS table_name, {dimension.name} AS name
    FROM staging_rows ANTI JOIN {dimension.table} USING ({dimension.name})"""
    for dimension in (STORES, REPRESENTATIVES, CLIENTS)
)

INCREMENTAL_UPLOAD = f"""
WITH {FEED_CTES},
pending AS (
    FROM (
        FROM staging_rows
        UNION ALL SELECT {FEED_COLUMNS_SQL} FROM firsts ANTI JOIN staging_rows USING (transaction_id)
    ) ANTI JOIN fact_transactions USING (transaction_id)
),
catalog AS (FROM dim_products JOIN dim_stores USING (store_id))
SELECT transaction_id, transaction_date, {_NAME_COLUMNS},
    coalesce(
        c.price, o.price,
        arg_min(p.price, transaction_id) OVER (PARTITION BY store_name, product_name)
    ) AS catalog_price
FROM pending p
LEFT JOIN catalog c USING (store_name, product_name)
LEFT JOIN price_overrides o USING (product_name)
"""

RESTART_ROW_COUNTS = """
WITH pending AS (FROM staging_rows ANTI JOIN fact_transactions USING (transaction_id)),
catalog AS (FROM dim_products JOIN dim_stores USING (store_id)),
counts(table_name, rows_before, added) AS (
    SELECT 'dim_stores', (SELECT count(*) FROM dim_stores), count(DISTINCT store_name)
    FROM pending ANTI JOIN dim_stores USING (store_name)
    UNION ALL
    SELECT 'dim_reps', (SELECT count(*) FROM dim_reps), count(DISTINCT sales_representative_name)
    FROM pending ANTI JOIN dim_reps USING (sales_representative_name)
    UNION ALL
    SELECT 'dim_clients', (SELECT count(*) FROM dim_clients), count(DISTINCT client_name)
    FROM pending ANTI JOIN dim_clients USING (client_name)
    UNION ALL
    SELECT 'dim_products', (SELECT count(*) FROM dim_products),
        count(DISTINCT (store_name, product_name))
    FROM pending ANTI JOIN catalog USING (store_name, product_name)
    UNION ALL
    SELECT 'fact_transactions', (SELECT count(*) FROM fact_transactions), count(*) FROM pending
)
SELECT table_name, rows_before,
    rows_before + if(table_name = 'fact_transactions', 0, added) AS rows_at_stop,
    rows_before + added AS rows_after
FROM counts
"""

REPLAYED_CATALOG = f"""
WITH {FEED_CTES},
winners AS (
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY upload_id, row_no) = 1
)
SELECT store_name, product_name, min(upload_id) AS first_upload_id,
    first(coalesce(o.price, w.price) ORDER BY upload_id, transaction_id) AS price,
    count(*) AS n_sales
FROM winners w LEFT JOIN price_overrides o USING (product_name)
GROUP BY store_name, product_name
"""

UPLOADED_FEED = f"""
WITH {FEED_CTES}
SELECT transaction_id, transaction_date, {_NAME_COLUMNS},
    coalesce(
        o.price, arg_min(f.price, transaction_id) OVER (PARTITION BY store_name, product_name)
    ) AS catalog_price
FROM firsts f LEFT JOIN price_overrides o USING (product_name)
"""

REPORT_AFTER_UPLOAD = f"""
SELECT dense_rank() OVER (ORDER BY client_name) AS client_id, client_name, transaction_date,
    (sum(catalog_price) OVER (PARTITION BY client_name))::decimal(20, 2) AS total_spent
FROM ({UPLOADED_FEED})
QUALIFY row_number() OVER (PARTITION BY client_name, store_name {ORDER_BY_LATEST}) = 1
    AND store_name = 'King St' AND product_name = 'cappuccino'
ORDER BY total_spent DESC, client_id
"""

SALES_WITH_CANONICAL_NAMES = f"""
SELECT transaction_id, transaction_date,
    min(product_name) OVER item AS product_name,
    min(store_name) OVER (PARTITION BY {folded("store_name")}) AS store_name,
    min(sales_representative_name) OVER (PARTITION BY {folded("sales_representative_name")})
        AS sales_representative_name,
    min(client_name) OVER (PARTITION BY {folded("client_name")}) AS client_name,
    arg_min(price, transaction_id) OVER item AS catalog_price
FROM staging_rows
WINDOW item AS (PARTITION BY {folded("store_name")}, {folded("product_name")})
"""

WIDE_SALES = f"""
SELECT transaction_id, transaction_date, {_NAME_COLUMNS},
    price AS catalog_price, p.store_id = f.store_id AS own_product
FROM fact_transactions f
JOIN dim_stores USING (store_id)
JOIN dim_clients USING (client_id)
JOIN dim_reps USING (sales_repr_id)
JOIN dim_products p USING (product_id)
"""

EXPORTED_SALES = """
SELECT nullif(transaction_id, '') AS transaction_id, transaction_date,
    nullif(product_name, '') AS product_name, price, nullif(store_name, '') AS store_name,
    nullif(sales_representative_name, '') AS sales_representative_name,
    nullif(client_name, '') AS client_name
FROM fact_transactions
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN dim_clients USING (client_id)
LEFT JOIN dim_reps USING (sales_repr_id)
LEFT JOIN dim_products USING (product_id)
"""

MAJORITY_PRICE_CHANGES = """
WITH majority AS (
    SELECT product_name, price AS new_price FROM staging_rows GROUP BY product_name, price
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, price) = 1
)
SELECT transaction_id, store_name, product_name, price AS old_price, new_price
FROM staging_rows JOIN majority USING (product_name) WHERE price <> new_price
"""

PRICE_PERIODS = """
WITH days AS (
    SELECT store_name, product_name, transaction_date, price FROM staging_rows
    GROUP BY store_name, product_name, transaction_date, price
    QUALIFY row_number() OVER (
        PARTITION BY store_name, product_name, transaction_date ORDER BY count(*) DESC, price
    ) = 1
),
changes AS (
    FROM days QUALIFY price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY store_name, product_name ORDER BY transaction_date)
),
periods AS (
    SELECT store_name, product_name, transaction_date AS valid_from,
        lead(transaction_date)
            OVER (PARTITION BY store_name, product_name ORDER BY transaction_date) AS valid_to,
        price
    FROM changes
)
SELECT p.*, count(*) AS n_sales
FROM periods p JOIN staging_rows USING (store_name, product_name)
WHERE transaction_date >= valid_from AND (valid_to IS NULL OR transaction_date < valid_to)
GROUP BY ALL
"""

UPSERTED_CATALOG = """
WITH wanted AS (
    SELECT store_id, product_name, price FROM staging_rows JOIN dim_stores USING (store_name)
    GROUP BY store_id, product_name, price
    QUALIFY row_number()
        OVER (PARTITION BY store_id, product_name ORDER BY count(*) DESC, price) = 1
)
SELECT store_id, product_name,
    coalesce(
        p.product_id,
        (SELECT coalesce(max(product_id), 0) FROM dim_products)
            + row_number() OVER (PARTITION BY p.product_id ORDER BY store_id, product_name)
    ) AS product_id,
    p.price AS old_price, coalesce(w.price, p.price) AS price,
    CASE WHEN p.price IS NULL THEN 'inserted' WHEN p.price <> w.price THEN 'updated'
        ELSE 'unchanged' END AS action
FROM dim_products p FULL JOIN wanted w USING (store_id, product_name)
"""

MERGED_CLIENT_SUMMARY = f"""
WITH {PRICED_SALES_CTE},
marked AS (
    SELECT *, transaction_id IN (SELECT transaction_id FROM staging_rows) AS is_new FROM priced
)
SELECT client_id, store_id, count(*) AS n_sales, sum(price)::decimal(20, 2) AS store_spent,
    max(transaction_date) AS last_date, first(product_id {ORDER_BY_LATEST}) AS last_product_id,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS action
FROM marked GROUP BY client_id, store_id
"""

MERGED_CLIENTS = f"""
WITH grouped AS (
    SELECT *, min(client_id) OVER (PARTITION BY {folded("client_name")}) AS kept_id FROM dim_clients
)
SELECT kept_id AS client_id, arg_min(client_name, g.client_id) AS client_name,
    count(DISTINCT g.client_id) - 1 AS n_removed,
    count(transaction_id) FILTER (g.client_id <> kept_id) AS n_moved,
    count(transaction_id) AS n_sales, coalesce(sum(price), 0)::decimal(20, 2) AS total_spent
FROM grouped g
LEFT JOIN fact_transactions USING (client_id)
LEFT JOIN dim_products USING (product_id)
GROUP BY kept_id HAVING n_removed > 0
"""

CORRECTED_SALES = f"""
WITH {FEED_CTES},
staged AS (
    FROM staging_rows
    UNION ALL SELECT {FEED_COLUMNS_SQL} FROM firsts ANTI JOIN staging_rows USING (transaction_id)
),
corrections AS (
    SELECT {FEED_COLUMNS_SQL} FROM valid QUALIFY row_no = max(row_no) OVER (PARTITION BY transaction_id)
    EXCEPT FROM staged
),
prices AS (
    SELECT store_name, product_name, price FROM dim_products JOIN dim_stores USING (store_id)
    UNION SELECT store_name, product_name, catalog_price FROM ({INCREMENTAL_UPLOAD})
)
SELECT transaction_id, transaction_date, {_NAME_COLUMNS},
    coalesce(
        p.price, o.price,
        arg_min(c.price, transaction_id) OVER (PARTITION BY store_name, product_name)
    ) AS catalog_price,
    c.price AS staged_price
FROM corrections c
LEFT JOIN prices p USING (store_name, product_name)
LEFT JOIN price_overrides o USING (product_name)
"""

SALES_AFTER_RETRACTION = f"""
WITH {FEED_CTES},
origins AS (SELECT transaction_id, min(upload_id) AS origin FROM valid GROUP BY ALL),
retracted AS (SELECT origin FROM origins GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
winners AS (
    FROM valid WHERE upload_id <> (FROM retracted)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY upload_id, row_no) = 1
)
SELECT transaction_id,
    CASE WHEN origin <> (FROM retracted) THEN 'kept'
        WHEN upload_id IS NULL THEN 'removed' ELSE 'replaced' END AS action,
    transaction_date, {_NAME_COLUMNS},
    first_value(coalesce(o.price, w.price)) OVER (
        PARTITION BY store_name, product_name ORDER BY upload_id, transaction_id
    ) AS catalog_price
FROM origins
LEFT JOIN winners w USING (transaction_id)
LEFT JOIN price_overrides o USING (product_name)
"""

RELOADED_ROWS = rf"""
WITH {FEED_CTES},
loaded AS (SELECT transaction_id FROM firsts),
mended AS (
    SELECT DISTINCT * EXCLUDE (raw, typed_date, typed_price, fault) REPLACE (
        regexp_replace(regexp_replace(regexp_replace(transaction_date,
            '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1'),
            '^(\d\d\d\d)(\d\d)(\d\d)$', '\1-\2-\3'),
            '(?s)^(\d\d\d\d-\d\d-\d\d)[ T].*', '\1') AS transaction_date,
        regexp_replace(regexp_replace(price, '^[$]', ''), ',(\d\d)$', '.\1') AS price
    )
    FROM checked WHERE fault IS NOT NULL
),
recovered AS (WITH {FEED_CTES.replace("feed_rows", "mended")} FROM valid)
SELECT row_no,
    CASE WHEN r.transaction_id IS NULL THEN 'invalid'
        WHEN r.transaction_id IN (FROM loaded)
            OR row_no > min(row_no) OVER (PARTITION BY r.transaction_id) THEN 'repeated'
        ELSE 'loaded' END AS status,
    r.transaction_id, r.transaction_date, r.price
FROM mended LEFT JOIN recovered r USING (row_no)
"""


def _missing_members_sql(dimension: Dimension) -> str:
    def mode_sql(column: str, enabled: bool = True) -> str:
        return f"""(
        SELECT {column} FROM fact_transactions JOIN staging_rows USING (transaction_id)
        WHERE {dimension.id} = lost.id AND {enabled} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

    catalog_union = (
        "UNION SELECT store_id FROM dim_products" if dimension is STORES else ""
    )
    store_condition = "AND d.store_id = found.store_id" if dimension.scope else ""
    return f"""
    SELECT '{dimension.table}' AS table_name, *,
        CASE WHEN name IS NULL THEN 'no_evidence'
            WHEN id > min(id) OVER (PARTITION BY name, store_id) OR EXISTS (
                FROM {dimension.table} d WHERE d.{dimension.name} = found.name {store_condition}
            ) THEN 'name_taken' ELSE 'restored' END AS status
    FROM (
        SELECT id, {mode_sql(dimension.name)} AS name,
            {mode_sql("store_id", bool(dimension.scope))} AS store_id,
            {mode_sql("price", bool(dimension.scope))} AS price,
            (SELECT count(*) FROM fact_transactions WHERE {dimension.id} = lost.id) AS n_sales
        FROM (
            SELECT {dimension.id} AS id FROM fact_transactions {catalog_union}
            EXCEPT SELECT {dimension.id} FROM {dimension.table}
        ) lost
    ) found"""


MISSING_MEMBERS = " UNION ALL ".join(map(_missing_members_sql, DIMENSIONS))
