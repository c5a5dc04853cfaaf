"""Common table expressions for the SQL statements of the jobs, in DuckDB's dialect.

Each package has a `sql.py` that states the result of its jobs as plainly as possible, with no
regard for scale. The tests run both and compare them.
"""

from tillhouse.schema import FEED_FIELDS

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\pZ]"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def stripped(column: str) -> str:
    """SQL for a column without white space at its ends."""
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def folded(text: str) -> str:
    """SQL for a name without case and accents."""
    return f"lower(strip_accents({text}))"


# `checked`: every feed row stripped, with its typed date and price and its first faulty field.
# `valid`: the rows without a fault, typed. `firsts`: the first valid row of each id.
FEED_CTES = f"""
stripped AS (
    SELECT row_no, upload_id, received_at, feed_rows AS raw,
        {", ".join(f"{stripped(field)} AS {field}" for field in FEED_FIELDS)}
    FROM feed_rows
),
checked AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
            AND transaction_date NOT LIKE '0000%' THEN try_cast(transaction_date AS date)
        END AS typed_date,
        CASE WHEN regexp_full_match(price, '{NUMBER_PATTERN}')
            THEN try_cast(price AS decimal(10, 2))
        END AS typed_price,
        CASE
            WHEN coalesce(length(transaction_id), 0) NOT BETWEEN 1 AND 128 THEN 'transaction_id'
            WHEN typed_date IS NULL THEN 'transaction_date'
            WHEN coalesce(length(product_name), 0) NOT BETWEEN 1 AND 255 THEN 'product_name'
            WHEN typed_price IS NULL THEN 'price'
            WHEN coalesce(length(store_name), 0) NOT BETWEEN 1 AND 255 THEN 'store_name'
            WHEN coalesce(length(sales_representative_name), 0) NOT BETWEEN 1 AND 255
                THEN 'sales_representative_name'
            WHEN coalesce(length(client_name), 0) NOT BETWEEN 1 AND 255 THEN 'client_name'
        END AS fault
    FROM stripped
),
valid AS (
    SELECT row_no, upload_id, received_at, transaction_id, typed_date AS transaction_date,
        product_name, typed_price AS price, store_name, sales_representative_name, client_name
    FROM checked WHERE fault IS NULL
),
firsts AS (
    FROM valid QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY row_no) = 1
)"""

# `priced`: the sales of known products, with the product's name and price.
PRICED_SALES_CTE = """
priced AS (
    SELECT f.*, product_name, price, date_trunc('month', transaction_date)::date AS month
    FROM fact_transactions f JOIN dim_products USING (product_id)
)"""

# `totals`: what each client has spent overall.
CLIENT_TOTALS_CTES = f"""{PRICED_SALES_CTE},
totals AS (
    SELECT client_id, count(*) AS n_sales, sum(price)::decimal(20, 2) AS total_spent
    FROM priced GROUP BY client_id
)"""

FEED_COLUMNS_SQL = ", ".join(FEED_FIELDS)
ORDER_BY_LATEST = "ORDER BY transaction_date DESC, transaction_id DESC"
