"""Reference SQL implementations of the closed-form models."""

PRICE_ELASTICITIES = """
WITH votes AS (
    SELECT store_name, product_name, date_trunc('month', transaction_date) AS month, price,
        count(*) AS n
    FROM staging_rows WHERE price > 0 GROUP BY ALL
),
observations AS (
    SELECT store_name, product_name, ln(first(price ORDER BY n DESC, price)::double) AS x,
        sum(sum(n)) OVER (PARTITION BY store_name, month) AS w, ln(sum(n) / w) AS y
    FROM votes GROUP BY store_name, product_name, month
),
stores AS (
    SELECT product_name, count(*) AS n, count(DISTINCT x) > 1 AS price_varies,
        sum(w * x * y) - sum(w * x) * sum(w * y) / sum(w) AS xy,
        sum(w * x * x) - sum(w * x) * sum(w * x) / sum(w) AS xx
    FROM observations GROUP BY store_name, product_name
),
slopes AS (
    SELECT product_name, sum(n)::bigint AS n_observations,
        sum(xy) FILTER (price_varies) / sum(xx) FILTER (price_varies) AS slope
    FROM stores GROUP BY product_name
)
SELECT product_name, n_observations, if(abs(slope) < 1e-6, 0, slope) AS elasticity FROM slopes
"""
