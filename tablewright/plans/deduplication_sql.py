"""DuckDB reference queries for exact-match deduplication."""

from tablewright.functions.values_sql import SPACES, number, tidy
from tablewright.plans.order_cleaning_sql import CLEAN_CUSTOMERS

DEDUPE_ORDERS_SQL = """
SELECT min(order_id) AS order_id, customer_id, product_id, quantity, order_date, count(*) AS copies
FROM shop_orders o
GROUP BY customer_id, product_id, quantity, order_date,
         CASE WHEN customer_id IS NULL OR product_id IS NULL OR quantity IS NULL
                   OR order_date IS NULL THEN o.order_id END"""

MERGE_REPEATED_CUSTOMERS_SQL = f"""
SELECT min(c.customer_id) AS customer_id, name, city, signup_date::DATE AS signup_day,
       count(DISTINCT c.customer_id) AS merged_rows, count(order_id) AS order_count
FROM {CLEAN_CUSTOMERS} c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY name, city, signup_day,
         CASE WHEN name IS NULL OR city IS NULL OR signup_date IS NULL THEN c.customer_id END"""

PRODUCT_VARIANTS_SQL = f"""
WITH listings AS MATERIALIZED (
    SELECT product_id, product_name, {number("price")} AS price,
           regexp_replace({tidy("product_name")}, '[{SPACES}-]', '', 'g') AS name_key
    FROM products)
SELECT name_key, min(product_id) AS first_product_id, count(DISTINCT product_id) AS listings,
       count(DISTINCT product_name) AS spellings, min(price) AS min_price, max(price) AS max_price,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM listings LEFT JOIN shop_orders USING (product_id) WHERE name_key <> '' GROUP BY name_key"""
