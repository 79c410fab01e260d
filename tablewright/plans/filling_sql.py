"""DuckDB SQL for single-table imputation and price outlier clipping."""

from tablewright.plans.order_cleaning_sql import CLEAN_CUSTOMERS, CLEAN_PRODUCTS

_WITH_PRODUCTS = f"WITH RECURSIVE p AS MATERIALIZED {CLEAN_PRODUCTS}"


def _text_fill_value(column: str) -> str:
    return f"""(
        SELECT CASE WHEN count(*) < 20 THEN 'missing' ELSE first(v ORDER BY n DESC, v) END
        FROM (SELECT {column} AS v, count(*) AS n FROM p WHERE v IS NOT NULL GROUP BY v))"""


FILL_DATES_LATEST_SQL = f"""
SELECT customer_id, coalesce(c.signup_date, latest) AS signup_date,
       c.signup_date IS NULL AND latest IS NOT NULL AS was_filled
FROM (SELECT *, max(signup_date) OVER () AS latest FROM {CLEAN_CUSTOMERS}) c"""

FILL_MEDIAN_SQL = f"""{_WITH_PRODUCTS}
SELECT product_id, coalesce(p.price, (SELECT median(price) FROM p)) AS price,
       coalesce(p.stock, (SELECT median(stock) FROM p)) AS stock,
       p.price IS NULL AND (SELECT count(price) > 0 FROM p) AS price_filled,
       p.stock IS NULL AND (SELECT count(stock) > 0 FROM p) AS stock_filled
FROM p"""

FILL_TEXT_SQL = f"""{_WITH_PRODUCTS}
SELECT product_id, coalesce(p.product_name, {_text_fill_value("product_name")}) AS product_name,
       coalesce(p.category, {_text_fill_value("category")}) AS category,
       p.product_name IS NULL AS name_filled, p.category IS NULL AS category_filled
FROM p"""

FILL_PRICE_BY_CATEGORY_SQL = f"""{_WITH_PRODUCTS}
SELECT product_id, category, coalesce(p.price, own, (SELECT median(price) FROM p)) AS price,
       CASE WHEN p.price IS NOT NULL THEN 'given' WHEN own IS NOT NULL THEN 'category'
            WHEN (SELECT count(price) > 0 FROM p) THEN 'overall' ELSE 'none' END AS price_source
FROM p LEFT JOIN (SELECT category, median(price) AS own FROM p GROUP BY ALL) USING (category)"""

FILL_DATES_FORWARD_SQL = """
SELECT order_id, product_id, order_date,
       last_value(order_date IGNORE NULLS) OVER (ORDER BY order_id) AS carried_date,
       last_value(order_date IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY order_id)
           AS carried_in_product
FROM shop_orders"""

PRICE_OUTLIER_CLIPPING_SQL = f"""{_WITH_PRODUCTS},
steps AS (
    SELECT product_id, category, price, 0 AS step, false AS removed
    FROM p WHERE category IS NOT NULL AND price > 0
    UNION ALL
    SELECT * FROM (
        SELECT product_id, category, price, step + 1,
               min(price) OVER peers < max(price) OVER peers
               AND abs(ln(price) - avg(ln(price)) OVER peers)
                   > 3 * (1 + 1e-12) * stddev_samp(ln(price)) OVER peers AS goes
        FROM steps WHERE NOT removed WINDOW peers AS (PARTITION BY category))
    QUALIFY bool_or(goes) OVER (PARTITION BY category))
SELECT product_id, category, price, coalesce(max(step) FILTER (removed), 0) AS removed_in_round
FROM steps GROUP BY ALL"""
