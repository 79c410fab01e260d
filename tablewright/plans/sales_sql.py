"""DuckDB SQL equivalents of the exact (non-approximate) sales reports."""

from tablewright.functions.values_sql import tidy
from tablewright.plans.order_cleaning_sql import WITH_CLEAN

MONTHLY_CATEGORY_REVENUE_SQL = f"""{WITH_CLEAN}
SELECT date_trunc('month', order_date)::DATE AS order_month, category, count(*) AS order_count,
       count(DISTINCT customer_id) AS buyers, coalesce(sum(quantity), 0) AS units,
       coalesce(sum(quantity * price), 0) AS revenue
FROM clean GROUP BY ALL"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_id,
           sum(quantity)::BIGINT AS units
    FROM shop_orders
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL)
SELECT s.order_month, s.product_id, {tidy("p.product_name")} AS product_name, s.units,
       coalesce(b.units, 0) AS previous_units,
       dense_rank() OVER (PARTITION BY s.order_month ORDER BY s.units DESC) AS rnk
FROM sales s
LEFT JOIN sales b
    ON b.product_id = s.product_id AND b.order_month + INTERVAL 1 MONTH = s.order_month
LEFT JOIN products p ON p.product_id = s.product_id
QUALIFY rnk <= 10"""

CUSTOMER_LOYALTY_RANKING_SQL = f"""{WITH_CLEAN}
SELECT *,
       CASE WHEN city IS NOT NULL THEN avg(spend) OVER (PARTITION BY city) END AS city_mean_spend,
       dense_rank() OVER (ORDER BY order_count DESC) AS rnk
FROM (SELECT customer_id, city, count(*) AS order_count,
             count(DISTINCT date_trunc('month', order_date)) AS active_months,
             coalesce(sum(quantity * price), 0) AS spend
      FROM clean GROUP BY ALL)"""

HIGH_QUANTITY_ORDERS_SQL = """
SELECT order_id, product_id, quantity, q1, q3
FROM shop_orders
JOIN (SELECT product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
      FROM shop_orders GROUP BY product_id) USING (product_id)
WHERE quantity > q3 + 1.5 * (q3 - q1)"""
