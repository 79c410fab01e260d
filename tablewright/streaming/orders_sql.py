"""DuckDB SQL queries for the final results of the order streams."""

from tablewright.plans.maintenance_sql import CORRECTED_ORDERS
from tablewright.plans.order_cleaning_sql import with_details

STREAM_CLEAN_ORDERS_SQL = with_details(
    """(SELECT DISTINCT * EXCLUDE (sent_at) FROM order_feed
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
              AND coalesce(quantity, 0) >= 0)"""
)

STREAM_UPSERT_ORDERS_SQL = f"SELECT * FROM {CORRECTED_ORDERS}"

STREAM_DAILY_ORDER_TOTALS_SQL = """
SELECT sent_at::DATE AS sent_day, product_id, count(*) AS messages,
       coalesce(sum(quantity) FILTER (quantity >= 0), 0)::BIGINT AS units,
       count(*) FILTER (order_date < sent_at::DATE) AS back_dated
FROM (SELECT DISTINCT * FROM order_feed) GROUP BY sent_day, product_id"""
