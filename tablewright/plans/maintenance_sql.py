"""DuckDB SQL for cascading deletes and order corrections."""

from tablewright.plans.order_cleaning_sql import build_clean_orders_query


def _deleted_keys(table: str, key: str) -> str:
    return f"(SELECT {key} FROM {table} SEMI JOIN delete_requests USING ({key}))"


CASCADE_DELETE_DEPARTMENTS_SQL = f"""
SELECT * FROM employees ANTI JOIN {_deleted_keys("departments", "dep_id")} USING (dep_id)"""

CASCADE_DELETE_ORDERS_SQL = f"""
SELECT * FROM shop_orders
ANTI JOIN {_deleted_keys("customers", "customer_id")} USING (customer_id)
ANTI JOIN {_deleted_keys("products", "product_id")} USING (product_id)"""

CORRECTED_ORDERS = """(
    SELECT order_id, customer_id, product_id, quantity, order_date, feed_id AS last_feed_id
    FROM (SELECT * FROM order_feed WHERE order_id IS NOT NULL AND coalesce(quantity, 0) >= 0
          UNION ALL BY NAME SELECT * FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id
                               ORDER BY sent_at DESC NULLS LAST, feed_id DESC) = 1)"""

REFRESH_CLEAN_ORDERS_SQL = build_clean_orders_query(
    f"(SELECT * EXCLUDE (last_feed_id) FROM {CORRECTED_ORDERS})"
)
