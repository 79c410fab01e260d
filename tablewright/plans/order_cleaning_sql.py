"""DuckDB SQL for the order cleaning pipeline."""

from tablewright.functions.values_sql import date, number, tidy

IDS = ("order_id", "customer_id", "product_id")
DATES = ("order_date", "signup_date", "added_date")
NUMBERS = ("quantity", "price", "stock")
TEXTS = ("name", "city", "product_name", "category")
COLUMNS = (*IDS, *DATES, *NUMBERS, *TEXTS)

CLEAN_CUSTOMERS = f"""(
    SELECT customer_id, {tidy("name")} AS name, {tidy("city")} AS city,
           {date("signup_date")} AS signup_date
    FROM customers)"""

CLEAN_PRODUCTS = f"""(
    SELECT product_id, {tidy("product_name")} AS product_name, {tidy("category")} AS category,
           {number("price")} AS price, {number("stock")} AS stock,
           {date("added_date")} AS added_date
    FROM products)"""

_JOINED = """shop_orders LEFT JOIN customers USING (customer_id)
                         LEFT JOIN products USING (product_id)"""


def _is_column_retained(column: str, raw_relation: str = _JOINED) -> str:
    return f"(SELECT count({column}) > 0 OR count(*) = 0 FROM {raw_relation})"


def _is_incomplete(orders: str) -> str:
    return " OR ".join(
        f"({key} IS NULL AND (SELECT count({key}) > 0 FROM {orders}))"
        for key in IDS[1:]
    )


def with_details(orders: str) -> str:
    return f"""
    SELECT o.* REPLACE (abs(quantity::DOUBLE) AS quantity, order_date::TIMESTAMP AS order_date),
           c.* EXCLUDE (customer_id), p.* EXCLUDE (product_id)
    FROM {orders} o LEFT JOIN {CLEAN_CUSTOMERS} c ON o.customer_id = c.customer_id
                    LEFT JOIN {CLEAN_PRODUCTS} p ON o.product_id = p.product_id"""


def build_clean_orders_query(orders: str) -> str:
    return with_details(
        f"(SELECT * FROM {orders} WHERE NOT ({_is_incomplete(orders)}))"
    )


def _fill_value(column: str, raw_relation: str) -> str:
    if column in DATES:
        return f"(SELECT max({column}) FROM clean)"
    if column in NUMBERS:
        return f"(SELECT median({column}) FROM clean)"
    mode = f"""(SELECT {column} FROM clean WHERE {column} IS NOT NULL
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""
    return f"""CASE WHEN NOT {_is_column_retained(column, raw_relation)} THEN NULL
                    WHEN (SELECT count(DISTINCT {column}) FROM clean) < 20 THEN 'missing'
                    ELSE {mode} END"""


def filled(clean_query: str, raw_relation: str) -> str:
    fill_exprs = (
        f"coalesce({c}, {_fill_value(c, raw_relation)}) AS {c}"
        for c in (*DATES, *NUMBERS, *TEXTS)
    )
    return f"WITH clean AS MATERIALIZED ({clean_query}) SELECT * REPLACE ({', '.join(fill_exprs)}) FROM clean"


def _fill_method(column: str) -> str:
    if column in TEXTS:
        return f"CASE WHEN count(DISTINCT {column}) < 20 THEN 'missing' ELSE 'mode' END"
    method = "forward fill" if column in DATES else "median"
    return f"CASE WHEN count({column}) > 0 THEN '{method}' END"


ORDER_DETAILS_SQL = f"""
SELECT order_id, name, product_name, quantity, order_date, price FROM {_JOINED}"""

CLEAN_ORDERS_SQL = build_clean_orders_query("shop_orders")

WITH_CLEAN = f"WITH clean AS MATERIALIZED ({CLEAN_ORDERS_SQL})"

CLEAN_ORDERS_REPORT_SQL = filled(CLEAN_ORDERS_SQL, _JOINED)

INCOMPLETE_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, order_date::TIMESTAMP AS order_date,
       {tidy("name")} AS name, {tidy("city")} AS city, {date("signup_date")} AS signup_date,
       {tidy("product_name")} AS product_name, {tidy("category")} AS category,
       {tidy("price")} AS price, {tidy("stock")} AS stock, {date("added_date")} AS added_date
FROM {_JOINED} WHERE {_is_incomplete("shop_orders")}"""

CLEANING_SUMMARY_SQL = f"""
SELECT 'total_rows' AS metric, count(*) AS value FROM shop_orders
UNION ALL SELECT 'total_columns', 13
UNION ALL SELECT 'clean_columns', {" + ".join(f"{_is_column_retained(c)}::INT" for c in COLUMNS)}
UNION ALL SELECT 'clean_rows', count(*) FROM shop_orders WHERE NOT ({_is_incomplete("shop_orders")})
UNION ALL SELECT 'incomplete_rows', count(*) FROM shop_orders WHERE {_is_incomplete("shop_orders")}
"""

MISSING_REPORT_SQL = WITH_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count(*) - count({column}) AS missing_count,
               100 * missing_count / nullif(count(*), 0) AS missing_pct
        FROM clean HAVING {_is_column_retained(column)}""" for column in COLUMNS
)

FILL_LOG_SQL = WITH_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, {_fill_method(column)} AS method,
               count(*) - count({column}) AS filled_values
        FROM clean HAVING filled_values > 0 AND method IS NOT NULL AND {_is_column_retained(column)}"""
    for column in (*DATES, *NUMBERS, *TEXTS)
)

PREVIEW_CLEANING_RESULT_SQL = "\nUNION ALL\n".join(
    f"""(SELECT '{name}' AS dataset, * EXCLUDE (quantity, price, stock)
         FROM ({query}) ORDER BY order_id LIMIT 5)"""
    for name, query in (
        ("clean_data", CLEAN_ORDERS_REPORT_SQL),
        ("incomplete", INCOMPLETE_ORDERS_SQL),
    )
)
