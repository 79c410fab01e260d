"""DuckDB SQL for the table loading plans."""


def _assigned_key(source_table: str, target_table: str, key: str, order_by: str) -> str:
    max_key = f"""(SELECT coalesce(max({key}), 0)
                    FROM (SELECT {key} FROM {target_table} UNION ALL SELECT {key} FROM {source_table}))"""
    row_number = f"row_number() OVER (PARTITION BY {key} IS NULL ORDER BY {order_by})"
    return f"coalesce({key}, {max_key} + {row_number})"


def _is_duplicate(column: str, target_table: str, order_by: str) -> str:
    return f"""({column} IS NOT NULL AND ({column} IN (SELECT {column} FROM {target_table})
                OR {order_by} > min({order_by}) OVER (PARTITION BY {column})))"""


def _violates_foreign_key(column: str, parent_table: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table}))"


_NEW_EMP_ID = _assigned_key("employee_intake", "employees", "emp_id", "intake_id")
_DEFAULTED = "NOT coalesce(list_contains(given_columns, 'join_date'), false)"
_JOIN_DATE = f"CASE WHEN {_DEFAULTED} THEN TIMESTAMP '2025-01-01' ELSE join_date END"

STAFF_RULES = {
    "required": "name IS NULL OR email IS NULL OR dep_id IS NULL",
    "length": "length(name) > 100 OR length(email) > 100",
    "gender": "gender NOT IN ('Male', 'Female', 'Others')",
    "age": "age NOT BETWEEN 18 AND 70",
    "salary": "salary <= -0.005 OR salary >= 99999999.995",
    "department": _violates_foreign_key("dep_id", "departments"),
}

_VALIDATED_INTAKE = f"""(
    SELECT *, {_NEW_EMP_ID} AS new_id,
           coalesce({" OR ".join(STAFF_RULES.values())}
                    OR {_is_duplicate("email", "employees", "intake_id")}
                    OR {_is_duplicate("emp_id", "employees", "intake_id")}, false) AS bad
    FROM employee_intake)"""

ASSIGN_KEYS_SQL = f"""
SELECT intake_id, new_id AS emp_id, i.emp_id IS NULL AS is_generated FROM {_VALIDATED_INTAKE} i"""

APPLY_DEFAULTS_SQL = f"""
SELECT intake_id, {_JOIN_DATE} AS join_date, {_DEFAULTED} AS defaulted FROM employee_intake"""

LOAD_EMPLOYEE_INTAKE_SQL = f"""
SELECT * FROM employees
UNION ALL
SELECT new_id, name, email, gender, age, dep_id, round(salary, 2)::DECIMAL(10, 2), {_JOIN_DATE}
FROM {_VALIDATED_INTAKE} WHERE NOT bad"""

LOAD_INTAKE_BATCHES_SQL = f"""
SELECT batch_id, count(*) AS row_count, count(*) FILTER (bad) AS bad_rows,
       min(intake_id) FILTER (bad) AS first_bad_intake_id, NOT bool_or(bad) AS loaded
FROM {_VALIDATED_INTAKE} GROUP BY batch_id"""

LOAD_ORDER_FEED_SQL = f"""
SELECT feed_id, new_id AS order_id, status FROM (
    SELECT feed_id, {_assigned_key("order_feed", "shop_orders", "order_id", "feed_id")} AS new_id,
           CASE WHEN {_is_duplicate("order_id", "shop_orders", "feed_id")} THEN 'duplicate_key'
                WHEN quantity < 0 THEN 'negative_quantity'
                WHEN {_violates_foreign_key("customer_id", "customers")} THEN 'unknown_customer'
                WHEN {_violates_foreign_key("product_id", "products")} THEN 'unknown_product'
                ELSE 'loaded' END AS status
    FROM (SELECT DISTINCT * FROM order_feed))"""

_REJECTION_RULES = {
    ("departments", "dep_id"): "length(dep_name) > 100 OR length(dep_location) > 100",
    (
        "employees",
        "emp_id",
    ): f"""{" OR ".join(STAFF_RULES.values())}
        OR emp_id > min(emp_id) OVER (PARTITION BY email)
        OR {_violates_foreign_key("dep_id", "(SELECT * FROM vetted_departments WHERE NOT bad)")}""",
    (
        "customers",
        "customer_id",
    ): "greatest(length(name), length(city), length(signup_date)) > 100",
    (
        "products",
        "product_id",
    ): """greatest(length(price), length(stock)) > 50
        OR greatest(length(product_name), length(category), length(added_date)) > 100""",
    (
        "shop_orders",
        "order_id",
    ): f"""quantity < 0
        OR {_violates_foreign_key("customer_id", "(SELECT * FROM vetted_customers WHERE NOT bad)")}
        OR {_violates_foreign_key("product_id", "(SELECT * FROM vetted_products WHERE NOT bad)")}""",
}

_VALIDATED_TABLES = ",\n".join(
    f"vetted_{table} AS (SELECT {key}, coalesce({rule}, false) AS bad FROM {table})"
    for (table, key), rule in _REJECTION_RULES.items()
)

LOAD_DATABASE_SQL = f"WITH {_VALIDATED_TABLES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (NOT bad) AS loaded_rows,
               count(*) FILTER (bad) AS rejected_rows,
               coalesce(max({key}) FILTER (NOT bad), 0) + 1 AS next_key
        FROM vetted_{table}""" for table, key in _REJECTION_RULES
)
