"""DuckDB reference queries for the constraint checks."""

CHECK_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT intake_id, '{column}' AS column_name, batch_id
        FROM employee_intake WHERE {column} IS NULL"""
    for column in ("name", "email", "dep_id")
)

CHECK_VALUE_RULES_SQL = """
SELECT 'employee_intake' AS table_name, intake_id AS row_id, 'age' AS column_name
FROM employee_intake WHERE age NOT BETWEEN 18 AND 70
UNION SELECT 'employee_intake', intake_id, 'salary' FROM employee_intake WHERE salary <= -0.005
UNION SELECT 'employee_intake', intake_id, 'gender' FROM employee_intake
      WHERE gender NOT IN ('Male', 'Female', 'Others')
UNION SELECT 'order_feed', feed_id, 'quantity' FROM order_feed WHERE quantity < 0"""

CHECK_TYPE_BOUNDS_SQL = """
SELECT intake_id, 'name' AS column_name, length(name)::INT AS actual_size, 100 AS allowed_size
FROM employee_intake WHERE length(name) > 100
UNION ALL SELECT intake_id, 'email', length(email)::INT, 100
FROM employee_intake WHERE length(email) > 100
UNION ALL SELECT intake_id, 'salary', length(floor(abs(salary) + 0.005)::BIGINT::VARCHAR)::INT, 8
FROM employee_intake WHERE abs(salary) >= 99999999.995"""

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(f"""SELECT * FROM (
            SELECT intake_id, '{column}' AS column_name,
                   (SELECT count(*) FROM employees e WHERE e.{column} = i.{column}) AS stored_rows,
                   count(*) OVER holders AS intake_rows,
                   min(intake_id) OVER holders AS first_intake_id
            FROM employee_intake i WHERE {column} IS NOT NULL
            WINDOW holders AS (PARTITION BY {column}))
        WHERE stored_rows + intake_rows > 1""" for column in ("emp_id", "email"))

CHECK_EMAIL_CASE_CLASHES_SQL = """
SELECT lower(email) AS email_key, count(DISTINCT email) AS spellings,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS intake_rows
FROM (SELECT email, true AS is_stored FROM employees
      UNION ALL SELECT email, false FROM employee_intake)
GROUP BY email_key HAVING spellings > 1"""

CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"""SELECT '{child}' AS table_name, {key} AS row_id, '{column}' AS column_name,
               {column} AS missing_key
        FROM {child} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"""
    for child, key, column, parent in (
        ("employees", "emp_id", "dep_id", "departments"),
        ("employee_intake", "intake_id", "dep_id", "departments"),
        ("shop_orders", "order_id", "customer_id", "customers"),
        ("shop_orders", "order_id", "product_id", "products"),
        ("order_feed", "feed_id", "customer_id", "customers"),
        ("order_feed", "feed_id", "product_id", "products"),
    )
)
