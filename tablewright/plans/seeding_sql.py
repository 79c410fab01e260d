"""DuckDB SQL equivalent of the database seeding job."""

from tablewright.plans.loading_sql import STAFF_RULES

SEED_EMPTY_DATABASE_SQL = f"""
WITH d AS (
    SELECT dep_id AS source_id,
           CASE WHEN greatest(length(dep_name), length(dep_location)) > 100 THEN NULL
                ELSE row_number() OVER (ORDER BY dep_id) END AS new_id
    FROM departments),
c AS (
    SELECT customer_id AS source_id,
           CASE WHEN greatest(length(name), length(city), length(signup_date)) > 100 THEN NULL
                ELSE customer_id END AS new_id
    FROM customers),
p AS (
    SELECT product_id AS source_id,
           CASE WHEN greatest(length(product_name), length(category), length(added_date)) > 100
                     OR greatest(length(price), length(stock)) > 50 THEN NULL
                ELSE row_number() OVER (ORDER BY product_id) END AS new_id
    FROM products),
e AS (
    SELECT intake_id AS source_id, d.new_id AS department,
           CASE WHEN {" OR ".join(STAFF_RULES.values())} OR d.new_id IS NULL
                     OR intake_id > min(intake_id) OVER (PARTITION BY lower(email)) THEN NULL
                ELSE row_number() OVER (ORDER BY intake_id) END AS new_id
    FROM employee_intake LEFT JOIN d ON d.source_id = dep_id),
o AS (
    SELECT order_id AS source_id, c.new_id AS customer, p.new_id AS product,
           CASE WHEN quantity < 0 OR customer_id IS NOT NULL AND c.new_id IS NULL
                     OR product_id IS NOT NULL AND p.new_id IS NULL THEN NULL
                ELSE row_number() OVER (ORDER BY order_id) END AS new_id
    FROM shop_orders
    LEFT JOIN c ON c.source_id = customer_id LEFT JOIN p ON p.source_id = product_id)
SELECT table_name, source_id, new_id, if(new_id IS NULL, NULL, department) AS dep_id,
       if(new_id IS NULL, NULL, customer) AS customer_id,
       if(new_id IS NULL, NULL, product) AS product_id
FROM (SELECT 'departments' AS table_name, * FROM d
      UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM c
      UNION ALL BY NAME SELECT 'products' AS table_name, * FROM p
      UNION ALL BY NAME SELECT 'employee_intake' AS table_name, * FROM e
      UNION ALL BY NAME SELECT 'shop_orders' AS table_name, * FROM o)"""
