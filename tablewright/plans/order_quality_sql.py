"""DuckDB SQL for the exact (non-approximate) reports on missing values in the orders."""

from tablewright.plans.order_cleaning_sql import (
    CLEAN_ORDERS_REPORT_SQL,
    DATES,
    NUMBERS,
    TEXTS,
    WITH_CLEAN,
)

_WITH_CLEAN_AND_FILLED = (
    f"{WITH_CLEAN}, filled AS MATERIALIZED ({CLEAN_ORDERS_REPORT_SQL})"
)

MISSING_BY_MONTH_SQL = WITH_CLEAN + "\nUNION ALL\n".join(
    f"""SELECT date_trunc('month', order_date)::DATE AS order_month, '{column}' AS column_name,
               count(*) AS order_count, count(*) - count({column}) AS missing_count,
               100 * missing_count / order_count AS missing_pct
        FROM clean GROUP BY order_month"""
    for column in (*NUMBERS, *TEXTS, *DATES[1:])
)

DESCRIBE_CLEAN_ORDERS_SQL = _WITH_CLEAN_AND_FILLED + "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, '{column}' AS column_name, count(v) AS value_count,
               avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
               quantile_cont(v, 0.25) AS q1, median(v) AS median, quantile_cont(v, 0.75) AS q3,
               max(v) AS max_value
        FROM (SELECT {column} AS v FROM {cte_name})"""
    for stage, cte_name in (("before", "clean"), ("after", "filled"))
    for column in NUMBERS
)

FILL_EFFECT_ON_REVENUE_SQL = f"""{_WITH_CLEAN_AND_FILLED}
SELECT category, count(*) AS order_count, count(*) FILTER (estimated) AS estimated_orders,
       coalesce(sum(revenue) FILTER (NOT estimated), 0) AS known_revenue,
       coalesce(sum(revenue) FILTER (estimated), 0) AS estimated_revenue
FROM (SELECT f.category, f.quantity * f.price AS revenue,
             c.quantity IS NULL OR c.price IS NULL AS estimated
      FROM filled f JOIN clean c USING (order_id))
GROUP BY category"""
