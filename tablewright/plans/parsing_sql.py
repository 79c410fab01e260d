"""DuckDB SQL for the parsing steps and their audits."""

from tablewright.functions.values_sql import (
    date,
    fold,
    number,
    scale,
    tidy,
    whole_id,
    words,
)

_DATE_CELLS = """(
    SELECT 'customers' AS table_name, customer_id AS row_id, signup_date AS raw_value FROM customers
    UNION ALL SELECT 'products', product_id, added_date FROM products)"""

_NUMBER_CELLS = """(
    SELECT product_id, 'price' AS column_name, price AS raw_value FROM products
    UNION ALL SELECT product_id, 'stock', stock FROM products)"""

NORMALIZE_TEXT_SQL = f"""
SELECT customer_id, {tidy("name")} AS name, {tidy("city")} AS city,
       {tidy("signup_date")} AS signup_date
FROM customers"""

COERCE_IDS_SQL = f"""
SELECT *, order_id IS NULL OR customer_id IS NULL OR product_id IS NULL AS incomplete
FROM (SELECT line_no, {whole_id("order_id")} AS order_id, {whole_id("customer_id")} AS customer_id,
             {whole_id("product_id")} AS product_id
      FROM order_sheets)"""

PARSE_MIXED_DATES_SQL = f"SELECT *, {date('raw_value')} AS parsed FROM {_DATE_CELLS}"

AMBIGUOUS_DATES_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT *, TRY_CAST(string_split_regex({fold("raw_value")}, '[-/]') AS INT[]) AS n
    FROM {_DATE_CELLS}
    WHERE regexp_full_match({fold("raw_value")}, '\d\d?-\d\d?-\d{{4}}|\d\d?/\d\d?/\d{{4}}'))
SELECT table_name, row_id, raw_value, make_date(n[3], n[1], n[2]) AS month_first,
       make_date(n[3], n[2], n[1]) AS day_first
FROM split
WHERE n[1] BETWEEN 1 AND 12 AND n[2] BETWEEN 1 AND 12 AND n[1] <> n[2] AND n[3] > 0"""

PARSE_NUMBER_WORDS_SQL = f"""
SELECT * FROM (SELECT *, {words("raw_value")} AS parsed FROM {_NUMBER_CELLS})
WHERE parsed IS NOT NULL"""

CLEAN_NUMBERS_SQL = f"""
SELECT product_id, {number("price")} AS price, {number("stock")} AS stock FROM products"""

LOSSY_NUMBERS_SQL = rf"""
WITH figures AS (
    SELECT *, regexp_replace(lower(raw_value), '₹|rs\.?|,', '', 'g') AS bare,
           regexp_extract_all(bare, '-?[\d.]*\d[\d.]*') AS numerals
    FROM {_NUMBER_CELLS} WHERE {words("raw_value")} IS NULL)
SELECT * FROM (
    SELECT product_id, column_name, raw_value, {number("raw_value")} AS lenient_value,
           CASE WHEN len(numerals) = 1
                THEN TRY_CAST(numerals[1] AS DOUBLE) * {scale("bare")} END AS strict_value
    FROM figures)
WHERE lenient_value IS DISTINCT FROM strict_value"""

_PARSERS = {
    "customers": {"name": tidy, "city": tidy, "signup_date": date},
    "products": {
        "product_name": tidy,
        "category": tidy,
        "price": number,
        "stock": number,
        "added_date": date,
    },
}

CLEANING_LOSS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) FILTER (raw IS NULL) AS source_nulls,
               count(*) FILTER (raw IS NOT NULL AND tidied IS NULL) AS null_words,
               count(*) FILTER (tidied IS NOT NULL AND reading IS NULL) AS unreadable,
               count(*) FILTER (tidied IS NOT NULL AND reading IS NOT NULL) AS usable
        FROM (SELECT {column} AS raw, {tidy(column)} AS tidied, {parse(column)} AS reading
              FROM {table})"""
    for table, parsers in _PARSERS.items()
    for column, parse in parsers.items()
)
