"""DuckDB SQL equivalents of the spreadsheet profiling, cleaning and export jobs."""

from tablewright.functions.values_sql import date, number, tidy, whole_id
from tablewright.plans.order_cleaning_sql import DATES, IDS, NUMBERS, TEXTS, filled
from tablewright.plans.sheets import DATA_COLUMNS

_HAS_VALUE = f"coalesce({', '.join(DATA_COLUMNS)}) IS NOT NULL"

_PARSED_COLUMNS = ", ".join(
    f"{parse(column)} AS {column}"
    for parse, columns in (
        (whole_id, IDS),
        (date, DATES),
        (number, NUMBERS),
        (tidy, TEXTS),
    )
    for column in columns
)

_HAS_IDS = " AND ".join(
    f"({key} IS NOT NULL OR (SELECT count({key}) = 0 FROM order_sheets))" for key in IDS
)

CLEAN_SHEETS_SQL = f"""
SELECT * FROM (SELECT * EXCLUDE (coupon, remarks) REPLACE ({_PARSED_COLUMNS})
               FROM order_sheets WHERE {_HAS_VALUE})
WHERE {_HAS_IDS}"""

CLEAN_SHEETS_REPORT_SQL = filled(CLEAN_SHEETS_SQL, "order_sheets")

EXPORT_CLEAN_SHEETS_CSV_SQL = CLEAN_SHEETS_SQL

DROP_EMPTY_ROWS_AND_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, count({column}) AS non_null_rows,
               non_null_rows > 0 OR count(*) = 0 AS kept,
               count(*) FILTER ({_HAS_VALUE}) AS rows_kept
        FROM order_sheets""" for column in DATA_COLUMNS
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, coalesce(max(n) FILTER (v IS NULL), 0) AS null_count,
               count(v) AS distinct_count,
               first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS mode_value,
               coalesce(max(n) FILTER (v IS NOT NULL), 0) AS mode_count
        FROM (SELECT v, count(*) AS n FROM (SELECT {tidy(column)} AS v FROM order_sheets)
              GROUP BY v)"""
    for column in DATA_COLUMNS
)
