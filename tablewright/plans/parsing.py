"""Individual parsing steps of a cleaning run, and audits of lossy or ambiguous conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tablewright.functions.columns import all_not_null, named
from tablewright.functions.dates import is_ambiguous_date, parse_date
from tablewright.functions.numbers import (
    has_number_words,
    parse_number,
    parse_numeral,
    parse_words,
)
from tablewright.functions.text import tidy
from tablewright.operators.date_guessing import guess_dates
from tablewright.operators.reshape import (
    with_pushdown_barrier,
    union_with_labels,
    aggregate_per_column,
    stack,
    union_all,
)
from tablewright.operators.roles import (
    CleaningOptions,
    ColumnRole,
    clean_columns_by_role,
    normalize_text_columns,
)
from tablewright.operators.sizing import repartition_small_input
from tablewright.sources.catalog import CUSTOMERS, ORDER_SHEETS, PRODUCTS
from tablewright.sources.definitions import Table
from tablewright.sources.files import read_table
from tablewright.sources.scratch import stage


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the customer text columns, converting null placeholders to null."""
    return normalize_text_columns(read_table(spark, data_dir, CUSTOMERS))


def coerce_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each sheet line's IDs to integers and flag lines with a missing or invalid ID."""
    id_columns = ("order_id", "customer_id", "product_id")
    lines = read_table(spark, data_dir, ORDER_SHEETS).select("line_no", *id_columns)
    return clean_columns_by_role(lines, [ColumnRole.ID]).withColumn(
        "incomplete", ~all_not_null(id_columns)
    )


def _read_date_cells(spark: SparkSession, data_dir: str, *tables: Table) -> DataFrame:
    """Unpivot date columns into ``table_name``, ``row_id``, ``column_name`` and ``raw_value``."""

    def unpivot_dates(table: Table) -> DataFrame:
        role_of = CleaningOptions().role_of
        date_columns = {
            c.name: [c.name] for c in table.schema if role_of(c) is ColumnRole.DATE
        }
        row_id = named(table.key).alias("row_id")
        df = read_table(spark, data_dir, table)
        return stack(df, date_columns, ["column_name", "raw_value"], [row_id])

    return union_with_labels(
        {table.name: unpivot_dates(table) for table in tables}, "table_name"
    )


def parse_mixed_dates(
    spark: SparkSession, data_dir: str, day_first: bool = False
) -> DataFrame:
    """Return the raw and parsed value of every customer signup date and product listing date."""
    cells = _read_date_cells(spark, data_dir, CUSTOMERS, PRODUCTS).drop("column_name")
    return cells.withColumn("parsed", parse_date("raw_value", day_first))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates that parse differently as month-first and day-first, with both results."""
    cells = _read_date_cells(spark, data_dir, CUSTOMERS, PRODUCTS).drop("column_name")
    return (
        cells.filter(is_ambiguous_date("raw_value"))
        .withColumn("month_first", parse_date("raw_value").cast("date"))
        .withColumn(
            "day_first",
            expr("make_date(year(month_first), day(month_first), month(month_first))"),
        )
    )


def guess_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all date strings, inferring unrecognized formats such as ``3rd of May '19``.

    Returns one row per date cell in the customers, products and sheets, with ``parsed`` and its
    ``basis``: "known layout", "missing", or the basis reported by :func:`guess_dates`.
    """
    cells = _read_date_cells(spark, data_dir, CUSTOMERS, PRODUCTS, ORDER_SHEETS)
    parsed = stage(cells.withColumn("parsed", parse_date("raw_value")))
    needs_inference = named("parsed").isNull() & tidy("raw_value").isNotNull()
    resolved = parsed.filter(~needs_inference).selectExpr(
        *cells.columns,
        "parsed",
        "IF(parsed IS NULL, 'missing', 'known layout') AS basis"
    )
    unparsed = parsed.filter(needs_inference).select(cells.columns)
    inferred = guess_dates(unparsed, "raw_value", ["table_name", "column_name"])
    return union_all([resolved, inferred.withColumnRenamed("guessed", "parsed")])


def _unpivot_number_cells(products: DataFrame) -> DataFrame:
    """Unpivot price and stock into ``product_id``, ``column_name`` and ``raw_value``."""
    return products.unpivot(
        "product_id", ["price", "stock"], "column_name", "raw_value"
    )


def parse_number_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices and stock counts written in English words, with their parsed values."""
    cells = _unpivot_number_cells(read_table(spark, data_dir, PRODUCTS))
    return cells.filter(has_number_words("raw_value")).withColumn(
        "parsed", parse_words("raw_value")
    )


def clean_numbers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each product's price and stock as numbers."""
    products = read_table(spark, data_dir, PRODUCTS).select(
        "product_id", "price", "stock"
    )
    options = CleaningOptions(strict_numbers=strict)
    return clean_columns_by_role(
        repartition_small_input(products, "product_id"), [ColumnRole.NUMBER], options
    )


def lossy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices and stock counts written in digits where lenient and strict parsing differ."""
    cells = _unpivot_number_cells(
        repartition_small_input(read_table(spark, data_dir, PRODUCTS), "product_id")
    )
    candidates = cells.filter(
        named("raw_value").rlike(r"\D") & ~has_number_words("raw_value")
    )
    parse_exprs = {
        "lenient_value": parse_number("raw_value"),
        "strict_value": parse_numeral("raw_value"),
    }
    return with_pushdown_barrier(candidates, parse_exprs).filter(
        "lenient_value IS DISTINCT FROM strict_value"
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned customer and product nulls by cause: source null, placeholder, unparseable."""
    losses = {
        table.name: _count_cleaning_losses(
            repartition_small_input(read_table(spark, data_dir, table), table.key).drop(
                table.key
            )
        )
        for table in (CUSTOMERS, PRODUCTS)
    }
    return union_with_labels(losses, "table_name")


def _count_cleaning_losses(raw_df: DataFrame) -> DataFrame:
    """Compare each column's non-null counts in the source, after normalizing and after parsing."""
    count_exprs = {
        column.name: {
            "cells": count("*"),
            "stored": count(named(column.name)),
            "tidied": count(tidy(column.name)),
            "usable": count(CleaningOptions().reading(column)),
        }
        for column in raw_df.schema
    }
    return aggregate_per_column(raw_df, count_exprs).selectExpr(
        "column_name",
        "cells - stored AS source_nulls",
        "stored - tidied AS null_words",
        "tidied - usable AS unreadable",
        "usable",
    )
