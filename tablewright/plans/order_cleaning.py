"""Cleaning pipeline and reports for shop orders joined with their customers and products."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cleaning import CLEAN, CleaningRun
from tablewright.operators.joins import Lookup, join_lookups
from tablewright.operators.reshape import conform_to_schema, union_with_labels
from tablewright.operators.roles import CleaningOptions
from tablewright.sources.catalog import CUSTOMERS, ORDERS, PRODUCTS
from tablewright.sources.files import read_table, save_all
from tablewright.sources.scratch import resolve_output_dir, temporary_staging

PREVIEW_ROWS = 5


def read_order_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the customer and product lookup tables, indexed by join key."""
    return {
        table.key: read_table(spark, data_dir, table) for table in (CUSTOMERS, PRODUCTS)
    }


def build_order_cleaning_run(
    spark: SparkSession,
    data_dir: str,
    orders: DataFrame | None = None,
    options: CleaningOptions | None = None,
    dropped: Sequence[str] | None = None,
) -> CleaningRun:
    """Build a cleaning run for ``orders``, defaulting to the orders table in ``data_dir``."""
    if orders is None:
        orders = read_table(spark, data_dir, ORDERS)
    return CleaningRun(
        orders, read_order_lookups(spark, data_dir), options=options, dropped=dropped
    )


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order joined with its raw customer name, product name and price."""
    lookups = [
        Lookup(
            read_table(spark, data_dir, table).select(table.key, *columns), [table.key]
        )
        for table, columns in (
            (CUSTOMERS, ["name"]),
            (PRODUCTS, ["product_name", "price"]),
        )
    ]
    joined = join_lookups(
        read_table(spark, data_dir, ORDERS), lookups, row_id="order_id"
    )
    return joined.select(
        "order_id", "name", "product_name", "quantity", "order_date", "price"
    )


def clean_orders_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fill: bool = True,
    save: bool = True,
    file_format: str = "parquet",
    day_first: bool = False,
    strict_numbers: bool = False,
    guess_dates: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean the orders, impute missing values, save the report and return the clean rows.

    Writes clean_data, incomplete, summary, missing_report and fill_log as Parquet or CSV
    directories, overwriting previous output. ``date_formats`` lists additional Spark datetime
    patterns to try, and ``guess_dates`` infers the format of unparsed dates, such as 24.09.2021.
    """
    options = CleaningOptions(
        {}, day_first, tuple(date_formats), strict_numbers, guess_dates
    )
    run = build_order_cleaning_run(spark, data_dir, options=options)
    if not save:
        return run.filled() if fill else run.clean()
    with temporary_staging():
        saved = save_all(
            run.report(fill), resolve_output_dir(spark, out_dir, data_dir), file_format
        )
        return conform_to_schema(saved[CLEAN], run.clean_schema)


def clean_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the orders and save the report without imputing missing values."""
    return clean_orders_report(spark, data_dir, out_dir, fill=False)


def incomplete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders excluded during cleaning for a missing customer or product ID."""
    return build_order_cleaning_run(spark, data_dir).incomplete()


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts before and after cleaning the orders."""
    return build_order_cleaning_run(spark, data_dir).summary()


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing value counts per column of the cleaned orders, in descending order."""
    return build_order_cleaning_run(spark, data_dir).missing_report()


def fill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method and imputed row count for each imputed column of the cleaned orders."""
    return build_order_cleaning_run(spark, data_dir).fill_log()


def preview_cleaning_result(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the first rows of the imputed and incomplete orders without saving the report.

    Fill values are computed over all orders, but only the previewed rows are joined.
    """
    datasets = build_order_cleaning_run(spark, data_dir).preview(rows, "order_id")
    # Numeric columns are still strings in incomplete rows, so drop them before the union.
    previews = {
        name: df.drop("quantity", "price", "stock") for name, df in datasets.items()
    }
    return union_with_labels(previews, "dataset")
