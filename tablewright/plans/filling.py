"""Missing-value imputation for individual tables, and price outlier detection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log

from tablewright.operators.imputation import (
    apply_fills,
    fill_with_group_median,
    get_forward_filled_rows,
    plan_fills,
)
from tablewright.operators.joins import join_lookup
from tablewright.operators.outliers import with_sigma_clip_iteration
from tablewright.operators.reshape import union_all
from tablewright.operators.roles import CleaningOptions, clean_columns_by_role
from tablewright.operators.sizing import repartition_small_input
from tablewright.sources.catalog import CUSTOMERS, ORDERS, PRODUCTS
from tablewright.sources.definitions import Table
from tablewright.sources.files import read_table
from tablewright.sources.scratch import stage


def read_cleaned(
    spark: SparkSession, data_dir: str, table: Table, *columns: str
) -> DataFrame:
    """Read and clean a table's key and ``columns``, staging the result to avoid reparsing."""
    df = read_table(spark, data_dir, table).select(table.key, *columns)
    return stage(clean_columns_by_role(repartition_small_input(df, table.key)))


def _fill_and_flag(
    spark: SparkSession, data_dir: str, table: Table, flag_columns: Mapping[str, str]
) -> DataFrame:
    df = read_cleaned(spark, data_dir, table, *flag_columns)
    roles = {
        name: CleaningOptions().role_of(table.schema[name]) for name in flag_columns
    }
    return apply_fills(df, plan_fills(df, roles), flag_columns)


def fill_dates_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing customer signup dates with the latest signup date."""
    return _fill_and_flag(spark, data_dir, CUSTOMERS, {"signup_date": "was_filled"})


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product prices and stock counts with each column's exact median."""
    flag_columns = {"price": "price_filled", "stock": "stock_filled"}
    return _fill_and_flag(spark, data_dir, PRODUCTS, flag_columns)


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product names and categories with a placeholder or the mode."""
    flag_columns = {"product_name": "name_filled", "category": "category_filled"}
    return _fill_and_flag(spark, data_dir, PRODUCTS, flag_columns)


def fill_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product prices with the category median."""
    products = read_cleaned(spark, data_dir, PRODUCTS, "category", "price")
    return fill_with_group_median(products, "price", "category", "price_source")


def fill_dates_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing order dates in ``order_id`` order, both globally and per product."""
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", "product_id", "order_date"
    )
    # The two scans are independent, and only the few rows with null dates need to be joined.
    global_fills = get_forward_filled_rows(
        orders, "order_date", "order_id", "carried_date"
    )
    product_fills = get_forward_filled_rows(
        orders, "order_date", "order_id", "carried_in_product", ["product_id"]
    )
    global_dates = global_fills.select("order_id", "carried_date")
    filled_orders = join_lookup(product_fills, global_dates, "order_id", balanced=True)
    dated_orders = orders.filter("order_date IS NOT NULL").selectExpr(
        "*", "order_date AS carried_date", "order_date AS carried_in_product"
    )
    return union_all([dated_orders, filled_orders])


def price_outlier_clipping(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Detect misparsed or miscategorized prices by sigma clipping log prices per category.

    ``removed_in_round`` is the iteration that removed the product, or 0 if it was retained.
    """
    products = read_cleaned(spark, data_dir, PRODUCTS, "category", "price")
    log_prices = products.filter("category IS NOT NULL AND price > 0").withColumn(
        "log", log("price")
    )
    return with_sigma_clip_iteration(
        log_prices, "log", "category", "removed_in_round", deviations
    ).drop("log")
