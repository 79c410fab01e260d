"""Sales reports: revenue, top products, customer loyalty and outlier orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.columns import named
from tablewright.functions.dates import month_start
from tablewright.functions.text import tidy
from tablewright.operators.joins import Lookup, join_lookup, join_lookups
from tablewright.operators.means import compute_group_means
from tablewright.operators.outliers import filter_above_upper_fence
from tablewright.operators.ranking import rank_distinct_values, top_levels
from tablewright.operators.sizing import stage_for_size_stats, repartition_large_input
from tablewright.operators.sketches import find_frequent_values
from tablewright.plans.order_cleaning import build_order_cleaning_run
from tablewright.sources.catalog import CUSTOMERS, ORDERS, PRODUCTS
from tablewright.sources.files import read_table
from tablewright.sources.scratch import stage


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, distinct buyers, units and revenue by month and category; no imputation."""
    columns = ("customer_id", "order_date", "category", "quantity", "price")
    orders = build_order_cleaning_run(spark, data_dir).clean(*columns)
    orders = orders.withColumn("order_month", month_start("order_date"))
    return (
        repartition_large_input(orders, "order_month", "category", "customer_id")
        .groupBy("order_month", "category")
        .agg(
            expr("count(*) AS order_count"),
            expr("count(DISTINCT customer_id) AS buyers"),
            expr("zeroifnull(sum(quantity)) AS units"),
            expr("zeroifnull(sum(quantity * price)) AS revenue"),
        )
    )


def top_products_per_month(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return each month's top n products by dense rank of units sold, with prior-month units."""
    sales = stage_for_size_stats(
        read_table(spark, data_dir, ORDERS)
        .dropna(subset=["product_id", "quantity", "order_date"])
        .groupBy(month_start("order_date").alias("order_month"), "product_id")
        .agg(expr("sum(quantity) AS units"))
    )
    previous_sales = sales.selectExpr(
        "add_months(order_month, 1) AS order_month",
        "product_id",
        "units AS previous_units",
    )
    products = read_table(spark, data_dir, PRODUCTS).select(
        "product_id", "product_name"
    )
    top_products = stage_for_size_stats(top_levels(sales, "units", n, ["order_month"]))
    joined = join_lookup(
        top_products, previous_sales, ["order_month", "product_id"], balanced=True
    )
    return join_lookup(joined, products, "product_id", balanced=True).select(
        "order_month",
        "product_id",
        tidy("product_name").alias("product_name"),
        "units",
        expr("zeroifnull(previous_units) AS previous_units"),
        "rnk",
    )


def customer_loyalty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by order count, including their spend and their city's mean spend."""
    orders = build_order_cleaning_run(spark, data_dir).clean(
        "customer_id", "order_date", "quantity", "price"
    )
    orders = orders.withColumn("order_month", month_start("order_date"))
    monthly_totals = (
        repartition_large_input(orders, "customer_id", "order_month")
        .groupBy("customer_id", "order_month")
        .agg(expr("count(*) AS order_count"), expr("sum(quantity * price) AS spend"))
    )
    customer_totals = (
        repartition_large_input(monthly_totals, "customer_id")
        .groupBy("customer_id")
        .agg(
            expr("sum(order_count) AS order_count"),
            expr("count(order_month) AS active_months"),
            expr("zeroifnull(sum(spend)) AS spend"),
        )
    )
    customers = read_table(spark, data_dir, CUSTOMERS)
    cities = customers.select("customer_id", tidy("city").alias("city"))
    buyers = stage(join_lookup(customer_totals, cities, "customer_id", balanced=True))
    lookups = [
        Lookup(
            compute_group_means(buyers, "spend", ["city"], "city_mean_spend", None),
            ["city"],
        ),
        Lookup(rank_distinct_values(buyers, "order_count"), ["order_count"]),
    ]
    return join_lookups(buyers, lookups, row_id="customer_id").select(
        "customer_id",
        "city",
        "order_count",
        "active_months",
        "spend",
        "city_mean_spend",
        "rnk",
    )


def high_quantity_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose quantity exceeds their product's upper fence (Q3 + 1.5 * IQR)."""
    orders = read_table(spark, data_dir, ORDERS).select(
        "order_id", "product_id", "quantity"
    )
    return filter_above_upper_fence(orders, "quantity", "product_id")


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find frequent customer and product IDs in the orders using a single-pass sketch.

    Reports every ID that occurs in at least ``share`` of the orders, and none below ``share / 2``.
    """
    id_columns = {name: named(name) for name in ORDERS.parents}
    frequent_ids = find_frequent_values(
        read_table(spark, data_dir, ORDERS), id_columns, share
    )
    return frequent_ids.withColumnRenamed("value", "id_value")
