"""Deduplication and entity resolution for orders, customers and products."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, regexp_replace

from tablewright.functions.dates import parse_date
from tablewright.functions.numbers import parse_number
from tablewright.functions.text import SPACE, tidy
from tablewright.operators.components import connected_components
from tablewright.operators.duplicates import (
    deduplicate_keep_first,
    find_dropped_duplicates,
)
from tablewright.operators.joins import join_lookup
from tablewright.operators.linking import link_equal, link_one_edit_apart
from tablewright.operators.reshape import union_all
from tablewright.operators.sizing import repartition_small_input
from tablewright.sources.catalog import CUSTOMERS, ORDERS, PRODUCTS
from tablewright.sources.files import read_table, save, save_all
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging

_MATCH_COLUMNS = ("name", "city", "signup_day")


def read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each customer's ID, normalized name and city, and signup date, staged for reuse."""
    customers = repartition_small_input(
        read_table(spark, data_dir, CUSTOMERS), "customer_id"
    ).select(
        "customer_id",
        tidy("name"),
        tidy("city"),
        parse_date("signup_date").cast("date"),
    )
    return stage(customers.toDF("customer_id", *_MATCH_COLUMNS))


@temporary_staging()
def dedupe_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate orders that differ only by ID, returning the first of each set.

    Writes the result to ``kept``, and the duplicates to ``removed`` with the retained order's ID.
    """
    output_path = resolve_output_dir(spark, out_dir, data_dir)
    orders = read_table(spark, data_dir, ORDERS)
    match_columns = ORDERS.columns[1:]
    deduped_df = save(
        deduplicate_keep_first(orders, "order_id", match_columns), f"{output_path}/kept"
    )
    save(
        find_dropped_duplicates(
            orders, deduped_df, "order_id", match_columns, "kept_order_id"
        ),
        f"{output_path}/removed",
    )
    return deduped_df


def merge_repeated_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge customers that match after cleaning, and return surviving records with order counts.

    Writes ``customer_map``, which maps every ID to its surviving ID, and the remapped orders.
    """
    customers = read_customer_records(spark, data_dir)
    survivors = stage(deduplicate_keep_first(customers, "customer_id", _MATCH_COLUMNS))
    duplicates = find_dropped_duplicates(
        customers, survivors, "customer_id", _MATCH_COLUMNS, "survivor_id"
    )
    remapped_ids = stage(duplicates.select("customer_id", "survivor_id"))
    unchanged_ids = survivors.selectExpr("customer_id", "customer_id AS survivor_id")
    orders = (
        join_lookup(
            read_table(spark, data_dir, ORDERS),
            remapped_ids,
            "customer_id",
            row_id="order_id",
        )
        .withColumn("customer_id", coalesce("survivor_id", "customer_id"))
        .drop("survivor_id")
    )
    outputs = {
        "customer_map": union_all([unchanged_ids, remapped_ids]),
        ORDERS.name: orders,
    }
    saved = save_all(outputs, resolve_output_dir(spark, out_dir, data_dir))
    order_counts = (
        saved[ORDERS.name].groupBy("customer_id").agg(expr("count(*) AS orders"))
    )
    return join_lookup(
        survivors, order_counts, "customer_id", balanced=True
    ).selectExpr(
        "customer_id",
        *_MATCH_COLUMNS,
        "copies AS merged_rows",
        "zeroifnull(orders) AS order_count",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records by identity, allowing for city changes, repeat signups and typos.

    Two records are linked if they match on name and either city or signup date, or match on city
    and signup date with names one edit apart. Each cluster is a connected component of the links.
    """
    customers = read_customer_records(spark, data_dir)
    edges = [
        link_equal(customers, "customer_id", ["name", "city"]),
        link_equal(customers, "customer_id", ["name", "signup_day"]),
        link_one_edit_apart(customers, "customer_id", "name", ["city", "signup_day"]),
    ]
    clusters = connected_components(union_all(edges)).withColumnRenamed(
        "node", "customer_id"
    )
    return join_lookup(customers, clusters, "customer_id", balanced=True).selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def product_key(name_column: str) -> Column:
    """Build a match key by normalizing the product name and removing spaces and hyphens."""
    return regexp_replace(tidy(name_column), f"[{SPACE}-]+", "")


def product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and sales of listings whose names differ only in case, spaces or hyphens."""
    listings = repartition_small_input(
        read_table(spark, data_dir, PRODUCTS), "product_id"
    ).select(
        "product_id",
        "product_name",
        product_key("product_name").alias("name_key"),
        parse_number("price").alias("price"),
    )
    orders = read_table(spark, data_dir, ORDERS)
    units_sold = orders.groupBy("product_id").agg(expr("sum(quantity) AS sold"))
    return (
        join_lookup(listings, units_sold, "product_id", balanced=True)
        .filter("name_key != ''")
        .groupBy("name_key")
        .agg(
            expr("min(product_id) AS first_product_id"),
            expr("count(*) AS listings"),
            expr("count(DISTINCT product_name) AS spellings"),
            expr("min(price) AS min_price"),
            expr("max(price) AS max_price"),
            expr("zeroifnull(sum(sold)) AS units"),
        )
    )
