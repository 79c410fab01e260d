"""Deduplicate product listings into one master record per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode,
    replace,
    when,
)

from tablewright.functions.dates import is_ambiguous_date, parse_date
from tablewright.operators.joins import Lookup, join_lookup, join_lookups
from tablewright.operators.quantiles import MEDIAN, quantiles
from tablewright.operators.reshape import stack
from tablewright.operators.roles import CleaningOptions
from tablewright.operators.sizing import stage_for_size_stats, repartition_small_input
from tablewright.plans.deduplication import product_key
from tablewright.sources.catalog import ORDERS, PRODUCTS
from tablewright.sources.files import read_table, save, save_all
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging


def build_product_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge listings whose names differ only in case, spaces or hyphens, and remap their orders.

    Each master record takes the ID and name of its first listing, the median price and stock, and
    the most frequent category and date added. An ambiguous date also counts toward its day-first
    interpretation, so the other listings disambiguate it. Ties go to the lowest product ID.

    Writes ``product_master``, ``product_map`` (listing ID to master ID) and the orders remapped to
    master IDs. Returns ``product_master``.
    """
    output_dir = resolve_output_dir(spark, out_dir, data_dir)
    with temporary_staging():
        listings = _prepare_listings(read_table(spark, data_dir, PRODUCTS))
        product_map = listings.select("product_id", "master_id")
        remapped_ids = stage_for_size_stats(
            product_map.filter("product_id != master_id")
        )
        orders = (
            join_lookup(
                read_table(spark, data_dir, ORDERS),
                remapped_ids,
                "product_id",
                row_id="order_id",
            )
            .withColumn("product_id", coalesce("master_id", "product_id"))
            .drop("master_id")
        )
        saved = save_all({"product_map": product_map, ORDERS.name: orders}, output_dir)
        return save(
            _build_master_records(listings, saved[ORDERS.name]),
            f"{output_dir}/product_master",
        )


def _prepare_listings(products: DataFrame) -> DataFrame:
    """Clean the listings and add their ``master_id`` and candidate dates (``days``)."""
    parse_column = CleaningOptions(guess_dates=True).fitted_to(products).reading
    dashed_date = replace("added_date", lit("."), lit("-"))
    day_first_date = when(
        is_ambiguous_date("added_date", "-/."), parse_date(dashed_date, True)
    )
    candidate_dates = array(
        parse_column(products.schema["added_date"]), day_first_date
    ).cast("array<date>")
    cleaned = stage(
        repartition_small_input(products, "product_id").select(
            *(
                parse_column(field).alias(field.name)
                for field in products.drop("added_date").schema
            ),
            nullif(product_key("product_name"), lit("")).alias("name_key"),
            array_distinct(array_compact(candidate_dates)).alias("days"),
        )
    )
    master_ids = cleaned.groupBy("name_key").agg(F.min("product_id").alias("master_id"))
    joined = join_lookup(
        cleaned, stage_for_size_stats(master_ids), "name_key", row_id="product_id"
    )
    return stage(joined.withColumn("master_id", coalesce("master_id", "product_id")))


def _build_master_records(listings: DataFrame, orders: DataFrame) -> DataFrame:
    masters = listings.groupBy("master_id").agg(
        expr("min_by(product_name, product_id) AS product_name"),
        expr("count(*) AS listings"),
    )
    numeric_columns = {name: [name] for name in ("price", "stock")}
    unpivoted = stack(listings, numeric_columns, ["amount", "cell"], ["master_id"])
    medians = quantiles(unpivoted, "cell", MEDIAN, ["master_id", "amount"]).groupBy(
        "master_id"
    )
    candidate_dates = listings.select(
        "*", posexplode("days").alias("reading", "added_day")
    )
    attribute_dfs = [
        medians.pivot("amount", list(numeric_columns)).max("median"),
        _select_by_vote(listings.withColumn("reading", lit(0)), "category"),
        _select_by_vote(candidate_dates, "added_day"),
        orders.groupBy(col("product_id").alias("master_id")).count(),
    ]
    lookups = [Lookup(df, ["master_id"]) for df in attribute_dfs]
    return join_lookups(masters, lookups, balanced=True).selectExpr(
        "master_id AS product_id",
        *("product_name", "category", "price", "stock", "added_day", "listings"),
        "zeroifnull(count) AS order_count",
    )


def _select_by_vote(candidates: DataFrame, column: str) -> DataFrame:
    """Return each product's non-null mode, breaking ties by ``product_id``, then ``reading``."""
    return (
        candidates.filter(isnotnull(column))
        .groupBy("master_id", column)
        .agg(
            expr("(-count(*) AS lead, min((product_id, reading)) AS first) AS standing")
        )
        .groupBy("master_id")
        .agg(min_by(column, "standing").alias(column))
    )
