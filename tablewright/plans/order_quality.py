"""Data quality reports on missing values in the cleaned orders and the effect of imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.columns import named
from tablewright.functions.dates import month_start
from tablewright.operators.cleaning import CLEAN, WEIGHT_COLUMN
from tablewright.operators.imputation import FillValue, apply_fills
from tablewright.operators.profiling import (
    describe_median_fill,
    null_counts,
    with_missing_share,
)
from tablewright.operators.reshape import stack, union_all
from tablewright.operators.roles import NUMBER_COLUMNS
from tablewright.operators.sketches import approx_distinct_counts, approx_medians
from tablewright.plans.order_cleaning import build_order_cleaning_run
from tablewright.sources.catalog import CUSTOMERS, PRODUCTS
from tablewright.sources.files import save
from tablewright.sources.scratch import resolve_output_dir, stage


def missing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate per column and order month, to show when data quality degraded."""
    columns = ["quantity", *CUSTOMERS.columns[1:], *PRODUCTS.columns[1:]]
    orders = (
        build_order_cleaning_run(spark, data_dir)
        .gaps()
        .withColumn("order_month", month_start("order_date"))
    )
    counts = with_missing_share(null_counts(orders, columns, groups=["order_month"]))
    return counts.selectExpr(
        "order_month",
        "column_name",
        "row_count AS order_count",
        "missing_count",
        "missing_pct",
    )


def describe_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quantity, price and stock across orders, before and after imputation."""
    unpivoted_dfs = [
        stack(
            df,
            numeric_columns,
            ["column_name", "value"],
            [named(WEIGHT_COLUMN).alias("weight")],
        )
        for df, columns in build_order_cleaning_run(spark, data_dir).weighted_parts(
            *NUMBER_COLUMNS
        )
        if (numeric_columns := {name: [name] for name in columns})
    ]
    return describe_median_fill(union_all(unpivoted_dfs), NUMBER_COLUMNS)


def fill_effect_on_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue per category depends on an imputed price or quantity."""
    run = build_order_cleaning_run(spark, data_dir)
    columns = ("category", "quantity", "price")
    flagged = run.clean(*columns).withColumn(
        "estimated", expr("quantity * price IS NULL")
    )
    return (
        apply_fills(flagged, run.fills(*columns))
        .groupBy("category")
        .agg(
            expr("count(*) AS order_count"),
            expr("count_if(estimated) AS estimated_orders"),
            expr(
                "zeroifnull(sum(IF(estimated, 0, quantity * price))) AS known_revenue"
            ),
            expr(
                "zeroifnull(sum(IF(estimated, quantity * price, 0))) AS estimated_revenue"
            ),
        )
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each cleaned order column to help choose imputation methods."""
    parts = build_order_cleaning_run(spark, data_dir).weighted_parts()
    return union_all(
        approx_distinct_counts(df, columns, WEIGHT_COLUMN) for df, columns in parts
    )


def approx_fill_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the cleaned orders imputed with approximate medians, and return the fill values."""
    run = build_order_cleaning_run(spark, data_dir)
    # Stage the parsed products and compute their reference counts for reuse by both joins below.
    run.weighted_parts(*NUMBER_COLUMNS)
    medians = stage(approx_medians(run.clean(*NUMBER_COLUMNS), NUMBER_COLUMNS))
    non_null_medians = medians.filter("median IS NOT NULL").collect()
    fills = {
        row.column_name: FillValue("median", row.median) for row in non_null_medians
    }
    filled = apply_fills(run.clean(), fills)
    save(
        filled.drop(*run.dropped),
        f"{resolve_output_dir(spark, out_dir, data_dir)}/{CLEAN}",
    )
    return medians.selectExpr(
        "column_name",
        "value_count",
        "IF(median IS NULL, 0, missing_count) AS filled_values",
        "median AS fill_value",
    )
