"""Maintenance of saved datasets: cascading deletes and upserts from the order feed."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.operators.changes import cascade_delete, latest_versions, upsert
from tablewright.operators.cleaning import CLEAN, INCOMPLETE, CleaningRun
from tablewright.operators.reshape import conform_to_schema
from tablewright.plans.order_cleaning import build_order_cleaning_run
from tablewright.sources.catalog import (
    CUSTOMERS,
    DELETE_REQUESTS,
    DEPARTMENTS,
    EMPLOYEES,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
)
from tablewright.sources.definitions import Table
from tablewright.sources.files import (
    read_table,
    validate_output_paths,
    save_all,
    save_tables,
)
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging

# Version columns for deduplication: the message with the highest values is kept for each order.
MESSAGE_VERSION = ("sent_at", "feed_id")


def cascade_delete_departments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade department deletes to employees, write both tables and return the employees."""
    return _apply_delete_requests(spark, data_dir, out_dir, [DEPARTMENTS, EMPLOYEES])[
        EMPLOYEES
    ]


def cascade_delete_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade customer and product deletes to orders, write the tables and return the orders."""
    return _apply_delete_requests(
        spark, data_dir, out_dir, [CUSTOMERS, PRODUCTS, ORDERS]
    )[ORDERS]


@temporary_staging()
def _apply_delete_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None, tables: Sequence[Table]
) -> dict[Table, DataFrame]:
    existing = {table: read_table(spark, data_dir, table) for table in tables}
    remaining = cascade_delete(existing, read_table(spark, data_dir, DELETE_REQUESTS))
    return save_tables(remaining, resolve_output_dir(spark, out_dir, data_dir))


def is_invalid_correction() -> Column:
    """Return a predicate matching feed messages with a null order ID or a negative quantity."""
    return expr("order_id IS NULL OR coalesce(quantity < 0, false)")


@temporary_staging()
def refresh_clean_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    saved_dir: str | None = None,
) -> DataFrame:
    """Upsert the feed's new and corrected orders into the saved clean and incomplete datasets.

    Only the changed orders are cleaned. ``saved_dir`` holds a Parquet report of the existing
    orders without imputation; if omitted, one is written to ``before`` first. Writes the merged
    datasets to ``after`` and invalid messages to ``quarantine``. Returns the merged clean orders.
    """
    output_path = resolve_output_dir(spark, out_dir, data_dir)
    feed = read_table(spark, data_dir, ORDER_FEED)
    latest = latest_versions(
        feed.filter(~is_invalid_correction()), "order_id", MESSAGE_VERSION
    )
    corrections = stage(latest.select(ORDERS.columns))
    base_run = build_order_cleaning_run(spark, data_dir)
    if saved_dir is None:
        saved = save_all(base_run.datasets(), f"{output_path}/before")
    else:
        validate_output_paths(spark, saved_dir, [f"{output_path}/after"])
        saved = {
            name: spark.read.parquet(f"{saved_dir}/{name}")
            for name in (CLEAN, INCOMPLETE)
        }

    merged = _merge_corrections(
        spark, data_dir, saved, base_run.required_ids, corrections
    )
    outputs = {f"after/{name}": df for name, df in merged.items()}
    outputs["quarantine"] = feed.filter(is_invalid_correction()).distinct()
    return conform_to_schema(
        save_all(outputs, output_path)[f"after/{CLEAN}"], base_run.clean_schema
    )


def _merge_corrections(
    spark: SparkSession,
    data_dir: str,
    saved: Mapping[str, DataFrame],
    required_ids: list[str],
    corrections: DataFrame,
) -> dict[str, DataFrame]:
    """Upsert corrections into the saved datasets, giving the same result as a full refresh."""

    @cache
    def get_full_run() -> CleaningRun:
        corrected = upsert(read_table(spark, data_dir, ORDERS), corrections, "order_id")
        return build_order_cleaning_run(spark, data_dir, corrected)

    # A column can be all null in the corrected table only if it is all null in the corrections.
    dropped = (
        get_full_run().dropped
        if build_order_cleaning_run(spark, data_dir, corrections).dropped
        else []
    )
    incremental_run = build_order_cleaning_run(
        spark, data_dir, corrections, dropped=dropped
    )
    if incremental_run.required_ids != required_ids:
        # An ID column changed to or from all null, which can reclassify any existing order.
        return get_full_run().datasets()
    return {
        name: upsert(
            conform_to_schema(saved[name], df.schema),
            df,
            "order_id",
            replaced=corrections,
        )
        for name, df in incremental_run.datasets().items()
    }
