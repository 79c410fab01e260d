"""Consolidation of the orders table, order feed and manual order sheets into one order book."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct, to_json

from tablewright.operators.changes import latest_versions, upsert
from tablewright.operators.cleaning import CleaningRun, CombinedCleaningRun
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import union_with_labels, union_all
from tablewright.operators.roles import CleaningOptions
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.plans.maintenance import MESSAGE_VERSION, is_invalid_correction
from tablewright.plans.order_cleaning import read_order_lookups
from tablewright.session import concurrently
from tablewright.sources.catalog import ORDER_FEED, ORDER_SHEETS, ORDERS
from tablewright.sources.definitions import Table
from tablewright.sources.files import read_table, save_all
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging

_SOURCE_COLUMNS = ("source_table", "source_id")


def consolidate_order_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge all order sources into a cleaned, imputed ``order_book`` with lineage columns.

    The latest feed message for an order replaces the existing row. A sheet line is kept only if
    its order ID appears in neither the upserted orders nor an earlier clean line. Date formats are
    inferred, and missing values are imputed from statistics over the entire order book.

    Also writes ``missing_report`` and ``fill_log``. Every excluded row goes to ``quarantine`` with
    its lineage columns, the ``reason`` and its ``content`` as JSON.
    """
    output_path = resolve_output_dir(spark, out_dir, data_dir)
    existing = read_table(spark, data_dir, ORDERS)
    feed, sheets = (
        _read_with_source(spark, data_dir, table)
        for table in (ORDER_FEED, ORDER_SHEETS)
    )
    latest = latest_versions(
        feed.filter(~is_invalid_correction()), "order_id", MESSAGE_VERSION
    )
    options = CleaningOptions(guess_dates=True)
    build_run = partial(
        CleaningRun, carried=_SOURCE_COLUMNS, options=options, dropped=()
    )

    with temporary_staging():
        orders = upsert(
            existing,
            stage(latest.select(*existing.columns, *_SOURCE_COLUMNS)),
            "order_id",
        )
        tasks = [
            partial(build_run, orders, read_order_lookups(spark, data_dir)),
            partial(build_run, sheets),
        ]
        order_run, sheet_run = concurrently(spark, tasks)
        clean_lines = stage(sheet_run.clean(*order_run.clean_schema.names))
        flagged_lines = stage(_with_precedence(clean_lines, orders))
        accepted_lines = flagged_lines.filter("counts").drop("counts")
        combined_run = CombinedCleaningRun(order_run, accepted_lines)
        incomplete = _with_stored_source(order_run.incomplete()), sheet_run.incomplete()

        rejected_by_reason = {
            "refused": _pack_content(feed.filter(is_invalid_correction()).distinct()),
            "incomplete": union_all(map(_pack_content, incomplete)),
            "superseded": _pack_content(
                flagged_lines.filter("NOT counts").drop("counts")
            ),
        }
        filled = _with_stored_source(combined_run.filled())
        outputs = {
            "order_book": filled.select(
                *filled.drop(*_SOURCE_COLUMNS).columns, *_SOURCE_COLUMNS
            ),
            "quarantine": union_with_labels(rejected_by_reason, "reason"),
            "missing_report": combined_run.missing_report(),
            "fill_log": combined_run.fill_log(),
        }
        return save_all(outputs, output_path)["order_book"]


def _read_with_source(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    rows = read_table(spark, data_dir, table)
    return rows.selectExpr(
        "*", f"'{table.name}' AS source_table", f"{table.key} AS source_id"
    )


def _with_stored_source(rows: DataFrame) -> DataFrame:
    """Populate the lineage columns of existing orders, which are left null during the joins."""
    return rows.withColumns(
        {
            "source_table": coalesce("source_table", lit(ORDERS.name)),
            "source_id": expr(f"IF(source_table IS NULL, {ORDERS.key}, source_id)"),
        }
    )


def _with_precedence(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a ``counts`` flag marking the first line for each order ID not in ``orders``."""
    first_lines = lines.groupBy("order_id").agg(F.min("source_id").alias("first_line"))
    unmatched = join_lookup(
        first_lines, orders.select("order_id"), "order_id", "left_anti", balanced=True
    )
    joined = join_lookup(
        lines, stage_for_size_stats(unmatched), "order_id", row_id="source_id"
    )
    return joined.withColumn("counts", expr("source_id <=> first_line")).drop(
        "first_line"
    )


def _pack_content(rows: DataFrame) -> DataFrame:
    content = to_json(struct(*rows.drop(*_SOURCE_COLUMNS).columns))
    return rows.select(*_SOURCE_COLUMNS, content.alias("content"))
