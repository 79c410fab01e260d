"""Streaming jobs for the order feed, whose messages may be late, out of order or duplicated."""

from collections.abc import Iterable
from contextvars import copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablewright.operators.joins import Lookup, join_lookups
from tablewright.operators.roles import clean_columns_by_role
from tablewright.operators.sizing import repartition_small_input
from tablewright.plans.maintenance import MESSAGE_VERSION, is_invalid_correction
from tablewright.plans.order_cleaning import read_order_lookups
from tablewright.session import concurrently
from tablewright.sources.catalog import ORDER_FEED, ORDERS
from tablewright.sources.files import append_idempotently, is_saved, read_table, save
from tablewright.sources.scratch import resolve_output_dir, stage, temporary_staging
from tablewright.streaming.batches import read_stream, work_off, read_stream_output
from tablewright.streaming.ledgers import MergeTable, deduplicate_batch
from tablewright.streaming.upserts import ChangeLog


def stream_clean_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and clean order messages, and enrich them with customer and product details.

    Appends to and returns the ``clean`` table. Messages with a missing ID or a negative quantity
    are written to ``quarantine``.
    """
    output_root = resolve_output_dir(spark, out_dir, data_dir)
    clean_path = f"{output_root}/clean"
    is_invalid = is_invalid_correction() | expr(
        "customer_id IS NULL OR product_id IS NULL"
    )
    lookups_by_key = {
        key: clean_columns_by_role(repartition_small_input(df, key))
        for key, df in read_order_lookups(spark, data_dir).items()
    }

    def clean_and_enrich(
        messages_df: DataFrame, lookup_dfs: Iterable[DataFrame]
    ) -> DataFrame:
        lookups = [Lookup(df, [key]) for key, df in zip(lookups_by_key, lookup_dfs)]
        return join_lookups(
            clean_columns_by_role(messages_df.drop("sent_at")),
            lookups,
            row_id="feed_id",
        )

    @cache
    def stage_lookups() -> list[DataFrame]:
        """Stage the cleaned customer and product lookups on first use, for the whole run."""
        return run_context.run(
            concurrently, spark, [partial(stage, df) for df in lookups_by_key.values()]
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def stage_new_messages() -> DataFrame:
            return stage(deduplicate_batch(batch_df, "feed_id", output_root, batch_id))

        deduped_df, lookup_dfs = concurrently(
            batch_df.sparkSession, [stage_new_messages, stage_lookups]
        )
        writes = [
            lambda: append_idempotently(
                clean_and_enrich(deduped_df.filter(~is_invalid), lookup_dfs),
                clean_path,
                batch_id,
            ),
            lambda: append_idempotently(
                deduped_df.filter(is_invalid), f"{output_root}/quarantine", batch_id
            ),
        ]
        concurrently(batch_df.sparkSession, writes)

    feed_stream = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    with temporary_staging():
        run_context = copy_context()
        work_off(feed_stream, write_batch, output_root)
    return read_stream_output(
        spark, clean_path, clean_and_enrich(feed_stream, lookups_by_key.values()).schema
    )


def stream_upsert_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the feed's new orders and corrections into a copy of the orders table.

    Batches only append to the change log in ``changes``. Once all are processed, the ``orders``
    snapshot is rewritten and returned. Rejected messages are written to ``quarantine``.
    """
    output_root = resolve_output_dir(spark, out_dir, data_dir)
    change_log = _get_order_change_log(spark, output_root)
    orders_path = f"{output_root}/orders"

    def write_quarantine(rejected_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_batch(rejected_df, "feed_id", output_root, batch_id)
        append_idempotently(deduped_df, f"{output_root}/quarantine", batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            partial(
                change_log.append, batch_df.filter(~is_invalid_correction()), batch_id
            ),
            partial(
                write_quarantine, batch_df.filter(is_invalid_correction()), batch_id
            ),
        ]
        concurrently(batch_df.sparkSession, writes)

    work_off(
        read_stream(spark, data_dir, ORDER_FEED, files_per_batch),
        write_batch,
        output_root,
    )
    # Batches stay pending until the snapshot is written, so the next run retries a failed write.
    if change_log.pending() or not is_saved(spark, orders_path):
        with temporary_staging():
            save(read_current_orders(spark, data_dir, output_root), orders_path)
        change_log.fold()
    return read_stream_output(
        spark, orders_path, ORDERS.schema.add("last_feed_id", "long")
    )


def read_current_orders(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the orders as of the latest :func:`stream_upsert_orders` batch, even while it runs."""
    orders_df = _get_order_change_log(spark, out_dir).applied_to(
        read_table(spark, data_dir, ORDERS)
    )
    return orders_df.selectExpr(*ORDERS.columns, "feed_id AS last_feed_id")


def _get_order_change_log(spark: SparkSession, out_dir: str) -> ChangeLog:
    return ChangeLog(
        spark, f"{out_dir}/changes", ORDER_FEED.schema, "order_id", MESSAGE_VERSION
    )


def stream_daily_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain message, unit and backdated order counts by send date and product in ``totals``.

    Each batch is deduplicated, aggregated and merged into the totals for its send dates.
    """
    output_root = resolve_output_dir(spark, out_dir, data_dir)
    totals_table = MergeTable(
        f"{output_root}/totals", "sent_day", f"{output_root}/pending_totals"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = deduplicate_batch(batch_df, "feed_id", output_root, batch_id)
        totals_table.add(
            stage(_sum_daily_counts(deduped_df)), _sum_daily_counts, batch_id
        )

    feed_stream = read_stream(spark, data_dir, ORDER_FEED, files_per_batch).selectExpr(
        "feed_id",
        "date(sent_at) AS sent_day",
        "product_id",
        "1L AS messages",
        "greatest(quantity, 0L) AS units",
        "IF(order_date < date(sent_at), 1L, 0L) AS back_dated",
    )
    work_off(feed_stream, write_batch, output_root)
    return read_stream_output(
        spark, totals_table.path, feed_stream.drop("feed_id").schema
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("messages", "units", "back_dated")
    )
    return counts.groupBy("sent_day", "product_id").agg(*sum_exprs)
