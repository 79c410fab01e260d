"""Grouped aggregates of an amount column, and filters that compare rows with the mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import DecimalType

from tablewright.functions.columns import named
from tablewright.functions.money import RoundingMode, exact_mean
from tablewright.operators.joins import join_lookup
from tablewright.operators.sizing import stage_for_size_stats


def amount_totals(
    rows: DataFrame, amount: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``value_count`` and ``{total,min,max}_<amount>`` per group.

    These aggregates can be maintained incrementally on a stream and rolled up later.
    """
    return rows.groupBy(*map(named, groups)).agg(
        count("*").alias("row_count"),
        count(named(amount)).alias("value_count"),
        F.sum(named(amount)).alias(f"total_{amount}"),
        F.min(named(amount)).alias(f"min_{amount}"),
        F.max(named(amount)).alias(f"max_{amount}"),
    )


def compute_amount_statistics(
    rows: DataFrame,
    amount: str,
    groups: Sequence[str] = (),
    rounding: RoundingMode | None = RoundingMode.HALF_AWAY_FROM_ZERO,
) -> DataFrame:
    """Compute :func:`amount_totals`, replacing ``value_count`` with the mean ``avg_<amount>``.

    The mean is rounded to two decimal places unless ``rounding`` is None.
    """
    return with_mean(amount_totals(rows, amount, groups), amount, rounding)


def pooled_totals(totals: DataFrame, amount: str, groups: Sequence[str]) -> DataFrame:
    """Roll up partial aggregates from :func:`amount_totals` to the level of ``groups``."""
    total_col, min_col, max_col = (
        f"{statistic}_{amount}" for statistic in ("total", "min", "max")
    )
    return totals.groupBy(*map(named, groups)).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("value_count").alias("value_count"),
        F.sum(named(total_col))
        .cast(totals.schema[total_col].dataType)
        .alias(total_col),
        F.min(named(min_col)).alias(min_col),
        F.max(named(max_col)).alias(max_col),
    )


def with_mean(
    totals: DataFrame,
    amount: str,
    rounding: RoundingMode | None = RoundingMode.HALF_AWAY_FROM_ZERO,
) -> DataFrame:
    """Add ``avg_<amount>`` to the output of :func:`amount_totals` and drop ``value_count``."""
    mean = exact_mean(named(f"total_{amount}"), named("value_count"))
    amount_type = totals.schema[f"min_{amount}"].dataType
    if rounding:
        mean = rounding.apply(mean)
        if isinstance(amount_type, DecimalType) and amount_type.scale == 2:
            mean = mean.cast(amount_type)
    return totals.withColumn(f"avg_{amount}", mean).drop("value_count")


def compute_group_means(
    rows: DataFrame,
    amount: str,
    groups: Sequence[str],
    output_col: str,
    rounding: RoundingMode | None,
) -> DataFrame:
    """Return a lookup table with each group's mean as ``output_col``."""
    stats_df = compute_amount_statistics(rows, amount, groups, rounding)
    return stage_for_size_stats(
        stats_df.select(*map(named, groups), named(f"avg_{amount}").alias(output_col))
    )


def with_group_mean(
    rows: DataFrame,
    amount: str,
    groups: Sequence[str],
    output_col: str,
    rounding: RoundingMode | None = RoundingMode.HALF_AWAY_FROM_ZERO,
) -> DataFrame:
    """Add the mean of each row's group as ``output_col``.

    The means are aggregated and joined back because a window would process each group in one task.
    """
    return join_lookup(
        rows,
        compute_group_means(rows, amount, groups, output_col, rounding),
        groups,
        null_safe=True,
    )


def filter_above_group_mean(
    rows: DataFrame, amount: str, groups: Sequence[str], output_col: str
) -> DataFrame:
    """Return rows strictly above their group's rounded mean, which is added as ``output_col``."""
    return with_group_mean(rows, amount, groups, output_col).filter(
        named(amount) > named(output_col)
    )


def filter_above_mean(
    rows: DataFrame, amount: str, totals: DataFrame | None = None
) -> DataFrame:
    """Return rows strictly above the unrounded overall mean.

    Pass ``totals`` to reuse precomputed :func:`amount_totals` for these rows, with any grouping.
    """
    totals = amount_totals(rows, amount) if totals is None else totals
    mean_df = totals.select(
        exact_mean(F.sum(named(f"total_{amount}")), F.sum("value_count"))
    )
    return rows.filter(named(amount) > mean_df.scalar())
