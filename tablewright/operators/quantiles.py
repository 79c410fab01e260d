"""Exact, interpolated quantiles for groups of any size.

Spark's ``percentile`` keeps all of a group's distinct values in one buffer. This module starts from
value counts instead. While any group is too large to sort in one task, values are bucketed by range
and only buckets containing a target rank are kept. Each pass uses buckets 65,536 times narrower.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, shiftright

from tablewright.functions.columns import named, quoted
from tablewright.operators import running
from tablewright.operators.joins import join_lookup
from tablewright.operators.sizing import fits_one_task, stage_for_size_stats

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BITS_PER_PASS = 16


def value_counts(
    df: DataFrame, value: str, groups: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each group's distinct non-null values as ``value``, with their counts as ``weight``.

    The ``weight`` argument names an optional input column of frequency weights.
    """
    count = F.sum(named(weight)) if weight else F.count("*")
    return (
        df.filter(named(value).isNotNull())
        .groupBy(*map(named, groups), named(value).alias("value"))
        .agg(count.alias("weight"))
    )


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with non-null values, with a double column for each named quantile."""
    return quantiles_of_counts(
        stage_for_size_stats(value_counts(df, value, groups)), probabilities, groups
    )


def quantiles_of_counts(
    counts_df: DataFrame, probabilities: Mapping[str, float], groups: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`quantiles` from the output of :func:`value_counts`.

    For n sorted values, quantile p is at the zero-based rank p * (n - 1).
    """
    candidates_df = counts_df.withColumns(
        {"_before": lit(0), "_total": lit(None).cast("long")}
    )
    for shift in range(running.POSITION_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        if (
            fits_one_task(candidates_df)
            or _max_range_size(candidates_df, groups) <= running.SORT_ROWS
        ):
            break
        candidates_df = stage_for_size_stats(
            _narrow_candidates(candidates_df, probabilities, groups, shift)
        )
    bounds_df = _with_start_rank(candidates_df, "value", groups).filter(
        _contains_any_quantile(probabilities)
    )
    return bounds_df.groupBy(*map(named, groups)).agg(
        *(
            _interpolate(probability, name)
            for name, probability in probabilities.items()
        )
    )


def _max_range_size(candidates_df: DataFrame, groups: Sequence[str]) -> int:
    range_sizes_df = candidates_df.groupBy(*map(named, groups), "_before").agg(
        F.count("*").alias("_length")
    )
    return range_sizes_df.agg(F.max("_length")).first()[0] or 0


def _with_start_rank(
    buckets_df: DataFrame, order_by: str, groups: Sequence[str]
) -> DataFrame:
    """Add each bucket's starting rank as ``_rank`` and its group's total weight as ``_total``."""
    window = Window.partitionBy(*map(named, groups), "_before").orderBy(order_by)
    cumulative_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return buckets_df.withColumns(
        {
            "_rank": expr("_before - weight") + cumulative_weight,
            "_total": coalesce("_total", total_weight),
        }
    )


def _narrow_candidates(
    candidates_df: DataFrame,
    probabilities: Mapping[str, float],
    groups: Sequence[str],
    shift: int,
) -> DataFrame:
    """Split each range into buckets and keep only values in buckets containing a target rank."""
    bucketed_df = candidates_df.withColumn(
        "_part", shiftright(running.position(candidates_df, "value"), shift)
    )
    buckets_df = bucketed_df.groupBy(
        *map(named, groups), "_before", "_total", "_part"
    ).agg(F.sum("weight").alias("weight"))
    target_buckets_df = (
        _with_start_rank(buckets_df, "_part", groups)
        .filter(_contains_any_quantile(probabilities))
        .select(*map(named, groups), "_part", named("_rank").alias("_before"), "_total")
    )
    values_df = bucketed_df.drop("_before", "_total")
    filtered_df = join_lookup(
        values_df,
        stage_for_size_stats(target_buckets_df),
        [*groups, "_part"],
        "inner",
        null_safe=True,
    )
    return filtered_df.drop("_part")


def _quantile_bound_predicates(probability: float) -> list[str]:
    """Return SQL predicates for whether a bucket contains the quantile's floor and ceiling ranks."""
    target_rank = f"{float(probability)}D * (_total - 1)"
    return [
        f"{round_fn}({target_rank}) - _rank BETWEEN 0 AND weight - 1"
        for round_fn in ("floor", "ceil")
    ]


def _contains_any_quantile(probabilities: Mapping[str, float]) -> str:
    return " OR ".join(
        predicate
        for probability in probabilities.values()
        for predicate in _quantile_bound_predicates(probability)
    )


def _interpolate(probability: float, output_col: str) -> Column:
    lower, upper = (
        f"max(IF({predicate}, double(value), NULL))"
        for predicate in _quantile_bound_predicates(probability)
    )
    rank_fraction = f"({float(probability)}D * (max(_total) - 1) % 1)"
    interpolated = f"{lower} + ({upper} - {lower}) * {rank_fraction}"
    return expr(
        f"IF({lower} = {upper}, {lower}, {interpolated}) AS {quoted(output_col)}"
    )
