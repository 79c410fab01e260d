"""Per-group outlier detection using IQR fences and sigma clipping."""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tablewright.functions.columns import named, quoted
from tablewright.operators.joins import join_lookup
from tablewright.operators.quantiles import QUARTILES, quantiles
from tablewright.operators.reshape import union_all
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.sources.scratch import stage, temporary_staging

# Relative tolerance, so rounding error doesn't turn a value on the threshold into an outlier.
_TOLERANCE = 1e-12


def filter_above_upper_fence(
    df: DataFrame, value: str, group_col: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return rows above their group's upper fence, ``q3 + iqr_multiplier * (q3 - q1)``.

    Adds the exact quartiles ``q1`` and ``q3``. Rows with a null value or group key are excluded.
    """
    non_null_df = df.filter(named(value).isNotNull() & named(group_col).isNotNull())
    probabilities = {name: QUARTILES[name] for name in ("q1", "q3")}
    quartiles_df = stage_for_size_stats(
        quantiles(non_null_df, value, probabilities, [group_col])
    )
    upper_fence = expr(f"q3 + {float(iqr_multiplier)}D * (q3 - q1)")
    return join_lookup(non_null_df, quartiles_df, group_col, "inner").filter(
        named(value) > upper_fence
    )


def with_sigma_clip_iteration(
    df: DataFrame, value: str, group_col: str, output_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Add ``output_col`` with the sigma clipping iteration that rejects the row, or 0 if none does.

    Each iteration rejects values more than ``num_stddevs`` sample standard deviations from the mean
    of their group's remaining values, until convergence. Values and group keys must not be null.
    """
    values_df = df.select(
        named(group_col).alias("_group"), named(value).cast("double").alias("_value")
    )
    with temporary_staging() as stage_result:
        bounds_history_df = stage_result(
            union_all(_cuts(stage(values_df), num_stddevs))
            .groupBy(named("_group").alias(group_col))
            .agg(expr("collect_list((iteration, centre, reach)) AS _cuts"))
        )
    exceeded_bounds_sql = f"filter(_cuts, cut -> {_exceeds_threshold(f'double({quoted(value)})', 'cut.')})"
    clip_iteration = expr(f"zeroifnull(array_min({exceeded_bounds_sql}.iteration))")
    return (
        join_lookup(df, bounds_history_df, group_col)
        .withColumn(output_col, clip_iteration)
        .drop("_cuts")
    )


def _exceeds_threshold(value: str, field_prefix: str = "") -> str:
    return f"abs({value} - {field_prefix}centre) > {field_prefix}reach * (1 + {_TOLERANCE}D)"


def _cuts(values_df: DataFrame, num_stddevs: float) -> Iterator[DataFrame]:
    """Yield each iteration's clipping bounds for the groups that still have outliers.

    Each iteration scans the values once without shuffling them. A group's remaining values always
    form an interval, so its two endpoints are the only state needed.
    """
    remaining_df = values_df
    for iteration in count(1):
        bounds_df = stage(
            remaining_df.groupBy("_group")
            .agg(
                expr("avg(_value) AS centre"),
                expr(f"{float(num_stddevs)}D * stddev_samp(_value) AS reach"),
                expr("min(_value) AS low"),
                expr("max(_value) AS high"),
            )
            .filter(
                f"low < high AND ({_exceeds_threshold('low')} OR {_exceeds_threshold('high')})"
            )
        )
        yield bounds_df.select(
            "_group", lit(iteration).alias("iteration"), "centre", "reach"
        )
        if bounds_df.isEmpty():
            return
        is_inlier = (
            f"_value BETWEEN low AND high AND NOT {_exceeds_threshold('_value')}"
        )
        remaining_df = (
            join_lookup(values_df, bounds_df, "_group", "inner")
            .filter(is_inlier)
            .select(values_df.columns)
        )
