"""Single-pass approximate aggregations using fixed-memory sketches.

Each scan task builds its own sketches. They are merged in two stages, first into one bucket per
shuffle partition, so that no single task has to merge a sketch from every input split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    kll_sketch_agg_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tablewright.functions.columns import named
from tablewright.operators.quantiles import QUARTILES
from tablewright.operators.reshape import (
    create_label_df,
    aggregate_per_column,
    union_all,
)

# 2**14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# A KLL sketch of this size has a rank error of at most about 0.1%.
_KLL_SIZE = 2000

_MERGED_KLL = f"kll_merge_agg_double(sketch, {_KLL_SIZE})"


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add ``_share``, the bucket used for the first-stage merge of each task's sketches."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_share", spark_partition_id() % num_buckets)


def _quantile(fraction: float) -> Column:
    estimate = f"kll_sketch_get_quantile_double({_MERGED_KLL}, {fraction}D)"
    return expr(f"IF(sum(value_count) > 0, {estimate}, NULL)")


def find_frequent_values(
    df: DataFrame, exprs: Mapping[str, Column], support: float
) -> DataFrame:
    """Find values that occur in at least a ``support`` fraction of an expression's non-null rows.

    False positives are possible, but none has a frequency below ``support / 2``.

    Returns ``column_name``, ``value``, ``approx_count`` and the exact ``value_count``. The count
    error is at most ``support * value_count / 4``. All expressions must have the same type.
    """
    top_k = int(2 / support)
    max_tracked = int(12 / support)
    aggregates = {
        name: {
            "sketch": call_function("approx_top_k_accumulate", value, lit(max_tracked)),
            "value_count": count(value),
        }
        for name, value in exprs.items()
    }
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) AS top"
    return (
        aggregate_per_column(_with_merge_bucket(df), aggregates, ["_share"])
        .groupBy("column_name")
        .agg(expr(top_k_sql), expr("sum(value_count) AS value_count"))
        .selectExpr(
            "column_name", "inline(top) AS (value, approx_count)", "value_count"
        )
        .filter(
            f"value IS NOT NULL AND approx_count >= 0.75D * {support} * value_count"
        )
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the exact ``value_count`` and estimated ``approx_distinct`` per ``column_name``.

    ``weight`` optionally names a column holding the number of records that each row represents.
    """
    row_weight = named(weight) if weight else lit(1)

    def build_aggs(value: Column) -> dict[str, Column]:
        is_not_null = value.isNotNull()
        return {
            "value_count": F.sum(when(is_not_null, row_weight)),
            "sketch": hll_sketch_agg(
                when(is_not_null, xxhash64(value)), _HLL_REGISTER_BITS
            ),
        }

    return _group_summaries_by_column(
        df, {name: build_aggs(named(name)) for name in columns}
    ).agg(
        expr("zeroifnull(sum(value_count)) AS value_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_distinct"),
    )


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate ``median`` per ``column_name``, with exact ``value_count`` and ``missing_count``."""

    def build_aggs(value: Column) -> dict[str, Column]:
        return {
            "value_count": count(value),
            "missing_count": count_if(value.isNull()),
            "sketch": kll_sketch_agg_double(value.cast("double"), _KLL_SIZE),
        }

    return _group_summaries_by_column(
        df, {name: build_aggs(named(name)) for name in columns}
    ).agg(
        expr("zeroifnull(sum(value_count)) AS value_count"),
        expr("zeroifnull(sum(missing_count)) AS missing_count"),
        _quantile(0.5).alias("median"),
    )


def approx_quartiles(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Estimate ``q1``, ``median`` and ``q3`` per group, with the exact ``value_count``.

    Groups that contain only nulls are omitted.
    """
    sketch = kll_sketch_agg_double(named(value).cast("double"), _KLL_SIZE)
    data_type = df.schema[value].dataType
    return (
        _with_merge_bucket(df.filter(named(value).isNotNull()))
        .groupBy(*map(named, groups), "_share")
        .agg(expr("count(*) AS value_count"), sketch.alias("sketch"))
        .groupBy(*map(named, groups))
        .agg(
            expr("sum(value_count) AS value_count"),
            *(
                _quantile(fraction).cast(data_type).alias(name)
                for name, fraction in QUARTILES.items()
            ),
        )
    )


def _group_summaries_by_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> GroupedData:
    """Group per-bucket aggregates by column name, keeping every column even for empty input."""
    partial_aggs = aggregate_per_column(_with_merge_bucket(df), aggregates, ["_share"])
    labels_df = create_label_df(df.sparkSession, aggregates, "column_name")
    return union_all([partial_aggs, labels_df]).groupBy("column_name")
