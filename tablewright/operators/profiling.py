"""Exact column profiling: null counts, distinct counts, modes and distributions.

Results have one row per ``column_name``. Where supported, ``weight`` names a column of frequency
weights, so a lookup table can be profiled as if it had been joined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nanvl,
    rint,
    try_multiply,
    try_sum,
    when,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.columns import all_not_null, any_not_null, named, quoted
from tablewright.functions.dates import epoch_seconds
from tablewright.functions.money import exact_mean
from tablewright.operators.joins import join_lookup
from tablewright.operators.quantiles import QUARTILES, quantiles_of_counts, value_counts
from tablewright.operators.reshape import (
    union_with_labels,
    create_label_df,
    stack,
    union_all,
)
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.sources.scratch import stage

STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_NULL_PROBE_ROWS = 100


def count_table_rows(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Compute each table's ``row_count`` in a single job, with the table name in ``label_col``."""
    spark = next(iter(tables.values())).sparkSession
    labeled_df = union_with_labels(
        {name: df.selectExpr("1 AS one") for name, df in tables.items()}, label_col
    )
    all_tables_df = union_all([create_label_df(spark, tables, label_col), labeled_df])
    return all_tables_df.groupBy(label_col).agg(expr("count(one) AS row_count"))


def null_counts(
    rows: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count`` and ``missing_count`` per column and group in a single pass."""
    weight_sql = quoted(weight) if weight else "1"
    aliases = {name: f"_missing_{index}" for index, name in enumerate(columns)}
    totals_df = rows.groupBy(*groups).agg(
        expr(f"zeroifnull(sum({weight_sql})) AS row_count"),
        *(
            expr(
                f"zeroifnull(sum(IF({quoted(name)} IS NULL, {weight_sql}, 0))) AS {alias}"
            )
            for name, alias in aliases.items()
        ),
    )
    entries = {name: [alias] for name, alias in aliases.items()}
    return stack(
        totals_df, entries, ["column_name", "missing_count"], [*groups, "row_count"]
    )


def with_missing_share(counts: DataFrame) -> DataFrame:
    """Add ``missing_pct`` to the result of :func:`null_counts`; null where there are no rows."""
    return counts.withColumn(
        "missing_pct", expr("try_divide(100D * missing_count, row_count)")
    )


def empty_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names in ``columns`` that are null in every row.

    A single non-null value rules a column out, so each scan stops at the first rows that have one.
    Only all-null columns require a full scan.
    """
    candidate_cols = list(columns)
    while candidate_cols:
        not_null_exprs = [all_not_null([name]) for name in candidate_cols]
        sample_rows = (
            rows.filter(any_not_null(candidate_cols))
            .select(not_null_exprs)
            .take(_NULL_PROBE_ROWS)
        )
        if not sample_rows:
            break
        candidate_cols = [
            name
            for name, not_null_flags in zip(candidate_cols, zip(*sample_rows))
            if not any(not_null_flags)
        ]
    return candidate_cols


def column_value_counts(
    rows: DataFrame, value_exprs: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Count values of same-typed expressions, returning ``column_name``, ``value`` and ``weight``."""
    entries = {name: [value] for name, value in value_exprs.items()}
    unpivoted_df = stack(
        rows, entries, ["column_name", "_cell"], [weight] if weight else []
    )
    return value_counts(unpivoted_df, "_cell", ["column_name"], weight)


def profile_text_columns(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``null_count``, ``distinct_count``, ``mode_value`` and ``mode_count`` per text column.

    Ties for the mode are broken by taking the smallest value in code point order.
    """
    entries = {name: [named(name)] for name in columns}
    row_weight = (named(weight) if weight else lit(1)).alias("weight")
    counts_df = (
        stack(rows, entries, ["column_name", "value"], [row_weight])
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("weight"))
        .unionByName(
            create_label_df(rows.sparkSession, columns, "column_name"),
            allowMissingColumns=True,
        )
    )
    return (
        counts_df.groupBy("column_name")
        .agg(
            expr("sum(weight) FILTER (WHERE value IS NULL) AS nulls"),
            expr("count(value) AS distinct_count"),
            expr(
                "min((-weight AS lead, value)) FILTER (WHERE value IS NOT NULL) AS best"
            ),
        )
        .selectExpr(
            "column_name",
            "zeroifnull(nulls) AS null_count",
            "distinct_count",
            "best.value AS mode_value",
            "zeroifnull(-best.lead) AS mode_count",
        )
    )


def describe_counts(
    counts: DataFrame, groups: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``value_count`` and unrounded :data:`STATISTICS` per group from value counts.

    The sum of squares is centred on the median to keep the variance numerically stable for large
    values. ``extra_aggs`` holds additional aggregates, keyed by output column name.
    """
    quartiles_df = stage_for_size_stats(quantiles_of_counts(counts, QUARTILES, groups))
    return (
        join_lookup(counts, quartiles_df, groups, "inner")
        .groupBy(*groups, *QUARTILES)
        .agg(
            expr("sum(weight) AS value_count"),
            expr("sum(weight * (value - median)) AS excess"),
            expr("sum(weight * (value - median) * (value - median)) AS squares"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .selectExpr(
            *groups,
            "value_count",
            "median + excess / value_count AS mean",
            "sqrt(try_divide(squares - excess * excess / value_count, value_count - 1)) AS std",
            *STATISTICS[2:],
            *extra_aggs,
        )
    )


def describe(rows: DataFrame, decimal_places: int = 2) -> DataFrame:
    """Compute ``value_count`` and :data:`STATISTICS` for every numeric, date and timestamp column.

    Dates and timestamps are reported as epoch seconds, with no standard deviation. Rounding is
    half-even. Columns other than floats are aggregated in their smallest unit (e.g. cents), where
    sums and quartiles are exact, so rounding ties are detected and double rounding is avoided.
    """
    value_exprs, scales, temporal_cols = {}, {}, []
    for field in rows.schema:
        name, data_type = field.name, field.dataType
        if isinstance(data_type, (FloatType, DoubleType)):
            value_exprs[name] = nanvl(named(name).cast("double"), lit(None))
        elif isinstance(data_type, NumericType):
            scales[name] = getattr(data_type, "scale", 0)
            value_exprs[name] = rint(named(name).cast("double") * 10.0 ** scales[name])
        elif isinstance(data_type, _TIME_TYPES):
            scales[name], value_exprs[name] = 6, (epoch_seconds(name) * 10**6).cast(
                "double"
            )
            temporal_cols.append(name)
    if not value_exprs:
        raise ValueError("The table has no number or time column to describe")
    weighted_units = try_multiply(col("weight"), col("value").try_cast("decimal(19,0)"))
    mean_units = exact_mean(
        try_sum(weighted_units).try_cast("decimal(27,0)"), F.sum("weight")
    )
    counts_df = stage_for_size_stats(column_value_counts(rows, value_exprs))
    fits_decimal = F.max(F.abs("value")) < 1e19
    stats_df = describe_counts(
        counts_df, ["column_name"], exact_mean=when(fits_decimal, mean_units)
    )

    def round_statistic(statistic: str) -> Column:
        """Round ``statistic`` in its original unit, first removing representation error in floats."""
        exact_sql = (
            "exact_mean"
            if statistic == "mean"
            else f"try_cast({statistic} AS decimal(38,11))"
        )
        result = expr(
            f"bround(round({statistic}, {decimal_places + 6}), {decimal_places})"
        )
        for scale in set(scales.values()):
            rescaled = expr(
                f"coalesce(double(bround({exact_sql}, {decimal_places - scale}) / 1e{scale}BD),"
                f" bround({statistic} / 1e{scale}, {decimal_places}))"
            )
            columns = [name for name in scales if scales[name] == scale]
            result = when(named("column_name").isin(columns), rescaled).otherwise(
                result
            )
        return result.alias(statistic)

    return (
        create_label_df(rows.sparkSession, value_exprs, "column_name")
        .join(stats_df, "column_name", "left")
        .withColumn(
            "std", when(~named("column_name").isin(temporal_cols), named("std"))
        )
        .fillna(0, "value_count")
        .select("column_name", "value_count", *map(round_statistic, STATISTICS))
    )


def describe_median_fill(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute column statistics before and after median imputation, labeled by ``stage``.

    ``unpivoted_df`` has ``column_name``, ``value`` and ``weight``. Imputation only adds the weight
    of the nulls to the median, so both stages are derived from one set of value counts.
    """
    counts_df = stage(
        unpivoted_df.groupBy("column_name", "value").agg(expr("sum(weight) AS weight"))
    )
    non_null_df = counts_df.filter("value IS NOT NULL")
    medians_df = quantiles_of_counts(non_null_df, {"value": 0.5}, ["column_name"])
    imputed_df = stage_for_size_stats(
        counts_df.filter("value IS NULL").drop("value").join(medians_df, "column_name")
    )
    groups = ["stage", "column_name"]
    stages_df = union_with_labels(
        {"before": non_null_df, "after": union_all([non_null_df, imputed_df])}, "stage"
    )
    column_names_df = create_label_df(unpivoted_df.sparkSession, columns, "column_name")
    return (
        union_with_labels(
            {"before": column_names_df, "after": column_names_df}, "stage"
        )
        .join(describe_counts(stages_df, groups), groups, "left")
        .fillna(0, "value_count")
    )
