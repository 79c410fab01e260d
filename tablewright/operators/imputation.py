"""Null imputation using column statistics or forward fill."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from tablewright.functions.columns import named
from tablewright.functions.dates import timestamp_ntz_literal
from tablewright.operators.joins import join_lookup
from tablewright.operators.profiling import column_value_counts, profile_text_columns
from tablewright.operators.quantiles import MEDIAN, quantiles_of_counts, value_counts
from tablewright.operators.reshape import stack, union_all
from tablewright.operators.roles import ColumnRole
from tablewright.operators.running import LAST_KNOWN, running
from tablewright.operators.sizing import stage_for_size_stats

# Text columns below this distinct count are categorical and get the placeholder, not the mode.
LOW_CARDINALITY_THRESHOLD = 20
PLACEHOLDER = "missing"

FORWARD_FILL_METHOD = "forward fill"


@dataclass(frozen=True)
class FillValue:
    """A column's fill value and the imputation method that produced it."""

    method: str
    value: str | float | datetime

    @property
    def constant(self) -> Column:
        return (
            timestamp_ntz_literal(self.value)
            if isinstance(self.value, datetime)
            else lit(self.value)
        )


def plan_fills(
    rows: DataFrame, roles: Mapping[str, ColumnRole], weight: str | None = None
) -> dict[str, FillValue]:
    """Compute the fill value for each cleaned date, numeric and text column in one query.

    Dates are forward filled in date order with nulls last, so every null gets the latest date.
    Numeric columns use the exact median. Text columns use a placeholder if their cardinality is
    low and the mode otherwise. All-null date and numeric columns get no fill value. ``weight``
    names an optional column of frequency weights.
    """
    strategies = {
        ColumnRole.DATE: _latest_dates,
        ColumnRole.NUMBER: _compute_median_fills,
        ColumnRole.TEXT: _compute_text_fills,
    }
    fill_dfs = [
        compute_fills(rows, columns, weight)
        for role, compute_fills in strategies.items()
        if (columns := [name for name in roles if roles[name] is role])
    ]
    fill_rows = union_all(fill_dfs).collect() if fill_dfs else []
    return {
        column: FillValue(method, value)
        for column, method, *values in fill_rows
        for value in values
        if value is not None
    }


def _latest_dates(
    rows: DataFrame, columns: Sequence[str], weight: str | None
) -> DataFrame:
    max_dates_df = rows.agg(*(F.max(named(name)).alias(name) for name in columns))
    entries = {name: [lit(FORWARD_FILL_METHOD), named(name)] for name in columns}
    return stack(max_dates_df, entries, ["column_name", "method", "date"])


def _compute_median_fills(
    rows: DataFrame, columns: Sequence[str], weight: str | None
) -> DataFrame:
    value_exprs = {name: named(name).cast("double") for name in columns}
    counts_df = stage_for_size_stats(column_value_counts(rows, value_exprs, weight))
    medians_df = quantiles_of_counts(counts_df, MEDIAN, ["column_name"])
    return medians_df.selectExpr("column_name", "'median' AS method", "median")


def _compute_text_fills(
    rows: DataFrame, columns: Sequence[str], weight: str | None
) -> DataFrame:
    is_low_cardinality = named("distinct_count") < LOW_CARDINALITY_THRESHOLD
    return profile_text_columns(rows, columns, weight).select(
        "column_name",
        when(is_low_cardinality, "missing").otherwise("mode").alias("method"),
        when(is_low_cardinality, PLACEHOLDER)
        .otherwise(named("mode_value"))
        .alias("text"),
    )


def apply_fills(
    rows: DataFrame,
    fills: Mapping[str, FillValue],
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace nulls with ``fills``. ``flags`` maps columns to new imputation indicator columns."""
    flag_exprs = {
        flag: named(name).isNull() if name in fills else lit(False)
        for name, flag in (flags or {}).items()
    }
    fill_exprs = {
        name: coalesce(named(name), fill.constant)
        for name, fill in fills.items()
        if name in rows.columns
    }
    return rows.withColumns({**fill_exprs, **flag_exprs})


def forward_fill(
    rows: DataFrame,
    column: str,
    order_by: str,
    groups: Sequence[str] = (),
    output_col: str | None = None,
) -> DataFrame:
    """Fill each null with the last preceding non-null value in its group, with no lookback limit.

    The result is written to ``output_col`` if given, and otherwise replaces ``column``.
    """
    return running(
        rows, LAST_KNOWN, named(column), output_col or column, order_by, groups
    )


def get_forward_filled_rows(
    rows: DataFrame,
    column: str,
    order_by: str,
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return rows where ``column`` is null, with the :func:`forward_fill` value as ``output_col``."""
    is_missing = named(column).isNull()
    return running(
        rows, LAST_KNOWN, named(column), output_col, order_by, groups, wanted=is_missing
    )


def fill_with_group_median(
    rows: DataFrame, column: str, group_col: str, source_col: str
) -> DataFrame:
    """Fill numeric nulls with the exact group median, falling back to the overall median.

    Adds ``source_col`` with the origin of each value: ``given``, the group column's name,
    ``overall`` or ``none``. Rows with a null group key use the overall median.
    """
    counts_df = stage_for_size_stats(value_counts(rows, column, [group_col]))
    group_medians_df = quantiles_of_counts(counts_df, {"_own": 0.5}, [group_col])
    overall_counts_df = stage_for_size_stats(
        value_counts(counts_df, "value", weight="weight")
    )
    overall_median = quantiles_of_counts(overall_counts_df, MEDIAN).scalar()
    columns_by_source = {"given": column, group_col: "_own", "overall": "_overall"}
    source_labels = [
        when(named(name).isNotNull(), label)
        for label, name in columns_by_source.items()
    ]
    return (
        join_lookup(rows, stage_for_size_stats(group_medians_df), group_col)
        .withColumn("_overall", overall_median)
        .withColumns(
            {
                column: coalesce(*map(named, columns_by_source.values())),
                source_col: coalesce(*source_labels, lit("none")),
            }
        )
        .drop("_own", "_overall")
    )
