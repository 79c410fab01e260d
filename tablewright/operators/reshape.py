"""Helpers to unpivot and union DataFrames and conform them to a schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import DataType, StructType

from tablewright.functions.columns import named


def stack(
    df: DataFrame,
    entries: Mapping[str, Sequence[Column | str]],
    output_names: Sequence[str],
    id_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot each row into one row per entry: ``id_columns``, then the entry's label and values.

    ``output_names`` lists the name of the label column, followed by those of the value columns.
    """
    exprs = [
        expr for label, values in entries.items() for expr in (lit(label), *values)
    ]
    return df.select(
        *id_columns, F.stack(lit(len(entries)), *exprs).alias(*output_names)
    )


def aggregate_per_column(
    df: DataFrame,
    aggregates: Mapping[str, Mapping[str, Column]],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for several columns, one row per group and ``column_name``."""
    agg_names = list(next(iter(aggregates.values())))
    agg_exprs = [
        column_aggs[name] for column_aggs in aggregates.values() for name in agg_names
    ]
    aliases = [f"_{index}" for index in range(len(agg_exprs))]
    aggregated_df = df.groupBy(*groups).agg(*agg_exprs).toDF(*groups, *aliases)
    entries = dict(zip(aggregates, batched(aliases, len(agg_names))))
    return stack(aggregated_df, entries, ["column_name", *agg_names], groups)


def with_pushdown_barrier(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns behind a barrier that blocks predicate pushdown.

    Otherwise Spark inlines a column's expression into each pushed-down filter and recomputes it.
    """
    if not exprs:
        return df
    aliases = {name: f"_computed_{index}" for index, name in enumerate(exprs)}
    struct_column = struct(*(expr.alias(aliases[name]) for name, expr in exprs.items()))
    return (
        df.select("*", inline(array(struct_column)))
        .withColumns({name: named(alias) for name, alias in aliases.items()})
        .drop(*aliases.values())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def create_label_df(
    spark: SparkSession, labels: Iterable[str], label_column: str
) -> DataFrame:
    """Create one row per label, so that labels with no data can still appear in a report."""
    return spark.range(0, 1, 1, 1).select(
        explode(lit(list(labels))).alias(label_column)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, target_type: DataType) -> Column:
        if source_types.get(name) == target_type:
            return named(name)
        return (
            (named(name) if name in source_types else lit(None))
            .cast(target_type)
            .alias(name)
        )

    return df.select([conform_column(field.name, field.dataType) for field in schema])
