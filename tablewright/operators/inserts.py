"""Database-style insert handling: key generation, column defaults and constraint validation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    lit,
    monotonically_increasing_id,
    when,
)

from tablewright.functions.columns import named
from tablewright.functions.dates import timestamp_ntz_literal
from tablewright.operators.constraints import find_constraint_violations
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import union_all
from tablewright.operators.running import TOTAL, running
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.sources.definitions import Table
from tablewright.sources.scratch import stage


def generate_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Replace null keys with sequential keys in ``order_by`` order, and add ``is_generated``.

    Keys are consecutive and start after the maximum existing or supplied key, or at 1 if none.
    """
    used_keys_df = union_all(df.select(named(key)) for df in (existing_df, incoming_df))
    max_key = used_keys_df.agg(F.max(named(key))).first()[0] or 0
    numbered_df = running(
        incoming_df.filter(named(key).isNull()), TOTAL, lit(1), key, order_by
    )
    generated_df = numbered_df.withColumns(
        {key: named(key) + max_key, "is_generated": lit(True)}
    )
    supplied_df = incoming_df.filter(named(key).isNotNull()).withColumn(
        "is_generated", lit(False)
    )
    return union_all([supplied_df, generated_df])


def generate_keys_in_file_order(df: DataFrame, key: str) -> DataFrame:
    """Replace null keys with sequential keys in the order the rows are read."""
    indexed_df = stage(df.withColumn("_arrival", monotonically_increasing_id()))
    return stage(
        generate_keys(indexed_df, indexed_df, key, "_arrival").select(df.columns)
    )


def is_column_omitted(column: str, supplied_fields_col: str) -> Column:
    """Return whether ``column`` is absent from the row's array of supplied column names."""
    return ~coalesce(array_contains(named(supplied_fields_col), column), lit(False))


def with_defaults(
    incoming_df: DataFrame,
    table: Table,
    load_time: datetime,
    supplied_fields_col: str | None = None,
) -> DataFrame:
    """Apply the table's defaults to omitted columns, preserving explicit nulls.

    A column is omitted if it is absent from the input schema or the ``supplied_fields_col`` array.
    """
    defaults = {}
    for field in table.fields:
        default = (
            timestamp_ntz_literal(load_time) if field.defaults_to_load_time else None
        )
        if field.name not in incoming_df.columns:
            defaults[field.name] = lit(default).cast(field.type)
        elif default is not None and supplied_fields_col:
            is_omitted = is_column_omitted(field.name, supplied_fields_col)
            defaults[field.name] = when(is_omitted, default).otherwise(
                named(field.name)
            )
    return incoming_df.withColumns(defaults)


def validate_inserts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    table: Table,
    order_by: str,
    parent_dfs: Mapping[Table, DataFrame],
    collation: str | None = None,
) -> DataFrame:
    """Return the incoming rows with keys assigned and ``broken_rules`` added (null if valid).

    Invalid rows also consume a key. The result is staged because valid and invalid rows are read
    from it separately.
    """
    violations_df = stage_for_size_stats(
        find_constraint_violations(
            incoming_df, table, order_by, parent_dfs, existing_df, collation
        )
    )
    keyed_df = generate_keys(incoming_df, existing_df, table.key, order_by).drop(
        "is_generated"
    )
    return stage(join_lookup(keyed_df, violations_df, order_by, balanced=True))
