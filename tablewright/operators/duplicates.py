"""Deduplication of rows that have the same content but different keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tablewright.functions.columns import all_not_null, named
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import union_all
from tablewright.operators.sizing import stage_for_size_stats


def deduplicate_keep_first(
    df: DataFrame, key: str, dedup_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``dedup_cols``, keeping the smallest key and the group size as ``copies``.

    Rows with a null in any of ``dedup_cols`` are never treated as duplicates.
    """
    df = df.select(named(key), *map(named, dedup_cols))
    has_no_nulls = all_not_null(dedup_cols)
    deduplicated = (
        df.filter(has_no_nulls)
        .groupBy(*map(named, dedup_cols))
        .agg(F.min(named(key)).alias(key), count("*").alias("copies"))
    )
    return union_all(
        [df.filter(~has_no_nulls).withColumn("copies", lit(1)), deduplicated]
    )


def find_dropped_duplicates(
    df: DataFrame,
    deduplicated: DataFrame,
    key: str,
    dedup_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Return rows dropped by :func:`deduplicate_keep_first`, with the kept key in ``output_col``."""
    duplicate_groups = deduplicated.filter("copies > 1").select(
        *map(named, dedup_cols), named(key).alias(output_col)
    )
    matched = join_lookup(
        df, stage_for_size_stats(duplicate_groups), dedup_cols, "inner", row_id=key
    )
    return matched.filter(named(key) != named(output_col))
