"""Record linkage by exact or fuzzy (single-edit) matching, without pairwise comparison.

Records that share a match key are each linked to the one with the lowest ID. This yields the same
connected components as comparing every pair, with one edge per record and key. Each edge consists
of the record's ID column and ``first_id``. Nulls never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from tablewright.functions.columns import named
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import union_all
from tablewright.operators.sizing import (
    is_small,
    stage_for_size_stats,
    estimate_task_count,
)

# Prefix and suffix halves used as blocking keys for strings whose lengths differ by at most one.
_HALVES = """inline(array_distinct(array(
    (true AS _is_first, int(length(_text) DIV 2) AS _size),
    (true AS _is_first, int((length(_text) - 1) DIV 2) AS _size),
    (false AS _is_first, int(length(_text) DIV 2) AS _size),
    (false AS _is_first, int((length(_text) - 1) DIV 2) AS _size))))"""
_HALF = "IF(_is_first, left(_text, _size), right(_text, _size))"

# Edit positions (gaps) that leave a half intact. Gap 2i is before character i; gap 2i + 1 is on it.
_GAPS = "sequence(IF(_is_first, 2 * _size, 0), IF(_is_first, 2 * length(_text), 2 * _size - 1))"

# Assign each gap to a half of the remaining string, which all strings matching on that gap share.
_HALF_MATCHES_GAP = "(length(_text) - _gap % 2) DIV 2 = _size"

# Approximate growth in data size when a name is exploded into its gaps.
_GAP_EXPANSION_FACTOR = 16
_BUCKETS_PER_TASK = 16


def link_equal(records: DataFrame, record_id: str, columns: Sequence[str]) -> DataFrame:
    """Link records that match exactly on all of ``columns``."""
    keyed_df = records.select(named(record_id), *map(named, columns)).dropna()
    duplicate_keys_df = (
        keyed_df.groupBy(*map(named, columns))
        .agg(F.min(named(record_id)).alias("first_id"), expr("count(*) AS _holders"))
        .filter("_holders > 1")
    )
    return _build_edges(
        join_lookup(
            keyed_df,
            stage_for_size_stats(duplicate_keys_df),
            columns,
            "inner",
            row_id=record_id,
        ),
        record_id,
    )


def link_one_edit_apart(
    records: DataFrame, record_id: str, text: str, equal: Sequence[str]
) -> DataFrame:
    """Link records that match on ``equal`` and whose ``text`` values have an edit distance of 1.

    The match key is the string with a gap: a wildcard that replaces or inserts one character. Any
    two strings that share a key differ by one insertion, deletion or substitution, so matches need
    no verification. Exact duplicates are first reduced to their lowest ID, which bounds the records
    per key by the alphabet size; use :func:`link_equal` to link those duplicates.
    """
    deduplicated_df = stage_for_size_stats(
        records.select(named(record_id), named(text).alias("_text"), *map(named, equal))
        .dropna()
        .groupBy("_text", *map(named, equal))
        .agg(F.min(named(record_id)).alias(record_id))
    )
    halves_df = deduplicated_df.selectExpr("*", _HALVES).filter(
        "_is_first OR _size > 0"
    )
    blocking_key = xxhash64(*map(named, equal), "_is_first", expr(_HALF))
    num_tasks = estimate_task_count(deduplicated_df, _GAP_EXPANSION_FACTOR)
    halves_df = halves_df.withColumn(
        "_bucket", pmod(blocking_key, lit(num_tasks * _BUCKETS_PER_TASK))
    )
    skewed_buckets = (
        [] if is_small(records) else _find_skewed_buckets(halves_df, num_tasks)
    )
    is_skewed = named("_bucket").isin(skewed_buckets)

    # A single edit leaves either the prefix or the suffix half intact, so strings are shuffled once
    # per half. Only those sharing a half are exploded into gaps and compared within the partition.
    candidates_df = (
        halves_df.filter(~is_skewed)
        .repartition(num_tasks, "_bucket")
        .withColumn(
            "_holders", count("*").over(Window.partitionBy(blocking_key, "_bucket"))
        )
        .filter("_holders > 1")
    )
    edge_dfs = [_link_by_gap(candidates_df, record_id, equal, "_bucket")]
    if skewed_buckets:
        edge_dfs.append(_link_by_gap(halves_df.filter(is_skewed), record_id, equal))
    return union_all(edge_dfs)


def _find_skewed_buckets(halves_df: DataFrame, num_tasks: int) -> list[int]:
    """Return buckets with more rows than the per-task average, e.g. due to a common prefix."""
    bucket_sizes = dict(halves_df.groupBy("_bucket").count().collect())
    avg_rows_per_task = sum(bucket_sizes.values()) / num_tasks
    return sorted(
        bucket for bucket, size in bucket_sizes.items() if size > avg_rows_per_task
    )


def _link_by_gap(
    halves_df: DataFrame, record_id: str, equal: Sequence[str], *partition_cols: str
) -> DataFrame:
    """Link strings sharing a gap key. Shuffles unless already partitioned by ``partition_cols``."""
    gaps_df = halves_df.selectExpr("*", f"explode({_GAPS}) AS _gap").filter(
        _HALF_MATCHES_GAP
    )
    remaining_text = expr(
        "left(_text, _gap DIV 2) || substr(_text, (_gap + 1) DIV 2 + 1)"
    )
    match_key = [*map(named, equal), expr("_gap DIV 2"), remaining_text]
    # Use a 128-bit hash because the total size of the raw keys is quadratic in the string length.
    hash_high, hash_low = (xxhash64(lit(seed), *match_key) for seed in (0, 1))
    keyed_df = gaps_df.select(
        named(record_id),
        hash_high.alias("_high"),
        hash_low.alias("_low"),
        *partition_cols,
    )
    first_id = F.min(named(record_id)).over(
        Window.partitionBy("_high", "_low", *partition_cols)
    )
    return _build_edges(keyed_df.withColumn("first_id", first_id), record_id)


def _build_edges(matches_df: DataFrame, record_id: str) -> DataFrame:
    return matches_df.select(named(record_id), "first_id").filter(
        named(record_id) != named("first_id")
    )
