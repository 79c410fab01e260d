"""Skew-aware many-to-one joins.

The join strategy depends on the size of each side:

* A lookup within the session's broadcast threshold is broadcast.
* If the input is much smaller than the lookup, its keys prefilter the lookup to avoid shuffling it.
* If both are large, a key-only scan counts the rows per hash bucket of the join key. Hot buckets
  are salted in proportion to their row count, and only the few lookup rows in those buckets are
  replicated. All other keys are shuffled as usual.
* Collated keys have no hash consistent with their equality, so they are counted per key instead.

Joins over stored tables can set ``sized`` to scale the partition count with the input size, so the
per-task sort neither grows with the tables nor spills.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StringType

from tablewright.functions.columns import all_of, named
from tablewright.operators.reshape import stack, union_all
from tablewright.operators.sizing import (
    get_broadcast_threshold,
    get_input_bytes,
    get_shuffle_partitions,
    estimate_task_count,
)
from tablewright.sources.scratch import stage

# Sizes are relative to the average row count per shuffle partition: a typical bucket holds 1/128
# of that, is hot above 1/2, and is then salted into splits of at most 1/8. Salting therefore grows
# the lookup by at most about 1/8.
_BUCKETS_PER_PARTITION = 128
_HOT_KEY_THRESHOLD = 0.5
_SALTS_PER_PARTITION = 8

# Maximum input-to-lookup size ratio for pruning the lookup with a semi join.
_SMALL_INPUT_RATIO = 0.1

# Up to this size ratio, a bitmap of the input keys still filters out most of the lookup.
_PREFILTER_RATIO = 0.5

# Size of one key bitmap row: a word index and the 64-bit word.
_BITMAP_ROW_BYTES = 16

_SALT = "_salt"

# Adds the salt column to either side of a join, set to the number of salts for each row's key.
_SaltCountTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is unique on ``keys``. Null keys match if ``null_safe`` is set.

    ``uses`` optionally holds precomputed key frequencies for the join input (``keys`` and
    ``count``), which allows hot keys to be detected without scanning the input.
    """

    rows: DataFrame
    keys: Sequence[str]
    null_safe: bool = False
    uses: DataFrame | None = None


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    row_id: str | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Join ``df`` to a single lookup table. See :func:`join_lookups`."""
    lookup = Lookup(lookup_df, [on] if isinstance(on, str) else on, null_safe)
    return join_lookups(df, [lookup], how, row_id, balanced)


def join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "left",
    row_id: str | None = None,
    balanced: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Join ``df`` to each lookup in turn, keeping its columns first and in their original order.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        row_id: Column that distinguishes rows with the same join key; defaults to all columns.
            The salt is a hash of it, so partitioning is deterministic across task retries.
        balanced: Skip skew detection. Use when no key can be hot, e.g. the join key is unique.
        sized: Choose the partition count by size and prefilter a much larger lookup, for joins on
            a single integer key. Use when ``df`` is cheap to rescan and about the size of its source.
    """
    broadcast_threshold = get_broadcast_threshold(df.sparkSession)
    input_bytes = math.inf if df.isStreaming else get_input_bytes(df)
    lookup_bytes = [get_input_bytes(lookup.rows) for lookup in lookups]
    large_lookups = {
        index: lookup
        for index, lookup in enumerate(lookups)
        if lookup_bytes[index] > broadcast_threshold
    }
    sized = sized and not df.isStreaming
    num_partitions = (
        estimate_task_count(df) if sized else get_shuffle_partitions(df.sparkSession)
    )
    salting_plan = (
        {}
        if balanced or df.isStreaming or input_bytes <= broadcast_threshold
        else _plan_salting(df, large_lookups, num_partitions)
    )

    joined_df = df
    row_id_cols = [row_id] if row_id else df.columns
    for index, lookup in enumerate(lookups):
        num_tasks = None
        if (
            sized
            and min(input_bytes, lookup_bytes[index]) > broadcast_threshold
            and _has_integer_key(df, lookup)
        ):
            num_tasks = max(num_partitions, estimate_task_count(lookup.rows))
            should_prefilter = input_bytes <= lookup_bytes[index] * _PREFILTER_RATIO
            if should_prefilter and (
                splits := split_by_key_bitmap(lookup.rows, df, *lookup.keys)
            ):
                lookup = replace(lookup, rows=splits[0])
        if index in salting_plan:
            joined_df = _salted_join(
                joined_df, lookup, how, salting_plan[index], row_id_cols, num_tasks
            )
        elif input_bytes <= min(
            broadcast_threshold, lookup_bytes[index] * _SMALL_INPUT_RATIO
        ):
            joined_df = _join(joined_df, _prune_lookup(lookup, df), how)
        elif lookup_bytes[index] <= broadcast_threshold:
            joined_df = _join(
                joined_df, replace(lookup, rows=broadcast(lookup.rows)), how
            )
        else:
            joined_df = _join(joined_df, lookup, how, num_tasks)
    return joined_df


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``df`` into possible matches and definite non-matches, without shuffling it.

    Only a bitmap of the key hashes in ``keys_df`` is broadcast, sized to the broadcast threshold
    regardless of the key count. Returns None if the session allows no broadcast or the key does
    not have the same integer type on both sides.
    """
    num_words = get_broadcast_threshold(df.sparkSession) // _BITMAP_ROW_BYTES
    if num_words < 1 or not _has_integer_key(df, Lookup(keys_df, [key])):
        return None
    key_hash = xxhash64(named(key))
    word_index = pmod(shiftright(key_hash, 6), lit(num_words)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = stage(keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits")))
    joined_df = _join(
        df.select("*", word_index), Lookup(broadcast(bitmap_df), ["_word"]), "left"
    )
    is_set = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (is_set, ~is_set)
    )


def _has_integer_key(df: DataFrame, lookup: Lookup) -> bool:
    """Return whether there is a single join key with the same integer type on both sides."""
    key_type, *other_types = (
        side_df.schema[k].dataType for side_df in (df, lookup.rows) for k in lookup.keys
    )
    return isinstance(key_type, IntegralType) and other_types == [key_type]


def _prune_lookup(lookup: Lookup, df: DataFrame) -> Lookup:
    input_keys = replace(lookup, rows=df.select(*map(named, lookup.keys)).distinct())
    return replace(lookup, rows=_join(lookup.rows, input_keys, "left_semi"))


def _join(
    df: DataFrame, lookup: Lookup, how: str, num_tasks: int | None = None
) -> DataFrame:
    aliases = {key: f"_key_{index}" for index, key in enumerate(lookup.keys)}
    join_condition = all_of(
        (
            named(key).eqNullSafe(named(alias))
            if lookup.null_safe
            else named(key) == named(alias)
        )
        for key, alias in aliases.items()
    )
    lookup_df = lookup.rows.withColumnsRenamed(aliases)
    if num_tasks:
        df = df.repartition(num_tasks, *map(named, aliases))
        lookup_df = lookup_df.repartition(num_tasks, *aliases.values())
    return df.join(lookup_df, join_condition, how).drop(*aliases.values())


def _salted_join(
    df: DataFrame,
    lookup: Lookup,
    how: str,
    with_salt_count: _SaltCountTransform,
    row_id_cols: Sequence[str],
    num_tasks: int | None,
) -> DataFrame:
    """Join on key and salt, giving each input row one salt and replicating lookup rows per salt."""
    row_salt = pmod(F.hash(*map(named, row_id_cols)), col(_SALT))
    all_salts = explode(sequence(lit(0), col(_SALT) - 1))
    salted_df = with_salt_count(df).withColumn(_SALT, row_salt)
    replicated_df = with_salt_count(lookup.rows).withColumn(_SALT, all_salts)
    salted_lookup = Lookup(replicated_df, [*lookup.keys, _SALT], lookup.null_safe)
    return _join(salted_df, salted_lookup, how, num_tasks).drop(_SALT)


def _plan_salting(
    df: DataFrame, lookups: dict[int, Lookup], num_partitions: int
) -> dict[int, _SaltCountTransform]:
    """Return a salt count transform for each lookup whose join key may be skewed."""
    bucketable_lookups = {
        index: lookup
        for index, lookup in lookups.items()
        if _has_bucketable_keys(df, lookup.keys)
    }
    collated_indices = lookups.keys() - bucketable_lookups.keys()
    salting_plan = {
        index: _salt_counts_by_key(df, lookups[index].keys, num_partitions)
        for index in collated_indices
    }
    for index, hot_buckets in _find_hot_buckets(
        df, bucketable_lookups, num_partitions
    ).items():
        salting_plan[index] = _salt_counts_by_bucket(
            _bucket(df, lookups[index].keys, num_partitions), hot_buckets
        )
    return salting_plan


def _salt_counts_by_bucket(
    bucket: Column, hot_buckets: dict[int, list[int]]
) -> _SaltCountTransform:
    when_clauses = (
        f"WHEN {_SALT} IN ({', '.join(map(str, bucket_ids))}) THEN {n}"
        for n, bucket_ids in hot_buckets.items()
    )
    salt_count = expr(f"CASE {' '.join(when_clauses)} ELSE 1 END")
    return lambda side_df: side_df.withColumn(_SALT, bucket).withColumn(
        _SALT, salt_count
    )


def _salt_counts_by_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> _SaltCountTransform:
    """Build a salt count transform by broadcasting hot keys (under two per shuffle partition)."""
    skew_ratio = count("*") * num_partitions / max(df.count(), 1)
    salt_count = when(
        skew_ratio > _HOT_KEY_THRESHOLD,
        ceil(_SALTS_PER_PARTITION * skew_ratio).cast("int"),
    )
    salt_counts_df = df.groupBy(*map(named, keys)).agg(salt_count.alias(_SALT))
    hot_keys = Lookup(
        broadcast(stage(salt_counts_df.dropna(subset=_SALT))), keys, null_safe=True
    )
    return lambda side_df: _join(side_df, hot_keys, "left").withColumn(
        _SALT, coalesce(_SALT, lit(1))
    )


def _find_hot_buckets(
    df: DataFrame, lookups: dict[int, Lookup], num_partitions: int | None = None
) -> dict[int, dict[int, list[int]]]:
    """Return the hot buckets for each lookup, grouped by salt count (a power of two).

    Fewer than two buckets per shuffle partition can be hot.
    """
    num_partitions = num_partitions or get_shuffle_partitions(df.sparkSession)
    count_dfs, entries_to_count = [], {}
    for index, lookup in lookups.items():
        bucket = _bucket(df, lookup.keys, num_partitions).alias("bucket")
        if lookup.uses is None:
            entries_to_count[str(index)] = [bucket, lit(1)]
        else:
            count_dfs.append(
                lookup.uses.select(lit(str(index)).alias("lookup"), bucket, "count")
            )
    if entries_to_count:
        count_dfs.append(stack(df, entries_to_count, ["lookup", "bucket", "count"]))
    hot_buckets = defaultdict(lambda: defaultdict(list))
    if not count_dfs:
        return hot_buckets
    hot_buckets_df = (
        union_all(count_dfs)
        .groupBy("lookup", "bucket")
        .agg(expr("sum(count) AS size"))
        .groupBy("lookup")
        .agg(expr("sum(size) AS total"), expr("collect_list((bucket, size)) AS sizes"))
        .selectExpr("lookup", "total", "inline(sizes)")
        .selectExpr("lookup", "bucket", f"size / total * {num_partitions} AS shares")
        .filter(f"shares > {_HOT_KEY_THRESHOLD}")
    )
    for index, bucket, skew_ratio in sorted(hot_buckets_df.collect()):
        hot_buckets[int(index)][
            2 ** math.ceil(math.log2(_SALTS_PER_PARTITION * skew_ratio))
        ].append(bucket)
    return hot_buckets


def _bucket(df: DataFrame, keys: Sequence[str], num_partitions: int) -> Column:
    """Return the hash bucket, casting keys to their types in ``df`` so both join sides agree."""
    key_hash = xxhash64(*(named(key).try_cast(df.schema[key].dataType) for key in keys))
    return pmod(key_hash, lit(_BUCKETS_PER_PARTITION * num_partitions))


def _has_bucketable_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return False for collated string keys, which can compare equal despite different bytes."""
    key_types = [df.schema[key].dataType for key in keys]
    return all(
        data_type == StringType()
        for data_type in key_types
        if isinstance(data_type, StringType)
    )
