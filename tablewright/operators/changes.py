"""Delete and upsert operations that return a new snapshot without modifying their input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tablewright.functions.columns import named
from tablewright.operators.joins import (
    Lookup,
    join_lookup,
    join_lookups,
    split_by_key_bitmap,
)
from tablewright.operators.reshape import union_all
from tablewright.operators.sizing import is_small, stage_for_size_stats
from tablewright.sources.definitions import Table
from tablewright.sources.scratch import stage


def cascade_delete(
    tables: Mapping[Table, DataFrame], requests: DataFrame
) -> dict[Table, DataFrame]:
    """Delete the requested rows and cascade through foreign keys to all dependent rows.

    Args:
        tables: the tables to delete from, ordered parents before children.
        requests: the keys to delete, in columns named after each table's primary key. Null,
            duplicate and nonexistent keys are ignored.
    """
    parent_tables = {parent for table in tables for parent in table.parents.values()}
    deleted_keys, remaining = {}, {}
    for table, df in tables.items():
        delete_lookups = [
            Lookup(deleted_keys[parent].toDF(column), [column])
            for column, parent in table.parents.items()
            if parent in deleted_keys
        ]
        if table.key in requests.columns:
            delete_lookups.append(
                Lookup(requests.select(table.key).dropna().distinct(), [table.key])
            )
        remaining[table] = join_lookups(df, delete_lookups, "left_anti", table.key)
        if delete_lookups and table in parent_tables:
            matches = (
                join_lookups(df, [lookup], "left_semi", table.key)
                for lookup in delete_lookups
            )
            deleted_keys[table] = stage_for_size_stats(
                union_all(matched.select(table.key) for matched in matches)
            )
    return remaining


def latest_versions(
    changes: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest change for each key, as ordered by ``version_cols``.

    Spark keeps one row per key in each task before the shuffle, so hot keys don't cause skew.
    """
    newest_first = Window.partitionBy(named(key)).orderBy(
        *(named(c).desc() for c in version_cols)
    )
    ranked = changes.withColumn("_age", row_number().over(newest_first))
    return ranked.filter("_age = 1").drop("_age")


def upsert(
    target: DataFrame, changes: DataFrame, key: str, replaced: DataFrame | None = None
) -> DataFrame:
    """Append ``changes``, dropping target rows that match their keys (or ``replaced``, if given)."""
    keys = (changes if replaced is None else replaced).select(named(key))
    if not is_small(keys):
        # Most changes are inserts. Excluding their keys may leave few enough to avoid a shuffle.
        keys = stage(
            keys.filter(named(key) <= target.select(F.max(named(key))).scalar())
        )
    parts = (
        None
        if is_small(keys) or is_small(target)
        else split_by_key_bitmap(target, keys, key)
    )
    candidates, *unaffected = parts or [target]
    return union_all(
        [
            join_lookup(candidates, keys, key, "left_anti", balanced=True),
            *unaffected,
            changes,
        ]
    )
