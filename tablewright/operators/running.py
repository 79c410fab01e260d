"""Running totals and forward fills as a distributed prefix scan, avoiding a single-task sort.

The ordering column is bucketed into blocks of 4,096 consecutive values. Each block is scanned
independently and combined with the prefix of all earlier blocks, which is computed by the same
scan over one summary row per block. Block boundaries depend only on the values: nothing is
sampled, and the result is independent of input partitioning and task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    count,
    expr,
    last,
    least,
    lit,
    log,
    max_by,
    shiftright,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.functions.columns import named
from tablewright.functions.dates import epoch_seconds
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import union_all
from tablewright.operators.sizing import fits_one_task, is_small, stage_for_size_stats

POSITION_BITS = 64

# Groups of up to this many rows are sorted in a single task; larger ones are split into blocks.
SORT_ROWS = 1 << 16

# A row block spans 2**12 positions; a summary block spans 2**18 blocks of the level below.
_ROW_BLOCK_BITS = 12
_SUMMARY_BLOCK_BITS = 18


@dataclass(frozen=True)
class Accumulator:
    """An associative operation, expressed as a window function and as a per-block aggregate."""

    along: Callable[[Column], Column]
    of_block: Callable[[Column, Column], Column]


TOTAL = Accumulator(along=F.sum, of_block=lambda value, order: F.sum(value))
LAST_KNOWN = Accumulator(
    along=lambda value: last(value, ignorenulls=True), of_block=max_by
)


def position(rows: DataFrame, column: str) -> Column:
    """Map a column to a monotonically non-decreasing 64-bit integer with few collisions."""
    value = named(column)
    data_type = rows.schema[column].dataType
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    if isinstance(data_type, DecimalType) and data_type.precision <= 18:
        return (value * 10**data_type.scale).cast("long")
    if isinstance(data_type, DateType):
        return unix_date(value).cast("long")
    if isinstance(data_type, TimestampType):
        return unix_micros(value)
    if isinstance(data_type, TimestampNTZType):
        return (epoch_seconds(value) * 10**6).cast("long")
    if isinstance(data_type, NumericType):
        # The logarithms of finite doubles lie between -745 and 710; infinity and NaN sort last.
        magnitude = ((least(log(F.abs(value)), lit(710.0)) + 746) * 2.0**52).cast(
            "long"
        )
        return (
            when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)
        )
    raise TypeError(
        f"Can't order by {column!r}: {data_type.simpleString()} is no number or time"
    )


def running(
    rows: DataFrame,
    accumulator: Accumulator,
    value: Column,
    name: str,
    order_by: str,
    groups: Sequence[str] = (),
    descending: bool = False,
    live: bool = False,
    wanted: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the running aggregate of ``value``, including the current row.

    ``order_by`` must be a numeric, date or timestamp column that is unique within each group;
    nulls sort last. Null group keys are treated like any other key.

    Args:
        live: skip staging so that the result reflects later changes to the input, as views require.
        wanted: filter for the output rows. Only the groups or blocks that lead up to a matching
            row are sorted.
    """
    ordinal = position(rows, order_by)
    order_value = named(order_by)
    if descending:
        ordinal = bitwise_not(ordinal)
        order_value = -order_value
    # Close fractional values can map to the same position, so sort by value within a block.
    sort_key = (
        order_value
        if isinstance(rows.schema[order_by].dataType, FractionalType)
        else ordinal
    )
    row_position = coalesce(ordinal, lit(2**63 - 1))
    bucketed_df = rows.withColumns(
        {
            "_value": value,
            "_place": sort_key,
            "_block": shiftright(row_position, _ROW_BLOCK_BITS),
        }
    )
    should_prune = wanted is not None and not live and not is_small(rows)
    cutoff_aggs = (
        [F.max(when(wanted, row_position)).alias("_end")] if should_prune else []
    )

    if groups and not live:
        group_stats = rows.groupBy(*map(named, groups)).agg(
            count("*").alias("_size"), *cutoff_aggs
        )
        if should_prune:
            group_stats = stage_for_size_stats(group_stats.filter("_end IS NOT NULL"))
            bucketed_df = _prune_trailing_rows(
                bucketed_df, row_position, group_stats, groups
            )
        # Don't split small groups, or there would be nearly as many summaries as rows.
        large_groups = stage_for_size_stats(
            group_stats.filter(f"_size > {SORT_ROWS}").drop("_end")
        )
        bucketed_df = join_lookup(
            bucketed_df, large_groups, groups, null_safe=True, row_id=order_by
        )
        bucketed_df = bucketed_df.withColumn(
            "_block", expr("IF(_size IS NULL, NULL, _block)")
        )

    scan = _PrefixScan(accumulator, groups, live)
    summaries = scan.summarise(bucketed_df, *cutoff_aggs)
    if should_prune and not groups:
        bucketed_df = _prune_trailing_rows(
            bucketed_df, row_position, summaries, ["_block"]
        )
    result_df = scan.accumulate(
        bucketed_df, summaries.drop("_end"), POSITION_BITS - _ROW_BLOCK_BITS
    )
    result_df = result_df if wanted is None else result_df.filter(wanted)
    return result_df.withColumn(name, named("_value")).drop(
        "_size", "_value", "_place", "_block"
    )


def _prune_trailing_rows(
    rows: DataFrame, row_position: Column, cutoffs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep only rows up to their key's ``_end`` position, if ``cutoffs`` can be broadcast."""
    if not is_small(cutoffs):
        return rows
    joined_df = join_lookup(
        rows, cutoffs.select(*map(named, keys), "_end"), keys, "inner", null_safe=True
    )
    return joined_df.filter(row_position <= named("_end")).drop("_end")


@dataclass(frozen=True)
class _PrefixScan:
    """Prefix scan of ``_value``, ordered by ``_place``, over rows bucketed by ``_block``."""

    accumulator: Accumulator
    groups: Sequence[str]
    live: bool

    def summarise(self, rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return one row per block, with its aggregated ``_value`` and any extra aggregates."""
        sort_key = when(named("_value").isNotNull(), named("_place"))
        summaries = (
            rows.filter("_block IS NOT NULL")
            .groupBy(*map(named, self.groups), "_block")
            .agg(
                self.accumulator.of_block(named("_value"), sort_key).alias("_value"),
                *extra_aggs,
            )
        )
        return summaries if self.live else stage_for_size_stats(summaries)

    def accumulate(
        self,
        rows: DataFrame,
        summaries: DataFrame,
        bits: int,
        last_row: int = Window.currentRow,
    ) -> DataFrame:
        """Scan each block, seeded with the aggregate of all earlier blocks.

        ``bits`` is the bit width of the block IDs.
        """
        prefixes = self._before_each(
            summaries.withColumnRenamed("_block", "_place"), bits
        )
        seed_rows = prefixes.withColumnRenamed("_place", "_block").withColumn(
            "_opens", lit(True)
        )
        window = (
            Window.partitionBy(*map(named, self.groups), "_block")
            .orderBy(
                named("_opens").desc_nulls_last(), named("_place").asc_nulls_last()
            )
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        return (
            union_all([rows, seed_rows])
            .withColumn("_value", self.accumulator.along(named("_value")).over(window))
            .filter("_opens IS NULL")
            .drop("_opens")
        )

    def _before_each(self, summaries: DataFrame, bits: int) -> DataFrame:
        """Replace each summary's ``_value`` with the aggregate of earlier ones (exclusive scan).

        Recurses until the bit width of ``_place`` or the size check allows one window per group.
        """
        if bits <= _SUMMARY_BLOCK_BITS or fits_one_task(summaries):
            window = (
                Window.partitionBy(*map(named, self.groups))
                .orderBy("_place")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            prefix = self.accumulator.along(named("_value")).over(window)
            return summaries.withColumn("_value", prefix)
        bucketed_df = summaries.withColumn(
            "_block", shiftright("_place", _SUMMARY_BLOCK_BITS)
        )
        parent_level = self.summarise(bucketed_df), bits - _SUMMARY_BLOCK_BITS
        return self.accumulate(bucketed_df, *parent_level, last_row=-1).drop("_block")
