"""Dense ranking and top-n selection with ties.

Ranks are computed on the distinct values and joined back, so neither a large group nor a heavily
skewed value is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number

from tablewright.functions.columns import named
from tablewright.operators.joins import join_lookup
from tablewright.operators.running import TOTAL, running
from tablewright.operators.sizing import fits_one_task, stage_for_size_stats


def dense_rank(
    rows: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    name: str = "rnk",
    live: bool = False,
) -> DataFrame:
    """Add each row's dense rank within its group, ordered by ``value`` descending, nulls last.

    With ``live``, nothing is staged and ranks are recomputed on every read, as views require.
    """
    ranks = rank_distinct_values(rows, value, groups, name, live)
    return join_lookup(rows, ranks, [*groups, value], null_safe=True)


def top_levels(
    rows: DataFrame, value: str, n: int, groups: Sequence[str] = (), name: str = "rnk"
) -> DataFrame:
    """Return the rows matching each group's top ``n`` distinct values, with their dense rank.

    Nulls rank last; filter them out first if they should not be ranked.
    """
    if n == 1:
        max_value = F.max(named(value)).alias(value)
        ranks = rows.groupBy(*map(named, groups)).agg(max_value, lit(1).alias(name))
    elif n <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, each task keeps only n values per group before the shuffle.
        ranks = _rank_in_window(
            _select_distinct_values(rows, value, groups), value, groups, name
        )
    else:
        ranks = rank_distinct_values(rows, value, groups, name)
    top_n = ranks.filter(named(name) <= n).withColumn(name, named(name).cast("long"))
    return join_lookup(
        rows, stage_for_size_stats(top_n), [*groups, value], "inner", null_safe=True
    )


def rank_distinct_values(
    rows: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    name: str = "rnk",
    live: bool = False,
) -> DataFrame:
    """Return each group's distinct values with their dense rank."""
    distinct_df = _select_distinct_values(rows, value, groups)
    distinct_df = distinct_df if live else stage_for_size_stats(distinct_df)
    if groups and fits_one_task(distinct_df):
        ranks = _rank_in_window(distinct_df, value, groups, name)
        return ranks.withColumn(name, named(name).cast("long"))
    ranks = running(
        distinct_df, TOTAL, lit(1), name, value, groups, descending=True, live=live
    )
    return ranks if live else stage_for_size_stats(ranks)


def _select_distinct_values(
    rows: DataFrame, value: str, groups: Sequence[str]
) -> DataFrame:
    return rows.select(*map(named, groups), named(value)).distinct()


def _rank_in_window(
    distinct_df: DataFrame, value: str, groups: Sequence[str], name: str
) -> DataFrame:
    window = Window.partitionBy(*map(named, groups)).orderBy(
        named(value).desc_nulls_last()
    )
    return distinct_df.withColumn(name, row_number().over(window))
