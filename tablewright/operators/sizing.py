"""Size checks used to choose between a direct and a fully distributed plan.

The checks compare the total stored size of a DataFrame's inputs with the session's
``spark.sql.autoBroadcastJoinThreshold``, without triggering a job. Unknown sizes count as large,
as does every size when the threshold is -1.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import named
from tablewright.sources.scratch import stage

# Size limit for a single-task sort, as a fraction of the broadcast threshold.
_ONE_TASK_SHARE = 0.3

# Spark's minimum file split is 4 MB, which is a lot of text for one task to parse.
_SMALLEST_SPLIT_BYTES = 4 << 20
_SPREAD_TASK_BYTES = 128 << 10

# Target stored bytes per task for a large join or aggregation. In-memory size is about 20x this.
TASK_BYTES = 8 << 20
_MAX_TASKS = 1 << 15
_UNKNOWN_BYTES = 2**63 - 1


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the leaf relations in the DataFrame's logical plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small enough to broadcast."""
    return get_input_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the input is so small that a single task is cheaper than distributing it."""
    return get_input_bytes(rows) <= _ONE_TASK_SHARE * get_broadcast_threshold(
        rows.sparkSession
    )


def stage_for_size_stats(summary: DataFrame) -> DataFrame:
    """Stage an aggregate of a large table, so that later steps are planned using its actual size.

    Spark estimates an aggregate to be about as large as its input, so it would otherwise shuffle
    a whole table to join it to a hundred group totals.
    """
    return summary if is_small(summary) else stage(summary)


def estimate_task_count(rows: DataFrame, growth_factor: int = 1) -> int:
    """Return the session's shuffle partition count, increased if partitions would be too large.

    ``growth_factor`` is how much the operation expands the data. Falls back to the session
    setting if the input size is unknown.
    """
    size = get_input_bytes(rows)
    required_tasks = (
        1 + size * growth_factor // TASK_BYTES if size < _UNKNOWN_BYTES else 1
    )
    return max(
        get_shuffle_partitions(rows.sparkSession), min(required_tasks, _MAX_TASKS)
    )


def repartition_large_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a large input by ``keys`` before a high-cardinality aggregation.

    The partition count scales with the input size, keeping the number of groups per task bounded.
    """
    return (
        rows
        if is_small(rows)
        else rows.repartition(estimate_task_count(rows), *map(named, keys))
    )


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input that is too small to use all cores, before expensive per-row work.

    ``keys`` should uniquely identify rows; without them, round-robin partitioning is used.
    """
    size = get_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, size // _SPREAD_TASK_BYTES)
    scan_tasks = 1 + size // _SMALLEST_SPLIT_BYTES
    return (
        rows.repartition(tasks, *map(named, keys)) if tasks >= 2 * scan_tasks else rows
    )
