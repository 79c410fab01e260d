"""File-backed streaming state whose cost per micro-batch doesn't grow with the stream's history.

State is never held on executors and never expires, so rows may arrive arbitrarily late.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright, zeroifnull

from tablewright.functions.columns import named, quoted
from tablewright.operators.joins import join_lookup
from tablewright.operators.reshape import union_all
from tablewright.sources.files import (
    LOAD_COLUMN,
    is_saved,
    load,
    partition_values,
    replace_partitions,
    save,
)
from tablewright.streaming.batches import create_empty_df

# Each row of the deduplication state is a bitmap of 64 keys. Ranges of 2**22 consecutive keys
# are assigned round-robin to 4,096 partitions.
_KEYS_PER_ROW_BITS = 6
_KEYS_PER_RUN_BITS = 22
_KEY_PARTITIONS = 4096


@dataclass(frozen=True)
class MergeTable:
    """A partitioned table into which each batch is merged exactly once.

    A batch reads and rewrites only the affected partitions. Merged rows are first staged in
    ``pending``, so a replayed batch completes the write from there instead of merging twice.
    """

    path: str
    partition: str
    pending: str

    def touched_by(self, updates_df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions affected by ``updates_df``."""
        spark = updates_df.sparkSession
        partitions = set(partition_values(spark, self.path, self.partition))
        if partitions:
            update_partitions_df = updates_df.select(
                named(self.partition).cast("string")
            ).distinct()
            partitions &= {value for (value,) in update_partitions_df.collect()}
        if not partitions:
            return create_empty_df(spark, updates_df.schema)
        reader = spark.read.schema(updates_df.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{self.partition}={value}" for value in partitions)
        )

    def add(
        self,
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> DataFrame:
        """Overwrite the affected partitions with ``merge`` applied to their rows and the updates.

        Returns the new contents of those partitions.
        """
        spark = updates_df.sparkSession
        pending_batch_ids = partition_values(spark, self.pending, LOAD_COLUMN)
        if pending_batch_ids != [str(batch_id)] or not is_saved(spark, self.pending):
            merged_df = merge(union_all([updates_df, self.touched_by(updates_df)]))
            save(
                merged_df.withColumn(LOAD_COLUMN, lit(batch_id)),
                self.pending,
                by=LOAD_COLUMN,
            )
        merged_df = load(spark, self.pending, updates_df.schema).drop(LOAD_COLUMN)
        replace_partitions(merged_df, self.path, self.partition)
        return merged_df


def deduplicate_batch(
    batch_df: DataFrame, key: str, out_dir: str, batch_id: int
) -> DataFrame:
    """Return the batch's distinct rows, excluding integer keys seen in earlier batches.

    Seen keys are stored as bitmaps in a state table under ``out_dir``, so earlier rows are never
    rescanned. Each bitmap also retains its value from before the batch that last updated it, so
    a replayed batch returns the same rows.
    """
    state_table = MergeTable(
        f"{out_dir}/seen/keys", "key_range", f"{out_dir}/seen/pending"
    )
    word_index = shiftright(named(key), _KEYS_PER_ROW_BITS)
    key_range = pmod(shiftright(named(key), _KEYS_PER_RUN_BITS), lit(_KEY_PARTITIONS))
    updates_df = batch_df.groupBy(
        key_range.alias("key_range"), word_index.alias("word")
    ).agg(
        bit_or(_key_bitmask(key)).alias("bits"),
        expr("0L AS earlier_bits"),
        expr(f"{batch_id}L AS batch_id"),
    )

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        return df.groupBy("key_range", "word").agg(
            bit_or("bits").alias("bits"),
            expr(f"bit_or(IF(batch_id < {batch_id}, bits, 0)) AS earlier_bits"),
            F.max("batch_id").alias("batch_id"),
        )

    bitmaps_df = state_table.add(updates_df, merge_bitmaps, batch_id).filter(
        f"batch_id = {batch_id}"
    )
    seen_df = bitmaps_df.filter("earlier_bits != 0").selectExpr(
        "word AS _word", "earlier_bits AS _seen"
    )
    joined_df = join_lookup(batch_df.withColumn("_word", word_index), seen_df, "_word")
    is_new = zeroifnull("_seen").bitwiseAND(_key_bitmask(key)) == 0
    return joined_df.filter(is_new).select(batch_df.columns).distinct()


def _key_bitmask(key: str) -> Column:
    return expr(f"shiftleft(1L, int({quoted(key)} & {2**_KEYS_PER_ROW_BITS - 1}))")
