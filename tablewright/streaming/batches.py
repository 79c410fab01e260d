"""Read tables as streams and write micro-batches with exactly-once semantics."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.operators.reshape import conform_to_schema
from tablewright.sources.definitions import Table
from tablewright.sources.files import exists, load, publish, save, table_path
from tablewright.sources.scratch import temporary_staging

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a failure.
_BATCH_BYTES_PER_CORE = 256 << 20

Transform = Callable[[DataFrame], DataFrame]


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table from ``data_dir`` with its declared schema, including all appended loads."""
    # The file source only accepts a single file via a glob, which also matches a directory.
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table_path(data_dir, table))
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        num_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
    return reader.parquet(f"{escaped_path[:-1]}[{escaped_path[-1]}]")


def work_off(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], object], out_dir: str
) -> None:
    """Process all available data. On restart, a failed batch is replayed with the same batch ID.

    Tables staged by a batch are deleted when that batch ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_staging():
            write_batch(batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_summary(
    stream: DataFrame,
    out_dir: str,
    name: str,
    aggregate: Transform,
    merge: Transform,
    finalize: Transform = lambda df: df,
) -> DataFrame:
    """Maintain a small running aggregate of the stream in the table ``name``, and return it.

    State alternates between two directories so a failed batch can be replayed safely.

    Args:
        aggregate: reduces a batch to partial aggregates.
        merge: combines partial aggregates across batches. It may add columns but not drop them.
        finalize: builds the report from the merged aggregates.
    """
    spark = stream.sparkSession
    path = f"{out_dir}/{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state_dir, next_state_dir = (
            f"{out_dir}/state/{i % 2}" for i in (batch_id - 1, batch_id)
        )
        summary_df = aggregate(batch_df)
        if batch_id > 0:
            summary_df = summary_df.unionByName(
                load(batch_df.sparkSession, prev_state_dir, summary_df.schema)
            )
        publish(finalize(save(merge(summary_df), next_state_dir)), path)

    work_off(stream, write_batch, out_dir)
    with temporary_staging():
        schema = finalize(
            merge(aggregate(create_empty_df(spark, stream.schema)))
        ).schema
    return read_stream_output(spark, path, schema)


def read_stream_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stream's output dataset, or return an empty DataFrame if it doesn't exist yet."""
    if exists(spark, path):
        return load(spark, path, schema).select(schema.names)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0), schema)
