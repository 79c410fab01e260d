"""Helpers to read a corpus, apply vectorized functions to its texts, and filter documents by id."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.llm.arrays import flat_bytes, chunk_slices
from tablewright.operators.sizing import repartition_small_input
from tablewright.session import add_package_to_worker_path

# Bytes of text that a task processes per chunk. A single longer text is processed whole.
PORTION_BYTES = 1 << 20

# Maximum number of ids to broadcast. This many take under 100 MB per executor.
BROADCAST_IDS = 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as bigint and ``text`` as non-null binary, repartitioning small inputs."""
    _configure_arrow_batch_size(docs.sparkSession)
    columns = (
        col("doc_id").cast("long").alias("doc_id"),
        to_utf8_bytes("text").alias("text"),
        *extra_cols,
    )
    return repartition_small_input(docs.select(*columns), "doc_id")


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def map_texts(
    func: Callable[[pa.Array], Sequence],
    fields: str,
    text: Column | str = "text",
    chunk_bytes: int = PORTION_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF and return a struct column with the given DDL ``fields``.

    ``func`` takes a chunk of texts as bytes and returns one array per field. It must process each
    text independently.
    """
    _configure_arrow_batch_size(SparkSession.active())
    result_type = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(result_type))

    def to_struct_array(columns: Sequence) -> pa.Array:
        field_arrays = [
            pa.array(values, field.type) for values, field in zip(columns, arrow_fields)
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=arrow_fields)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_slices(flat_bytes(texts)[1], chunk_bytes)
        return pa.concat_arrays(
            [to_struct_array(func(texts[chunk])) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, result_type)(to_utf8_bytes(text))


def flatten_result(texts: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and expand the ``result`` struct into top-level columns."""
    return texts.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(flat_bytes(batch["text"])[1], chunk_bytes):
            yield batch[chunk]


def semi_join_ids(
    rows: DataFrame, ids: DataFrame, on: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the rows whose join key is in the materialized table ``ids``.

    The rows are shuffled only if ``ids`` is too large to broadcast.
    """
    return _join_ids(rows, ids, on, "left_semi")


def anti_join_ids(
    rows: DataFrame, ids: DataFrame, on: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the rows whose join key is not in ``ids``, the complement of :func:`semi_join_ids`."""
    return _join_ids(rows, ids, on, "left_anti")


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the user has set it, since batches are allocated off-heap."""
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * PORTION_BYTES)


def _join_ids(
    rows: DataFrame, ids: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to ``ids``, qualifying the right-side keys to avoid ambiguous column references."""
    keys_df = ids.select([col(name).alias(f"listed_{name}") for name in on])
    join_condition = [col(name) == keys_df[f"listed_{name}"] for name in on]
    can_broadcast = keys_df.count() <= BROADCAST_IDS
    return rows.join(
        broadcast(keys_df) if can_broadcast else keys_df, join_condition, how
    )
