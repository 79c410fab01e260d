"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

The benchmark is partitioned into fixed-size blocks, which are processed a few at a time. One pass
over the corpus counts the frequencies of their shingles, and a second joins the corpus to the
broadcast prefixes and verifies candidates map-side. The join never shuffles the texts, so a passage
shared by many documents does not create a hot key.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    length,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import sizes_to_offsets
from tablewright.llm.corpus import (
    map_texts,
    rebatch_by_text_size,
    select_texts,
    to_utf8_bytes,
)
from tablewright.llm.window_index import OverlapOptions, WindowIndex
from tablewright.session import add_package_to_worker_path
from tablewright.sources.scratch import stage

# Bytes of benchmark text per block. Bounds how much is collected and broadcast at a time.
BLOCK_BYTES = 4 << 20

# Number of blocks counted or searched per corpus pass. Bounds worker memory.
BLOCKS_PER_PASS = 4

_FIELDS = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, options: OverlapOptions = OverlapOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and characters of other scripts, with A-Z lowercased. ``hit_words`` holds the zero-based
    positions of the words in any window match, and ``item_ids`` the matched items, sorted as strings.

    Null texts have no words. An item with a null id still matches but isn't listed, and duplicate
    item ids are listed once. Each row of ``docs`` is evaluated independently on its full text,
    regardless of its id. An empty benchmark matches nothing, an empty ``docs`` returns no rows, and
    other columns are ignored.
    """
    texts = select_texts(docs).withColumnRenamed("doc_id", "row")
    return (
        _annotate_contamination(texts, benchmark, options)
        .drop("text")
        .withColumnRenamed("row", "doc_id")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: OverlapOptions = OverlapOptions()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all input columns."""
    add_package_to_worker_path(docs.sparkSession)
    texts = docs.select(struct("*").alias("row"), to_utf8_bytes("text").alias("text"))
    return (
        _annotate_contamination(texts, benchmark, options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _annotate_contamination(
    texts: DataFrame, benchmark: DataFrame, options: OverlapOptions
) -> DataFrame:
    annotated_df = texts.withColumns({"hit_words": array(), "item_ids": array()})
    for pass_number, blocks in enumerate(
        batched(_partition_benchmark(benchmark), BLOCKS_PER_PASS)
    ):
        annotated_df = stage(annotated_df) if pass_number else annotated_df
        indexes = [
            WindowIndex(block["text"].combine_chunks(), options) for block in blocks
        ]
        for block, index, frequencies in zip(
            blocks, indexes, _corpus_frequencies(texts, indexes)
        ):
            index.order_by_rarity(frequencies)
            annotated_df = annotated_df.withColumn(
                "new", _search_index(index, block["item_id"])
            ).selectExpr(
                "row",
                "text",
                "new.n_words",
                "sort_array(array_union(hit_words, new.hit_words)) AS hit_words",
                "sort_array(array_union(item_ids, new.item_ids)) AS item_ids",
            )
    threshold = Fraction(options.contaminated_share).limit_denominator(10**6)
    min_scaled_hits = greatest(col("n_words") * threshold.numerator, lit(1))
    hit_count = size("hit_words").cast("long")
    return annotated_df.withColumn(
        "contaminated", hit_count * threshold.denominator >= min_scaled_hits
    )


def _partition_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Hash-partition the benchmark items into one or more deduplicated blocks."""
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    total_bytes = items.agg(F.sum(length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    for block_id in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("*"), lit(num_blocks)) == block_id
        ).distinct().toArrow()


def _search_index(index: WindowIndex, item_ids: pa.ChunkedArray) -> Column:
    index_bc = SparkSession.active().sparkContext.broadcast(
        (index, item_ids.to_pylist())
    )

    def search_chunk(chunk: pa.Array) -> list:
        local_index, ids = index_bc.value
        n_words, hits, matched_items = local_index.search(chunk)
        return [
            n_words,
            hits,
            [list({ids[item] for item in items} - {None}) for items in matched_items],
        ]

    return map_texts(search_chunk, _FIELDS)


def _corpus_frequencies(
    texts: DataFrame, indexes: list[WindowIndex]
) -> list[np.ndarray]:
    """Return the corpus frequency of each shingle, as one array per index."""
    indexes_bc = texts.sparkSession.sparkContext.broadcast(indexes)
    offsets = sizes_to_offsets([len(index.shingles) for index in indexes])

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(offsets[-1], np.int64)
        for batch in rebatch_by_text_size(batches):
            counts += np.concatenate(
                [index.count_shingles(batch["text"]) for index in indexes_bc.value]
            )
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    indexes_bc.unpersist()
    frequencies = np.zeros(offsets[-1], np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return np.split(frequencies, offsets[1:-1])
