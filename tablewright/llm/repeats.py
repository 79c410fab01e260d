"""Exact substring deduplication of a corpus using merged Burrows-Wheeler transform (BWT) indexes.

A single index over the whole corpus would need one shuffle per byte of the match length, so the
suffixes are first split into independent partitions:

1. Each window of ``min_bytes`` has an *anchor* (minimizer), its substring with the smallest hash.
   Identical windows have identical anchors. Adjacent windows that share an anchor form a *chunk*.
2. Windows whose anchor occurs only once are pruned. Identical chunks are deduplicated and shuffled
   once, with a weight. Consecutive ones, as in separator lines or padding, are combined map-side.
3. Chunks are partitioned by anchor. Each task builds a BWT per shard, merges them, and derives the
   repeated intervals from the longest common prefixes (LCP). An index symbol is eight bytes,
   aligned to the anchor; the few bytes of a window outside its whole symbols are compared last.
4. Chunks of a skewed anchor, too many for one task, are repartitioned by longer anchors. The final
   anchor is the whole window, which has only one distinct chunk.

Repeated word passages are found the same way, by appending each text's word hashes to its bytes.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    length,
    lit,
    struct,
)
from xxhash import xxh3_64_intdigest

from tablewright.llm import arrays
from tablewright.llm.bwt import merge_shards, transform_shard
from tablewright.llm.corpus import (
    rebatch_by_text_size,
    select_texts,
    semi_join_ids,
    anti_join_ids,
)
from tablewright.llm.words import Words
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import stage, temporary_staging

# An anchor is skewed if it has more than this many chunks and they are not all identical.
CROWDED_PIECES = 512

_SHARDS = 8
_SYMBOL_BYTES = 8
_WORD_BYTES = 8
_INDEX_BYTES = 1 << 19
_WINDOWS_AT_ONCE = 1 << 16

# Key of a text: document id, a hash to distinguish rows sharing an id, and offset in the document.
_TEXT = ("doc", "twin", "origin")
_PIECE = ("anchor", "digest")
_SPANS = "array<struct<start: int, end: int>>"

Batches = Iterator[pa.RecordBatch]

# Serializes texts into the bytes to search and section offsets, with a fixed section count per text.
TextSerializer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id``, ``n_bytes``, ``removed`` and ``remainder``.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position, in the same text or another; no occurrence is kept. The ``removed`` spans are
    maximal and end-exclusive. They can split a multi-byte character, so ``remainder`` is binary.

    A long passage of short words can be shorter than ``min_bytes``. Setting ``passage_words``
    appends a ``passages`` column with the maximal spans, in word offsets, covered by repeats of
    that many words, ignoring whitespace and ASCII case. These do not affect what is removed. One
    search finds both if ``min_bytes`` is eight times ``passage_words``; otherwise two are needed.

    Nothing is removed from null or short texts. Each row is a separate text, even if its id is null
    or duplicated, so duplicate rows count as repeats. Chunks are compared by two 64-bit hashes.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    texts = select_texts(docs).selectExpr(
        "*", "coalesce(doc_id, 0) AS doc", "hash(text) AS twin"
    )
    long_texts = texts.where(length("text") >= min_bytes)
    schema = f"doc_id long, n_bytes long, removed {_SPANS}, remainder binary"
    passthrough_exprs = ["doc_id", "length(text)", "array()", "text"]
    if passage_words is None:
        spans = _stage_repeated_spans(long_texts, min_bytes, arrays.flat_bytes)
    else:
        window = passage_words * _WORD_BYTES
        spans = _stage_repeated_spans(
            texts, window, _serialize_with_word_hashes
        ).selectExpr("*", "spans AS passages")
        if window != min_bytes:
            byte_spans = _stage_repeated_spans(long_texts, min_bytes, arrays.flat_bytes)
            spans = stage(byte_spans.join(spans.drop("spans"), ["doc", "twin"], "full"))
        schema = f"{schema}, passages {_SPANS}"
        passthrough_exprs = [*passthrough_exprs, "array()"]

    matched_texts = semi_join_ids(texts, spans, ["doc"]).join(
        spans, ["doc", "twin"], "left"
    )
    deduplicated = matched_texts.drop("doc", "twin").mapInArrow(_remove_spans, schema)
    return deduplicated.union(
        anti_join_ids(texts, spans, ["doc"]).selectExpr(*passthrough_exprs)
    )


def _serialize_with_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Serialize each text followed by its word hashes, which start with a byte invalid in UTF-8."""
    words = Words(texts)
    hashes = (words.hashes() | np.uint64(0xFF)).view(np.uint8)
    sections = arrays.flat_bytes(texts), (hashes, words.offsets * _WORD_BYTES)
    combined = pa.concat_arrays([arrays.binary_array(*section) for section in sections])
    return arrays.flat_bytes(
        combined.take(np.arange(len(combined)).reshape(2, -1).T.ravel())
    )


def _stage_repeated_spans(
    texts: DataFrame, window: int, serialize: TextSerializer
) -> DataFrame:
    """Search whole texts for repeats, keeping only the resulting ``spans`` staged on disk."""
    full_texts = texts.selectExpr("doc", "twin", "0 AS origin", "1L AS weight", "text")
    anchor_sizes = sorted(
        {max(1, window * percent // 100) for percent in (32, 96, 100)}
    )
    with temporary_staging() as stage_result:
        return stage_result(
            _find_repeated_spans(full_texts, window, anchor_sizes, serialize).drop(
                "origin"
            )
        )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    serialize: TextSerializer = arrays.flat_bytes,
) -> DataFrame:
    """Return the possibly overlapping ``spans`` of repeated windows for each text that has any."""
    chunks = stage(_split_into_chunks(texts, window, anchor_sizes[0], serialize))
    anchors = chunks.groupBy("anchor").agg(
        expr("sum(weight) > 1 AS is_shared"),
        expr(
            f"count(*) > {CROWDED_PIECES} AND min(digest) < max(digest) AS is_crowded"
        ),
    )
    candidates = stage(
        join_lookup(
            chunks, anchors.where("is_shared").drop("is_shared"), "anchor", "inner"
        )
    )
    first_aggs = [
        F.first(name).alias(name) for name in candidates.drop(*_PIECE, "weight").columns
    ]
    distinct_chunks = stage(
        candidates.groupBy(*_PIECE).agg(F.sum("weight").alias("weight"), *first_aggs)
    )

    needs_repartition = col("is_crowded") & lit(len(anchor_sizes) > 1)
    repeats = _find_chunk_repeats(
        _fetch_chunk_bytes(texts, distinct_chunks.where(~needs_repartition), serialize),
        window,
    )
    if not distinct_chunks.where(needs_repartition).isEmpty():
        skewed_chunks = stage(
            _fetch_chunk_bytes(
                texts, distinct_chunks.where(needs_repartition), serialize
            )
        )
        spans = _find_repeated_spans(
            skewed_chunks.drop(*_PIECE, "indent"), window, anchor_sizes[1:]
        )
        repeats = repeats.union(
            skewed_chunks.join(spans, list(_TEXT)).select(*_PIECE, "spans")
        )

    text_spans_expr = "transform(spans, s -> (start + s.start AS start, start + s.end + stretch AS end))"
    return (
        join_lookup(
            candidates.select(*_TEXT, "start", "stretch", *_PIECE),
            stage(repeats),
            _PIECE,
            "inner",
        )
        .groupBy(*_TEXT)
        .agg(flatten(collect_set(expr(text_spans_expr))).alias("spans"))
    )


def _split_into_chunks(
    texts: DataFrame,
    window: int,
    anchor_size: int,
    serialize: TextSerializer = arrays.flat_bytes,
) -> DataFrame:
    """Split texts into chunks and return each chunk's position, anchor hash and content hash.

    ``indent`` is the left padding, in bytes, that aligns the anchor to a symbol boundary. Periodic
    text yields an identical chunk in every period. Only the first is emitted, and the last ends
    ``stretch`` bytes later.
    """

    def split_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            data, offsets = serialize(batch["text"])
            for start in range(0, len(data) - window + 1, _WINDOWS_AT_ONCE):
                view = data[start : start + _WINDOWS_AT_ONCE + window - 1]
                yield _chunk_slice(batch, view, offsets - start, window, anchor_size)

    return texts.mapInArrow(
        split_batches,
        "doc long, twin int, origin int, weight long,"
        " start int, size int, stretch int, indent int, anchor long, digest long",
    )


def _chunk_slice(
    texts: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    anchor_size: int,
) -> pa.RecordBatch:
    """Return the chunks in one slice of the text bytes. ``offsets`` are relative to the slice."""
    starts, sizes, anchors = _find_anchored_runs(data, offsets, window, anchor_size)
    offsets = _text_starts(texts, offsets)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    digests = _hash_spans(data, starts, starts + sizes)
    runs = arrays.run_offsets(arrays.changes(digests) | arrays.changes(text_idx))
    first_idx = runs[:-1]
    last_starts = starts[runs[1:] - 1]
    starts, anchors, text_idx = (
        starts[first_idx],
        anchors[first_idx],
        text_idx[first_idx],
    )
    return pa.record_batch(
        {name: texts[name].take(text_idx) for name in _TEXT}
        | {
            "weight": texts["weight"].to_numpy()[text_idx] * np.diff(runs),
            "start": (starts - offsets[text_idx]).astype(np.int32),
            "size": sizes[first_idx].astype(np.int32),
            "stretch": (last_starts - starts).astype(np.int32),
            "indent": ((starts - anchors) % _SYMBOL_BYTES).astype(np.int32),
            "anchor": _hash_spans(data, anchors, anchors + anchor_size),
            "digest": digests[first_idx],
        }
    )


def _text_starts(texts: pa.RecordBatch, section_offsets: np.ndarray) -> np.ndarray:
    return section_offsets[:-1].reshape(len(texts), -1)[:, 0]


def _find_anchored_runs(
    data: np.ndarray, boundaries: np.ndarray, window: int, anchor_size: int
) -> tuple:
    """Return each chunk's start, size and anchor position, skipping windows that cross a boundary."""
    hashes = _sliding_reduce(data.astype(np.uint32), anchor_size, _combine_hashes)
    rank_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_anchors = _sliding_reduce(
        rank_keys, window - anchor_size + 1, np.minimum
    ).astype(np.int32)
    for boundary in boundaries[(boundaries > 0) & (boundaries < len(data))].tolist():
        window_anchors[max(boundary - window + 1, 0) : boundary] = -1
    runs = arrays.run_offsets(arrays.changes(window_anchors))
    anchors = window_anchors[runs[:-1]]
    is_valid = anchors >= 0
    return runs[:-1][is_valid], np.diff(runs)[is_valid] + window - 1, anchors[is_valid]


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining spans of doubling length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
    combined = (left * multiplier + right) * multiplier
    return combined ^ (combined >> 15)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    hashes = [
        xxh3_64_intdigest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _fetch_chunk_bytes(
    texts: DataFrame, chunks: DataFrame, serialize: TextSerializer
) -> DataFrame:
    """Return each chunk with its bytes, keyed as a standalone text."""

    def extract_chunks(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            data, offsets = serialize(batch["text"])
            offsets = _text_starts(batch, offsets)
            requested = batch["wanted"].flatten()
            text_idx = batch["wanted"].value_parent_indices().to_numpy()
            starts = requested.field("start").to_numpy()
            sizes = requested.field("size").to_numpy()
            raw, byte_ranges = data.tobytes(), zip(
                (offsets[text_idx] + starts).tolist(), sizes.tolist()
            )
            yield pa.record_batch(
                {name: batch[name].take(text_idx) for name in ("doc", "twin")}
                | {"origin": batch["origin"].to_numpy()[text_idx] + starts}
                | {
                    name: requested.field(name)
                    for name in ("weight", "indent", *_PIECE)
                }
                | {
                    "text": pa.array(
                        [raw[start : start + size] for start, size in byte_ranges],
                        pa.binary(),
                    )
                }
            )

    requested = collect_list(
        struct("start", "size", "weight", "indent", *_PIECE)
    ).alias("wanted")
    return (
        semi_join_ids(texts.drop("weight"), chunks.select("doc").distinct(), ["doc"])
        .join(chunks.groupBy(*_TEXT).agg(requested), list(_TEXT))
        .mapInArrow(
            extract_chunks,
            "doc long, twin int, origin int, weight long,"
            " indent int, anchor long, digest long, text binary",
        )
    )


def _find_chunk_repeats(chunks: DataFrame, window: int) -> DataFrame:
    """Return the ``spans`` of repeated windows for each chunk that has any."""

    def search_index(batches: Batches) -> Batches:
        for batch, group_offsets in arrays.rebatch_by_group(batches, "anchor"):
            group_byte_offsets = arrays.flat_bytes(batch["text"])[1][group_offsets]
            for groups in arrays.chunk_slices(group_byte_offsets, _INDEX_BYTES):
                yield _find_batch_repeats(
                    batch[group_offsets[groups.start] : group_offsets[groups.stop]],
                    window,
                )

    # Set the partition count explicitly: similar chunks compress so well that shuffle size is a
    # poor estimate of the work.
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.select(*_PIECE, "weight", "indent", "text")
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_index, f"anchor long, digest long, spans {_SPANS}")
    )


def _find_batch_repeats(chunks: pa.RecordBatch, window: int) -> pa.RecordBatch:
    # Round-robin sharding separates similar chunks, so shards sort quickly and long matches are
    # resolved in the merge.
    shard_rows = [
        np.arange(shard, len(chunks), _SHARDS)
        for shard in range(min(_SHARDS, len(chunks)))
    ]
    chunks = chunks.take(np.concatenate(shard_rows))
    data, offsets = _pad_to_symbol_boundaries(chunks)
    core_symbols = max(window - _SYMBOL_BYTES + 1, 0) // _SYMBOL_BYTES
    interval_ids = _find_index_intervals(
        data, offsets[arrays.sizes_to_offsets(list(map(len, shard_rows)))], core_symbols
    )

    chunk_starts = offsets[:-1] + chunks["indent"].to_numpy()
    counts = np.diff(arrays.flat_bytes(chunks["text"])[1]) - window + 1
    starts = arrays.concat_ranges(chunk_starts, counts)
    chunk_idx = arrays.offsets_to_row_indices(arrays.sizes_to_offsets(counts))
    prefix_sizes = -starts % _SYMBOL_BYTES
    core_keys = (
        interval_ids[(starts + prefix_sizes) // _SYMBOL_BYTES] * _SYMBOL_BYTES
        + prefix_sizes
    )
    flank_keys = _encode_window_flanks(
        data, starts, prefix_sizes, window, core_symbols * _SYMBOL_BYTES
    )
    is_repeated = (
        _sum_weights_by_key(
            [core_keys, *flank_keys], chunks["weight"].to_numpy()[chunk_idx]
        )
        > 1
    )

    chunk_idx = chunk_idx[is_repeated]
    starts = starts[is_repeated]
    runs = arrays.run_offsets(
        arrays.changes(starts + chunk_idx - np.arange(len(starts)))
    )
    chunk_idx = chunk_idx[runs[:-1]]
    starts = starts[runs[:-1]] - chunk_starts[chunk_idx]
    span_offsets = np.searchsorted(chunk_idx, np.arange(len(chunks) + 1))
    spans = _build_span_lists(starts, starts + np.diff(runs) + window - 1, span_offsets)
    return (
        chunks.select(_PIECE)
        .append_column("spans", spans)
        .filter(np.diff(span_offsets) > 0)
    )


def _pad_to_symbol_boundaries(chunks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad each chunk to symbol boundaries and return the concatenated bytes and offsets."""
    padded = [
        bytes(left_pad)
        + text
        + bytes(2 * _SYMBOL_BYTES - (left_pad + len(text)) % _SYMBOL_BYTES)
        for left_pad, text in zip(
            chunks["indent"].to_pylist(), chunks["text"].to_pylist()
        )
    ]
    return np.frombuffer(b"".join(padded), np.uint8), arrays.sizes_to_offsets(
        list(map(len, padded))
    )


def _find_index_intervals(
    data: np.ndarray, shard_offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's interval id in the merged index, grouping by its first ``depth`` symbols."""
    shards = [
        transform_shard(data[start:end].view(np.uint64))
        for start, end in pairwise(shard_offsets)
    ]
    positions, lcp = merge_shards(shards, depth)
    interval_ids = np.empty(len(positions), np.int64)
    interval_ids[positions] = np.cumsum(lcp < depth)
    return interval_ids


def _encode_window_flanks(
    data: np.ndarray,
    starts: np.ndarray,
    prefix_sizes: np.ndarray,
    window: int,
    core_bytes: int,
) -> list:
    """Pack the bytes before and after each window's symbol-aligned core into integer keys."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefix_masks = arrays.LOW_BYTE_MASKS[prefix_sizes]
    flank_bytes = window - core_bytes
    first = (
        uint64_view[starts] & prefix_masks
        | uint64_view[starts + core_bytes] & ~prefix_masks
    )
    rest = (
        [uint64_view[starts + core_bytes + 8] & arrays.LOW_BYTE_MASKS[flank_bytes - 8]]
        if flank_bytes > 8
        else []
    )
    return [first & arrays.LOW_BYTE_MASKS[min(flank_bytes, 8)], *rest]


def _sum_weights_by_key(keys: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Return, for each row, the total weight of all rows with the same composite key."""
    group_ids = keys[0]
    for key in keys[1:]:
        group_ids = pd.factorize(group_ids * len(key) + pd.factorize(key)[0])[0]
    return np.bincount(group_ids, weights)[group_ids]


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        data, offsets = arrays.flat_bytes(batch["text"])
        spans = batch["spans"].flatten()
        # Leave a one-byte gap between texts so that spans from adjacent texts are not merged.
        padded_offsets = offsets + np.arange(len(offsets))
        text_idx = batch["spans"].value_parent_indices().to_numpy()
        starts, ends = (field.to_numpy() for field in spans.flatten())
        in_text = starts < np.diff(offsets)[text_idx]
        starts, ends = arrays.merge_spans(
            *((padded_offsets[text_idx] + pos)[in_text] for pos in (starts, ends))
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        text_idx = arrays.offsets_to_row_indices(span_offsets)
        remainder = np.delete(
            data, arrays.concat_ranges(starts - text_idx, ends - starts)
        )
        remainder_offsets = (
            offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets]
        )
        result = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": _build_span_lists(
                    starts - padded_offsets[text_idx],
                    ends - padded_offsets[text_idx],
                    span_offsets,
                ),
                "remainder": arrays.binary_array(remainder, remainder_offsets),
            }
        )
        if "passages" in batch.column_names:
            result = result.append_column(
                "passages", _merge_word_spans(batch["passages"], np.diff(offsets))
            )
        yield result


def _merge_word_spans(spans: pa.Array, text_sizes: np.ndarray) -> pa.Array:
    """Merge the spans in each text's word-hash section and convert them to word offsets.

    Part of a hash can match by chance, so spans are rounded inward to whole words.
    """
    text_idx = spans.value_parent_indices().to_numpy()
    starts, ends = (
        field.to_numpy() - text_sizes[text_idx] for field in spans.flatten().flatten()
    )
    in_hashes = starts >= 0
    starts, ends = arrays.merge_spans(
        *(((text_idx << 32) + pos)[in_hashes] for pos in (starts, ends))
    )
    span_offsets = np.searchsorted(starts >> 32, np.arange(len(spans) + 1))
    starts, ends = starts.astype(np.int32), ends.astype(np.int32)
    return _build_span_lists(
        -(-starts // _WORD_BYTES), ends // _WORD_BYTES, span_offsets
    )


def _build_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    fields = [starts.astype(np.int32), ends.astype(np.int32)]
    return arrays.list_array(
        pa.StructArray.from_arrays(fields, ["start", "end"]), offsets
    )
