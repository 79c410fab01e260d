"""A token id store with per-document compression and random access.

Short documents compress poorly on their own, so all documents share one Zstandard dictionary,
trained on a sample of their serialized ids. A store is a directory of two Parquet datasets, written
through Spark's output committer:

``blocks``
    Batches of documents in ascending id order, about a megabyte each. ``frames`` concatenates one
    Zstandard frame of little-endian ids per document. ``doc_ids``, ``frame_offsets`` and
    ``token_offsets`` index the frames, and ``dictionary_sha256`` identifies their dictionary.
``manifest``
    A single row with the dictionary, the id width, and the starting token offset of each shard.
    It is written last, so its presence marks the store as complete.
"""

import hashlib
import math
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, exists, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm import arrays
from tablewright.llm.corpus import map_texts, rebatch_by_text_size, select_texts
from tablewright.llm.tokenizer import ENCODE_BYTES, Encoder, broadcast_encoder
from tablewright.session import add_package_to_worker_path

_BLOCK_SCHEMA = (
    "shard int, first_doc_id long, last_doc_id long, dictionary_sha256 string,"
    " doc_ids array<long>, token_offsets array<long>, frame_offsets array<long>, frames binary"
)
_MANIFEST_SCHEMA = (
    "dictionary binary, dictionary_sha256 string, tokenizer_sha256 string, id_bytes int,"
    " end_id int, shard_starts map<int, long>"
)

# Train the dictionary only on documents up to this size; longer ones gain little from it.
_SHORT_TEXT_BYTES = 8 << 10

# Blocks are large rows, so Parquet must check its buffer sizes after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class StoreOptions:
    """Options for writing a token store.

    Attributes:
        tokenizer_file: a ``tokenizers`` JSON file; see :func:`broadcast_encoder` for the default.
        end_id: the end-of-document token id appended to every document.
        dictionary_bytes: the maximum size of the shared dictionary.
        sample_docs: the maximum number of documents, sampled by hash, used to train the dictionary.
        level: the Zstandard compression level.
    """

    tokenizer_file: str | None = None
    end_id: int = 0
    dictionary_bytes: int = 64 << 10
    sample_docs: int = 2000
    level: int = 3


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a token store."""

    dictionary: bytes
    dictionary_sha256: str
    tokenizer_sha256: str
    id_bytes: int
    end_id: int
    shard_starts: dict[int, int]


def write_tokens(
    docs: DataFrame, path: str, options: StoreOptions = StoreOptions()
) -> Manifest:
    """Tokenize every text in full and write a new store at ``path``, failing if one exists.

    A null or empty text is stored as just the end id. Null ids sort first, and rows with the same
    id are ordered by text. Empty input produces an empty store. A text larger than the block size
    gets its own block, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    encoder = broadcast_encoder(spark, options.tokenizer_file)
    dictionary = _train_dictionary(texts, encoder, options)
    digest = hashlib.sha256(dictionary).hexdigest()
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def encode_blocks(batches: Batches) -> Batches:
        compressor = zstandard.ZstdCompressor(
            options.level,
            _load_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        total_tokens = 0
        for batch in rebatch_by_text_size(batches, ENCODE_BYTES):
            serialized, offsets = _serialise(
                encoder.value, batch["text"], options.end_id
            )
            frames, doc_ids = (
                list(map(compressor.compress, serialized)),
                batch["doc_id"].to_pylist(),
            )
            non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [
                None
            ]
            block = {
                "shard": TaskContext.get().partitionId(),
                "first_doc_id": non_null_ids[0],
                "last_doc_id": non_null_ids[-1],
                "dictionary_sha256": digest,
                "doc_ids": doc_ids,
                "token_offsets": total_tokens + offsets,
                "frame_offsets": arrays.sizes_to_offsets(list(map(len, frames))),
                "frames": b"".join(frames),
            }
            total_tokens += offsets[-1]
            yield pa.RecordBatch.from_pylist([block], schema)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    writer = sorted_texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA).write.options(
        **_WRITE_OPTIONS
    )
    writer.parquet(f"{path}/blocks", mode="errorifexists")

    manifest = Manifest(
        dictionary=dictionary,
        dictionary_sha256=digest,
        tokenizer_sha256=hashlib.sha256(encoder.value.definition.encode()).hexdigest(),
        id_bytes=encoder.value.id_type.itemsize,
        end_id=options.end_id,
        shard_starts=_compute_shard_starts(_read_blocks(spark, path)),
    )
    manifest_table = pa.Table.from_pylist(
        [asdict(manifest)], to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    )
    spark.createDataFrame(manifest_table).write.parquet(
        f"{path}/manifest", mode="errorifexists"
    )
    return manifest


def read_tokens(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` is an array, or a buffer of little-endian 32-bit integers if ``as_bytes`` is set. If
    ``doc_ids`` is given, only those documents' frames are decompressed. Reading fails if a block's
    dictionary hash does not match the dictionary in the manifest.
    """
    add_package_to_worker_path(spark)
    manifest = Manifest(
        **spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .first()
        .asDict()
    )
    blocks = _read_blocks(spark, path)
    requested_ids = None if doc_ids is None else set(doc_ids)
    if requested_ids is not None:
        first_id = col("first_doc_id")
        last_id = col("last_doc_id")
        sorted_ids = sorted(requested_ids) or [0]
        blocks = blocks.where((last_id >= sorted_ids[0]) & (first_id <= sorted_ids[-1]))
        blocks = blocks.where(
            exists(lit(sorted_ids), lambda doc_id: doc_id.between(first_id, last_id))
        )

    def decode_blocks(batches: Batches) -> Batches:
        digest = hashlib.sha256(manifest.dictionary).hexdigest()
        decompressor = zstandard.ZstdDecompressor(_load_dictionary(manifest.dictionary))
        for batch in batches:
            for row_idx in range(len(batch)):
                (block,) = batch.slice(row_idx, 1).to_pylist()
                if block["dictionary_sha256"] != digest:
                    raise ValueError(
                        f"A block of {path} was written with another dictionary"
                    )
                yield _decode_block(
                    block, manifest, decompressor, requested_ids, as_bytes
                )

    ids_type = "binary" if as_bytes else "array<int>"
    return blocks.mapInArrow(
        decode_blocks, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _decode_block(
    block: dict,
    manifest: Manifest,
    decompressor: zstandard.ZstdDecompressor,
    requested_ids: set[int] | None,
    as_bytes: bool,
) -> pa.RecordBatch:
    indices = [
        i
        for i, doc_id in enumerate(block["doc_ids"])
        if requested_ids is None or doc_id in requested_ids
    ]
    frame_offsets = block["frame_offsets"]
    token_offsets = np.array(block["token_offsets"])
    frames = (block["frames"][frame_offsets[i] : frame_offsets[i + 1]] for i in indices)
    serialized = b"".join(map(decompressor.decompress, frames))
    ids = np.frombuffer(serialized, f"<u{manifest.id_bytes}").astype("<i4")
    offsets = arrays.sizes_to_offsets(np.diff(token_offsets)[indices])
    packed = (
        arrays.binary_array(ids, 4 * offsets)
        if as_bytes
        else arrays.list_array(ids, offsets)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array([block["doc_ids"][i] for i in indices], pa.int64()),
            "start": manifest.shard_starts[block["shard"]] + token_offsets[indices],
            "n_tokens": np.diff(offsets),
            "ids": packed,
        }
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _compute_shard_starts(blocks: DataFrame) -> dict[int, int]:
    """Compute each shard's starting token offset, collecting only one count per output file."""
    totals = dict(
        blocks.groupBy("shard").agg(F.max(element_at("token_offsets", -1))).collect()
    )
    shards = sorted(totals)
    return dict(zip(shards, accumulate(map(totals.get, shards), initial=0)))


def _serialise(
    encoder: Encoder, texts: pa.Array, end_id: int
) -> tuple[list[bytes], np.ndarray]:
    """Return each text's token ids plus ``end_id`` as bytes, along with the token offsets."""
    ids, offsets = encoder.encode(texts)
    ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
        len(offsets)
    )
    return [
        ids[start:end].tobytes() for start, end in pairwise(offsets.tolist())
    ], offsets


def _train_dictionary(
    texts: DataFrame, encoder: Broadcast, options: StoreOptions
) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few."""
    n_buckets = max(1, math.ceil(texts.count() / options.sample_docs))
    is_sampled = pmod(xxhash64("doc_id"), lit(n_buckets)) == 0
    sampled_texts = texts.where(is_sampled & (length("text") <= _SHORT_TEXT_BYTES))
    ids = map_texts(
        lambda batch: _serialise(encoder.value, batch, options.end_id)[:1], "ids binary"
    )
    serialized = sampled_texts.limit(options.sample_docs).select(ids["ids"]).toArrow()
    samples = sorted(serialized.column(0).to_pylist())
    try:
        return zstandard.train_dictionary(
            options.dictionary_bytes, samples, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[: options.dictionary_bytes]


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(bytes(dictionary))
