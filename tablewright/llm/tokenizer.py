"""Tokenize texts with a ``tokenizers`` vocabulary, caching words to avoid re-encoding them.

A byte-level BPE tokenizer never merges across the start of a word, so texts are split into chunks
there. Only distinct chunks are passed to the library, and each worker caches the first 500,000.
The ids match those from encoding each text whole, which is the fallback for other tokenizer types.
"""

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tablewright.llm import arrays
from tablewright.llm.corpus import map_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODE_BYTES = 2 << 20

_REMEMBERED_CHUNKS = 500_000
_LONGEST_REMEMBERED = 32
_CHUNKS_PER_STRING = 512

_LETTER, _VISIBLE, _GAP, _STOP, _MAY_LEAD_SPACE = (1 << bit for bit in range(5))
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    | _VISIBLE * (byte > 32)
    | _GAP * (chr(byte) in " \n")
    | _STOP * (chr(byte) in ",.")
    # The second-to-last UTF-8 byte of every non-ASCII whitespace character.
    | _MAY_LEAD_SPACE * (byte in (0x80, 0x81, 0x9A, 0xC2))
    for byte in range(256)
)


class Encoder:
    """Encodes texts as token ids. ``definition`` is the content of a tokenizer's JSON file."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        return np.dtype("<u2" if len(self._token_sizes) <= 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as concatenated ids and their offsets, without adding special tokens."""
        texts = _replace_invalid_utf8(texts)
        if not self._splits_at_words:
            encodings = self._encode_batch(texts.cast(pa.string()).to_pylist())
            return self._ids(encodings), arrays.sizes_to_offsets(
                list(map(len, encodings))
            )
        data, offsets = arrays.flat_bytes(texts)
        split_points = _find_safe_split_points(data, offsets)
        chunks = arrays.binary_array(data, split_points).dictionary_encode()
        ids, id_offsets = arrays.flat_bytes(
            self._encode_chunks(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(self.id_type),
            id_offsets[np.searchsorted(split_points, offsets)] // self.id_type.itemsize,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode distinct chunks through the cache, returning one binary value of ids per chunk."""
        cache = self._memory
        # Arrow builds a hash table of the second argument on every call, so pass the cache first.
        match_indices = pc.index_in(cache["chunk"], chunks)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_chunks = chunks.take(miss_indices)
        new_entries = pa.record_batch(
            {"chunk": new_chunks, "ids": self._encode_joined(new_chunks)}
        )
        if free_slots := _REMEMBERED_CHUNKS - len(cache):
            cacheable = new_entries.filter(
                pc.less_equal(pc.binary_length(new_chunks), _LONGEST_REMEMBERED)
            )
            self._memory = pa.concat_batches([cache, cacheable[:free_slots]])

        order = np.empty(len(chunks), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(chunks))
        return pa.concat_arrays(
            [cache["ids"].filter(match_indices.is_valid()), new_entries["ids"]]
        ).take(order)

    def _encode_joined(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks, concatenating them where no token can span the boundary.

        This reduces the library's per-string overhead.
        """
        data, offsets = arrays.flat_bytes(chunks)
        needs_split = ~_mark_word_ends(data)[offsets]
        needs_split[::_CHUNKS_PER_STRING] = True
        strings = arrays.binary_array(data, offsets[needs_split]).cast(pa.string())
        ids = self._ids(self._encode_batch(strings.to_pylist()))
        # Tokens cover their chunk's bytes exactly, so cumulative sizes give each chunk's id range.
        id_offsets = np.searchsorted(
            arrays.sizes_to_offsets(self._token_sizes[ids]), offsets
        )
        return arrays.binary_array(ids, id_offsets * ids.itemsize)

    def _encode_batch(self, inputs: list[str]) -> list:
        return self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)

    def _ids(self, encodings: list) -> np.ndarray:
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> pa.RecordBatch:
        return pa.record_batch(
            dict.fromkeys(("chunk", "ids"), pa.array([], pa.binary()))
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Token lengths, indexed by id. A byte-level token has one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    @cached_property
    def _splits_at_words(self) -> bool:
        spec = json.loads(self.definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens_are_safe = all(
            set(token["content"]) <= set(string.ascii_letters + string.digits + "<|/_>")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
            and not any(
                map(
                    spec["model"].get,
                    ("continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and np.count_nonzero(self._token_sizes == 1) >= 256
            and added_tokens_are_safe
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an encoder so that executors do not need access to the tokenizer file.

    Defaults to ``byte_bpe_50k.json`` in the directory given by ``TOKENIZER_DIR``.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    return spark.sparkContext.broadcast(Encoder(path.read_text(encoding="utf-8")))


def token_count(encoder: Broadcast, text: Column | str = "text") -> Column:
    """Return the number of tokens in each text, or 0 if it is empty or null."""
    counts = map_texts(
        lambda texts: [np.diff(encoder.value.encode(texts)[1])],
        "n long",
        text,
        ENCODE_BYTES,
    )
    return counts["n"]


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and word ends."""
    is_split_point = _mark_word_ends(data)
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the interior offsets where a word ends.

    A word ends where whitespace follows non-whitespace, or a comma or period follows a letter.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    before_prev = byte_classes[:-2]
    prev = byte_classes[1:-1]
    current = byte_classes[2:]
    starts_whitespace = (
        (current & _GAP > 0)
        & (prev & _VISIBLE > 0)
        & (before_prev & _MAY_LEAD_SPACE == 0)
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[2:-1] = starts_whitespace | (current & _STOP > 0) & (prev & _LETTER > 0)
    return is_word_end


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with the Unicode replacement character."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])
