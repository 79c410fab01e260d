"""Vectorised word tokenisation and hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa

from tablewright.llm import arrays
from tablewright.llm.arrays import GOLDEN_RATIO_64, LOW_BYTE_MASKS, mix64

# Lookup tables marking the bytes that belong to a word. Both include all non-ASCII characters.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class Words:
    """The words in a batch of UTF-8 texts, with ASCII letters lowercased.

    Attributes:
        starts, ends: the byte offsets of all words in the concatenated texts.
        offsets: text ``i`` has the words from ``offsets[i]`` up to ``offsets[i + 1]``.
        text_offsets: the byte offset of each text.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE):
        data, self.text_offsets = arrays.flat_bytes(texts)
        self._bytes = data.tobytes().lower() + bytes(8)
        is_word_byte = np.frombuffer(self._bytes.translate(word_bytes), bool, len(data))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def strings(self) -> pa.Array:
        """Return all words as a binary array."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self._bytes)
        )
        words_and_gaps = arrays.binary_array(
            np.frombuffer(self._bytes, np.uint8), boundaries
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.view(np.uint64) * GOLDEN_RATIO_64

        long_word_indices = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_word_indices] - 1) // 8
        indices = np.repeat(long_word_indices, extra_chunk_counts)
        offsets = 8 * arrays.concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[indices] + offsets]
            & LOW_BYTE_MASKS[np.minimum(sizes[indices] - offsets, 8)]
        )
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_word_indices] += np.add.reduceat(
            chunks, arrays.sizes_to_offsets(extra_chunk_counts)[:-1]
        )
        return hashes


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` integers along the last axis."""
    words = words.astype(np.uint64, copy=False)
    num_shingles = max(words.shape[-1] - width + 1, 0)
    hashes = words[..., :num_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + words[..., offset : offset + num_shingles]
    return mix64(hashes)
