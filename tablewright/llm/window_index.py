"""A prefix-filtered index of the word windows of benchmark items.

A window is a set of positional word shingles. A span of text *contains* the window if it matches
the required fraction of those shingles at the same positions. A span that may miss at most k
shingles must therefore match one of the window's k + 1 rarest: its *prefix* (Chaudhuri, Ganti and
Kaushik, ICDE 2006). Only prefixes are indexed. For full containment that is one shingle per window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm import arrays
from tablewright.llm.words import ALPHANUMERIC, Words, shingle_hashes

_CANDIDATE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class OverlapOptions:
    """Options for matching benchmark items and flagging contaminated documents.

    Attributes:
        window_words: number of words per window. A shorter item forms a single window.
        shingle_words: number of words per shingle.
        containment: fraction of a window's shingles that must match by position; 1 means verbatim.
        contaminated_share: minimum fraction of matched words for a document to be contaminated.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    contaminated_share: float = 0.05

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Word counts must be positive and the containment in (0, 1]"
            )


class FixedLengthWindows:
    """Deduplicated windows of a single length, each mapped to the items that contain it."""

    def __init__(self, windows: np.ndarray, items: np.ndarray, options: OverlapOptions):
        self.words, window_ids = np.unique(windows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([window_ids, items], axis=1), axis=0)
        self.items = pairs[:, 1]
        self.item_offsets = arrays.sizes_to_offsets(np.bincount(pairs[:, 0]))
        self.length = windows.shape[1]
        self.width = min(options.shingle_words, self.length)
        self.shingles = self.length - self.width + 1
        self.required = math.ceil(round(options.containment * self.shingles, 9))

    def index_prefixes(self, shingles: pd.Index, frequencies: np.ndarray) -> None:
        """Build an inverted index from each prefix shingle to its windows and positions in them."""
        hashes = shingle_hashes(self.words, self.width)
        shingle_ids = shingles.get_indexer(hashes.ravel()).reshape(hashes.shape)
        prefix_length = self.shingles - self.required + 1
        positions = np.argsort(frequencies[shingle_ids], axis=1, kind="stable")[
            :, :prefix_length
        ]
        prefix_shingle_ids = np.take_along_axis(shingle_ids, positions, axis=1).ravel()
        order = np.argsort(prefix_shingle_ids, kind="stable")
        self._windows, self._places = order // prefix_length, positions.ravel()[order]
        self._tokens = prefix_shingle_ids[order]

    def occurrences(
        self,
        word_ids: np.ndarray,
        texts: np.ndarray,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join shingles to the prefix index and yield the start positions and ids of matching windows.

        ``texts`` holds the offsets of the texts in ``word_ids``.
        """
        first_entries = np.searchsorted(self._tokens, shingle_ids)
        counts = np.searchsorted(self._tokens, shingle_ids, "right") - first_entries
        for batch in arrays.chunk_slices(
            arrays.sizes_to_offsets(counts), _CANDIDATE_BATCH_SIZE
        ):
            entries = arrays.concat_ranges(first_entries[batch], counts[batch])
            hit_positions = np.repeat(positions[batch], counts[batch])
            # Derive the window start from the shingle's offset; the window must fit within the text.
            starts = hit_positions - self._places[entries]
            next_text = np.searchsorted(texts, hit_positions, "right")
            in_bounds = (starts >= texts[next_text - 1]) & (
                starts + self.length <= texts[next_text]
            )
            starts = starts[in_bounds]
            window_ids = self._windows[entries[in_bounds]]

            word_matches = (
                word_ids[starts[:, None] + np.arange(self.length)]
                == self.words[window_ids]
            )
            shingle_matches = np.all(
                [word_matches[:, i : i + self.shingles] for i in range(self.width)], 0
            )
            is_contained = shingle_matches.sum(axis=1) >= self.required
            yield starts[is_contained], window_ids[is_contained]


class WindowIndex:
    """An index of the windows in a bounded block of items, with dictionary-encoded words."""

    def __init__(self, texts: pa.Array, options: OverlapOptions):
        words = Words(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        word_counts = np.diff(words.offsets)
        window_lengths = np.minimum(word_counts, options.window_words)
        self._groups: list[FixedLengthWindows] = []
        for length in np.unique(window_lengths[window_lengths > 0]):
            items = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[items] - length + 1
            starts = arrays.concat_ranges(words.offsets[items], window_counts)
            windows = word_ids[starts[:, None] + np.arange(length)]
            self._groups.append(
                FixedLengthWindows(windows, np.repeat(items, window_counts), options)
            )
        hashes = [
            shingle_hashes(group.words, group.width).ravel() for group in self._groups
        ]
        all_hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        unique_hashes, self._own_frequencies = np.unique(all_hashes, return_counts=True)
        self.shingles = pd.Index(unique_hashes)

    def count_shingles(self, texts: pa.Array) -> np.ndarray:
        """Count the occurrences of each indexed shingle in ``texts``."""
        counts = np.zeros(len(self.shingles), np.int64)
        for _, shingle_ids in self._known_shingles(*self._numbered(texts)).values():
            counts += np.bincount(shingle_ids, minlength=len(counts))
        return counts

    def order_by_rarity(self, corpus_frequencies: np.ndarray) -> None:
        """Index each window's rarest shingles. Ties go to the shingle found in fewer windows."""
        tie_break = self._own_frequencies / (self._own_frequencies + 1)
        for group in self._groups:
            group.index_prefixes(self.shingles, corpus_frequencies + tie_break)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[set[int]]]:
        """Return the word count, matched word positions and matched items for each text."""
        word_ids, offsets = self._numbered(texts)
        shingles_by_width = self._known_shingles(word_ids, offsets)
        is_hit = np.zeros(len(word_ids), bool)
        items = [set() for _ in range(len(texts))]
        for group in self._groups:
            for starts, window_ids in group.occurrences(
                word_ids, offsets, *shingles_by_width[group.width]
            ):
                is_hit[starts[:, None] + np.arange(group.length)] = True
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                for text_index, window_id in set(
                    zip(text_indices.tolist(), window_ids.tolist())
                ):
                    low, high = group.item_offsets[window_id : window_id + 2]
                    items[text_index].update(group.items[low:high].tolist())
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets)
        hits -= offsets[arrays.offsets_to_row_indices(hit_offsets)]
        return (
            np.diff(offsets),
            arrays.list_array(hits.astype(np.int32), hit_offsets),
            items,
        )

    def _numbered(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids (-1 if out of vocabulary) and the texts' offsets into them."""
        words = Words(texts, ALPHANUMERIC)
        word_ids = pc.index_in(words.strings(), self._vocabulary).fill_null(-1)
        return word_ids.to_numpy(), words.offsets

    def _known_shingles(
        self, word_ids: np.ndarray, texts: np.ndarray
    ) -> dict[int, tuple]:
        """Return the positions and ids of indexed shingles found in the texts, keyed by width."""
        shingles_by_width = {}
        for width in {group.width for group in self._groups}:
            positions = np.flatnonzero(
                word_ids[: max(len(word_ids) - width + 1, 0)] >= 0
            )
            for offset in range(1, width):
                positions = positions[word_ids[positions + offset] >= 0]
            hashes = shingle_hashes(
                word_ids[positions[:, None] + np.arange(width)], width
            )
            shingle_ids = self.shingles.get_indexer(hashes.ravel())
            positions = positions[shingle_ids >= 0]
            shingle_ids = shingle_ids[shingle_ids >= 0]
            in_bounds = (
                positions + width <= texts[np.searchsorted(texts, positions, "right")]
            )
            shingles_by_width[width] = positions[in_bounds], shingle_ids[in_bounds]
        return shingles_by_width
