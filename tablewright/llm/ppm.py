"""Prediction by partial matching over bytes (Cleary and Witten, 1984), with static counts.

Each n-gram packs a symbol and its context into one integer, nine bits per symbol with the most
recent in the lowest bits. Masking off the high bits thus walks the context trie towards its root.
Escape probabilities use method D (Howard, 1993): each distinct symbol in a context contributes
half a count to the escape.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm import arrays

SYMBOL_BITS = 9
MAX_ORDER = 6

# Marks the end of a text and pads the context before its first byte.
BOUNDARY_SYMBOL = 256
ALPHABET_SIZE = 257

# Contexts that share their last two symbols form a branch of the trie, processed by one task.
BRANCH_ORDER = 2


class Counts(NamedTuple):
    """Sorted distinct keys and their counts."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def total(cls, keys: np.ndarray, values: np.ndarray) -> "Counts":
        """Sum the values by key."""
        sort_order = np.argsort(keys)
        offsets = arrays.run_offsets(arrays.changes(keys[sort_order]))
        return cls(
            keys[sort_order[offsets[:-1]]], arrays.row_sums(values[sort_order], offsets)
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count for each key, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), self.values.dtype)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


def symbol_mask(n_symbols: int) -> int:
    """Return the bitmask that selects the last ``n_symbols`` symbols of an n-gram."""
    return (1 << SYMBOL_BITS * n_symbols) - 1


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each byte (A-Z lowercased) and end of text, plus per-text offsets."""
    data, offsets = arrays.flat_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.int16)
    symbols = np.insert(lowercased, np.repeat(offsets, order), BOUNDARY_SYMBOL)
    ngrams = np.zeros(len(symbols) - order, np.int64)
    for position in range(order + 1):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[position : position + len(ngrams)]
    # Only the first boundary symbol after a text is predicted; the rest are padding.
    ends = offsets[1:] + order * np.arange(len(texts))
    padding = (ends[:, None] + np.arange(1, order)).ravel()
    return np.delete(ngrams, padding), offsets + np.arange(len(offsets))


def log10_probabilities(
    ngrams: np.ndarray, branch_counts: Counts, low_order_counts: Counts, order: int
) -> np.ndarray:
    """Return the log10 probability of each n-gram's last symbol given its context.

    ``branch_counts`` holds the full-order counts for the trie branches containing ``ngrams``.
    ``low_order_counts`` holds corpus-wide counts for contexts shorter than ``BRANCH_ORDER``.
    """
    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    higher_order = Counts(*np.zeros((2, 0), np.int64))
    for length in range(order, -1, -1):
        source = branch_counts if length >= BRANCH_ORDER else low_order_counts
        current_order = Counts.total(
            source.keys & symbol_mask(length + 1), source.values
        )
        pending_ngrams = ngrams[pending]
        mass, n_symbols = _aggregate_by_context(
            current_order.keys,
            current_order.values,
            pending_ngrams & symbol_mask(length + 1),
        )
        # PPM exclusion: an escape from the longer context rules out every symbol seen in it.
        excluded = current_order.of(higher_order.keys & symbol_mask(length + 1))
        escaped = pending_ngrams & symbol_mask(min(length + 1, order) + 1)
        excluded_mass, n_excluded = _aggregate_by_context(
            higher_order.keys, excluded, escaped
        )
        mass = mass - excluded_mass
        n_symbols = n_symbols - n_excluded

        count = current_order.of(pending_ngrams & symbol_mask(length + 1))
        weight = np.where(count > 0, count - 0.5, n_symbols / 2)
        has_symbols = n_symbols > 0
        log_probs[pending[has_symbols]] += np.log10(
            weight[has_symbols] / mass[has_symbols]
        )
        pending = pending[count == 0]
        higher_order = current_order
    log_probs[pending] -= np.log10(max(ALPHABET_SIZE - len(higher_order.keys), 1))
    return log_probs


def _aggregate_by_context(
    keys: np.ndarray, values: np.ndarray, ngrams: np.ndarray
) -> list[np.ndarray]:
    """For each n-gram, return the sum and count of the values whose keys share its context."""
    contexts = keys >> SYMBOL_BITS
    offsets = arrays.run_offsets(arrays.changes(contexts))
    totals = arrays.row_sums(values, offsets), np.diff(offsets)
    return [
        Counts(contexts[offsets[:-1]], total).of(ngrams >> SYMBOL_BITS)
        for total in totals
    ]
