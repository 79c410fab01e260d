"""Compute Burrows-Wheeler transforms (BWT) of small shards and merge them by interleave refinement.

The merge follows Holt and McMillan (Bioinformatics 2014). After pass ``h``, the rows of all shards
are interleaved by their first ``h`` symbols. The pass in which a block boundary appears gives the
longest common prefix (LCP) length at that position (Egidi and Manzini, SPIRE 2017). Each pass
visits only the blocks split by the previous pass, and suffixes are never re-sorted.

Symbols are integers of any width. Shards are treated as cyclic, so no sentinel is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablewright.llm.arrays import changes, sizes_to_offsets


class Shard(NamedTuple):
    """Start position and preceding symbol of each rotation, in sorted order."""

    positions: np.ndarray
    transform: np.ndarray


def transform_shard(symbols: np.ndarray) -> Shard:
    """Compute a shard's BWT by prefix doubling, re-sorting only the rotations that are still tied."""
    size = len(symbols)
    positions = np.argsort(symbols)
    keys = symbols[positions]
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied) and prefix_len < size:
        is_run_start = changes(keys)
        rank[positions[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        starts = positions[tied]
        keys = rank[starts] * size + rank.take(starts + prefix_len, mode="wrap")
        order = np.argsort(keys)
        positions[tied], keys = starts[order], keys[order]
        prefix_len *= 2
    return Shard(positions, symbols[positions - 1])


def merge_shards(shards: Sequence[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rotations of all shards by their first ``depth`` symbols.

    Return their positions in the concatenated shards, in merged order, and the LCP array: each
    rotation's common prefix length with its predecessor, capped at ``depth``.
    """
    offsets = sizes_to_offsets([len(shard.transform) for shard in shards])
    bwt = np.concatenate([shard.transform for shard in shards])
    # Build the last-to-first (LF) mapping from each row to the rotation starting one symbol earlier.
    first_to_last = [np.argsort(shard.transform, kind="stable") for shard in shards]
    first_to_last = np.concatenate(
        [rows + offset for rows, offset in zip(first_to_last, offsets)]
    )
    last_to_first = np.empty_like(first_to_last)
    last_to_first[first_to_last] = np.arange(len(first_to_last))

    # The first pass merges the shards' first columns. Each block is identified by its start index.
    first_column = bwt[first_to_last]
    rows = np.argsort(first_column, kind="stable")
    is_start = changes(first_column[rows])
    lcp = np.where(is_start, 0, depth)
    block = np.empty_like(rows)
    block[rows] = _run_starts(is_start)

    for prefix_len in range(1, depth):
        if not len(rows):
            break
        # Prepending the same symbol to rotations preserves their relative order.
        keys = np.sort(block[last_to_first[rows]] << 32 | np.arange(len(rows)))
        old_block, rows = keys >> 32, rows[keys & 0xFFFFFFFF]
        is_old_start = changes(old_block)
        is_start = is_old_start | changes(block[rows])
        rows = last_to_first[rows]
        block[rows] = new_block = (
            old_block + _run_starts(is_start) - _run_starts(is_old_start)
        )

        new_boundaries = np.flatnonzero(is_start & ~is_old_start)
        lcp[new_block[new_boundaries]] = prefix_len
        was_split = np.zeros(len(block), bool)
        was_split[old_block[new_boundaries]] = True
        rows = rows[was_split[old_block]]

    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(shards, offsets)]
    )
    return positions[np.argsort(block)], lcp


def _run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
