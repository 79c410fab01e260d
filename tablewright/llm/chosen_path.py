"""NumPy kernels for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is represented by a signature of ``NUM_MINHASHES`` MinHash values. A tree node uses its own
hash to select a signature position, and routes each set to a child by the value at that position.
Two sets with Jaccard similarity ``J`` therefore share a path for ``d`` levels with a probability of
about ``J ** d``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from tablewright.llm import arrays
from tablewright.llm.words import Words, shingle_hashes

NUM_MINHASHES = 256

_MULTIPLIERS = (
    arrays.mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_PAIR_BATCH_SIZE = 1 << 14
_COLUMN_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class SimilarityOptions:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter text produces a single shingle.
        threshold: minimum Jaccard similarity for two shingle sets to match.
        recall: minimum probability of finding a pair at the threshold.
        leaf_size: maximum number of documents in a node that is compared exhaustively.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    leaf_size: int = 128

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError("Shingles need a word at least, and leaves two documents")
        if self._agreements[0] >= self._allowed_miss:
            raise ValueError(
                f"{NUM_MINHASHES} tokens can't reach this recall at so low a threshold"
            )

    @cached_property
    def depth(self) -> int:
        """Largest depth (clamped to 1-6) at which at least 30% of pairs at the threshold collide."""
        return max(
            [1, *(depth for depth in range(1, 7) if self.threshold**depth >= 0.3)]
        )

    @cached_property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall."""
        miss_probs = 1 - (np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES) ** self.depth
        return next(
            n
            for n in count(1)
            if self._agreements @ miss_probs**n <= self._allowed_miss
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values for a pair to be worth verifying."""
        return int(np.searchsorted(np.cumsum(self._agreements), self._allowed_miss))

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _allowed_miss(self) -> float:
        """False-negative budget per stage: half for the trees, half for the signature comparison."""
        return (1 - self.recall) / 2

    @cached_property
    def _agreements(self) -> np.ndarray:
        """Binomial distribution of the MinHash match count for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASHES, n) * p**n * q ** (NUM_MINHASHES - n)
                for n in range(NUM_MINHASHES + 1)
            ],
            float,
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with offsets."""
    words = Words(texts)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    starts = arrays.sizes_to_offsets(word_counts + padding)[:-1]
    shingles = shingle_hashes(padded_hashes, width)[
        arrays.concat_ranges(starts, shingle_counts)
    ]

    offsets = arrays.sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = arrays.changes(shingles)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return shingles[distinct_mask], arrays.sizes_to_offsets(
        arrays.row_sums(distinct_mask, offsets)
    )


def sketch(texts: pa.Array, width: int) -> list:
    """Return each text's shingle set size, set digest (in two halves) and MinHash signature."""
    shingles, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    hashes32 = shingles.astype(np.uint32)
    minhashes = [
        np.minimum.reduceat(hashes32 * multiplier, starts)
        for multiplier in _MULTIPLIERS
    ]
    signatures = np.zeros((len(texts), NUM_MINHASHES), np.uint16)
    signatures[sizes > 0] = np.transpose(minhashes).astype(np.uint16)
    digest_halves = [
        arrays.row_sums(hashes, offsets)
        for hashes in (shingles, arrays.mix64(shingles))
    ]
    return [
        sizes,
        *(half.view(np.int64) for half in digest_halves),
        [row.tobytes() for row in signatures],
    ]


def minhash_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode binary MinHash signatures into a matrix with one row per document."""
    return arrays.flat_bytes(signatures)[0].view(np.uint16).reshape(-1, NUM_MINHASHES)


def descend(signatures: np.ndarray, nodes: np.ndarray, levels: int) -> np.ndarray:
    """Return the nodes ``levels`` deeper. ``nodes`` has one row per document, or one shared row."""
    doc_indices = np.arange(len(signatures))[:, None]
    for _ in range(levels):
        nodes = arrays.mix64(
            nodes
            + arrays.GOLDEN_RATIO_64
            + signatures[doc_indices, nodes % NUM_MINHASHES]
        )
    return nodes


def root_nodes(options: SimilarityOptions) -> np.ndarray:
    """Return the root hashes of all trees as a single row."""
    return arrays.mix64(
        np.arange(1, options.trees + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    )[None]


def mark_candidates(
    signatures: np.ndarray,
    tree_ids: np.ndarray,
    leaf_offsets: np.ndarray,
    options: SimilarityOptions,
) -> np.ndarray:
    """Compare signatures pairwise within each leaf and return a mask of candidate documents.

    Pairs that share a full path in an earlier tree are skipped, since that tree handles them.
    """
    paths = descend(signatures, root_nodes(options), options.depth)
    rows = np.arange(len(signatures))
    pair_counts = np.repeat(leaf_offsets[1:], np.diff(leaf_offsets)) - rows - 1
    is_candidate = np.zeros(len(signatures), bool)
    for chunk in arrays.chunk_slices(
        arrays.sizes_to_offsets(pair_counts), _PAIR_BATCH_SIZE
    ):
        a = np.repeat(rows[chunk], pair_counts[chunk])
        b = arrays.concat_ranges(rows[chunk] + 1, pair_counts[chunk])
        is_earlier_tree = np.arange(options.trees) < tree_ids[a, None]
        is_new_pair = ~((paths[a] == paths[b]) & is_earlier_tree).any(axis=1)
        a, b = a[is_new_pair], b[is_new_pair]
        is_similar = (signatures[a] == signatures[b]).sum(
            axis=1
        ) >= options.least_agreement
        is_candidate[a[is_similar]] = is_candidate[b[is_similar]] = True
    return is_candidate


def find_component_representatives(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Link sets by exact Jaccard similarity and map each to its connected component's lowest index."""
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for block in _incidence_blocks(shingles, sizes):
        intersection += (block @ block.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    adjacency = (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    labels = np.arange(len(sizes))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _incidence_blocks(shingles: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield column blocks of the set-by-shingle incidence matrix, for shingles in two or more sets."""
    order = np.argsort(shingles)
    is_run_start = arrays.changes(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    column_offsets = arrays.run_offsets(is_run_start[is_shared])
    for start in range(0, len(column_offsets) - 1, _COLUMN_BATCH_SIZE):
        offsets = column_offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        block = np.zeros((len(sizes), len(offsets) - 1), np.float32)
        block[
            rows[offsets[0] : offsets[-1]], arrays.offsets_to_row_indices(offsets)
        ] = 1
        yield block
