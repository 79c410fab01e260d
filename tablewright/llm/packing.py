"""Best-fit packing of documents into training sequences, under conflict constraints.

Only documents longer than a sequence are split (Ding et al., ICML 2024). To avoid skew, the pieces
are hash-partitioned into shards of a fixed target size rather than grouped by source or cluster.
Each shard is packed longest first: a piece goes to the fullest bin that has room and no conflict.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, posexplode, xxhash64

from tablewright.session import add_package_to_worker_path
from tablewright.sources.scratch import stage

_BIN_BITS = 24
_PLACEMENT_SCHEMA = (
    "doc_id long, source string, cluster string, piece long, token_start long, n_tokens long,"
    " bin_id long, bin_offset long"
)


@dataclass(frozen=True)
class PackingRules:
    """Bin packing constraints. A bin never holds two pieces from the same duplicate cluster.

    Attributes:
        capacity: maximum tokens per bin.
        max_sources: maximum distinct sources per bin, or None for no limit.
        sources_apart: pairs of sources that must not share a bin.
        shard_pieces: target number of pieces per shard, which bounds the work per task.
    """

    capacity: int = 2048
    max_sources: int | None = 4
    sources_apart: Sequence[tuple[str, str]] = ()
    shard_pieces: int = 8192

    def __post_init__(self):
        if min(self.capacity, 1 if self.max_sources is None else self.max_sources) < 1:
            raise ValueError("A bin must hold a token and a source at least")
        if not 0 < self.shard_pieces <= 1 << _BIN_BITS - 4:
            raise ValueError(f"shard_pieces must be from 1 to {1 << _BIN_BITS - 4}")


@dataclass(slots=True)
class _Bin:
    number: int
    residual: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Bins that are not yet full, indexed by residual capacity."""

    def __init__(self):
        self._by_residual: dict[int, dict[int, _Bin]] = defaultdict(dict)
        self._residuals = 0

    def add(self, bin_: _Bin) -> None:
        self._by_residual[bin_.residual][bin_.number] = bin_
        self._residuals |= 1 << bin_.residual

    def remove(self, bin_: _Bin) -> None:
        del self._by_residual[bin_.residual][bin_.number]
        if not self._by_residual[bin_.residual]:
            self._residuals ^= 1 << bin_.residual

    def with_room(self, size: int) -> Iterator[_Bin]:
        """Yield the bins that fit ``size``, fullest first, by scanning the bitmap of residuals."""
        while remaining_bits := self._residuals >> size:
            size += (remaining_bits & -remaining_bits).bit_length()
            yield from self._by_residual[size - 1].values()


def pack_documents(sizes: DataFrame, rules: PackingRules = PackingRules()) -> DataFrame:
    """Pack documents, given as ``doc_id``, ``n_tokens``, ``source`` and ``cluster``, into bins.

    Returns one row per ``piece`` of a document: its ``token_start`` and ``n_tokens`` within the
    document, its ``bin_id`` and ``bin_offset``, and the source and cluster as strings. Bin ids are
    not contiguous.

    A null cluster never conflicts, and a null source is treated like any other source. A document
    with a zero, null or negative token count gets one empty piece and no bin. Every row is packed,
    even with a null or duplicate id. Ties go to the smaller id and the least recently updated bin.
    Other columns are ignored, and empty input gives empty output.
    """
    add_package_to_worker_path(sizes.sparkSession)
    piece_starts = expr(f"sequence(0L, greatest(size - 1, 0), {rules.capacity}L)")
    pieces = stage(
        sizes.selectExpr(
            "bigint(doc_id) AS doc_id",
            "string(source) AS source",
            "string(cluster) AS cluster",
            "greatest(bigint(n_tokens), 0) AS size",
        )
        .select("*", posexplode(piece_starts).alias("piece", "token_start"))
        .selectExpr(
            "doc_id",
            "source",
            "cluster",
            "bigint(piece) AS piece",
            "token_start",
            f"least(size - token_start, {rules.capacity}) AS n_tokens",
        )
    )
    n_shards = max(1, math.ceil(pieces.count() / rules.shard_pieces))

    def pack_shard(rows: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "piece", "source", "cluster")
        ]
        rows = rows.sort_by([("n_tokens", "descending"), *tiebreakers])
        items = zip(
            *(rows[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
        )
        bin_ids, offsets = zip(
            *best_fit(items, rules, rows["shard"][0].as_py() << _BIN_BITS)
        )
        packed = rows.drop_columns("shard").append_column(
            "bin_id", pa.array(bin_ids, pa.int64())
        )
        return packed.append_column("bin_offset", pa.array(offsets, pa.int64()))

    sharded = pieces.withColumn("shard", pmod(xxhash64("*"), lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def best_fit(
    items: Iterable[tuple[int, Hashable, Hashable]],
    rules: PackingRules,
    first_bin_id: int = 0,
) -> Iterator[tuple[int | None, int | None]]:
    """Yield the bin id and offset for each (size, source, cluster) item, in input order."""
    source_positions, cluster_positions = {}, {}

    def get_bit(positions: dict, value: Hashable) -> int:
        return 1 << positions.setdefault(value, len(positions))

    source_conflicts = defaultdict(int)
    for left, right in rules.sources_apart:
        source_conflicts[left] |= get_bit(source_positions, right)
        source_conflicts[right] |= get_bit(source_positions, left)

    open_bins = _OpenBins()
    next_bin_id = first_bin_id
    max_sources = rules.max_sources or math.inf
    for size, source, cluster in items:
        if not size:
            yield None, None
            continue
        source_bit = get_bit(source_positions, source)
        conflict_mask = source_conflicts[source]
        cluster_bit = 0 if cluster is None else get_bit(cluster_positions, cluster)
        for bin_ in open_bins.with_room(size):
            conflicts = bin_.clusters & cluster_bit or bin_.sources & conflict_mask
            if not conflicts and (bin_.sources | source_bit).bit_count() <= max_sources:
                open_bins.remove(bin_)
                break
        else:
            bin_ = _Bin(next_bin_id, rules.capacity)
            next_bin_id = next_bin_id + 1
        yield bin_.number, rules.capacity - bin_.residual
        bin_.residual -= size
        bin_.sources |= source_bit
        bin_.clusters |= cluster_bit
        if bin_.residual:
            open_bins.add(bin_)
