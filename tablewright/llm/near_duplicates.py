"""Cluster near-duplicate documents with a Chosen Path set similarity join.

1. Documents with identical shingle sets are linked to the smallest id, their representative.
2. Independent trees split the representatives by MinHash tokens until each node is small enough.
3. Within each leaf, all pairs are filtered by token similarity, then verified on full shingle sets.
4. Nodes that are still oversized at maximum depth are grouped by pivot and resolved exactly.
5. The connected components of the verified edges form the clusters.

Full sets are compared in buckets (the ``cell`` column) of at most a few hundred documents. A bucket
emits at most one edge per member rather than all pairs, and only bucketed texts are shuffled.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    min_by,
    sort_array,
    when,
)

from tablewright.llm import arrays, chosen_path
from tablewright.llm.chosen_path import SimilarityOptions
from tablewright.llm.corpus import (
    PORTION_BYTES,
    map_texts,
    rebatch_by_text_size,
    select_texts,
    flatten_result,
    semi_join_ids,
    anti_join_ids,
)
from tablewright.operators.components import connected_components
from tablewright.operators.joins import Lookup, join_lookup, join_lookups
from tablewright.operators.reshape import union_all
from tablewright.sources.scratch import stage, temporary_staging

# Node sizes are counted at every third tree level and at maximum depth.
_LEVELS_PER_STEP = 3

# Skip pruning if comparing unmatched members with their whole pivot group takes at most this many
# buckets per block.
_CELLS_PER_BLOCK = 4

# Growth factor for the number of blocks sampled from each pivot group per pruning round.
_TRIAL_GROWTH = 8

_DIGEST = ("digest_low", "digest_high")
_SKETCH = "n_shingles long, digest_low long, digest_high long, tokens binary"

Batches = Iterator[pa.RecordBatch]


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, and A-Z is lowercased. ``component_id`` is the smallest
    id in the document's connected component, and the document with that id is marked ``kept``.
    Shingles are compared by 64-bit hashes.

    Null texts and texts without words match nothing. A row with a null id also matches nothing,
    has no component and is kept. Rows that share an id are treated as one document, which can
    match on any of its texts.
    """
    texts = select_texts(docs)
    sketch = map_texts(
        partial(chosen_path.sketch, width=similarity.shingle_words), _SKETCH
    )
    with temporary_staging() as stage_result:
        sketches = stage(flatten_result(texts, sketch))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        exact_duplicates = stage(_exact_duplicate_edges(valid_sketches))
        unique_sketches = anti_join_ids(
            valid_sketches, exact_duplicates, ("doc_id", *_DIGEST)
        )
        edges = [
            exact_duplicates.select("doc_id", "partner"),
            *_near_duplicate_edges(texts, unique_sketches, similarity),
        ]
        components = connected_components(union_all(edges)).withColumnRenamed(
            "node", "doc_id"
        )
        clustered = join_lookup(
            sketches.drop("tokens"), components, "doc_id", balanced=True
        )
        return stage_result(
            clustered.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(cluster_id, doc_id) AS component_id",
                "coalesce(cluster_id = doc_id, true) AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return the documents that :func:`cluster_near_duplicates` keeps, with all input columns."""
    return anti_join_ids(
        docs, cluster_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    digests = sketches.select("doc_id", *_DIGEST)
    canonical = digests.groupBy(*_DIGEST).agg(
        F.min("doc_id").alias("partner"), count("*").alias("n")
    )
    duplicates = join_lookup(
        digests, canonical.filter("n > 1").drop("n"), _DIGEST, "inner", row_id="doc_id"
    )
    return duplicates.filter("doc_id != partner")


def _near_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, similarity: SimilarityOptions
) -> list[DataFrame]:
    """Return edge DataFrames (``doc_id``, ``partner``) that connect all similar shingle sets."""
    leaves, oversized = _assign_tree_nodes(sketches, similarity)
    buckets = stage(_build_candidate_buckets(leaves, sketches, similarity))
    if oversized is None:
        return [
            _verify_candidates(buckets, _select_member_rows(texts, buckets), similarity)
        ]

    groups = _Blocks.deal(stage(_group_by_pivot(oversized)), similarity.leaf_size)
    candidate_texts = _select_member_rows(texts, union_all([buckets, groups.members]))
    texts = stage(
        candidate_texts.withColumn(
            "versions", count("*").over(Window.partitionBy("doc_id"))
        )
    )
    edges = stage(
        _verify_candidates(
            union_all([buckets, _build_pivot_buckets(groups)]), texts, similarity
        )
    )
    return [edges, *_link_unmatched_members(groups, edges, texts, similarity)]


def _assign_tree_nodes(
    sketches: DataFrame, similarity: SimilarityOptions
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each document to the first node within ``leaf_size`` on its path through each tree.

    Returns these leaf assignments and the members of nodes still oversized at maximum depth (None
    if there are none). A path depends only on the document's tokens, so node sizes at all levels
    are counted in one shuffle.
    """
    depths = [
        *range(_LEVELS_PER_STEP, similarity.depth, _LEVELS_PER_STEP),
        similarity.depth,
    ]
    node_cols = [f"node_{depth}" for depth in depths]

    def compute_paths(batches: Batches) -> Batches:
        trees = np.arange(similarity.trees, dtype=np.int32)
        for batch in batches:
            tokens = chosen_path.minhash_matrix(batch["tokens"])
            nodes = chosen_path.root_nodes(similarity)
            ids = np.repeat(batch["doc_id"].to_numpy(), len(trees))
            columns = {"doc_id": ids, "tree": np.tile(trees, len(batch))}
            for name, levels in zip(node_cols, np.diff([0, *depths])):
                nodes = chosen_path.descend(tokens, nodes, levels)
                columns[name] = nodes.ravel().view(np.int64)
            yield pa.record_batch(columns)

    schema = ", ".join(
        ["doc_id long, tree int", *(f"{name} long" for name in node_cols)]
    )
    paths = sketches.select("doc_id", "tokens").mapInArrow(compute_paths, schema)
    node_sizes = (
        paths.select(explode(array(*node_cols)).alias("node")).groupBy("node").count()
    )
    oversized_nodes = stage(node_sizes.filter(col("count") > similarity.leaf_size))
    lookups = [
        Lookup(oversized_nodes.toDF(name, f"size_of_{name}"), [name])
        for name in node_cols
    ]
    leaf_node = coalesce(
        *(when(isnull(f"size_of_{name}"), col(name)) for name in node_cols)
    )
    leaves = join_lookups(paths, lookups, row_id="doc_id").withColumn("node", leaf_node)
    leaves = leaves.filter("node IS NOT NULL")
    if oversized_nodes.isEmpty():
        return leaves, None
    deepest_nodes = paths.select("doc_id", col(node_cols[-1]).alias("node"))
    oversized_members = stage(
        join_lookup(
            deepest_nodes, oversized_nodes, "node", "left_semi", row_id="doc_id"
        )
    )
    return leaves, None if oversized_members.isEmpty() else oversized_members


def _select_member_rows(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct rows whose id is in ``members``, partitioned for a join on ``doc_id``."""
    return semi_join_ids(rows, members).repartition("doc_id").distinct()


def _build_candidate_buckets(
    leaves: DataFrame, sketches: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Build one bucket per distinct leaf, keeping members with tokens similar to another's."""

    def filter_candidates(batches: Batches) -> Batches:
        for batch, offsets in arrays.rebatch_by_group(batches, "cell"):
            tokens = chosen_path.minhash_matrix(batch["tokens"])
            tree = batch["tree"].to_numpy()
            is_candidate = chosen_path.mark_candidates(
                tokens, tree, offsets, similarity
            )
            yield batch.select(["cell", "doc_id"]).filter(is_candidate)

    members = stage(
        leaves.groupBy("node", "tree")
        .agg(sort_array(collect_set("doc_id")).alias("ids"))
        .filter("size(ids) > 1")
        .groupBy("ids")
        .agg(F.min("tree").alias("tree"), min_by("node", "tree").alias("cell"))
        .select("cell", "tree", explode("ids").alias("doc_id"))
    )
    return (
        members.join(
            _select_member_rows(sketches.select("doc_id", "tokens"), members), "doc_id"
        )
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(filter_candidates, "cell long, doc_id long")
        .withColumn("leads", lit(False))
    )


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Compare full shingle sets per bucket and link each member to its component's representative.

    The representative is the component's first row, with rows flagged ``leads`` sorted first.
    """

    def compute_edges(
        rows: pa.RecordBatch, bucket_offsets: np.ndarray
    ) -> pa.RecordBatch:
        width = similarity.shingle_words
        sets = [
            chosen_path.shingle_sets(chunk["text"], width)
            for chunk in rebatch_by_text_size([rows])
        ]
        shingles = np.concatenate([values for values, _ in sets])
        sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        offsets = arrays.sizes_to_offsets(sizes)
        roots = np.empty(len(rows), np.int64)
        for start, end in pairwise(bucket_offsets):
            bucket_sets = shingles[offsets[start] : offsets[end]], sizes[start:end]
            roots[start:end] = start + chosen_path.find_component_representatives(
                *bucket_sets, similarity.ratio
            )
        ids = rows["doc_id"].to_numpy()
        return pa.record_batch({"doc_id": ids, "partner": ids[roots]}).filter(
            ids != ids[roots]
        )

    def verify_batches(batches: Batches) -> Batches:
        for batch, offsets in arrays.rebatch_by_group(batches, "cell"):
            byte_offsets = arrays.flat_bytes(batch["text"])[1][offsets]
            for chunk in arrays.chunk_slices(byte_offsets, PORTION_BYTES):
                bounds = offsets[chunk.start : chunk.stop + 1]
                yield compute_edges(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    return (
        cells.join(texts, "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell", desc("leads"), "doc_id")
        .mapInArrow(verify_batches, "doc_id long, partner long")
    )


class _Blocks(NamedTuple):
    """Pivot groups, hash-partitioned into blocks.

    ``members`` holds each member's ``block``, and ``counts`` the number of ``blocks`` per ``pivot``.
    """

    members: DataFrame
    counts: DataFrame

    @classmethod
    def deal(cls, members: DataFrame, size: int) -> "_Blocks":
        counts = stage(
            members.groupBy("pivot").agg(ceil(count("*") / size).alias("blocks"))
        )
        with_counts = join_lookup(
            members.select("pivot", "doc_id"), counts, "pivot", row_id="doc_id"
        )
        return cls(
            with_counts.withColumn("block", expr("pmod(xxhash64(doc_id), blocks)")),
            counts,
        )

    def first(self, n_blocks: int) -> "_Blocks":
        """Return the first ``n_blocks`` blocks of each pivot group."""
        counts = self.counts.withColumn("blocks", least("blocks", lit(n_blocks)))
        return _Blocks(self.members.filter(col("block") < n_blocks), counts)

    def cells_with(self, other: "_Blocks") -> DataFrame:
        """Build a bucket for each pair of ``self`` and ``other`` blocks that share a pivot."""
        return self._against(other, "block, other").union(
            other._against(self, "other, block")
        )

    def _against(self, other: "_Blocks", block_pair_sql: str) -> DataFrame:
        return (
            join_lookup(
                self.members,
                other.counts.toDF("pivot", "n"),
                "pivot",
                "inner",
                row_id="doc_id",
            )
            .withColumn("other", expr("explode(sequence(0, n - 1))"))
            .selectExpr(
                f"xxhash64(pivot, {block_pair_sql}) AS cell", "doc_id", "false AS leads"
            )
        )


def _group_by_pivot(oversized_members: DataFrame) -> DataFrame:
    """Return distinct (``pivot``, ``doc_id``) pairs for the members of oversized nodes.

    A node's pivot is the member that appears in the most oversized nodes. As that is its most
    typical member, corresponding nodes in different trees usually pick the same pivot.
    """
    memberships = oversized_members.groupBy("doc_id").agg(
        collect_set("node").alias("nodes")
    )
    with_counts = stage(
        memberships.selectExpr("doc_id", "size(nodes) AS n", "explode(nodes) AS node")
    )
    pivots = stage(
        with_counts.groupBy("node").agg(expr("max((n, doc_id)).doc_id AS pivot"))
    )
    return (
        join_lookup(with_counts, pivots, "node", row_id="doc_id")
        .select("pivot", "doc_id")
        .distinct()
    )


def _build_pivot_buckets(groups: _Blocks) -> DataFrame:
    """Build one bucket per block with the pivot first, to find the pivot's near duplicates."""
    pivots = groups.counts.selectExpr(
        "pivot", "pivot AS doc_id", "explode(sequence(0, blocks - 1)) AS block"
    )
    return union_all([pivots, groups.members.filter("doc_id != pivot")]).selectExpr(
        "xxhash64(pivot, block) AS cell", "doc_id", "doc_id = pivot AS leads"
    )


def _link_unmatched_members(
    groups: _Blocks, links: DataFrame, texts: DataFrame, similarity: SimilarityOptions
) -> list[DataFrame]:
    """Find edges for the members that aren't linked to their pivot.

    Documents with too many unique shingles, such as those sharing only boilerplate, cannot match
    and are skipped. If many unmatched members remain, they are compared with growing samples of
    their pivot group and pruned once connected to its largest component. The rest are compared
    with the whole group, so a possible match is skipped only if the pair is already connected.
    """
    non_pivots = groups.members.filter("doc_id != pivot")
    unmatched = stage(
        anti_join_ids(non_pivots, links.toDF("doc_id", "pivot"), ("doc_id", "pivot"))
    )
    if unmatched.isEmpty():
        return []
    unmatchable_docs = stage(
        _find_unmatchable_docs(semi_join_ids(texts, groups.members), similarity)
    )
    unmatched = _Blocks.deal(
        anti_join_ids(unmatched, unmatchable_docs), similarity.leaf_size
    )
    groups = _Blocks.deal(
        anti_join_ids(groups.members, unmatchable_docs), similarity.leaf_size
    )
    new_edges, sample_blocks = [], 1
    while _should_try_pruning(unmatched, groups, sample_blocks):
        new_edges.append(
            stage(
                _verify_candidates(
                    unmatched.cells_with(groups.first(sample_blocks)), texts, similarity
                )
            )
        )
        remaining = _outside_largest_component(
            groups.members, union_all([links, *new_edges])
        )
        unmatched = _Blocks.deal(stage(remaining), similarity.leaf_size)
        sample_blocks = sample_blocks * _TRIAL_GROWTH
    return [
        *new_edges,
        _verify_candidates(unmatched.cells_with(groups), texts, similarity),
    ]


def _should_try_pruning(
    unmatched: _Blocks, groups: _Blocks, sample_blocks: int
) -> bool:
    """Check if any group has many unmatched members and far more than ``sample_blocks`` blocks."""
    many_unmatched = unmatched.counts.filter(col("blocks") > _CELLS_PER_BLOCK)
    large_groups = groups.counts.filter(
        col("blocks") > _CELLS_PER_BLOCK * sample_blocks
    )
    return not large_groups.join(many_unmatched, "pivot", "left_semi").isEmpty()


def _outside_largest_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the members outside the connected component most common in their pivot group."""
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    labeled = join_lookup(members, components, "doc_id", balanced=True)
    labeled = stage(
        labeled.selectExpr("pivot", "doc_id", "coalesce(cluster_id, doc_id) AS own")
    )
    component_sizes = labeled.groupBy("pivot", "own").agg(count("*").alias("n"))
    largest = stage(
        component_sizes.groupBy("pivot").agg(expr("max((n, own)).own AS own"))
    )
    return join_lookup(labeled, largest, ["pivot", "own"], "left_anti", row_id="doc_id")


def _find_unmatchable_docs(
    texts: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Find documents that share too few shingles with all others combined to reach the threshold.

    An id with multiple ``versions`` of its text is never reported as unmatchable.
    """

    def count_shingles(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = chosen_path.shingle_sets(
                batch["text"], similarity.shingle_words
            )
            unique_shingles, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            row_indices = arrays.offsets_to_row_indices(offsets)[first_indices]
            yield pa.record_batch(
                {
                    "shingle": unique_shingles.view(np.int64),
                    "n": counts * batch["versions"].to_numpy()[row_indices],
                    "doc_id": batch["doc_id"].take(row_indices),
                    "size": np.diff(offsets)[row_indices],
                }
            )

    threshold = similarity.ratio
    return (
        texts.mapInArrow(count_shingles, "shingle long, n long, doc_id long, size long")
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"), F.min("size").alias("size"))
        .filter(
            f"(size - own) * {threshold.denominator} < size * {threshold.numerator}"
        )
    )
