"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour with the smallest hash, unless its own hash
is smaller. The graph shrinks by a constant factor regardless of topology, so even long chains take
O(log n) iterations. Once at most ``FINISH_EDGES`` edges remain, a single task solves the rest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.operators.joins import Lookup, join_lookup, join_lookups
from tablewright.operators.sizing import stage_for_size_stats
from tablewright.sources.scratch import stage, temporary_staging

FINISH_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``cluster_id`` (the smallest member) and ``cluster_size``.

    ``edges`` is an undirected edge list with two integer columns.
    """
    typed_edges = edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    with temporary_staging() as stage_result:
        roots = _find_roots(stage(typed_edges), seed=0)
        clusters = roots.groupBy("root").agg(
            expr("min(node) AS cluster_id"), expr("count(*) AS cluster_size")
        )
        return stage_result(
            join_lookup(
                roots, stage_for_size_stats(clusters), "root", row_id="node"
            ).drop("root")
        )


def _find_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root`` shared by all nodes in its component."""
    with temporary_staging() as stage_result:
        leaders = stage(_choose_leaders(edges, seed))
        contracted = stage(_contract_edges(edges, leaders))
        is_small_graph = contracted.count() <= FINISH_EDGES
        roots = (
            _solve_small_graph(contracted)
            if is_small_graph
            else _find_roots(contracted, seed + 1)
        )
        resolved = join_lookup(
            leaders, roots.toDF("leader", "root"), "leader", row_id="node"
        )
        return stage_result(
            resolved.selectExpr("node", "coalesce(root, leader) AS root")
        )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64(offer, {seed})) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    lookups = [
        Lookup(leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint])
        for endpoint in ("a", "b")
    ]
    return (
        join_lookups(edges, lookups, "inner")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _solve_small_graph(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root`` in a single task, for at most ``FINISH_EDGES`` edges."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        a, b = endpoint_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch([nodes, nodes[root]], names=["node", "root"])

    return edges.coalesce(1).mapInArrow(label_components, "node bigint, root bigint")
