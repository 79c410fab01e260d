"""Tests for deduplication and identity clustering against brute force. All names are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

from tablewright.operators.components import connected_components
from tablewright.operators.linking import link_equal, link_one_edit_apart
from tablewright.plans import deduplication
from tablewright.sources.catalog import CUSTOMERS, ORDERS
from tablewright.sources.files import read_table
from tests.tables import write_tables


def brute_force_components(nodes, edges):
    clusters = {node: {node} for node in nodes}
    for a, b in edges:
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {node: (min(cluster), len(cluster)) for node, cluster in clusters.items()}


def within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def are_linked(a, b):
    same_name, same_city, same_date = (
        x is not None and x == y for x, y in zip(a[1:], b[1:])
    )
    if same_name:
        return same_city or same_date
    return (
        same_city
        and same_date
        and None not in (a.name, b.name)
        and within_one_edit(a.name, b.name)
    )


def assert_clusters_match_brute_force(spark, data_dir):
    records = deduplication.read_customer_records(spark, data_dir).collect()
    edges = [(a[0], b[0]) for a, b in combinations(records, 2) if are_linked(a, b)]
    actual = deduplication.customer_identity_clusters(spark, data_dir).collect()
    assert len(actual) == len(records)
    assert {
        key: (cluster_id, size) for key, cluster_id, size in actual
    } == brute_force_components([record[0] for record in records], edges)


def test_clusters_sample_customers(spark, sample_dir):
    assert_clusters_match_brute_force(spark, sample_dir)


def test_clusters_empty_customer_table(spark, empty_dir):
    assert_clusters_match_brute_force(spark, empty_dir)


def test_clusters_short_names_with_many_near_matches(spark, tmp_path):
    rng = random.Random(5)
    customers = [
        (
            key * 2**31,
            "".join(rng.choices("aB😀", k=rng.randrange(9))),
            rng.choice([None, *(f"town {n}" for n in range(4))]),
            rng.choice(
                ["soon", "2021-09-24", "24/09/2021", "2021-09-25 10:00:00", "9/26/2021"]
            ),
        )
        for key in range(-100, 400)
    ]
    assert_clusters_match_brute_force(
        spark, write_tables(tmp_path, customers=customers)
    )


def test_links_all_single_edits_but_not_transpositions(frame):
    pairs = [
        (word, word[:i] + char + word[i + skip :])
        for word in ("a", "ab", "abc", "abcdef", "abcdefg")
        for i in range(len(word) + 1)
        for char, skip in (("X", 0), ("X", 1))
    ]
    all_pairs = [*pairs, ("abcdef", "abdcef"), ("abcdef", "bcdefX")]
    rows = [
        (2 * n + side, n, pair[side])
        for n, pair in enumerate(all_pairs)
        for side in (0, 1)
    ]
    records = frame(rows, "id int, pair int, name string")
    edges = link_one_edit_apart(records, "id", "name", ["pair"])
    assert set(map(tuple, edges.collect())) == {
        (2 * n + 1, 2 * n) for n in range(len(pairs))
    }


def test_edge_count_is_linear_in_group_size(spark):
    guests = spark.range(5000).selectExpr("id", "'guest' AS name")
    assert link_equal(guests, "id", ["name"]).count() == 4999


def test_connected_components_handles_long_chains_and_large_star_graphs(
    frame, any_size
):
    chain = random.Random(2).sample(range(-100, 100), 120)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 1000)),
        (2**62, 2**62),
    ]
    actual = connected_components(frame(edges, "a long, b long")).collect()
    nodes = {node for edge in edges for node in edge}
    assert {
        node: (component_id, size) for node, component_id, size in actual
    } == brute_force_components(nodes, edges)


def test_removed_duplicates_reference_surviving_order(spark, awkward_dir, tmp_path):
    result = deduplication.dedupe_orders(spark, awkward_dir, str(tmp_path))
    survivors = {row.order_id: row for row in result.collect()}
    removed = spark.read.parquet(str(tmp_path / "removed")).collect()
    assert all(row[1:5] == survivors[row.kept_order_id][1:5] for row in removed)
    duplicate_counts = {
        key: row.copies - 1 for key, row in survivors.items() if row.copies > 1
    }
    assert duplicate_counts
    assert Counter(row.kept_order_id for row in removed) == duplicate_counts


def test_orders_are_remapped_to_surviving_customer(spark, sample_dir, tmp_path):
    survivors = deduplication.merge_repeated_customers(spark, sample_dir, str(tmp_path))
    mapping = dict(spark.read.parquet(str(tmp_path / "customer_map")).collect())
    assert set(mapping) == {
        row[0] for row in read_table(spark, sample_dir, CUSTOMERS).collect()
    }
    assert (
        set(mapping.values()) == {row[0] for row in survivors.collect()} != set(mapping)
    )
    remapped = {
        tuple(row)
        for row in spark.read.parquet(str(tmp_path / "shop_orders")).collect()
    }
    orders = read_table(spark, sample_dir, ORDERS).collect()
    assert remapped == {
        (key, mapping.get(customer_id, customer_id), *rest)
        for key, customer_id, *rest in orders
    }
