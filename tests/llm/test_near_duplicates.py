"""Tests comparing near-duplicate clustering with brute-force all-pairs Jaccard similarity."""

from itertools import combinations

import pytest

from tablewright.llm import corpus as corpus_module
from tablewright.llm import near_duplicates
from tablewright.llm.chosen_path import SimilarityOptions
from tablewright.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tablewright.llm.queries import near_duplicate_report
from tests.llm.prose import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    unordered,
    with_clashing_columns,
)


def brute_force_clusters(rows, width, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        count = max(len(words) - width + 1, bool(words))
        return {tuple(words[i : i + width]) for i in range(count)}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        if set_a and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b):
            low, high = sorted([roots[id_a], roots[id_b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return unordered(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force_clusters(sample_texts.items(), 3, 85)
    assert unordered(near_duplicate_report(spark, sample_dir)) == expected
    assert not all(kept for *_, kept in expected)


def test_transitive_matches_threshold_boundary_and_edge_cases(corpus):
    words = [f"w{n}" for n in range(104)]
    at_threshold = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    chain = [generate_text(1, 150)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 2))
    short_texts = ["Two words", "two\tWORDS", "words two"]
    rows = [*make_edge_case_rows(), *enumerate(at_threshold + chain + short_texts, 100)]
    actual = unordered(cluster_near_duplicates(with_clashing_columns(corpus(rows))))
    assert actual == brute_force_clusters(rows, 5, 80)
    assert {(101, 80, 100, False), (102, 79, 102, True), (118, 146, 103, False)} <= set(
        actual
    )


def test_finds_all_matches_in_oversized_buckets(corpus, monkeypatch):
    monkeypatch.setattr(corpus_module, "BROADCAST_IDS", 0)
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 150)
    variants = [replace_random_words(base, seed, 1 + seed % 6) for seed in range(90)]
    edited_variants = [
        replace_random_words(text, 100 + seed, 2)
        for seed, text in enumerate(variants[:30])
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(200 + seed, 15 + seed)}" for seed in range(60)
    ]
    rows = list(
        enumerate(variants + edited_variants + boilerplate_texts + [variants[0]] * 20)
    )
    actual = cluster_near_duplicates(corpus(rows), SimilarityOptions(leaf_size=4))
    assert unordered(actual) == brute_force_clusters(rows, 5, 80)


def test_trials_resolve_most_of_oversized_bucket_just_below_threshold(
    corpus, monkeypatch
):
    unresolved_counts = []
    find_unresolved = near_duplicates._outside_largest_component

    def spy_find_unresolved(members, links):
        unresolved = find_unresolved(members, links)
        unresolved_counts.append(unresolved.select("doc_id").distinct().count())
        return unresolved

    monkeypatch.setattr(
        near_duplicates, "_outside_largest_component", spy_find_unresolved
    )
    rows = [
        (seed, replace_random_words(generate_text(1, 150), seed, 2 + (seed % 20 == 0)))
        for seed in range(600)
    ]
    actual = cluster_near_duplicates(corpus(rows), SimilarityOptions(leaf_size=16))
    assert unordered(actual) == brute_force_clusters(rows, 5, 80)
    assert unresolved_counts and unresolved_counts[-1] < len(rows) / 5


def test_deduplication_keeps_lowest_id_and_preserves_columns(corpus):
    docs = with_clashing_columns(corpus([(9, "a b"), (4, "A b"), (7, None), (8, None)]))
    assert unordered(drop_near_duplicates(docs)) == unordered(docs.filter("doc_id < 9"))


def test_empty_corpus_has_no_clusters(corpus):
    assert cluster_near_duplicates(corpus([])).count() == 0


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityOptions(recall=0.9).trees
        < SimilarityOptions(recall=0.999).trees
        < SimilarityOptions().trees
    )
    assert SimilarityOptions(threshold=1).trees == 1
    with pytest.raises(ValueError):
        SimilarityOptions(threshold=0.01)
