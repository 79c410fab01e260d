"""Tests for packing constraints and for best-fit placement against an exhaustive bin search."""

import random
from collections import defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.packing import PackingRules, best_fit, pack_documents
from tablewright.llm.queries import packing_report
from tests.llm.prose import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    unordered,
    with_clashing_columns,
)

DOC_SIZE_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
ITEMS = st.tuples(
    st.integers(1, 10), st.sampled_from("abcd"), st.none() | st.integers(0, 4)
)


def validate_bins(chunks, rules):
    bins = defaultdict(list)
    for chunk in chunks:
        bins[chunk.bin_id].append(chunk)
    bins.pop(None, None)
    for bin_chunks in bins.values():
        bin_chunks.sort(key=lambda chunk: chunk.bin_offset)
        *starts, end = accumulate((chunk.n_tokens for chunk in bin_chunks), initial=0)
        assert [
            chunk.bin_offset for chunk in bin_chunks
        ] == starts and end <= rules.capacity
        clusters = [chunk.cluster for chunk in bin_chunks if chunk.cluster is not None]
        assert len(clusters) == len(set(clusters))
        assert len({chunk.source for chunk in bin_chunks}) <= rules.max_sources
    return bins


@settings(deadline=None)
@given(st.lists(ITEMS, max_size=40))
def test_best_fit_selects_fullest_compatible_bin(items):
    rules = PackingRules(10, max_sources=2, sources_apart=[("a", "b")])
    bins = defaultdict(list)

    def is_valid_bin(contents):
        sizes, sources, clusters = zip(*contents)
        non_null_clusters = [cluster for cluster in clusters if cluster is not None]
        sources_compatible = len(set(sources)) <= 2 and not {"a", "b"} <= set(sources)
        return (
            sum(sizes) <= 10
            and len(non_null_clusters) == len(set(non_null_clusters))
            and sources_compatible
        )

    for item, (bin_id, offset) in zip(items, best_fit(items, rules), strict=True):
        loads = {
            n: sum(i[0] for i in contents)
            for n, contents in bins.items()
            if is_valid_bin([*contents, item])
        }
        assert offset == max(loads.values(), default=0)
        assert loads[bin_id] == offset if loads else bin_id not in bins
        bins[bin_id].append(item)


def test_report_packs_all_documents_with_high_utilization(
    spark, sample_dir, sample_texts
):
    chunks = packing_report(spark, sample_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == set(sample_texts)
    assert sum(c.n_tokens for c in chunks) > 0.95 * 2048 * len(
        validate_bins(chunks, PackingRules())
    )


def test_report_separates_near_duplicates_and_packs_each_row_once(
    spark, corpus, tmp_path
):
    text = generate_text(100, 100)
    duplicates = [
        text,
        text,
        text.replace("k", "K"),
        text.replace(" ", "  "),
        replace_random_words(text, 1, 1),
    ]
    docs = corpus([*make_edge_case_rows(), *enumerate(duplicates, 100)]).selectExpr(
        "*", "'web' AS source"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    chunks = packing_report(spark, str(tmp_path)).collect()
    validate_bins(chunks, PackingRules())
    assert len({c.bin_id for c in chunks if c.doc_id in range(100, 105)}) == len(
        duplicates
    )
    assert unordered([c.doc_id] for c in chunks if c.piece == 0) == unordered(
        docs[["doc_id"]]
    )


def test_skewed_groups_are_fully_packed_independent_of_input_order(frame):
    rng = random.Random(1)
    rules = PackingRules(100, shard_pieces=200)
    rows = [
        (n, rng.randint(1, 250), f"s{n % 20 * (n % 2)}", n * (n % 3))
        for n in range(900)
    ]
    chunks = pack_documents(frame(rows, DOC_SIZE_SCHEMA), rules).collect()
    validate_bins(chunks, rules)
    expected = [
        (doc_id, start, min(100, size - start))
        for doc_id, size, *_ in rows
        for start in range(0, size, 100)
    ]
    assert sorted((c.doc_id, c.token_start, c.n_tokens) for c in chunks) == expected
    reversed_df = frame(rows[::-1], DOC_SIZE_SCHEMA).repartition(3)
    assert unordered(pack_documents(reversed_df, rules)) == unordered(chunks)


def test_packing_handles_edge_cases(frame):
    rows = [(1, None, "a", 1), (2, 0, "a", 1), (3, -5, "a", 1), (None, 3, None, None)]
    rows += [(4, 3, None, 7), (4, 3, None, 7), (5, 10**6, "a", 8)]
    chunks = pack_documents(
        with_clashing_columns(frame(rows, DOC_SIZE_SCHEMA))
    ).collect()
    validate_bins(chunks, PackingRules())
    assert {chunk.doc_id for chunk in chunks if chunk.bin_id is None} == {1, 2, 3}
    assert sum(chunk.n_tokens for chunk in chunks) == 10**6 + 9
    assert pack_documents(frame([], DOC_SIZE_SCHEMA)).count() == 0
