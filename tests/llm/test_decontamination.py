"""Tests comparing the prefix-filtered contamination join with a brute-force window scan."""

import random
import re
from collections import defaultdict

import pytest

from tablewright.llm import decontamination
from tablewright.llm.corpus import read_corpus_table
from tablewright.llm.decontamination import drop_contaminated, find_contamination
from tablewright.llm.queries import contamination_report
from tablewright.llm.window_index import OverlapOptions
from tests.llm.prose import (
    make_edge_case_rows,
    generate_text,
    sha256,
    unordered,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items, width=13):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    windows = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - width + 1, bool(words))):
            windows[words[i : i + width]].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for size in set(map(len, windows)):
            for i in range(len(words) - size + 1):
                if words[i : i + size] in windows:
                    hit_positions.update(range(i, i + size))
                    matched_ids |= windows[words[i : i + size]] - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), sorted(hit_positions), sorted(
            map(str, matched_ids)
        ), contaminated


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    expected = unordered(
        (doc_id, n_words, len(hits), len(ids), sha256(",".join(ids)), contaminated)
        for doc_id, n_words, hits, ids, contaminated in brute_force_contamination(
            sample_texts.items(), items
        )
    )
    assert unordered(contamination_report(spark, sample_dir)) == expected


def test_short_items_overlap_threshold_and_edge_cases(corpus, frame):
    item = " ".join(f"w{n}" for n in range(13))
    items = [
        (9, item),
        (10, item),
        (10, item),
        (3, "One"),
        (None, "p q"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        f"{item.upper()}, {generate_text(1, 247)}",
        f"{generate_text(1, 248)} {item}",
        "P-q",
        "p",
        "q",
    ]
    rows = [*make_edge_case_rows(), *enumerate([*texts, item[:20], item[20:]], 100)]
    docs = with_clashing_columns(corpus(rows))
    benchmark = frame(items, ITEM_SCHEMA)
    assert unordered(find_contamination(docs, benchmark)) == unordered(
        brute_force_contamination(rows, items)
    )
    clean_docs = docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 100, 102)")
    assert unordered(drop_contaminated(docs, benchmark)) == unordered(clean_docs)


def test_multi_block_benchmark_with_small_vocabulary(corpus, frame, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_PASS", 2)
    rng = random.Random(1)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 9)))) for n in range(15)]
    rows = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(0, 150)))) for n in range(80)
    ]
    actual = find_contamination(
        corpus(rows), frame(items, ITEM_SCHEMA), OverlapOptions(window_words=6)
    )
    assert unordered(actual) == unordered(brute_force_contamination(rows, items, 6))


def test_partial_containment_allows_one_substitution_at_any_position(corpus, frame):
    item = "a b c d e f g h i j"
    docs = corpus(
        [*(item.replace(word, "x") for word in item.split()), "a b x d e f g x i j"]
    )
    actual = find_contamination(
        docs, frame([(1, item)], ITEM_SCHEMA), OverlapOptions(containment=0.6)
    )
    assert unordered(actual.filter("NOT contaminated").select("doc_id")) == [(10,)]


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a b")], [])])
def test_empty_tables(corpus, frame, rows, items):
    actual = find_contamination(corpus(rows), frame(items, ITEM_SCHEMA))
    assert unordered(actual) == unordered(brute_force_contamination(rows, items))
