"""Tests comparing the BWT merge with a naive sort, and repeat removal with brute-force counts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import corpus as corpus_module
from tablewright.llm import repeats
from tablewright.llm.bwt import merge_shards, transform_shard
from tablewright.llm.queries import repeat_report
from tablewright.session import add_package_to_worker_path
from tests.llm.prose import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    sha256,
    unordered,
    with_clashing_columns,
)

PARTS = st.sampled_from(
    [b"a", b"b", b"\x00", b"\xff", b"abababababab", b"aaaaaaaaaaaaa"]
)
SHARDS = st.lists(
    st.lists(PARTS, min_size=1, max_size=12).map(b"".join), min_size=1, max_size=4
)


def brute_force_byte_repeats(rows, size):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(t[i : i + size]) for _, t in rows for i in range(len(t) - size + 1)
    )
    for doc_id, text in rows:
        mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[hash(text[i : i + size])] > 1:
                mask[i : i + size] = b"\1" * size
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_repeat in zip(text, mask) if not is_repeat
        )


def brute_force_repeated_passages(texts, size):
    texts = [tuple((text or "").encode().lower().split()) for text in texts]
    counts = Counter(
        hash(t[i : i + size]) for t in texts for i in range(len(t) - size + 1)
    )
    for words in texts:
        mask = bytearray(len(words))
        for i in range(len(words) - size + 1):
            if counts[hash(words[i : i + size])] > 1:
                mask[i : i + size] = b"\1" * size
        yield [run.span() for run in re.finditer(b"\1+", mask)]


def removed(docs, size):
    rows = repeats.remove_repeats(docs, size).collect()
    return unordered(
        (doc_id, length, list(map(tuple, spans)), deduped)
        for doc_id, length, spans, deduped in rows
    )


@settings(deadline=None, max_examples=300)
@given(SHARDS, st.integers(1, 60))
def test_merge_sorts_rotations_and_returns_lcp_array(texts, depth):
    rotations = [
        (text * (depth + 1))[i : i + depth] for text in texts for i in range(len(text))
    ]
    shards = [transform_shard(np.frombuffer(text, np.uint8)) for text in texts]
    positions, lcp = merge_shards(shards, depth)
    merged = [rotations[position] for position in positions]
    assert sorted(positions) == list(range(len(rotations))) and merged == sorted(
        rotations
    )
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(p)) for p in zip(merged, merged[1:])
    ]


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    passages = brute_force_repeated_passages(sample_texts.values(), 50)
    word_counts = {
        doc_id: sum(b - a for a, b in spans)
        for doc_id, spans in zip(sample_texts, passages)
    }
    expected = unordered(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            sha256(deduped),
            word_counts[doc_id],
        )
        for doc_id, size, spans, deduped in brute_force_byte_repeats(
            sample_texts.items(), 400
        )
    )
    assert unordered(repeat_report(spark, sample_dir)) == expected


def test_report_counts_repeated_passages_below_removal_threshold(
    spark, corpus, tmp_path
):
    long, short = (
        " ".join(f"{c}{n}" for n in range(size)) for c, size in [("a", 50), ("b", 49)]
    )
    texts = [
        f"one {long} two",
        f"three {long}",
        f"{short} four",
        f"five {short}",
        generate_text(1, 200),
    ]
    corpus(texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = repeat_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.kept_sha256 for row in report] == list(map(sha256, texts))
    assert [row.n_passage_words for row in report] == [50, 50, 0, 0, 0]


@pytest.mark.parametrize(("size", "crowded_pieces"), [(50, 512), (12, 3)])
def test_repeated_passages_match_brute_force(corpus, monkeypatch, size, crowded_pieces):
    monkeypatch.setattr(repeats, "CROWDED_PIECES", crowded_pieces)
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(n, 9)} {replace_random_words(passage, n, n % 3)} {generate_text(50 + n, 5)}"
        for n in range(20, 50)
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", " \n"),
        "y " * size,
        "z " * (size + 1),
    ]
    rows = [*make_edge_case_rows(), *enumerate([*texts, "p q " * 20_000], 100)]
    actual = repeats.remove_repeats(
        with_clashing_columns(corpus(rows)), 400, size
    ).collect()
    passages = brute_force_repeated_passages([text for _, text in rows], size)
    assert unordered(
        (doc_id, length, list(map(tuple, spans)), deduped, list(map(tuple, word_spans)))
        for doc_id, length, spans, deduped, word_spans in actual
    ) == unordered(
        (*row, word_spans)
        for row, word_spans in zip(brute_force_byte_repeats(rows, 400), passages)
    )


def test_min_length_document_boundaries_overlaps_and_edge_cases(corpus):
    rng = random.Random(1)
    long, short, split = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 400)
    )
    texts = [
        f"1{long}2",
        f"3{long}4",
        f"5{short}6",
        f"7{short}8",
        split,
        split[:200],
        split[200:],
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, "y" * 400, "z" * 401, f"é{long}", f"ũ{long}"], 100),
    ]
    actual = removed(with_clashing_columns(corpus(rows)), 400)
    assert actual == unordered(brute_force_byte_repeats(rows, 400))
    assert (100, 402, [(1, 401)], b"12") in actual and (
        109,
        402,
        [(1, 402)],
        b"\xc3",
    ) in actual


def test_skewed_anchors_are_repartitioned(corpus, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_PIECES", 3)
    monkeypatch.setattr(corpus_module, "BROADCAST_IDS", 0)
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(n, 20)} {replace_random_words(passage, n, n % 3)} {generate_text(50 + n, 9)}"
        for n in range(1, 40)
    ]
    assert removed(corpus(texts), 100) == unordered(
        brute_force_byte_repeats(enumerate(texts), 100)
    )


@pytest.mark.parametrize("crowded_pieces", [2, 512])
def test_periodic_text_removal_is_byte_exact(corpus, monkeypatch, crowded_pieces):
    monkeypatch.setattr(repeats, "CROWDED_PIECES", crowded_pieces)
    periods = [
        "-",
        "=+",
        "é",
        "abc",
        generate_text(1, 4),
        generate_text(2, 12),
        "." * 50 + "|",
    ]
    texts = [
        f"{generate_text(3 * n + variant, 9)}{period * (size // len(period))}{generate_text(100 + n, 3 * variant)}"
        for n, period in enumerate(periods, 10)
        for variant, size in enumerate([104, 330, 70_000 if n < 12 else 900])
    ]
    assert removed(corpus(texts), 100) == unordered(
        brute_force_byte_repeats(enumerate(texts), 100)
    )


def test_periodic_text_produces_few_chunks(frame):
    df = frame(
        [(1, 0, 0, 1, b" " * 200_000)],
        "doc long, twin int, origin int, weight long, text binary",
    )
    add_package_to_worker_path(df.sparkSession)
    chunks = repeats._split_into_chunks(df, 400, 128).collect()
    assert len(chunks) < 10 and sum(chunk.weight for chunk in chunks) == 200_000 - 399


@pytest.mark.parametrize("texts", [[], ["abcab", "xbcy", "q"]])
def test_empty_and_tiny_corpora(corpus, texts):
    assert removed(corpus(texts), 2) == unordered(
        brute_force_byte_repeats(enumerate(texts), 2)
    )
