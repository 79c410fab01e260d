"""Tests comparing the distributed language models with reference PPM and unigram models."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tablewright.llm import language_model, ppm
from tablewright.llm.language_model import score_documents, train_language_model
from tablewright.llm.queries import language_model_report
from tests.llm.prose import make_edge_case_rows, generate_text, with_clashing_columns


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def count_ngrams(text, order):
    symbols = (ppm.BOUNDARY_SYMBOL,) * order + (
        *to_lowercase_bytes(text),
        ppm.BOUNDARY_SYMBOL,
    )
    return Counter(zip(*(symbols[i:] for i in range(order + 1))))


def reference_scores(training, rows, order):
    trie = defaultdict(Counter)
    word_counts = Counter()
    for text in training:
        word_counts.update([*to_lowercase_bytes(text).split(), None])
        for ngram, count in count_ngrams(text, order).items():
            for start in range(order + 1):
                trie[ngram[start:-1]][ngram[-1]] += count

    @cache
    def probability(ngram):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n for s, n in trie[ngram[start:-1]].items() if s not in excluded
            }
            if ngram[-1] in counts:
                return escape_prob * (counts[ngram[-1]] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return escape_prob / (ppm.ALPHABET_SIZE - len(excluded))

    smoothed_total = word_counts.total() + len(word_counts) + 1
    for doc_id, text in rows:
        counts = [
            word_counts[word] for word in [*to_lowercase_bytes(text).split(), None]
        ]
        word_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        byte_score = sum(
            n * math.log10(probability(g)) for g, n in count_ngrams(text, order).items()
        )
        yield doc_id, len(counts), sum(map(bool, counts)), word_score, byte_score


def assert_scores(actual, expected):
    def sort_rows(rows):
        return sorted((repr(tuple(row[:3])), tuple(row[3:])) for row in rows)

    expected_approx = [
        (key, pytest.approx(scores, rel=1e-9)) for key, scores in sort_rows(expected)
    ]
    assert sort_rows(actual) == expected_approx


def test_report_matches_reference_scores(spark, sample_dir, sample_texts):
    training = [
        text
        for doc_id, text in sample_texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    report = language_model_report(spark, sample_dir)
    actual = report.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    assert_scores(actual, reference_scores(training, sample_texts.items(), 4))
    assert report.first().train_tokens == sum(
        len(to_lowercase_bytes(text).split()) + 1 for text in training
    )


@pytest.mark.parametrize(
    "training, order, broadcast",
    [
        ([generate_text(1, 400), "", None, "One ONE"], 6, 20),
        ([generate_text(1, 50)], 1, 0),
        ([], 3, 20),
    ],
)
def test_edge_case_scores_are_independent_of_broadcast_limit(
    corpus, monkeypatch, training, order, broadcast
):
    monkeypatch.setattr(language_model, "BROADCAST_ENTRIES", broadcast)
    model = train_language_model(with_clashing_columns(corpus(training)), order)
    scores = score_documents(
        with_clashing_columns(corpus(make_edge_case_rows())), model
    )
    actual = scores.select(
        "doc_id", "n_tokens", "n_known", "word_score", "byte_score"
    ).collect()
    assert_scores(actual, reference_scores(training, make_edge_case_rows(), order))


def test_probabilities_sum_to_one_for_each_context(corpus, frame):
    model = train_language_model(corpus(["abracadabra", "cabbage"]), order=2)
    contexts = [
        first << ppm.SYMBOL_BITS | second for first, second in (b"ab", b"zb", b"zz")
    ]
    keys = [
        context << ppm.SYMBOL_BITS | s
        for context in contexts
        for s in range(ppm.ALPHABET_SIZE)
    ]
    totals = Counter()
    for key, score in model.gram_scores(frame(keys, "key long")).collect():
        totals[key >> ppm.SYMBOL_BITS] += 10**score
    assert list(totals.values()) == pytest.approx([1, 1, 1])
    assert score_documents(corpus([]), model).count() == 0
