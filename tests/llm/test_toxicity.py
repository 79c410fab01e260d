"""Tests for the segment scan against brute force, and the toxicity model on held-out documents."""

import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.corpus import read_corpus_table
from tablewright.llm.queries import toxicity_report
from tablewright.llm.segments import maximal_segments
from tablewright.llm.toxicity import (
    ToxicityOptions,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.prose import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    unordered,
    with_clashing_columns,
)

# Made-up insults for the test.
INSULTS = ["blargh", *(f"snorf{suffix}" for suffix in ("a", "el", "ing", "ot", "us"))]
LABEL_SCHEMA = "doc_id long, toxic int"


def rude(seed, words=100):
    rng = random.Random(seed)
    tokens = generate_text(seed, words).split()
    for index in rng.sample(range(words), 4):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(corpus, frame):
    base_text = f"{rude(999)} quiet meadow breeze {generate_text(998, 10)}"
    near_duplicates = [replace_random_words(base_text, seed, 1) for seed in range(30)]
    texts = [
        *near_duplicates,
        *map(rude, range(40)),
        *(generate_text(seed, 100) for seed in range(100, 400)),
    ]
    labels = [(n, int(n < 70)) for n in range(len(texts))] + [
        (None, 1),
        (100, None),
        (0, 0),
    ]
    return train_toxicity(
        with_clashing_columns(corpus(texts)), frame(labels, LABEL_SCHEMA)
    )


def brute_force_maximal_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
    best = max(((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0])
    if best[0] <= 0:
        return []
    total, _, a, b = best
    return [
        *brute_force_maximal_segments(scores, low, a),
        (a, b, total),
        *brute_force_maximal_segments(scores, b, high),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == brute_force_maximal_segments(
        scores, 0, len(scores)
    )


def test_classifies_unseen_documents(corpus, model):
    docs = corpus(
        [
            *map(rude, range(500, 520)),
            *(generate_text(seed, 300) for seed in range(600, 680)),
        ]
    )
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == list(
        range(20, 100)
    )


def test_finds_all_toxic_passages_in_long_text_including_unseen_variants(corpus, model):
    passages = ["Blargh, snorfel ka blargh", "snorfish mi SNORFER snorfy"]
    text = (
        f"{generate_text(1, 9000)} {passages[0]} {generate_text(2, 9000)} {passages[1]}"
    )
    (row,) = score_toxicity(corpus([text]), model).collect()
    assert [text.encode()[p.start : p.end].decode() for p in row.passages] == passages
    assert row.score > 0.5


def test_benign_words_from_toxic_near_duplicates_are_not_flagged(corpus, model):
    assert score_toxicity(corpus(["quiet meadow breeze"]), model).first().evidence == 0


@pytest.mark.parametrize("edits", [0, 1])
def test_held_out_accuracy_when_a_third_of_rows_duplicate_one_toxic_document(
    corpus, frame, edits
):
    # Some clean texts quote an insult. The insult in the duplicated text is also made up.
    hard_negatives = [
        f"{generate_text(seed, 99)} {INSULTS[seed % len(INSULTS)]}"
        for seed in range(120, 240)
    ]
    clean_texts = [
        *hard_negatives,
        *(generate_text(seed, 100) for seed in range(240, 1200)),
    ]
    base_text = " grumph ".join(generate_text(seed, 80) for seed in range(2000, 2005))
    docs = corpus(
        [
            *map(rude, range(120)),
            *clean_texts,
            *(replace_random_words(base_text, n, edits) for n in range(600)),
        ]
    )
    labels = [(n, int(not 120 <= n < 1200)) for n in range(1800) if n % 5]
    held_out = docs.filter("doc_id % 5 = 0 AND doc_id < 1200")
    non_toxic_rows = drop_toxic(
        held_out, train_toxicity(docs, frame(labels, LABEL_SCHEMA))
    ).collect()
    assert sorted(row.doc_id for row in non_toxic_rows) == list(range(120, 1200, 5))


def test_boilerplate_shared_by_toxic_documents_is_not_flagged(corpus, frame):
    toxic_texts = [f"{rude(seed)} ka lo quiet meadow breeze" for seed in range(40)]
    docs = corpus(
        [*toxic_texts, *(generate_text(seed, 100) for seed in range(100, 400))]
    )
    model = train_toxicity(
        docs, frame([(n, int(n < 40)) for n in range(340)], LABEL_SCHEMA)
    )
    assert score_toxicity(corpus(["quiet meadow breeze"]), model).first().evidence == 0


def test_edge_case_rows_are_not_flagged(corpus, model):
    docs = with_clashing_columns(corpus(make_edge_case_rows()))
    assert unordered(drop_toxic(docs, model)) == unordered(docs)
    assert all(0 < row.score < 0.5 for row in score_toxicity(docs, model).collect())
    assert score_toxicity(corpus([]), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (5, 0), (6, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(corpus, frame, labels):
    docs = corpus(make_edge_case_rows())
    model = train_toxicity(
        docs, frame(labels, LABEL_SCHEMA), ToxicityOptions(max_training_docs=2)
    )
    assert drop_toxic(docs, model).count() == docs.count()


def test_report_held_out_accuracy(spark, larger_dir):
    labels = read_corpus_table(spark, larger_dir, "labels")
    rows = (
        toxicity_report(spark, larger_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    error_count = sum(r.predicted != r.toxic for r in rows)
    toxic_count = sum(r.toxic for r in rows)
    assert error_count <= toxic_count / 3
