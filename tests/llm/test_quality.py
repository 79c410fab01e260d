"""Tests for quality metrics against a pure-Python reference, and for quality rules on examples."""

import re
from collections import Counter

import pytest

from tablewright.llm.corpus import read_corpus_table
from tablewright.llm.quality import QualityRule, evaluate_quality
from tablewright.llm.queries import quality_report
from tests.llm.prose import (
    make_edge_case_rows,
    generate_text,
    unordered,
    with_clashing_columns,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(doc_id, text):
    word_pattern = re.compile(r"[^ \t-\r]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
    )


def test_report_matches_reference_counts(spark, sample_dir, sample_texts):
    report = quality_report(spark, sample_dir)
    assert unordered(report.select(COUNT_COLUMNS)) == unordered(
        reference_counts(*r) for r in sample_texts.items()
    )
    assert report.filter("base_failed AND kept").isEmpty()


def test_edge_cases_match_reference_counts(corpus):
    eight_words = "a b c d e f g h"
    texts = [
        eight_words,
        f"{eight_words} x {eight_words}",
        "a " * 8,
        "a " * 9,
        "a\na\r\na\n \n \n",
        "a b " * 20_000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    actual = evaluate_quality(with_clashing_columns(corpus(rows))).select(COUNT_COLUMNS)
    assert unordered(actual) == unordered(reference_counts(*row) for row in rows)
    assert evaluate_quality(corpus([])).count() == 0


def test_low_quality_examples_violate_expected_rules(corpus):
    lines = [
        f"The {generate_text(seed, 4)} of {generate_text(-seed - 50, 3)}"
        for seed in range(10)
    ]
    examples = {
        "\n".join(lines): [],
        lines[0]: ["n_words"],
        " | ".join(lines).replace(" of", " # of"): ["symbols_per_word"],
        "!!! ".join(lines): ["exclamations_per_word"],
        " ".join(f"w{n}" for n in range(50)): ["stop_word_share"],
        "\n".join(lines[:3] * 4): ["repeated_word_share", "duplicate_line_share"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_share"],
        "...\n".join(lines): ["ellipsis_line_share"],
    }
    actual = sorted(
        evaluate_quality(corpus(examples)).select("doc_id", "broken_rules").collect()
    )
    assert [violations for _, violations in actual] == list(examples.values())


def test_rule_bounds_are_inclusive_and_configurable(corpus):
    docs = corpus(["a", "a b", "a b c", "a b c d"])
    passing_docs = evaluate_quality(docs, [QualityRule("n_words", 2, 3)]).filter("kept")
    assert unordered(passing_docs.select("doc_id")) == [(1,), (2,)]
    assert evaluate_quality(docs, []).filter("kept").count() == 4
    with pytest.raises(ValueError):
        QualityRule("beauty", at_least=1)


def test_plan_has_no_python_udf_or_shuffle(corpus):
    plan = (
        evaluate_quality(corpus(["a"]).coalesce(1))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange|Generate", plan)


def test_quality_filter_agrees_with_labels(spark, larger_dir):
    labels = read_corpus_table(spark, larger_dir, "labels")
    labeled_df = (
        quality_report(spark, larger_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2
