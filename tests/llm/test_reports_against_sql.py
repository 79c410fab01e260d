"""Tests comparing corpus reports with their reference SQL, where a SQL equivalent exists."""

import pytest

from tablewright.llm.queries import (
    contamination_report,
    near_duplicate_report,
    quality_report,
)
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.llm.prose import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def odd_corpus_dir(corpus, frame, tmp_path_factory):
    """Path to a synthetic corpus of edge cases, near-duplicates, low-quality and contaminated text."""
    data_dir = tmp_path_factory.mktemp("corpus")
    passage = generate_text(20, 200)
    near_duplicates = [replace_random_words(passage, seed, seed) for seed in range(8)]
    low_quality = [
        "- the item\n" * 30,
        "wait for it...\r\n \n" * 9,
        "BUY $$$ now!!! " * 8,
        "One, TWO",
    ]
    docs = with_clashing_columns(
        corpus([*make_edge_case_rows(), *enumerate(near_duplicates + low_quality, 100)])
    )
    items = [
        (9, passage[:150]),
        (10, passage[90:300].upper()),
        (10, "one two"),
        (None, "ONE"),
    ]
    benchmark = frame([*items, (11, None), (12, "?!")], "item_id long, text string")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "larger_dir", "odd_corpus_dir"])
@pytest.mark.parametrize(
    "report", [near_duplicate_report, quality_report, contamination_report]
)
def test_report_matches_reference_sql(spark, request, report, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(report(spark, data_dir), get_reference_sql(report), data_dir)
