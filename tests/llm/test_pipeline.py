"""End-to-end tests for the corpus pipeline and the output of each stage."""

import pytest

import corpus_pipeline
from tablewright.llm.corpus import read_corpus_table
from tests.llm.prose import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    unordered,
    with_clashing_columns,
)


def write_data_folder(path, docs, labels, benchmark):
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, corpus, frame, tmp_path):
    texts = {n: generate_text(n, 100) for n in range(100, 300)}
    # The toxic word and the password are synthetic test data.
    toxic_texts = {
        n: " blargh ".join(generate_text(4 * n + k, 25) for k in range(4))
        for n in range(300, 330)
    }
    injected_texts = {
        400: texts[100],
        401: replace_random_words(texts[101], 1, 1),
        402: "a password=abcdefghijklm b",
    }
    docs = with_clashing_columns(
        corpus(
            [*make_edge_case_rows(), *(texts | toxic_texts | injected_texts).items()]
        )
    )
    docs = docs.selectExpr("*", "string(NULL) AS source", "0L AS n_chars")
    labels = frame(
        [(n, int(n in toxic_texts)) for n in texts | toxic_texts],
        "doc_id long, toxic int",
    )
    benchmark = frame([(1, texts[102][:200])], "item_id long, text string")
    data_dir = write_data_folder(tmp_path / "in", docs, labels, benchmark)

    packed = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    expected_ids = {row.doc_id for row in docs.collect()}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(toxic_texts), {400, 401}, {102}, set()]
    ):
        stage_df, expected_ids = (
            spark.read.parquet(f"{tmp_path}/out/{name}"),
            expected_ids - dropped_ids,
        )
        assert stage_df.dtypes == docs.dtypes
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == expected_ids
    assert unordered(stage_df.filter("doc_id = 402")[["text", "n_chars"]]) == [
        ("a [REDACTED] b", 14)
    ]
    assert unordered(packed.filter("piece = 0").select("doc_id")) == unordered(
        stage_df[["doc_id"]]
    )


@pytest.mark.parametrize("condition", ["true", "false"])
def test_pipeline_runs_on_sample_and_empty_tables(
    spark, sample_dir, tmp_path, condition
):
    names = "documents", "labels", "benchmark"
    tables = [
        read_corpus_table(spark, sample_dir, name).filter(condition) for name in names
    ]
    n_packed = (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, *tables))
        .filter("piece = 0")
        .count()
    )
    assert 0.7 * tables[0].count() <= n_packed <= 0.99 * tables[0].count()
