"""Tests for chunked encoding against the reference tokenizer, and token store round trips."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tablewright.llm.queries import token_store_report
from tablewright.llm.token_store import read_tokens, write_tokens
from tablewright.llm.tokenizer import DEFAULT_VOCABULARY, Encoder
from tablewright.session import settings as session_settings
from tests.llm.prose import (
    make_edge_case_rows,
    generate_text,
    unordered,
    with_clashing_columns,
)

FRAGMENTS = [*"aZ9é,.' \n\t\r\x00\x1c\x85\xa0   　😀", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS + [" "] * 5)).map("".join), max_size=4
)


def load(name):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    return (
        Encoder(definition),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    return load(request.param)


def stored_rows(rows):
    _, encode = load(DEFAULT_VOCABULARY)
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda r: (r[0] is not None, r[0], (r[1] or "").encode())
    ):
        ids = [*encode(text or ""), 0]
        yield doc_id, start, len(ids), ids
        start += len(ids)


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    encoder, encode = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(encode, texts)
    )


def test_report_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    expected = unordered(
        (doc_id, start, size, zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, size, ids in stored_rows(sample_texts.items())
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert unordered(token_store_report(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "none", "null"]
)
def test_round_trip(spark, corpus, tmp_path, rows):
    write_tokens(with_clashing_columns(corpus(rows)), str(tmp_path))
    assert unordered(read_tokens(spark, str(tmp_path))) == unordered(stored_rows(rows))


def test_short_documents_support_lookup_by_id_and_dictionary_compression(
    spark, corpus, tmp_path
):
    rows = [
        (n, f"{generate_text(n % 7, 20)} {generate_text(n, 5)}") for n in range(1500)
    ]
    expected = list(stored_rows(rows))
    write_tokens(corpus(rows), str(tmp_path))
    assert (
        unordered(read_tokens(spark, str(tmp_path), [3, 700, 9999]))
        == expected[3:701:697]
    )
    assert read_tokens(spark, str(tmp_path), []).count() == 0
    baseline_size = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for *_, ids in expected
    )
    assert (
        sum(map(len, pq.read_table(tmp_path / "blocks")["frames"].to_pylist()))
        < 0.6 * baseline_size
    )


def test_store_rejects_overwrite_and_mismatched_dictionary(spark, corpus, tmp_path):
    write_tokens(corpus(["first"]), f"{tmp_path}/store")
    with pytest.raises(AnalysisException):
        write_tokens(corpus(["second"]), f"{tmp_path}/store")
    spark.read.parquet(f"{tmp_path}/store/blocks").write.parquet(
        f"{tmp_path}/mixed/blocks"
    )
    manifest = spark.read.parquet(f"{tmp_path}/store/manifest")
    manifest.withColumn("dictionary", lit(b"another")).write.parquet(
        f"{tmp_path}/mixed/manifest"
    )
    with pytest.raises(PythonException, match="another dictionary"):
        read_tokens(spark, f"{tmp_path}/mixed").collect()
