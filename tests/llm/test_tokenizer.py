"""Tests for encoding overhead: strings sent to the tokenizer library and the per-worker cache."""

import sys
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings

from tablewright.llm import tokenizer
from tablewright.llm.tokenizer import DEFAULT_VOCABULARY, Encoder
from tests.llm.prose import generate_text
from tests.llm.test_token_store import TEXTS, load

DISTINCT_WORDS = " ".join(f"word{n}" for n in range(20_000))


@pytest.fixture(scope="module")
def loaded():
    return load(DEFAULT_VOCABULARY)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_cache_misses_are_batched_and_cache_hits_skip_tokenizer():
    encoder, encode = load(DEFAULT_VOCABULARY)
    spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)

    def count_strings_sent(text):
        spy.reset_mock()
        assert encode_texts(encoder, [text]) == [encode(text)]
        inputs = [
            item
            for call in spy.encode_batch_fast.call_args_list
            for item in call.args[0]
        ]
        return sum(1 if isinstance(item, str) else len(item) for item in inputs)

    assert 0 < count_strings_sent(DISTINCT_WORDS) < 100
    assert count_strings_sent(DISTINCT_WORDS) == 0


def test_cache_does_not_allocate_python_object_per_word():
    encoder, _ = load(DEFAULT_VOCABULARY)
    encode_texts(encoder, ["the vocabulary is read at first use"])
    blocks_before = sys.getallocatedblocks()
    encode_texts(encoder, [DISTINCT_WORDS])
    assert sys.getallocatedblocks() - blocks_before < 2_000


def test_full_cache_stops_growing_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_CHUNKS", 300)
    encoder, encode = load(DEFAULT_VOCABULARY)
    for seed in range(5):
        texts = [
            generate_text(seed, 200),
            "",
            f"{'long' * 20} {generate_text(seed + 1, 50)}",
        ]
        assert encode_texts(encoder, texts) == list(map(encode, texts))
    assert len(encoder._memory) == 300


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_uncached_chunks_do_not_merge_with_adjacent_chunks(loaded, texts):
    encoder, encode = loaded
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizer, "_REMEMBERED_CHUNKS", 0)
        assert encode_texts(encoder, texts) == list(map(encode, texts))
