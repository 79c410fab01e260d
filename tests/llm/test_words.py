"""Tests for the array helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import arrays
from tablewright.llm.words import ALPHANUMERIC, NON_SPACE, Words

TEXTS = st.lists(st.text("aaaAAb0é \n,\x00", max_size=40), max_size=6)
WORD_PATTERNS = {NON_SPACE: rb"\S+", ALPHANUMERIC: rb"[a-z0-9\x80-\xff]+"}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
def test_words_match_regex_and_share_hash_only_when_equal(texts, word_bytes):
    expected = [
        re.findall(WORD_PATTERNS[word_bytes], text.encode().lower()) for text in texts
    ]
    words = Words(pa.array(["sliced off", *texts])[1:], word_bytes)
    actual = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert actual == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_without_overlap_or_adjacency(spans):
    starts, sizes = np.array(spans, int).reshape(-1, 2).T
    low, high = arrays.merge_spans(starts, starts + sizes)
    assert arrays.concat_ranges(low, high - low).tolist() == sorted(
        set(arrays.concat_ranges(starts, sizes))
    )
    assert (low[1:] > high[:-1]).all()


def test_rebatch_reassembles_groups_split_across_batches():
    batch_keys = [[1, 1], [], [1, 2, 3], [3], [3, 4]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in arrays.rebatch_by_group(batches, "key")
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3, 3], [4]]
