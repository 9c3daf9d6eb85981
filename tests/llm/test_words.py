"""Tests for word hashing and the low-level array utilities used by the operators."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from trackmart.llm.arrays import sliding_minimum, window_hashes
from trackmart.llm.batches import slices_by_bytes
from trackmart.llm.words import hash_words_and_stems, hash_words

fast_settings = settings(max_examples=100, deadline=None, database=None)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@fast_settings
@given(
    st.lists(
        st.none() | st.text("abAÉé1 ,_’\n東京", max_size=12), min_size=1, max_size=6
    )
)
def test_word_hashes_are_equal_iff_lowercased_words_are_equal(texts):
    expected = [re.findall("[東京]|[abé1]+", (text or "").lower()) for text in texts]
    hashes, bounds = hash_words(pa.array(texts, pa.string()))
    assert list(np.diff(bounds)) == list(map(len, expected))
    assert_one_to_one(sum(expected, []), hashes)


@fast_settings
@given(st.text("abÉé ", max_size=40))
def test_stem_hashes_use_prefixes_and_differ_from_word_hashes(text):
    word_forms = [
        (length, word[:length])
        for word in text.lower().split()
        for length in (None, 2, 3)
    ]
    assert_one_to_one(
        word_forms, hash_words_and_stems(pa.array([text]), (2, 3)).hashes.ravel()
    )


@fast_settings
@given(st.text("ab", min_size=40, max_size=90), st.integers(1, 40))
def test_window_hashes_and_sliding_minimum_match_brute_force(text, width):
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    data = np.frombuffer(text.encode(), np.uint8)
    assert_one_to_one(windows, window_hashes(data, width))
    assert sliding_minimum(data, width).tobytes().decode() == "".join(map(min, windows))


def test_slices_are_balanced_by_bytes_and_isolate_oversized_rows():
    texts = pa.array(["é" * 2, None, "abcd", "x" * 50, "a", "b"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slices_by_bytes(texts, 8, 0)
    ] == [(0, 3), (3, 4), (4, 6)]
