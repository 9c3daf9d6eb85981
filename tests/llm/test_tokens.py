"""Tests for token counts and IDs against the reference tokenizer libraries."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    edge_case_rows,
    measure_peak_memory_mib,
    random_text,
)
from tests.support import assert_same_rows, get_final_plan
from trackmart.llm import tokens
from trackmart.llm.batches import flatten_bytes
from trackmart.llm.tokens import Encoder, count_tokens
from trackmart.llm.vocabulary import Vocabulary

FRAGMENTS = [*" \n\t\r.,'sA1é́Σ東𝄞\0\x1c\x85\xa0 ᠎   　", "  ", "re", "<|endoftext|>"]
FRAGMENTS += [" Word", "\nStraße", " ÷ÿ"]
load_vocabulary = cache(Vocabulary.read)


@cache
def whole_text_encoder(file: str):
    if file.endswith(".model"):
        return SentencePieceProcessor(model_proto=load_vocabulary(file).content).encode
    tokenizer = Tokenizer.from_buffer(load_vocabulary(file).content)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("file", "splits"),
    [
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", True),
        ("piece_bpe_32k.model", False),
    ],
)
@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_split_encoding_matches_whole_text_encoding(file, splits, texts):
    encoder = Encoder(load_vocabulary(file))
    batch = pa.array(texts, pa.string())
    expected = [whole_text_encoder(file)(text or "") for text in texts]
    ids, bounds = encoder.ids(batch)
    assert encoder.splits == splits
    assert [list(text_ids) for text_ids in np.split(ids, bounds[1:-1])] == expected
    assert list(encoder.lengths(batch)) == list(map(len, expected))


def test_encoding_is_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 30)
    encoder = Encoder(load_vocabulary("byte_bpe_50k.json"))
    for text in (random_text(seed, 50) for seed in (1, 2, 1, 3, 2)):
        assert list(encoder.ids(pa.array([text]))[0]) == whole_text_encoder(
            "byte_bpe_50k.json"
        )(text)


@pytest.mark.parametrize("slice_bytes", [1, 2, 7])
def test_split_bounds_are_independent_of_slice_size(monkeypatch, slice_bytes):
    flattened = flatten_bytes(
        pa.array([first + second for first in FRAGMENTS for second in FRAGMENTS])
    )
    expected = tokens.find_safe_split_bounds(*flattened)
    monkeypatch.setattr(tokens, "SLICE_BYTES", slice_bytes)
    assert np.array_equal(tokens.find_safe_split_bounds(*flattened), expected)


def test_encoding_large_batch_has_bounded_peak_memory():
    encoder = Encoder(load_vocabulary("word_bpe_49k.json"))
    texts = pa.array(["of the " * 500] * 1000)
    assert measure_peak_memory_mib(lambda: encoder.ids(texts)) < 30


def test_counts_tokens_for_every_row_without_shuffle(spark):
    encode = whole_text_encoder("byte_bpe_50k.json")
    docs = documents(spark, edge_case_rows())
    counts_df = count_tokens(docs, "byte_bpe_50k.json")
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows(counts_df.collect(), expected)
    assert "Exchange" not in get_final_plan(counts_df)
    assert count_tokens(docs.limit(0), "byte_bpe_50k.json").count() == 0
