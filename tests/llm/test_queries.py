"""Tests for the predefined queries on the sample corpus, checked against its tables and reference libraries."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

from tests.llm.test_packing import ids_of
from tests.llm.test_simhash import simhash
from tests.llm.test_tokens import whole_text_encoder
from trackmart.llm import queries
from trackmart.llm.documents import read_corpus_table


@pytest.fixture(scope="module")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tiny_dir) -> dict[int, str]:
    return dict(read_corpus_table(spark, tiny_dir).select("doc_id", "text").collect())


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    predictions = (
        queries.document_languages(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_detects_held_out_toxic_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    assert scored_df.join(
        queries.toxicity_training_labels(spark, data_dir), "doc_id"
    ).isEmpty()
    predictions = scored_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    for flag_col in ("predicted", "rejected"):
        assert np.mean([row[flag_col] for row in predictions if row.toxic]) > 0.85
        assert np.mean([row[flag_col] for row in predictions if not row.toxic]) < 0.02


def test_token_counts_flag_long_documents(spark, tiny_dir, texts):
    counts = {
        doc_id: len(whole_text_encoder("byte_bpe_50k.json")(text))
        for doc_id, text in texts.items()
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in queries.token_counts(spark, tiny_dir).collect()
    }
    assert actual == {doc_id: (count, count > 512) for doc_id, count in counts.items()}


def test_fingerprints_are_unsigned_hexadecimal(spark, tiny_dir, texts):
    actual = dict(
        queries.near_duplicate_groups(spark, tiny_dir)
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert actual == {
        doc_id: f"{simhash(text) % 2**64:016x}" for doc_id, text in texts.items()
    }


def test_piece_checksums_match_token_ids(spark, tiny_dir, texts):
    for piece in queries.packed_pieces(spark, tiny_dir).collect():
        token_ids = ids_of(texts[piece.doc_id])[
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_detects_benchmark_contamination_and_license_notices(spark, tiny_dir, texts):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_corpus_table(spark, tiny_dir, "benchmark").collect()
    ]
    is_contaminated = {
        doc_id: any(item in normalize(text) for item in items)
        for doc_id, text in texts.items()
    }
    assert (
        dict(queries.benchmark_contamination(spark, tiny_dir).collect())
        == is_contaminated
    )
    has_license = {
        doc_id: bool(re.search("license|rights reserved", normalize(text)))
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: bool(row.licenses)
        for row in queries.document_licenses(spark, tiny_dir).collect()
    } == has_license
