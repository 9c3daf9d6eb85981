"""Tests for the distributed suffix array and substring deduplication, checked against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    sort_by_id_and_text,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, rows_of
from trackmart.llm import suffix_array
from trackmart.llm.repeats import find_repeats, remove_repeats


def brute_force_repeats(rows, window: int):
    seen = set()
    for doc_id, text in sort_by_id_and_text(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, window: int, **options):
    actual = find_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in actual
    ]
    assert_same_rows(actual, brute_force_repeats(rows, window))


def test_sorts_suffixes_within_and_across_ranges_with_wide_ranks(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "_RANK_ROOM", 1 << 32)
    rng, depth = random.Random(1), 20
    texts = [
        bytes(rng.choices(b"\0a\xff", [20, 1, 1], k=size))
        for size in (*range(40), 900, 901, 902)
    ]
    texts.append(b"ab" * 700)
    blocks_df = spark.createDataFrame(
        list(enumerate(texts)), "block bigint, symbols binary"
    ).coalesce(2)

    def extract_prefixes(block):
        starts = np.arange(len(block["symbols"]))
        return starts, {
            "prefix": np.array(
                [block["symbols"][i : i + depth].hex() for i in starts], f"S{2 * depth}"
            )
        }

    def collect_prefixes(suffixes):
        return pa.table({"prefixes": [suffixes["prefix"].tolist()]})

    with suffix_array.scan_suffix_array(
        blocks_df,
        depth,
        extract_prefixes,
        collect_prefixes,
        "prefixes array<binary>",
        200,
    ) as scanned_df:
        actual = sorted(
            (row.prefixes for row in scanned_df.collect()),
            key=lambda prefixes: (prefixes[0], prefixes[-1]),
        )
    expected = [
        text[i : i + depth].hex().encode() for text in texts for i in range(len(text))
    ]
    assert len(actual) > 10 and sum(actual, []) == sorted(expected)


def assert_suffixes_sorted(
    spark, texts: list[bytes], depth: int, select_starts, records_per_range: int
):
    blocks_df = spark.createDataFrame(
        list(enumerate(texts)), "block bigint, symbols binary"
    ).coalesce(2)

    def extract_prefixes(block):
        starts = np.array(select_starts(len(block["symbols"])), np.int64)
        return starts, {
            "prefix": np.array(
                [block["symbols"][i : i + depth].hex() for i in starts], f"S{2 * depth}"
            )
        }

    def collect_prefixes(suffixes):
        return pa.table({"prefixes": [suffixes["prefix"].tolist()]})

    with suffix_array.scan_suffix_array(
        blocks_df,
        depth,
        extract_prefixes,
        collect_prefixes,
        "prefixes array<binary>",
        records_per_range,
    ) as scanned_df:
        actual = sorted(
            (row.prefixes for row in scanned_df.collect()),
            key=lambda prefixes: (prefixes[0], prefixes[-1]),
        )
    expected = [
        text[i : i + depth].hex().encode()
        for text in texts
        for i in select_starts(len(text))
    ]
    assert sum(actual, []) == sorted(expected)


@pytest.mark.parametrize(("depth", "rank_room"), [(126, 16), (127, 1 << 32)])
def test_sorts_sparse_suffixes_to_full_depth(spark, monkeypatch, depth, rank_room):
    monkeypatch.setattr(suffix_array, "_RANK_ROOM", rank_room)
    rng = random.Random(3)
    texts = [
        bytes(rng.choices(b"\0a\xff", [200, 1, 1], k=size))
        for size in (*range(30), *range(1500, 1509))
    ]
    assert_suffixes_sorted(
        spark,
        texts,
        depth,
        lambda size: random.Random(size).sample(range(size), size // 6),
        2000,
    )


def test_skips_ranking_suffixes_not_needed_for_comparisons(spark, monkeypatch):
    original_ranks = suffix_array._SampleSort.ranks
    payload_sizes = []

    def record_payload_sizes(*args):
        replies = original_ranks(*args)
        payload_sizes.extend(len(row.parcel) for row in replies.rows.collect())
        return replies

    monkeypatch.setattr(suffix_array._SampleSort, "ranks", record_payload_sizes)
    texts = [random.Random(seed).randbytes(9000) for seed in range(2)]
    bytes_per_reply = 8
    assert_suffixes_sorted(spark, texts, 100, lambda size: range(0, size, 100), 50_000)
    assert sum(payload_sizes) / bytes_per_reply < 0.6 * sum(map(len, texts))


def test_matches_brute_force_on_highly_repetitive_text(spark):
    rng = random.Random(2)
    doc_ids = rng.sample(range(-(10**12), 10**12), 60)
    rows = [
        (doc_id, "".join(rng.choices("aaabé", k=rng.randrange(200))))
        for doc_id in doc_ids
    ]
    assert_matches_brute_force(spark, rows, 9, task_records=150)


def test_matches_brute_force_on_duplicates_edits_periodic_text_and_edge_cases(spark):
    shared_text = random_text(10, 70)
    ascii_text = random_text(11, 40, "abcdefgh")
    texts = [
        f"{random_text(seed, seed % 7)} {shared_text[seed % 5 :]} {random_text(-seed, 5)}"
        for seed in range(20, 60)
    ]
    texts += [
        shared_text,
        shared_text,
        shared_text[:200] + "#" + shared_text[201:],
        "z" * 99,
        "y" * 100,
        "x" * 101,
        "abc" * 2000,
    ]
    texts += [
        ascii_text,
        f"<{ascii_text[:99]}>",
        f"<{ascii_text[5:105]}>",
        ascii_text[:50],
        ascii_text[50:110],
        ascii_text[:100] + ascii_text[120:220],
    ]
    texts += [random_text(3, 60_000)[249_000:252_000]]
    assert_matches_brute_force(
        spark, [*enumerate(texts, start=100), *edge_case_rows()], 100, task_records=2000
    )


def test_treats_rows_with_null_or_duplicate_ids_as_separate_documents(spark):
    shared_text = random_text(12, 40)
    rows = [
        (None, f"a{shared_text}"),
        (None, None),
        (1, f"b{shared_text}"),
        (1, f"b{shared_text}"),
        (1, f"{shared_text}c"),
        (2, ""),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    rows = [(1, "xéabcdé"), (2, "yɩabcdè!"), (3, "abcd"), (4, None), (5, "")]
    docs = documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    cleaned_df = remove_repeats(docs, window=3)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(1, "xéabcdé", -1), (2, "y!", 2), (4, None, -1), (5, "", -1)]
    assert rows_of(cleaned_df.select("doc_id", "text", "n_chars", "kept")) == [
        (*row, "kept") for row in expected
    ]


def test_empty_input_returns_no_repeats(spark):
    assert_matches_brute_force(spark, [], 3)
