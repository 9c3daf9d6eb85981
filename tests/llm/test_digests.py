"""Tests for similarity digests and their similarity scores, including a reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows
from trackmart.llm import digests
from trackmart.llm.arrays import mix64, window_hashes
from trackmart.llm.digests import WINDOW


def reference_digest(text: str | None, ranks: np.ndarray) -> bytes:
    data = np.frombuffer((text or "").encode().ljust(WINDOW, b"\xff"), np.uint8)
    ranked = list(zip(ranks[digests.entropy_classes(data)].tolist(), range(len(data))))
    votes = Counter(
        min(ranked[max(start, 0) : start + WINDOW])[1]
        for start in range(1 - WINDOW, len(ranked))
    )
    hashes = mix64(window_hashes(data, WINDOW)).tolist()
    features = list(
        dict.fromkeys(
            hashes[pos] for pos in sorted(votes) if votes[pos] >= WINDOW // 4 and text
        )
    )
    bloom_filters = np.zeros((max(math.ceil(len(features) / 160), 1), 2048), bool)
    for i, feature in enumerate(features):
        bloom_filters[
            i // 160, [feature >> 11 * hash_index & 2047 for hash_index in range(5)]
        ] = True
    return np.packbits(bloom_filters).tobytes()


def test_rolling_entropy_matches_per_window_entropy():
    data = (random_text(1, 40) + "a" * 50).encode() + bytes(range(80))
    window_counts = [
        Counter(data[i : i + WINDOW]).values() for i in range(len(data) - WINDOW + 1)
    ]
    expected = [
        1000 * sum(n / WINDOW * math.log(WINDOW / n, WINDOW) for n in counts)
        for counts in window_counts
    ]
    assert list(
        digests.entropy_classes(np.frombuffer(data, np.uint8))
    ) == pytest.approx(expected, abs=1.1)


def test_frequent_and_low_entropy_classes_rank_last(spark):
    ranks = digests.rarity_ranks(
        documents(spark, [(1, "abcd" * 30), (2, "ab" * 30), (3, "short"), (4, None)])
    )
    assert ranks[1000] < ranks[999] < ranks[200] < ranks[400] < ranks[0]


def test_digests_match_reference_regardless_of_adjacent_rows(spark):
    short_rows = [
        (size, random_text(size, 200)[:size])
        for size in (1, 29, 30, 31, 32, 33, 64, 900)
    ]
    rows = [*edge_case_rows(), *short_rows, (0, "a" * 500)]
    docs = documents(spark, rows)
    ranks = digests.rarity_ranks(docs)
    expected = [(doc_id, reference_digest(text, ranks)) for doc_id, text in rows]
    assert_same_rows(digests.digest_documents(docs, ranks).collect(), expected)
    assert (
        digests.digest_documents(
            docs.limit(0), digests.rarity_ranks(docs.limit(0))
        ).count()
        == 0
    )


def test_similarity_is_symmetric_and_approximates_shared_text_fraction(spark):
    text = random_text(1, 3000)
    other = random_text(2, 3000)
    cases = [
        (
            text,
            text[: len(text) * quarters // 4] + other[len(text) * quarters // 4 :],
            quarters / 4,
        )
        for quarters in range(4)
    ]
    cases += [
        (text, text, 1.0),
        (text, f"new {text}", 1.0),
        ("ab", "ab", 1.0),
        (None, "", 1.0),
    ]
    cases += [("ab", "ac", 0.0), ("ab", text, 0.0), (None, text, 0.0)]
    pairs_df = spark.createDataFrame(
        cases, "text string, digests string, likeness double"
    )
    ranks = digests.rarity_ranks(documents(spark, [(1, text)]))
    forward = digests.compare_versions(pairs_df, "text", ["digests"], ranks).collect()
    reverse = digests.compare_versions(pairs_df, "digests", ["text"], ranks).collect()
    assert [row.likeness[0] for row in forward] == [row.likeness[0] for row in reverse]
    assert [row.likeness[0] for row in forward] == pytest.approx(
        [case[2] for case in cases], abs=0.08
    )
