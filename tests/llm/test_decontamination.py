"""Tests for spaced-seed overlap search, checked against a brute-force comparison of every alignment."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of
from trackmart.llm import decontamination
from trackmart.llm.decontamination import (
    OverlapRule,
    find_overlaps,
    flag_contaminated,
    remove_contaminated,
)


def benchmark(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id bigint, text string"
    ).selectExpr("*", "0 AS seed")


def has_overlap(doc_words: list[str], item_words: list[str]) -> bool:
    min_matches = min(11, len(item_words) - (len(item_words) >= 7))
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize("filter_cells", [1, 1 << 22])
def test_overlaps_match_brute_force_regardless_of_filter_size(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_CELLS", filter_cells)
    rng = random.Random(1)
    items = [
        random_text(size, size).split()
        for size in (5, 7, 8, 10, 11, 12, 13, 14, 20, 40)
    ]
    texts = []
    for seed in range(100, 400):
        injected = [
            "other" if rng.random() < 0.13 else word
            for word in rng.choice(items)[rng.choice([0, 0, 2]) :]
        ]
        texts.append(
            [
                *random_text(seed, rng.choice([0, 9])).split(),
                *injected,
                *random_text(-seed, rng.choice([0, 9])).split(),
            ]
        )
    expected = [
        (n, m)
        for n, words in enumerate(texts)
        for m, item in enumerate(items)
        if has_overlap(words, item)
    ]
    overlaps_df = find_overlaps(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, map(" ".join, items)),
    )
    assert (
        50 < len(expected) < 250
        and rows_of(overlaps_df.select("doc_id", "item_id")) == expected
    )


def test_short_items_match_exactly_or_with_one_substitution_if_at_least_seven_words(
    spark,
):
    items = [[f"w{size}x{i}" for i in range(size)] for size in range(1, 13)]
    cases = [(item, True) for item in items]
    cases += [
        ([*item[:i], "other", *item[i + 1 :]], len(item) >= 7)
        for item in items
        for i in range(len(item))
    ]
    cases += [(["other", *item[1:-1], "other"], False) for item in items]
    docs = documents(
        spark,
        (
            (n, " ".join([random_text(n, n % 3), *words]))
            for n, (words, _) in enumerate(cases)
        ),
    )
    flagged_df = flag_contaminated(docs, benchmark(spark, map(" ".join, items)))
    assert rows_of(flagged_df) == [
        (n, is_contaminated) for n, (_, is_contaminated) in enumerate(cases)
    ]


def test_matching_ignores_case_and_punctuation_and_never_spans_documents(spark):
    words = random_text(1, 16).split()
    rows = [
        (1, "Q: " + ",\n".join(words).upper()),
        (2, " ".join(words[:8])),
        (3, " ".join(words[8:])),
    ]
    docs = documents(spark, rows)
    clean_df = remove_contaminated(docs, benchmark(spark, [" ".join(words)]))
    assert (
        clean_df.dtypes == docs.dtypes
        and rows_of(clean_df.select("doc_id", "text")) == rows[1:]
    )


def test_flags_edge_case_rows_independently(spark):
    leaked_texts = [random_text(1, 60), random_text(3, 60_000)]
    benchmark_df = benchmark(
        spark, [None, "", leaked_texts[0], leaked_texts[0], leaked_texts[1][-120:]]
    )
    expected = [(doc_id, text in leaked_texts) for doc_id, text in edge_case_rows()]
    assert_same_rows(
        flag_contaminated(documents(spark, edge_case_rows()), benchmark_df).collect(),
        expected,
    )


def test_handles_empty_documents_or_benchmark_table(spark):
    docs = documents(spark, [(1, random_text(1, 20))])
    benchmark_df = benchmark(spark, [random_text(1, 20)])
    assert rows_of(flag_contaminated(docs, benchmark_df.limit(0))) == [(1, False)]
    assert flag_contaminated(docs.limit(0), benchmark_df).count() == 0


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapRule(masks=OverlapRule.masks[:2])
