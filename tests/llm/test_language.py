"""Tests for hyperdimensional language profiles: their construction and their accuracy on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of
from trackmart.llm.language import (
    sum_trigram_vectors,
    identify_languages,
    learn_prototypes,
    trigram_counts,
    trigram_vectors,
)

# Syllables of each synthetic language. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "forth": ["abc", "de", "fgh"],
    "back": ["cba", "ed", "hgf"],
    "greek": "αβγδε",
    "han": "東京都",
}


def vector(trigram: str) -> np.ndarray:
    packed = ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])
    return 1 - 2 * np.unpackbits(trigram_vectors(np.array([packed]))).astype(int)


def make_labelled_docs(spark, seeds, num_words: int):
    rows = [
        (lang, random_text(seed, num_words, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]
    return spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, lang string, text string",
    )


def test_trigram_vectors_bind_letters_by_position():
    assert np.array_equal(vector("abc") * vector("abd"), vector("xyc") * vector("xyd"))
    assert all(
        abs(np.mean(vector("abc") * vector(other))) < 0.1
        for other in ("cba", "acb", "abd", "bca")
    )


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = [random_text(1, 300), "Aaaa, AAAA1b", "42"]
    profiles = sum_trigram_vectors(*trigram_counts(pa.array(texts), np.arange(3)), 3)
    for text, profile in zip(texts, profiles):
        normalized = "".join(
            char if char.isalpha() else "\0" for char in f" {text} ".lower()
        )
        counts = Counter(
            normalized[i - 1 : i + 2]
            for i, char in enumerate(normalized)
            if char.isalpha()
        )
        assert np.all(
            profile
            == sum(
                round(4 * math.sqrt(count)) * vector(trigram)
                for trigram, count in counts.items()
            )
        )


def test_identifies_languages_of_held_out_texts_and_edge_case_rows(spark):
    noise_df = spark.createDataFrame(
        [(0, None, "abc"), (0, "digits", "123"), (0, "silent", None)]
    )
    prototypes = learn_prototypes(
        make_labelled_docs(spark, range(5), 40).union(noise_df)
    )
    held_out_df = make_labelled_docs(spark, range(5, 30), 3)
    assert prototypes.languages == sorted(SYLLABLES)
    assert rows_of(
        identify_languages(held_out_df, prototypes).drop("score")
    ) == rows_of(held_out_df.drop("text"))

    rows = [*edge_case_rows(), (8, "12 + 3!")]
    predictions = identify_languages(documents(spark, rows), prototypes).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert identify_languages(held_out_df.limit(0), prototypes).count() == 0


def test_breaks_ties_alphabetically_and_returns_undetermined_without_prototypes(spark):
    tied_df = spark.createDataFrame(
        [(1, "b", "same"), (2, "a", "same")], "doc_id bigint, lang string, text string"
    )
    assert rows_of(identify_languages(tied_df, learn_prototypes(tied_df))) == [
        (1, "a", 1.0),
        (2, "a", 1.0),
    ]
    assert rows_of(identify_languages(tied_df, learn_prototypes(tied_df.limit(0)))) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
