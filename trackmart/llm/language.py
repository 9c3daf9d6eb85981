"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing". Each letter has a fixed random vector of
+1/-1 values. A trigram's vector is the element-wise product of its letters' vectors, each rotated by its position. A
text's profile is the sum of its trigram vectors, and a language's prototype is the same sum over all of its texts. The
predicted language is the nearest prototype by cosine similarity.

Trigrams are weighted by the square root of their count, so that repeated lines and duplicates do not dominate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from trackmart.llm.arrays import GOLDEN_RATIO_64, changes, mix64, run_bounds
from trackmart.llm.batches import Batches, map_batches, slices_by_bytes
from trackmart.llm.documents import select_id_and_text
from trackmart.llm.words import to_lowercase_code_points

UNDETERMINED = "und"
DIMENSIONS = 2048
# Limits the size of the prototypes, which are broadcast to every task.
MAX_LANGUAGES = 1000

_LETTER_BITS = 21
_TRIGRAMS_PER_BATCH = 256
_SLICE_BYTES, _ROW_BYTES = 1 << 18, 1 << 10


class Prototypes(NamedTuple):
    """The learned languages in sorted order, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray


def trigram_counts(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count trigrams per group of texts and return (trigram, group, count) arrays sorted by trigram.

    A trigram is a letter and its two neighbours, packed into an integer. Non-letters are treated as spaces.
    """
    code_points, bounds = to_lowercase_code_points(texts, str.isalpha)
    is_present = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_present)
    letter_ids = (np.cumsum(is_present) - 1)[code_points]
    shape = (len(alphabet),) * 3 + (int(groups.max()) + 1,)
    flat_idx = (letter_ids[:-2] * shape[1] + letter_ids[1:-1]) * shape[2] + letter_ids[
        2:
    ]
    flat_idx = np.sort(
        (flat_idx * shape[3] + np.repeat(groups, np.diff(bounds))[1:])[
            code_points[1:-1] != 0
        ]
    )
    runs = run_bounds(changes(flat_idx))
    first, second, third, group = np.unravel_index(flat_idx[runs[:-1]], shape)
    return (
        (alphabet[first] << _LETTER_BITS | alphabet[second]) << _LETTER_BITS
        | alphabet[third],
        group,
        np.diff(runs),
    )


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Return each trigram's vector as packed bits. A set bit encodes -1, so element-wise multiplication is an XOR."""
    word_ids = np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64)
    packed = np.zeros((len(trigrams), len(word_ids)), np.uint64)
    for position in range(3):
        letters, letter_idx = np.unique(
            trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        letter_vectors = mix64(
            (letters.astype(np.uint64)[:, None] * len(word_ids) + word_ids)
            * GOLDEN_RATIO_64
        )
        packed ^= np.roll(letter_vectors, position, axis=1)[letter_idx]
    return packed.view(np.uint8)


def sum_trigram_vectors(
    trigrams: np.ndarray, groups: np.ndarray, counts: np.ndarray, group_count: int
) -> np.ndarray:
    """Return the weighted sum of each group's trigram vectors. Integer weights make the sum order-independent."""
    is_first = changes(trigrams)
    columns = np.cumsum(is_first) - 1
    bounds = run_bounds(is_first)
    vectors = trigram_vectors(trigrams[is_first])
    weights = np.rint(4 * np.sqrt(counts))
    totals = np.bincount(groups, weights, group_count)
    exact_dtype = np.float32 if totals.max(initial=0) < 1 << 24 else np.float64
    negative_sums = np.zeros((group_count, DIMENSIONS), exact_dtype)
    for start in range(0, len(vectors), _TRIGRAMS_PER_BATCH):
        bits = np.unpackbits(vectors[start : start + _TRIGRAMS_PER_BATCH], axis=1)
        entries = slice(bounds[start], bounds[start + len(bits)])
        weight_matrix = np.zeros((group_count, len(bits)), exact_dtype)
        weight_matrix[groups[entries], columns[entries] - start] = weights[entries]
        negative_sums += weight_matrix @ bits.astype(exact_dtype)
    return totals[:, None] - 2.0 * negative_sums


def learn_prototypes(docs: DataFrame) -> Prototypes:
    """Learn one prototype per `lang` from `text`. Documents with a null in either column or no letters are ignored."""

    def count_trigrams(batches: Batches) -> Batches:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            slice_counts = []
            for rows in slices_by_bytes(batch["text"], 4 * _SLICE_BYTES, _ROW_BYTES):
                lang_ids, groups = np.unique(
                    languages.indices[rows], return_inverse=True
                )
                trigrams, group, counts = trigram_counts(batch["text"][rows], groups)
                slice_counts.append(
                    pa.table(
                        {"lang": lang_ids[group], "trigram": trigrams, "count": counts}
                    )
                )
            summed = (
                pa.concat_tables(slice_counts)
                .group_by(["lang", "trigram"], False)
                .aggregate([("count", "sum")])
            )
            yield from summed.set_column(
                0, "lang", languages.dictionary.take(summed["lang"])
            ).to_batches()

    def sum_vectors(batches: Batches) -> Batches:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            trigrams, groups, counts = map(
                np.asarray, (batch["trigram"], languages.indices, batch["count"])
            )
            sums = sum_trigram_vectors(
                trigrams, groups, counts, len(languages.dictionary)
            )
            yield pa.record_batch({"lang": languages.dictionary, "sums": list(sums)})

    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    counts = map_batches(
        labelled, count_trigrams, "lang string, trigram bigint, count_sum bigint"
    )
    counts = counts.groupBy("lang", "trigram").agg(F.sum("count_sum").alias("count"))
    partial_sums = map_batches(
        counts, sum_vectors, "lang string, sums array<double>"
    ).select("lang", posexplode("sums"))
    totals = (
        partial_sums.groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
        .limit(MAX_LANGUAGES * DIMENSIONS + 1)
        .toArrow()
    )
    if len(totals) > MAX_LANGUAGES * DIMENSIONS:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    totals = totals.sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = totals["sum"].to_numpy().reshape(-1, DIMENSIONS)
    return Prototypes(
        pc.unique(totals["lang"]).to_pylist(),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict each document's language from its full text alone, returning `doc_id`, `lang_pred` and `score`.

    The score is the cosine similarity, clipped to [0, 1]. Null texts and texts with no letters get `und` with score 0,
    as do all texts if there are no prototypes. Ties go to the language that sorts first. Each input row produces one
    output row, even with a null or duplicate id. No shuffle is required.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)

    def identify(batches: Batches) -> Batches:
        languages, vectors = broadcast_prototypes.value
        labels = pa.array([*languages, UNDETERMINED])
        for batch in batches:
            best_idx = np.full(len(batch), len(languages))
            scores = np.zeros(len(batch))
            for rows in (
                slices_by_bytes(batch["text"], _SLICE_BYTES, _ROW_BYTES)
                if languages
                else ()
            ):
                texts = batch["text"][rows]
                profiles = sum_trigram_vectors(
                    *trigram_counts(texts, np.arange(len(texts))), len(texts)
                )
                norms = np.linalg.norm(profiles, axis=1)
                cosines = profiles @ vectors.T / np.maximum(norms, 1)[:, None]
                best_idx[rows] = np.where(
                    norms > 0, cosines.argmax(axis=1), len(languages)
                )
                scores[rows] = cosines.max(axis=1).clip(0, 1).round(9)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(best_idx),
                    "score": scores,
                }
            )

    return map_batches(
        select_id_and_text(docs),
        identify,
        "doc_id bigint, lang_pred string, score double",
    )
