"""Similarity digests built from a text's statistically improbable byte windows.

Based on Roussev, "Data fingerprinting with similarity digests". Each window of `WINDOW` bytes is ranked by how rare its
entropy is in a corpus. Each run of `WINDOW` consecutive windows votes for its rarest, and a window that receives at
least a quarter of its possible votes is selected as a *feature*. Features are inserted into a chain of Bloom filters in
text order, so a digest is about 1/16 the size of its text and an edit affects only the filters from that point on.
Similarity measures how far the bit overlap between two digests' filters exceeds the overlap expected by chance.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from trackmart.functions.sql_text import sql_name
from trackmart.llm.arrays import (
    lengths_to_bounds,
    changes,
    mix64,
    ranges,
    run_bounds,
    sliding_minimum,
    window_hashes,
)
from trackmart.llm.batches import (
    Batches,
    apply_arrow_udf,
    to_binary_array,
    map_batches,
    slices_by_bytes,
    to_utf8_bytes,
)
from trackmart.llm.documents import select_id_and_text

WINDOW = 32
ENTROPY_CLASSES = 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5
# Windows below this entropy class are mostly a single repeated byte, so they are uninformative even when rare.
_LOW_ENTROPY_THRESHOLD = 100
# Bit overlap counts only beyond this many standard deviations above the expected overlap of unrelated filters.
_NOISE_MARGIN = 4
_FILTER_PAIRS_PER_BATCH = 1 << 14

# Lookup table of c * log2(c) for each possible byte count in a window, in fixed point so rolling sums do not drift.
_ENTROPY_TERMS = np.rint(
    [0, *(1024 * count * np.log2(count) for count in range(1, WINDOW + 1))]
).astype(np.int32)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the entropy of each window, scaled so that the maximum possible entropy is 1000."""
    matches_after, matches_before = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_after[:-distance] += is_equal
        matches_before[distance:] += is_equal
    # Rolling update: an entering byte's delta depends on the equal bytes before it, a leaving byte's on those after it.
    deltas = np.diff(_ENTROPY_TERMS).take(matches_before)
    deltas[WINDOW:] -= np.diff(_ENTROPY_TERMS).take(matches_after[:-WINDOW])
    return (
        (_ENTROPY_TERMS[-1] - np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :])
        * (ENTROPY_CLASSES - 1)
        // _ENTROPY_TERMS[-1]
    )


def rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by frequency across all windows in the corpus: rarest is 0, ties favor higher entropy.

    Store these ranks alongside the digests: digests are comparable only if they were built with the same ranks.
    """

    def count_classes(batches: Batches) -> Batches:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for rows in slices_by_bytes(batch["text"]):
                counts += np.bincount(
                    _classify_windows(batch["text"][rows])[2], minlength=len(counts)
                )
        yield pa.record_batch(
            {"class": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    partial_counts = map_batches(
        select_id_and_text(docs).select("text"),
        count_classes,
        "class bigint, windows bigint",
    )
    counts = dict(partial_counts.groupBy("class").sum("windows").collect())
    by_rarity = sorted(
        range(ENTROPY_CLASSES),
        key=lambda one: (one < _LOW_ENTROPY_THRESHOLD, counts.get(one, 0), -one),
    )
    return np.argsort(by_rarity)


def digest(text: Column | str, ranks: np.ndarray) -> Column:
    """Compute the Bloom filter chain of a full text, as binary. The result depends only on the text and `ranks`.

    A null or empty text produces one empty filter. Any other text has at least one feature; a text shorter than a window
    is itself the feature. Ties between equally rare windows go to the first, and repeated features are deduplicated.
    """
    return apply_arrow_udf(partial(_compute_digests, ranks), "binary", text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Compute the symmetric similarity of two digests, from 0 to 1.

    Each filter is scored against its best match in the other digest, and the scores are averaged, weighted by the number
    of set bits. Identical digests score 1, including those of empty texts. A null or an empty text's digest scores 0
    against any other digest.
    """
    return apply_arrow_udf(_digest_similarities, "double", one, other)


def digest_documents(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Return `doc_id` and `digest` for each input row, including rows with null or duplicate ids."""
    return select_id_and_text(docs).select(
        "doc_id", digest("text", ranks).alias("digest")
    )


def compare_versions(
    df: DataFrame, text_col: str, version_cols: list[str], ranks: np.ndarray
) -> DataFrame:
    """Compute digests of `text_col` and `version_cols`, and score each version's similarity to `text_col`.

    Returns three structs: `row` with the input columns, `digests` with a field for the text and for each version, and
    `likeness` with a field for each version.
    """
    input_cols = [text_col, *version_cols]

    def compare(*columns: pa.Array) -> pa.Array:
        digests = [_compute_digests(ranks, column) for column in columns]
        similarities = pa.StructArray.from_arrays(
            [_digest_similarities(digests[0], other) for other in digests[1:]],
            version_cols,
        )
        return pa.StructArray.from_arrays(
            [pa.StructArray.from_arrays(digests, input_cols), similarities],
            ["digests", "likeness"],
        )

    def build_struct_ddl(fields: list[str], data_type: str) -> str:
        return (
            f"struct<{', '.join(f'{sql_name(name)}: {data_type}' for name in fields)}>"
        )

    schema = f"digests {build_struct_ddl(input_cols, 'binary')}, likeness {build_struct_ddl(version_cols, 'double')}"
    compared = df.select(
        struct("*").alias("row"),
        apply_arrow_udf(compare, schema, *input_cols).alias("compared"),
    )
    return compared.select("row", "compared.*")


def _classify_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes padded at both ends, each text's start offset, and each window's entropy class.

    Windows that are not fully inside one text get the sentinel class `ENTROPY_CLASSES`, which sorts last.
    """
    padded_texts = [
        text.ljust(WINDOW, b"\xff") if text else text for text in to_utf8_bytes(texts)
    ]
    padding = bytes(WINDOW)
    data = np.frombuffer(b"".join([padding, *padded_texts, padding]), np.uint8)
    bounds = lengths_to_bounds(list(map(len, padded_texts)))
    classes = entropy_classes(data)
    classes[ranges(bounds + 1, np.full(len(bounds), WINDOW - 1))] = classes[[0, -1]] = (
        ENTROPY_CLASSES
    )
    return data, bounds[:-1] + WINDOW, classes


def _compute_digests(ranks: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _build_filter_chains(texts[rows], ranks)
            for rows in slices_by_bytes(texts, row_cost=256)
        ]
    )


def _build_filter_chains(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, starts, classes = _classify_windows(texts)
    rarest = sliding_minimum(
        (np.append(ranks, ENTROPY_CLASSES) << 32)[classes] | np.arange(len(classes)),
        WINDOW,
    )
    vote_bounds = run_bounds(changes(rarest))
    positions = (
        rarest[vote_bounds[:-1][np.diff(vote_bounds) >= WINDOW // 4]] & 0xFFFFFFFF
    )
    features = mix64(window_hashes(data, WINDOW)[positions])
    text_ids = np.searchsorted(starts, positions, "right") - 1
    first_occurrences = np.sort(
        np.unique(features + text_ids.view(np.uint64), return_index=True)[1]
    )
    features = features[first_occurrences]
    text_ids = text_ids[first_occurrences]

    counts = np.bincount(text_ids, minlength=len(starts))
    chain_bounds = lengths_to_bounds(np.maximum(-(-counts // FEATURES_PER_FILTER), 1))
    filter_idx = (
        chain_bounds[text_ids]
        + (np.arange(len(text_ids)) - lengths_to_bounds(counts)[text_ids])
        // FEATURES_PER_FILTER
    )
    filters = np.zeros((chain_bounds[-1], FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        features, bit_idx = np.divmod(features, FILTER_BITS)
        filters[filter_idx, bit_idx] = True
    return to_binary_array(np.packbits(filters), chain_bounds * (FILTER_BITS // 8))


def _digest_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array(
        map(_digest_similarity, to_utf8_bytes(ones), to_utf8_bytes(others)),
        pa.float64(),
    )


def _digest_similarity(one: bytes, other: bytes) -> float:
    if one == other or not one or not other:
        return float(one == other)
    left, right = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)
        for chain in sorted([one, other])
    )
    left_bits, right_bits = (
        np.bitwise_count(chain).sum(axis=1, dtype=float) for chain in (left, right)
    )
    left_best = np.zeros(len(left))
    right_best = np.zeros(len(right))
    batch_size = max(_FILTER_PAIRS_PER_BATCH // len(right), 1)
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        bits = left_bits[rows, None]
        overlap = np.bitwise_count(left[rows, None] & right).sum(axis=2)
        expected = bits * right_bits / FILTER_BITS
        variance = expected * (1 - bits / FILTER_BITS) * (1 - right_bits / FILTER_BITS)
        noise_floor = expected + _NOISE_MARGIN * np.sqrt(variance)
        scores = (overlap - noise_floor).clip(min=0) / (
            np.minimum(bits, right_bits) - noise_floor
        ).clip(min=1)
        left_best[rows], right_best = scores.max(axis=1), np.maximum(
            right_best, scores.max(axis=0)
        )
    return min(
        float(
            (left_best @ left_bits + right_best @ right_bits)
            / (left_bits.sum() + right_bits.sum())
        ),
        1.0,
    )
