"""Vectorised case folding and word hashing for batches of text in any script."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trackmart.llm.arrays import GOLDEN_RATIO_64, lengths_to_bounds, mix64
from trackmart.llm.batches import SLICE_BYTES, to_utf8_bytes

# Code points from the CJK radicals to the last unified ideograph. These scripts have no spaces between words.
_CJK_RANGE = (0x2E80, 0x9FFF)


class HashedWords(NamedTuple):
    """The concatenated word hashes of a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray


@cache
def _build_case_fold_table(keep: Callable[[str], bool]) -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    allowed_chars = list(filter(keep, map(chr, range(sys.maxunicode + 1))))
    table[list(map(ord, allowed_chars))] = [
        ord(character.lower()[0]) for character in allowed_chars
    ]
    return table


def to_lowercase_code_points(
    texts: pa.Array, keep: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points, with 0 for characters that fail `keep`, and the offsets of each text.

    A 0 is inserted before each text and after the last one. Nulls are treated as empty strings.
    """
    strings = [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    return _build_case_fold_table(keep).take(code_points), lengths_to_bounds(
        [len(string) + 1 for string in strings]
    )


def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_RATIO_64)), np.cumprod(
        np.full(count, inverse)
    )


_cached_hash_powers = cache(_compute_hash_powers)


def hash_words(texts: pa.Array) -> HashedWords:
    """Return a case-insensitive 64-bit hash of each word: an alphanumeric run, or a single ideograph or kana."""
    hashes, bounds = hash_words_and_stems(texts, ())
    return HashedWords(hashes.ravel(), bounds)


def hash_words_and_stems(texts: pa.Array, stem_lengths: Sequence[int]) -> HashedWords:
    """Return one row of hashes per word: the full word, followed by its prefix of each length in `stem_lengths`.

    Stemming by truncation needs no grammar rules and conflates most inflections and compounds in any language.
    """
    code_points, bounds = to_lowercase_code_points(texts, str.isalnum)
    is_word_char = code_points != 0
    is_joinable = is_word_char & (
        (code_points < _CJK_RANGE[0]) | (code_points > _CJK_RANGE[1])
    )
    is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
    before_start = np.flatnonzero(is_word_char[1:] & is_boundary)
    word_end = np.flatnonzero(is_word_char[:-1] & is_boundary)
    # Polynomial rolling hash: each word's hash is a difference of prefix sums, rescaled to start at the first power.
    powers, inverses = (
        _cached_hash_powers(SLICE_BYTES)
        if len(code_points) <= SLICE_BYTES
        else _compute_hash_powers(len(code_points))
    )
    prefix_sums = np.cumsum(code_points * powers[: len(code_points)])
    ends = [
        word_end,
        *(np.minimum(word_end, before_start + length) for length in stem_lengths),
    ]
    hashes = [
        mix64(
            (prefix_sums[end] - prefix_sums[before_start]) * inverses[before_start]
            + (i << 32)
        )
        for i, end in enumerate(ends)
    ]
    return HashedWords(np.column_stack(hashes), np.searchsorted(before_start, bounds))
