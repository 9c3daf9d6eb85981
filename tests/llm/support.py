"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import tracemalloc
from collections.abc import Callable, Iterable

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "bucket",
    "score",
    "spans",
    "kept",
    "cut",
    "fingerprint",
    "seed",
    "start",
    "rejected",
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(spark, rows: Iterable[tuple[int | None, str | None]]):
    """Build a DataFrame from (doc_id, text) rows, adding extra columns that must not affect the results."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `odd.name`"
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null or duplicate IDs, exact duplicates, and null, empty, blank, unspaced or very long texts."""
    return [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (1, random_text(2, 60)),
        (None, random_text(2, 60)),
        (None, None),
        (-(2**63), ""),
        (2**63 - 1, " \t\r\n "),
        (4, None),
        (5, "東京都𝄞" * 300),
        (6, random_text(3, 60_000)),
        (7, "\0x"),
    ]


def sort_by_id_and_text(rows):
    """Sort (doc_id, text) rows in the order the operators use: by ID (nulls last), then by text (nulls first)."""
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            row[1] is not None,
            (row[1] or "").encode(),
        ),
    )


def measure_peak_memory_mib(func: Callable[[], object]) -> float:
    """Call `func` and return the peak memory it allocates in this Python process, in MiB."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
