"""Detect benchmark passages in training documents, even when some words have been substituted.

A document overlaps a benchmark item if enough words match within an aligned window. To find candidates, both sides are
hashed with *spaced seeds*: masks that ignore some word positions. The masks are chosen so that at least one avoids the
substituted words wherever they fall, so there are no false negatives. Candidates are joined on the seed hash and
verified against the surrounding words. Case and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    element_at,
    expr,
    least,
    lit,
)

from trackmart.llm.arrays import GOLDEN_RATIO_64, mix64, bounds_to_parent_indices
from trackmart.llm.batches import Batches, batch_by_size, map_batches, slices_by_bytes
from trackmart.llm.documents import select_id_and_text, keyed
from trackmart.llm.words import hash_words
from trackmart.storage import materialize_measured

# Maximum number of 64-bit cells (32 MiB) in the Bloom filter of benchmark seeds. The filter only prunes non-matching
# seeds before the join; if it saturates, more false positives reach the join but the result is unchanged.
_MOST_FILTER_CELLS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52, 58)
# Padding sentinels for documents and items. Word hashes are odd, so the sentinels match neither a word nor each other.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 2
# Tolerates any single substitution in a span of seven or more words.
_SHORT_MASK = "11011"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` consecutive words, of which at most `substitutions` differ or fall outside a text.

    For a shorter item, the window is the item's length and the allowed substitutions are scaled proportionally, rounded
    down. By default, items of 7 or more words allow one substitution and shorter items must match exactly. Raise
    `shortest_item` to ignore items with fewer words, such as short answers that could appear in any text. In a mask, 0
    marks an ignored position. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 1
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= {"0", "1"} and mask[0] == mask[-1] == "1"
            for mask in self.masks
        ):
            raise ValueError("a mask consists of 0 and 1, and starts and ends with 1")
        if max(map(len, self.masks)) > self.window:
            raise ValueError("all masks must fit the window")
        if (
            uncovered := _find_uncovered_substitutions(
                self.masks, self.window, self.substitutions
            )
        ) is not None:
            raise ValueError(f"no mask fits between substitutions at {uncovered}")

    def allowed(self, span: int) -> int:
        """Return the number of substitutions allowed in `span` words, where `span` is at most `window`."""
        return self.substitutions * span // self.window

    def masks_for(self, span: int) -> tuple[str, ...]:
        """Return the most selective masks that detect every overlap of `span` words.

        A contiguous mask as long as the longest guaranteed run of matching words is always a valid fallback.
        """
        candidates = (
            self.masks,
            ("1" * (span // (self.allowed(span) + 1)),),
            (_SHORT_MASK,),
        )
        lossless = [
            masks
            for masks in candidates
            if _find_uncovered_substitutions(masks, span, self.allowed(span)) is None
        ]
        return max(lossless, key=lambda masks: min(mask.count("1") for mask in masks))

    @property
    def reach(self) -> int:
        """The maximum number of words by which a window can start before a seed it contains."""
        return max(
            span - len(mask)
            for span in range(1, self.window + 1)
            for mask in self.masks_for(span)
        )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _find_uncovered_substitutions(
    masks: Sequence[str], span: int, substitutions: int
) -> tuple[int, ...] | None:
    """Return substitution positions within `span` words that no mask placement avoids, or None if there are none."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(span - len(mask) + 1)
    ]
    candidates = combinations(range(span), substitutions)
    return next(
        (
            positions
            for positions in candidates
            if not any(placement.isdisjoint(positions) for placement in placements)
        ),
        None,
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping document and item, with `doc_id`, `item_id`, `hits` and `first_word`.

    `hits` counts the verified matches, and `first_word` is the 0-based word position of the first. Text shared by
    several items is attributed to the smallest `item_id`.
    """
    hits = _hits(keyed(select_id_and_text(docs)), benchmark, rule).groupBy(
        "key", "doc_id", "item_id"
    )
    return hits.agg(
        F.count("*").alias("hits"), F.min("position").alias("first_word")
    ).drop("key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id` and a `contaminated` flag that is true if the document overlaps any benchmark item's `text`.

    Null and empty texts never match, on either side, and an empty benchmark flags nothing. Texts are searched in full,
    regardless of length. Each input row produces one output row based on its own text, even with a null or duplicate id.
    """
    docs = keyed(select_id_and_text(docs))
    matched_keys = (
        _hits(docs, benchmark, rule)
        .select("key")
        .distinct()
        .withColumn("found", lit(True))
    )
    return docs.join(matched_keys, "key", "left").selectExpr(
        "doc.doc_id", "found IS NOT NULL AS contaminated"
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag and return the rest unchanged."""
    docs = keyed(docs)
    return docs.join(
        _hits(docs, benchmark, rule).select("key").distinct(), "key", "left_anti"
    ).select("doc.*")


def _hits(docs: DataFrame, benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
    spans = range(1, rule.window + 1)
    masks = sorted({mask for span in spans for mask in rule.masks_for(span)})
    item_seeds = _extract_seeds(
        items, rule, masks, _ITEM_EDGE, lambda seeds: np.arange(len(seeds))
    )
    item_span = least("words", lit(rule.window)).cast("int")
    item_masks = element_at(
        array(*(lit(list(rule.masks_for(span))) for span in spans)), item_span
    )
    min_matches = element_at(
        lit([span - rule.allowed(span) for span in spans]), item_span
    ).alias("needed")
    item_seeds = item_seeds.filter(
        (col("words") >= rule.shortest_item) & array_contains(item_masks, col("mask"))
    )
    item_seeds = item_seeds.groupBy(
        "seed", "mask", col("around").alias("expected"), min_matches
    )
    item_seeds = item_seeds.agg(F.min("item_id").alias("item_id"))
    item_seeds, metrics = materialize_measured(
        item_seeds, seeds=F.count("*"), masks=collect_set("mask")
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds, metrics["seeds"])
    )
    texts = docs.selectExpr("key", "bigint(doc.doc_id) AS doc_id", "doc.text")
    doc_seeds = _extract_seeds(
        texts,
        rule,
        metrics["masks"] or rule.masks,
        _DOCUMENT_EDGE,
        lambda seeds: _probe_bloom_filter(bloom_filter.value, seeds),
    )
    return doc_seeds.join(item_seeds, ["seed", "mask"]).filter(
        _max_matching_words(rule) >= col("needed")
    )


def _max_matching_words(rule: OverlapRule) -> Column:
    """Return the maximum number of matching words in any window around a hit."""
    reach = rule.reach
    match_exprs = [
        f"int(around[{index}] = expected[{index}])"
        for index in range(reach + rule.window)
    ]
    window_sums = [
        " + ".join(match_exprs[start : start + rule.window])
        for start in range(reach + 1)
    ]
    return expr(f"greatest(0, {', '.join(window_sums)})")


def _build_bloom_filter(item_seeds: DataFrame, count: int) -> np.ndarray:
    cells = np.zeros(min(8 << count.bit_length(), _MOST_FILTER_CELLS), np.int64)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_cells = (
        item_seeds.groupBy(expr(f"seed & {len(cells) - 1}"))
        .agg(expr(f"bit_or({bits_expr})"))
        .toArrow()
    )
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells


def _probe_bloom_filter(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    seed_cells = cells[seeds & (len(cells) - 1)]
    candidates = np.flatnonzero(seed_cells)
    for shift in _FILTER_SHIFTS:
        candidates = candidates[
            seed_cells[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    masks: Sequence[str],
    pad_value: int,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per selected seed of each `text`.

    Rows include the other input columns, the text's word count (`words`) and the seed's context words (`around`).
    """
    reach = rule.reach

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = hash_words(batch["text"])
        lengths = np.diff(bounds)
        text_starts = bounds[:-1] + rule.window * np.arange(1, len(bounds))
        words = np.full(len(hashes) + rule.window * len(bounds), pad_value, np.uint64)
        words[
            np.arange(len(hashes))
            + rule.window * (bounds_to_parent_indices(bounds) + 1)
        ] = (hashes | 1)
        num_starts = len(words) - rule.window
        per_mask = []
        for mask_id, offsets in enumerate(map(_mask_offsets, masks)):
            factors = mix64((np.array(offsets, np.uint64) + 1) * GOLDEN_RATIO_64) | 1
            seeds = sum(
                words[offset : offset + num_starts] * factor
                for offset, factor in zip(offsets, factors)
            )
            seeds = (seeds ^ seeds >> 32).view(np.int64)
            positions = select_seeds(seeds)
            positions = positions[
                (words[positions] != pad_value)
                & (words[positions + offsets[-1]] != pad_value)
            ]
            per_mask.append(
                (positions, seeds[positions], np.full(len(positions), mask_id))
            )
        positions, seeds, mask_ids = map(np.concatenate, zip(*per_mask))
        row_idx = np.searchsorted(text_starts, positions, "right") - 1
        context = words[positions[:, None] + np.arange(-reach, rule.window)].astype(
            np.int32
        )
        context = pa.ListArray.from_arrays(
            np.arange(len(positions) + 1) * context.shape[1], context.ravel()
        )
        columns = {
            name: batch[name].take(row_idx)
            for name in batch.schema.names
            if name != "text"
        }
        columns |= {
            "words": lengths[row_idx],
            "position": positions - text_starts[row_idx],
            "seed": seeds,
            "around": context,
        }
        return pa.record_batch(columns | {"mask": pa.array(masks).take(mask_ids)})

    def extract_partition(batches: Batches) -> Batches:
        per_slice = (
            extract_batch(batch[rows])
            for batch in batches
            for rows in slices_by_bytes(batch["text"])
        )
        return map(
            pa.concat_batches, batch_by_size(filter(len, per_slice), len, 10_000)
        )

    passthrough_schema = "".join(
        f"{name} {data_type}, " for name, data_type in texts.drop("text").dtypes
    )
    seed_schema = (
        "words bigint, position bigint, seed bigint, around array<int>, mask string"
    )
    return map_batches(texts, extract_partition, passthrough_schema + seed_schema)
