"""Prefilter a corpus down to the text that a suffix array must index to find every duplicate window.

A window's *anchor* is its minimiser, the substring with the smallest hash. A *segment* is a run of consecutive windows
that share an anchor. Equal windows have equal anchors at equal offsets, so:

- identical segments only need to be indexed once, as later copies are duplicates of the first;
- a segment whose anchor appears in no other distinct segment cannot share a window with any of them.

The remaining segments, which are distinct but share an anchor, are *candidates*. No window is sampled or skipped.
Segments are considered identical if their anchors and 64-bit hashes match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackmart.llm.arrays import (
    lengths_to_bounds,
    changes,
    mix64,
    bounds_to_parent_indices,
    run_bounds,
    sliding_minimum,
    window_hashes,
)
from trackmart.llm.batches import (
    SLICE_BYTES,
    Batches,
    batch_by_size,
    map_batches,
    slices_by_bytes,
    to_utf8_bytes,
)
from trackmart.llm.parcels import (
    PAYLOAD_SCHEMA,
    decode_payloads,
    apply_per_bucket,
    encode_payloads,
)

# `count` consecutive windows of the text `key`: known duplicates if `repeated` is set, otherwise candidates.
RUN_DTYPE = np.dtype(
    [("key", np.int64), ("start", np.int32), ("count", np.int32), ("repeated", bool)]
)
_SEGMENT_DTYPE = np.dtype(
    [*RUN_DTYPE.descr, ("anchor", np.uint32), ("digest", np.uint64)]
)

_OFFSET_BITS = 24
_CHUNK_BYTES = 1 << 18
_SEGMENTS_PER_BATCH = 1 << 18
# Maximum distinct segments that a task shuffles to an anchor's bucket per batch. Any more are candidates regardless of
# what other tasks hold.
_MAX_SENT_PER_ANCHOR = 4


class TextChunk(NamedTuple):
    """A slice of the text identified by `key`, beginning at byte offset `start`."""

    key: int
    start: int
    data: bytes


def anchor_width(window: int) -> int:
    """Return the anchor length in bytes, which must cover at least half a window.

    Longer anchors produce fewer candidates but more segments.
    """
    return -(-2 * window // 3)


def runs_to_payloads(runs: np.ndarray, buckets: int) -> pa.Table:
    """Encode runs as payloads, hash-partitioned by text key so that each text's runs share a bucket."""
    return pa.Table.from_batches(
        [encode_payloads(mix64(runs["key"].astype(np.uint64)) % buckets, runs)]
    )


def find_candidate_runs(texts_df: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return payloads of duplicate and candidate runs, bucketed by text. `texts_df` has columns `key` and `text`."""
    if not 1 <= window <= _CHUNK_BYTES:
        raise ValueError(f"the window must have 1 to {_CHUNK_BYTES} bytes")

    def partition_by_anchor(batches: Batches) -> Batches:
        chunk_batches = batch_by_size(
            _pieces(batches, window), lambda chunk: len(chunk.data), SLICE_BYTES // 4
        )
        extracted = (_extract_segments(chunks, window) for chunks in chunk_batches)
        for segment_batch in batch_by_size(
            extracted, lambda result: len(result[0]), _SEGMENTS_PER_BATCH
        ):
            segments, anchor_hashes = map(np.concatenate, zip(*segment_batch))
            segments["repeated"], rank_in_anchor, _ = _compare_segments(
                segments, anchor_hashes
            )
            # Segments resolved locally bypass their anchor's bucket, so frequent anchors do not cause skew.
            is_resolved = segments["repeated"] | (
                rank_in_anchor >= _MAX_SENT_PER_ANCHOR
            )
            bypass_bucket = (
                buckets
                + mix64(
                    segments["key"][:1].astype(np.uint64) + int(segments["start"][0])
                )
                % buckets
            )
            yield encode_payloads(
                np.where(is_resolved, bypass_bucket, (anchor_hashes >> 32) % buckets),
                segments,
            )

    def classify_segments(payloads: pa.Table) -> pa.Table:
        segments = decode_payloads(payloads, _SEGMENT_DTYPE)[0]
        if payloads["bucket"][0].as_py() < buckets:
            is_duplicate, _, is_candidate = _compare_segments(
                segments, segments["anchor"]
            )
            segments = segments.compress(is_duplicate | is_candidate)
            segments["repeated"] = is_duplicate[is_duplicate | is_candidate]
        return runs_to_payloads(
            segments[list(RUN_DTYPE.names)].astype(RUN_DTYPE), buckets
        )

    # Which segments a task resolves locally depends on row order, so sort to keep task retries deterministic.
    return apply_per_bucket(
        map_batches(
            texts_df.sortWithinPartitions("key"), partition_by_anchor, PAYLOAD_SCHEMA
        ),
        classify_segments,
        PAYLOAD_SCHEMA,
    )


def _pieces(batches: Batches, window: int) -> Iterator[TextChunk]:
    """Split texts into chunks of bounded size, overlapping so that each window falls in exactly one chunk."""
    for batch in batches:
        for rows in slices_by_bytes(batch["text"]):
            for key, text in zip(
                batch["key"][rows].to_pylist(), to_utf8_bytes(batch["text"][rows])
            ):
                for start in range(0, len(text) - window + 1, _CHUNK_BYTES):
                    yield TextChunk(
                        key, start, text[start : start + _CHUNK_BYTES + window - 1]
                    )


def _extract_segments(
    chunks: list[TextChunk], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments of the chunks and the full 64-bit hash of each segment's anchor."""
    keys, chunk_starts, texts = zip(*chunks)
    bounds = lengths_to_bounds(list(map(len, texts)))
    width = anchor_width(window)
    hashes = window_hashes(np.frombuffer(b"".join(texts), np.uint8), width)
    hashes_with_offsets = hashes << _OFFSET_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimisers = sliding_minimum(hashes_with_offsets, window - width + 1)

    is_segment_start = changes(minimisers)
    window_start_limits = bounds[1:] - window + 1
    is_segment_start[bounds[:-1]] = is_segment_start[window_start_limits[:-1]] = True
    segment_bounds = run_bounds(is_segment_start)
    chunk_indices = np.searchsorted(bounds, segment_bounds[:-1], "right") - 1
    is_within_chunk = segment_bounds[:-1] < window_start_limits[chunk_indices]
    starts = segment_bounds[:-1][is_within_chunk]
    counts = np.diff(segment_bounds)[is_within_chunk]
    chunk_indices = chunk_indices[is_within_chunk]

    anchors = mix64(hashes[minimisers[starts] & ((1 << _OFFSET_BITS) - 1)])
    digests = counts.astype(np.uint64)
    for offset in (0, window - width, window - width + counts - 1):
        digests = mix64(digests + hashes[starts + offset])
    segments = np.zeros(len(starts), _SEGMENT_DTYPE)
    segments["key"], segments["start"] = (
        np.take(keys, chunk_indices),
        np.take(chunk_starts, chunk_indices) + starts - bounds[chunk_indices],
    )
    segments["count"], segments["anchor"], segments["digest"] = counts, anchors, digests
    return segments, anchors


def _compare_segments(
    segments: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare segments that share an anchor.

    Return, for each segment, whether it duplicates an earlier one, its zero-based dense rank among the anchor's
    distinct segments, and whether the anchor has more than one distinct segment.
    """
    order = np.argsort(anchors)
    group_sizes = np.diff(run_bounds(changes(anchors[order])))
    shared_rows = order[np.repeat(group_sizes > 1, group_sizes)]
    shared_rows = shared_rows[
        np.lexsort(
            [
                *(segments[name][shared_rows] for name in ("start", "key", "digest")),
                anchors[shared_rows],
            ]
        )
    ]

    is_first_occurrence = changes(anchors[shared_rows], segments["digest"][shared_rows])
    bounds = run_bounds(changes(anchors[shared_rows]))
    distinct_counts = np.cumsum(is_first_occurrence)
    group_ids = bounds_to_parent_indices(bounds)
    is_duplicate, rank_in_anchor, is_candidate = (
        np.zeros(len(segments), dtype) for dtype in (bool, np.int64, bool)
    )
    is_duplicate[shared_rows] = ~is_first_occurrence
    rank_in_anchor[shared_rows] = (
        distinct_counts - distinct_counts[bounds[:-1]][group_ids]
    )
    is_candidate[shared_rows] = (
        distinct_counts[bounds[1:] - 1] > distinct_counts[bounds[:-1]]
    )[group_ids]
    return is_duplicate, rank_in_anchor, is_candidate
