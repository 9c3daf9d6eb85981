"""Exact substring deduplication with a suffix array: remove every passage that already occurred earlier.

`segments` first prefilters the corpus losslessly: identical segments are indexed once, and text that cannot share a
window with any other is skipped. `suffix_array` sorts the remaining suffixes across the cluster. Equal windows are
then adjacent, and all but the first occurrence are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    length,
    monotonically_increasing_id,
    octet_length,
    when,
)

from trackmart.llm.arrays import (
    changes,
    bounds_to_parent_indices,
    ranges,
    records,
    run_bounds,
    window_hashes,
)
from trackmart.llm.batches import (
    Batches,
    apply_arrow_udf,
    to_binary_array,
    batch_by_size,
    map_batches,
    slices_by_bytes,
    to_utf8_bytes,
)
from trackmart.llm.documents import select_id_and_text, keyed
from trackmart.llm.parcels import (
    PAYLOAD_SCHEMA,
    ScratchTable,
    decode_payloads,
    apply_per_bucket,
)
from trackmart.llm.segments import (
    RUN_DTYPE,
    anchor_width,
    runs_to_payloads,
    find_candidate_runs,
)
from trackmart.llm.suffix_array import RANGE_RECORDS, Block, scan_suffix_array

# A run of candidate windows, plus the `offset` of its first window within a block.
_RUN_WITH_OFFSET_DTYPE = np.dtype(
    [("key", np.int64), ("start", np.int32), ("count", np.int32), ("offset", np.int64)]
)


def find_repeats(
    docs: DataFrame, window: int = 100, task_records: int = RANGE_RECORDS
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, duplicate `spans`, and the bytes outside those spans as `kept`.

    A byte is a duplicate if it lies in a substring of `window` UTF-8 bytes that also occurs earlier, either in a
    document with a smaller id or in the same document. Spans are maximal runs of such bytes, with a zero-based `start`
    and an exclusive `end`. `task_records` is roughly how many records a task holds in memory at a time; it does not
    affect the result.

    Null text is treated as empty, and text shorter than the window has no spans. The output has one row per input row,
    so empty input gives empty output. Rows that share an id are treated as separate documents, ordered by text; null
    ids sort last.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, _slice_outside_spans(texts, spans)), pa.binary())

    return _with_spans(keyed(select_id_and_text(docs)), window, task_records).select(
        "doc.doc_id",
        expr("bigint(coalesce(octet_length(doc.text), 0)) AS n_bytes"),
        "spans",
        apply_arrow_udf(strip_spans, "binary", "doc.text", "spans").alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeats` from each document, and drop documents that become empty.

    A multi-byte character is removed entirely if any of its bytes is in a span. If an `n_chars` column exists, it is
    recomputed for modified texts. Documents without spans, including null and empty ones, are returned unchanged.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _slice_outside_spans(texts, spans)
        )
        return pa.array(decoded, pa.string())

    stripped_df = _with_spans(keyed(docs), window, RANGE_RECORDS).select(
        "doc",
        expr("size(spans) > 0 AS cut"),
        apply_arrow_udf(strip_spans, "string", "doc.text", "spans").alias("text"),
    )
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = stripped_df.filter("NOT cut OR text != ''")
    return retained_df.select(
        when(col("cut"), updated_doc).otherwise(col("doc")).alias("doc")
    ).select("doc.*")


def _with_spans(docs: DataFrame, window: int, task_records: int) -> DataFrame:
    texts_df = docs.select("key", "doc.text")
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = 2 * total_bytes // (window - anchor_width(window) + 2) // task_records + 1

    with ScratchTable(
        apply_per_bucket(
            find_candidate_runs(texts_df, window, buckets),
            _group_runs_by_text,
            _RUNS_BY_TEXT_SCHEMA,
        )
    ) as runs_df:
        candidates_df = texts_df.join(
            runs_df.filter("NOT repeated").select("key", "parcel").hint("shuffle_hash"),
            "key",
        )
        blocks_df = map_batches(
            candidates_df,
            partial(_blocks, window, 2 * task_records),
            "symbols binary, runs binary",
        )
        with ScratchTable(
            blocks_df.withColumn("block", monotonically_increasing_id())
        ) as blocks_df:
            describe_fn = partial(_describe_candidate_windows, window)
            scan_fn = partial(_compare_adjacent_suffixes, buckets)
            scan_table = scan_suffix_array(
                blocks_df, window, describe_fn, scan_fn, _SCAN_SCHEMA, task_records
            )
        with scan_table as scan_df:
            duplicates_df = _select_duplicate_windows(scan_df).union(
                runs_df.filter("repeated").select("bucket", "parcel")
            )
            spans_df = ScratchTable(
                apply_per_bucket(
                    duplicates_df,
                    partial(_group_spans_by_text, window),
                    _SPANS_BY_TEXT_SCHEMA,
                )
            ).rows

    return docs.join(spans_df.hint("shuffle_hash"), "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _merge_runs(runs: np.ndarray, max_gap: int) -> np.ndarray:
    """Sort disjoint runs and merge those in the same text that are at most `max_gap` windows apart."""
    text_indices = np.unique(runs["key"], return_inverse=True)[1]
    runs = runs.take(np.argsort(text_indices << 32 | runs["start"]))
    ends = runs["start"] + runs["count"]
    is_group_start = changes(runs["key"])
    is_group_start[1:] |= runs["start"][1:] - ends[:-1] > max_gap
    merged = runs.compress(is_group_start)
    merged["count"] = ends[run_bounds(is_group_start)[1:] - 1] - merged["start"]
    return merged


_RUNS_BY_TEXT_SCHEMA = f"key bigint, repeated boolean, {PAYLOAD_SCHEMA}"


def _group_runs_by_text(parcels: pa.Table) -> pa.Table:
    decoded_runs, _ = decode_payloads(parcels, RUN_DTYPE)
    runs = np.concatenate(
        [
            _merge_runs(
                decoded_runs.compress(decoded_runs["repeated"] == is_duplicate), 0
            )
            for is_duplicate in (False, True)
        ]
    )
    bounds = run_bounds(changes(runs["key"], runs["repeated"]))
    group_keys = {name: runs[name][bounds[:-1]] for name in ("key", "repeated")}
    bucket_ids = np.full(len(bounds) - 1, parcels["bucket"][0].as_py())
    return pa.table(
        {**group_keys, "bucket": bucket_ids, "parcel": to_binary_array(runs, bounds)}
    )


def _iter_candidate_runs(
    batches: Batches, max_run_length: int
) -> Iterator[tuple[bytes, int, int, int]]:
    for batch in batches:
        for rows in slices_by_bytes(batch["text"]):
            for text, payload in zip(
                to_utf8_bytes(batch["text"][rows]), to_utf8_bytes(batch["parcel"][rows])
            ):
                for key, run_start, count, _ in np.frombuffer(
                    payload, RUN_DTYPE
                ).tolist():
                    for start in range(run_start, run_start + count, max_run_length):
                        yield text, key, start, min(
                            max_run_length, run_start + count - start
                        )


def _blocks(window: int, block_bytes: int, batches: Batches) -> Batches:
    """Concatenate the bytes of candidate windows into blocks. Overlapping runs share their common bytes."""
    for runs in batch_by_size(
        _iter_candidate_runs(batches, block_bytes),
        lambda run: run[3] + window,
        block_bytes,
    ):
        symbols = bytearray()
        block_runs = []
        prev_key = None
        covered_end = 0
        for text, key, start, count in runs:
            overlap = max(covered_end - start, 0) if key == prev_key else 0
            block_runs.append((key, start, count, len(symbols) - overlap))
            prev_key = key
            covered_end = start + count + window - 1
            symbols += text[start + overlap : covered_end]
        yield pa.record_batch(
            {
                "symbols": [bytes(symbols)],
                "runs": [np.array(block_runs, _RUN_WITH_OFFSET_DTYPE).tobytes()],
            }
        )


def _describe_candidate_windows(
    window: int, block: Block
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each candidate window's offset in the block, along with its content hash and source text position.

    Only adjacent suffix array entries are compared, so a 64-bit hash is sufficient for any corpus size.
    """
    runs = np.frombuffer(block["runs"], _RUN_WITH_OFFSET_DTYPE)
    offsets = ranges(runs["offset"], runs["count"])
    return offsets, {
        "prefix": window_hashes(
            np.frombuffer(block["symbols"].ljust(window), np.uint8), window
        )[offsets],
        "start": ranges(runs["start"], runs["count"]).astype(np.int32),
        "key": np.repeat(runs["key"], runs["count"]),
    }


_SCAN_SCHEMA = f"{PAYLOAD_SCHEMA}, prefix bigint, key bigint, start int"


def _compare_adjacent_suffixes(buckets: int, suffixes: np.ndarray) -> pa.Table:
    """Return payloads of all but the earliest window in each group of adjacent suffixes with the same prefix.

    The first and last groups may extend into other range partitions, so their earliest windows are also emitted,
    tagged with their `prefix`, to be resolved across partitions.
    """
    bounds = run_bounds(changes(suffixes["prefix"]))
    group_ids = bounds_to_parent_indices(bounds)
    keys = suffixes["key"]
    starts = suffixes["start"]
    first_text_starts = np.where(
        keys == np.minimum.reduceat(keys, bounds[:-1])[group_ids],
        starts,
        np.iinfo(np.int32).max,
    )
    is_earliest = (
        first_text_starts
        == np.minimum.reduceat(first_text_starts, bounds[:-1])[group_ids]
    )

    runs = records(
        key=keys,
        start=starts,
        count=np.ones(len(keys), np.int32),
        repeated=np.ones(len(keys), bool),
    )
    tables = [runs_to_payloads(runs.compress(~is_earliest), buckets)]
    for row in np.unique(np.flatnonzero(is_earliest)[[0, -1]]):
        payload = runs_to_payloads(runs[[row]], buckets)
        boundary_columns = {
            "prefix": suffixes["prefix"][[row]].view(np.int64),
            "key": keys[[row]],
            "start": starts[[row]],
        }
        tables.append(
            pa.table(
                {
                    "bucket": payload["bucket"],
                    "parcel": payload["parcel"],
                    **boundary_columns,
                }
            )
        )
    return pa.concat_tables(tables, promote_options="default")


def _select_duplicate_windows(scan_df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("prefix").orderBy("key", "start")
    )
    boundary_duplicates_df = (
        scan_df.filter("prefix IS NOT NULL")
        .withColumn("turn", row_number)
        .filter("turn > 1")
        .drop("turn")
    )
    return (
        scan_df.filter("prefix IS NULL")
        .union(boundary_duplicates_df)
        .select("bucket", "parcel")
    )


_SPANS_BY_TEXT_SCHEMA = "key bigint, spans array<struct<start: int, end: int>>"


def _group_spans_by_text(window: int, parcels: pa.Table) -> pa.Table:
    runs = _merge_runs(decode_payloads(parcels, RUN_DTYPE)[0], window - 1)
    bounds = run_bounds(changes(runs["key"]))
    starts = np.ascontiguousarray(runs["start"])
    spans = pa.StructArray.from_arrays(
        [starts, starts + runs["count"] + (window - 1)], ["start", "end"]
    )
    return pa.table(
        {
            "key": runs["key"][bounds[:-1]],
            "spans": pa.ListArray.from_arrays(bounds, spans),
        }
    )


def _slice_outside_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for rows in slices_by_bytes(texts):
        for text, text_spans in zip(
            to_utf8_bytes(texts[rows]), spans[rows].to_pylist()
        ):
            bounds = [
                0,
                *(span[field] for span in text_spans for field in ("start", "end")),
                len(text),
            ]
            yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
