"""Distributed suffix array construction using the difference cover {1, 2} modulo 3 (DC3).

Based on Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", and Kulla and Sanders,
"Scalable parallel suffix array construction":

1. Sort the triples at the sample positions (those not divisible by 3) and name each triple by its rank.
2. Recursively rank the suffixes of the reduced text formed by these names, which is two thirds as long.
3. Merge the remaining suffixes with the sample suffixes. Any two suffixes both reach sample positions within two
   steps, so comparing them takes at most two symbols and one rank.

The text is stored as a table of blocks of bounded size, and each sort is a distributed sample sort over the records of
all blocks. Suffixes end at block boundaries. Recursion stops once a few names cover `depth` bytes, so the order of
suffixes that share a prefix of that length is unspecified. Each level ranks only the suffixes its parent level needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length

from trackmart.llm.arrays import changes, records, run_bounds
from trackmart.llm.batches import Batches, to_binary_array, map_batches
from trackmart.llm.parcels import (
    PAYLOAD_SCHEMA,
    ScratchTable,
    decode_payloads,
    apply_per_bucket,
)

Block = dict[str, Any]
DescribeFn = Callable[[Block], tuple[np.ndarray, dict[str, np.ndarray]]]

RANGE_RECORDS = 1 << 18
# These cap how much a sort collects and broadcasts, regardless of text size. Past the cap, each range grows instead.
_MOST_RANGES = 1 << 19
_SAMPLES_PER_RANGE = 16
# Headroom for skew: a range can reach this multiple of its expected size before its ranks overlap the next range's.
_RANK_ROOM = 16
# Naming, ranking and merging another level shuffles about 15 symbols' worth of bytes per sample suffix, so shorter
# prefixes are sorted directly.
_LONGEST_PREFIX = 14


def _order_key(*columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer sort key per row, preserving their lexicographic order."""

    def bit_width(values: np.ndarray) -> int:
        return int(values.max(initial=0)).bit_length()

    key = columns[0].astype(np.uint64)
    for column in columns[1:]:
        if bit_width(key) + bit_width(column) > 64:
            key = _dense_ranks(key)
        if bit_width(key) + bit_width(column) > 64:
            column = _dense_ranks(column)
        key = key << bit_width(column) | column
    return key


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ranks = np.empty(len(values), np.uint64)
    ranks[order] = np.cumsum(changes(values[order]))
    return ranks


def _rank_prefixes(prefixes: np.ndarray) -> np.ndarray:
    return _dense_ranks(
        _order_key(
            *(prefixes[name] for name in prefixes.dtype.names if name != "offset")
        )
    )


def _merged_ranks(suffixes: np.ndarray) -> np.ndarray:
    """Rank each suffix by counting how many of the given suffixes are smaller.

    `near` and `far` are the ranks at the first two sample positions from the start of the suffix. The comparisons read
    different distances past the sort depth and may be inconsistent there. Counting tolerates this; a merge would not.
    """
    remainder, first, second, near, far = (
        np.ascontiguousarray(suffixes[name])
        for name in ("remainder", "first", "second", "near", "far")
    )
    rows_by_residue, smaller_counts = [], []
    for residue in range(3):
        rows = np.flatnonzero(remainder == residue)
        key = near[rows] if residue else _order_key(first[rows], near[rows])
        order = np.argsort(key)
        rows_by_residue.append(rows[order])
        smaller_counts.append(
            np.maximum.accumulate(np.arange(len(rows)) * changes(key[order]))
        )
    comparisons = (
        (0, 1, (first, near), (first, far)),
        (0, 2, (first, second, far), (first, second, far)),
        (1, 2, (near,), (near,)),
    )
    for left, right, left_columns, right_columns in comparisons:
        column_pairs = zip(left_columns, right_columns)
        key = _order_key(
            *(
                np.concatenate(
                    [left_col[rows_by_residue[left]], right_col[rows_by_residue[right]]]
                )
                for left_col, right_col in column_pairs
            )
        )
        left_keys, right_keys = np.split(key, [len(rows_by_residue[left])])
        smaller_counts[left] += np.searchsorted(np.sort(right_keys), left_keys)
        smaller_counts[right] += np.searchsorted(np.sort(left_keys), right_keys)
    ranks = np.empty(len(suffixes), np.uint64)
    ranks[np.concatenate(rows_by_residue)] = np.concatenate(smaller_counts)
    return ranks


def _sample_positions(size: int) -> np.ndarray:
    """Return a block's sample positions in reduced-text order: those at 1 modulo 3, then those at 2 modulo 3.

    The first half may include the end position itself. This ensures that its last triple contains a zero sentinel, so
    no comparison in the reduced text continues into the second half.
    """
    return np.r_[1 : size + 1 : 3, 2:size:3]


def _next_two_sample_positions(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two sample positions at or after each start."""
    remainder = starts % 3
    return starts + (remainder == 0), starts + 2 - (remainder == 1)


def _needed_samples_mask(size: int, starts: np.ndarray) -> np.ndarray:
    """Return a mask of the block's sample positions whose ranks are needed to merge the suffixes at `starts`."""
    is_needed = np.zeros(size + 3, bool)
    for positions in _next_two_sample_positions(starts):
        is_needed[positions] = True
    return is_needed[_sample_positions(size)]


def _size_and_requested_starts(block: Block) -> tuple[int, np.ndarray]:
    """Return a reduced block's symbol count and the start positions of the suffixes flagged in its `wanted` mask."""
    return len(block["wanted"]), np.flatnonzero(np.frombuffer(block["wanted"], bool))


@dataclass(frozen=True)
class _RecursionLevel:
    """One level of the recursion: the text's symbol count and the dtypes that blocks use for symbols and ranks."""

    size: int
    symbol_type: type
    rank_type: type

    def reduced(self) -> _RecursionLevel:
        return _RecursionLevel(self.size * 2 // 3, self.rank_type, self.rank_type)

    def triples(self, block: Block) -> np.ndarray:
        """Return the triples at all sample positions."""
        return self._prefixes(
            block,
            _sample_positions(
                len(block["symbols"]) // np.dtype(self.symbol_type).itemsize
            ),
            3,
        )

    def compared_prefixes(self, length: int, block: Block) -> np.ndarray:
        """Return the first `length` symbols of each sample suffix needed to compare the requested suffixes."""
        size, starts = _size_and_requested_starts(block)
        return self._prefixes(
            block, _sample_positions(size)[_needed_samples_mask(size, starts)], length
        )

    def suffixes(self, block: Block) -> np.ndarray:
        _, starts = _size_and_requested_starts(block)
        return records(
            **self.merge_keys(block, starts),
            offset=np.arange(len(starts), dtype=np.uint32),
        )

    def merge_keys(self, block: Block, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Return sort keys for the suffixes at `starts`. The block's `ranks` must hold exactly the ranks they need."""
        symbols = self._symbols(block, 3)
        size = len(symbols) - 3
        ranks = np.zeros(len(symbols), self.rank_type)
        ranks[_sample_positions(size)[_needed_samples_mask(size, starts)]] = (
            np.frombuffer(block["ranks"], self.rank_type)
        )
        near_positions, far_positions = _next_two_sample_positions(starts)
        return {
            "first": symbols[starts],
            "second": symbols[starts + 1],
            "remainder": (starts % 3).astype(np.uint8),
            "near": ranks[near_positions],
            "far": ranks[far_positions],
        }

    def _prefixes(self, block: Block, starts: np.ndarray, length: int) -> np.ndarray:
        symbols = self._symbols(block, length)
        columns = {f"symbol_{i}": symbols[starts + i] for i in range(length)}
        return records(**columns, offset=np.arange(len(starts), dtype=np.uint32))

    def _symbols(self, block: Block, padding: int) -> np.ndarray:
        """Return a block's symbols, all greater than zero, followed by `padding` zero sentinels."""
        symbols = np.frombuffer(block["symbols"], self.symbol_type)
        if self.symbol_type is np.uint8:
            symbols = symbols + np.uint16(1)
        return np.pad(symbols, (0, padding))


def _iter_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield from batch.slice(row, 1).to_pylist()


@dataclass(frozen=True)
class _SampleSort:
    """A distributed sample sort of up to about `count` records extracted from blocks.

    `ranks_of` defines the sort order and must accept any subset of the records.
    """

    records_of: Callable[[Block], np.ndarray]
    ranks_of: Callable[[np.ndarray], np.ndarray]
    count: int
    range_records: int

    @property
    def ranges(self) -> int:
        return min(self.count // self.range_records + 1, _MOST_RANGES)

    def per_range(
        self, blocks: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Range-partition the records and call `func(payloads, records, bounds)` on each range, numbered by `bucket`.

        A value frequent enough to fill a range by itself gets an odd-numbered bucket. Its records do not need to be
        colocated, so they are salted by block to avoid skew.
        """
        record_dtype = self.records_of(dict.fromkeys(blocks.columns, b"")).dtype
        splitters = blocks.sparkSession.sparkContext.broadcast(
            self._splitters(blocks, record_dtype)
        )

        def partition_by_range(batches: Batches) -> Batches:
            for block in _iter_blocks(batches):
                block_records = self.records_of(block)
                ranks, splitter_ranks = np.split(
                    self.ranks_of(np.concatenate([block_records, splitters.value])),
                    [len(block_records)],
                )
                order = np.argsort(ranks)
                ranks = ranks[order]
                splitter_ranks = np.pad(
                    np.sort(splitter_ranks), (0, 2), constant_values=1 << 62
                )
                range_indices = np.searchsorted(splitter_ranks, ranks)
                buckets = 2 * range_indices + (
                    splitter_ranks[range_indices + 1] == ranks
                )
                bounds = run_bounds(changes(buckets))
                block_ids = np.full(len(bounds) - 1, block["block"])
                payloads = to_binary_array(block_records.take(order), bounds)
                yield pa.record_batch(
                    {
                        "block": block_ids,
                        "bucket": buckets[bounds[:-1]],
                        "parcel": payloads,
                    }
                )

        bucketed_df = map_batches(
            blocks, partition_by_range, f"block bigint, {PAYLOAD_SCHEMA}"
        )
        bucketed_df = bucketed_df.withColumn(
            "salt", expr("if(bucket % 2 = 1, block, 0)")
        )
        return apply_per_bucket(
            bucketed_df,
            lambda payloads: func(payloads, *decode_payloads(payloads, record_dtype)),
            schema,
            ["bucket", "salt"],
        )

    def ranks(self, blocks: DataFrame, rank_type: type) -> ScratchTable:
        """Return payloads of record ranks, keyed by source `block`. Ranks are positive but not consecutive."""
        stride = np.iinfo(rank_type).max // (2 * self.ranges)

        def assign_global_ranks(
            payloads: pa.Table, bucket_records: np.ndarray, bounds: np.ndarray
        ) -> pa.Table:
            ranks = self.ranks_of(bucket_records) + 1
            if ranks.max() >= stride:
                raise OverflowError(
                    f"a range of the sort holds {len(bucket_records)} records, far more than its share"
                )
            ranks = (ranks + payloads["bucket"][0].as_py() * stride).astype(rank_type)
            rank_records = records(offset=bucket_records["offset"], rank=ranks)
            return pa.table(
                {
                    "block": payloads["block"],
                    "parcel": to_binary_array(rank_records, bounds),
                }
            )

        return ScratchTable(
            self.per_range(blocks, assign_global_ranks, "block bigint, parcel binary")
        )

    def _splitters(self, blocks: DataFrame, record_dtype: np.dtype) -> np.ndarray:
        if self.ranges == 1:
            return np.empty(0, record_dtype)
        sample_fraction = min(1.0, _SAMPLES_PER_RANGE * self.ranges / self.count)

        def sample_records(batches: Batches) -> Batches:
            for block in _iter_blocks(batches):
                block_records = self.records_of(block)
                rng = np.random.default_rng(block["block"])
                if sample_size := rng.binomial(len(block_records), sample_fraction):
                    yield pa.record_batch(
                        {
                            "parcel": [
                                block_records.take(
                                    rng.integers(len(block_records), size=sample_size)
                                ).tobytes()
                            ]
                        }
                    )

        sample_rows = map_batches(blocks, sample_records, "parcel binary").collect()
        sample = np.frombuffer(
            b"".join(row.parcel for row in sample_rows), record_dtype
        )
        order = np.argsort(self.ranks_of(sample))
        return (
            sample.take(order[np.arange(1, self.ranges) * len(sample) // self.ranges])
            if len(sample)
            else sample
        )


def _attach_ranks(
    blocks: DataFrame, ranks_table: ScratchTable, name: str, rank_type: type
) -> ScratchTable:
    """Add each block's ranks from `ranks_table` as the column `name`, then delete `ranks_table`."""
    rank_record_dtype = np.dtype([("offset", np.uint32), ("rank", rank_type)])

    def append_rank_column(block: pa.Table, payloads: pa.Table) -> pa.Table:
        rank_records, _ = decode_payloads(payloads, rank_record_dtype)
        ranks = np.empty(len(rank_records), rank_type)
        ranks[rank_records["offset"]] = rank_records["rank"]
        return block.append_column(name, to_binary_array(ranks, [0, len(ranks)]))

    schema = ", ".join(
        f"{column} {data_type}"
        for column, data_type in [*blocks.dtypes, (name, "binary")]
    )
    with ranks_table as ranks_df:
        return ScratchTable(
            blocks.groupBy("block")
            .cogroup(ranks_df.groupBy("block"))
            .applyInArrow(append_rank_column, schema)
        )


def _encode_byte_triples(
    level: _RecursionLevel, describe: DescribeFn, batches: Batches
) -> Batches:
    """Build the first reduced text. Packing each byte triple into an integer preserves order, so no sort is needed."""
    for block in _iter_blocks(batches):
        needed_mask, triples = _needed_samples_mask(
            len(block["symbols"]), describe(block)[0]
        ), level.triples(block)
        first, second, third = (
            triples[f"symbol_{i}"].astype(level.rank_type) for i in range(3)
        )
        packed_triples = first << 18 | second << 9 | third
        yield pa.record_batch(
            {
                "block": [block["block"]],
                "symbols": [packed_triples.tobytes()],
                "wanted": [needed_mask.tobytes()],
            }
        )


def _request_next_level_ranks(batches: Batches) -> Batches:
    for block in _iter_blocks(batches):
        yield pa.record_batch(
            {
                "block": [block["block"]],
                "wanted": [
                    _needed_samples_mask(*_size_and_requested_starts(block)).tobytes()
                ],
            }
        )


def _compute_sample_ranks(
    blocks: DataFrame, level: _RecursionLevel, depth: int, range_records: int
) -> ScratchTable:
    """Return payloads of the sample ranks needed to merge a reduced text's requested suffixes.

    The ranks reflect at least the first `depth` symbols.
    """
    next_level = level.reduced()
    if depth <= _LONGEST_PREFIX:
        # These records are about twice as wide as those of the final merge, so each range holds half as many.
        extract_prefixes = partial(level.compared_prefixes, depth)
        records_per_range = math.ceil(range_records / 2)
        return _SampleSort(
            extract_prefixes, _rank_prefixes, next_level.size, records_per_range
        ).ranks(blocks, level.rank_type)
    triple_sort = _SampleSort(
        level.triples, _rank_prefixes, next_level.size, range_records
    )
    triple_ranks = triple_sort.ranks(blocks.drop("wanted"), level.rank_type)
    requested_df = map_batches(
        blocks.drop("symbols"), _request_next_level_ranks, "block bigint, wanted binary"
    )
    reduced_text = _attach_ranks(requested_df, triple_ranks, "symbols", level.rank_type)
    return _compute_requested_ranks(
        reduced_text, next_level, math.ceil(depth / 3), range_records
    )


def _compute_requested_ranks(
    text: ScratchTable, level: _RecursionLevel, depth: int, range_records: int
) -> ScratchTable:
    """Return payloads ranking a reduced text's requested suffixes by at least `depth` symbols, and delete `text`."""
    with text as blocks:
        ranked_table = _attach_ranks(
            blocks,
            _compute_sample_ranks(blocks, level, depth, range_records),
            "ranks",
            level.rank_type,
        )
    with ranked_table as blocks:
        return _SampleSort(
            level.suffixes, _merged_ranks, level.size, range_records
        ).ranks(blocks, level.rank_type)


def scan_suffix_array(
    blocks: DataFrame,
    depth: int,
    describe: DescribeFn,
    scan: Callable[[np.ndarray], pa.Table],
    schema: str,
    range_records: int = RANGE_RECORDS,
) -> ScratchTable:
    """Sort suffixes by at least their first `depth` bytes, apply `scan` to each sorted range, and store the results.

    `blocks` must be a materialized table with a unique non-negative bigint `block`, a binary `symbols` column, and
    optionally other binary columns. `describe` returns the offsets of the suffixes to sort in a block, plus any
    passthrough columns; it must accept a block whose columns are all empty. `scan` receives about `range_records`
    consecutive suffixes as records.
    """
    size = blocks.agg(F.sum(octet_length("symbols"))).first()[0] or 0
    level = _RecursionLevel(
        size, np.uint8, np.uint32 if 2 * _RANK_ROOM * size < 1 << 32 else np.uint64
    )

    def build_suffix_records(block: Block) -> np.ndarray:
        starts, passthrough_columns = describe(block)
        return records(**level.merge_keys(block, starts), **passthrough_columns)

    def sort_and_scan(
        _payloads: pa.Table, suffixes: np.ndarray, _bounds: np.ndarray
    ) -> pa.Table:
        return scan(suffixes.take(np.argsort(_merged_ranks(suffixes))))

    encode_triples = partial(_encode_byte_triples, level, describe)
    reduced_text = ScratchTable(
        map_batches(
            blocks, encode_triples, "block bigint, symbols binary, wanted binary"
        )
    )
    ranks_table = _compute_requested_ranks(
        reduced_text, level.reduced(), math.ceil(depth / 3), range_records
    )
    with _attach_ranks(blocks, ranks_table, "ranks", level.rank_type) as ranked_df:
        return ScratchTable(
            _SampleSort(
                build_suffix_records, _merged_ranks, size, range_records
            ).per_range(ranked_df, sort_and_scan, schema)
        )
