"""Sequence packing that fills each training sequence with the BM25 nearest neighbours of a seed document.

All of a seed's terms form a query against the whole corpus, and the top-scoring unused documents fill the context
window. The document that overflows is split and its remainder gets priority as a later seed, so only the last sequence
needs padding.

Seeds are searched in blocks. Tasks compute BM25 weights for all unused documents one shard at a time, score each shard
against every query in the block using matrix multiplication and inverted lists, and merge the hits. Windows are then
filled sequentially. If earlier windows have consumed a seed's hits, the seed is retried in a later block instead of
falling back to lower-ranked neighbours. The cost is O(sequences * documents).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, broadcast, collect_list, expr, struct

from trackmart.llm.arrays import (
    lengths_to_bounds,
    changes,
    bounds_to_parent_indices,
    ranges,
    records,
    run_bounds,
)
from trackmart.llm.batches import (
    Batches,
    to_binary_array,
    batch_by_size,
    flatten_bytes,
    map_batches,
    slices_by_bytes,
)
from trackmart.llm.documents import select_id_and_text, keyed
from trackmart.llm.parcels import (
    PAYLOAD_SCHEMA,
    ScratchTable,
    decode_payloads,
    apply_per_bucket,
    encode_payloads,
)
from trackmart.llm.tokens import BATCH_BYTES, Encoder
from trackmart.llm.vocabulary import Vocabulary
from trackmart.llm.words import hash_words
from trackmart.storage.files import Folder
from trackmart.storage.scratch import create_scratch_folder

# Size of the hashed term space, which bounds the size of the broadcast corpus statistics.
TERMS = 1 << 20
_BUCKET_TERMS = 1 << 14
# A posting packs the term id above this many bits of term frequency. BM25 saturates well before the maximum frequency.
_COUNT_BITS = 12
_K1, _B = 1.2, 0.75
# Matrix multiplication beats an inverted list once a term occurs in this fraction of (document, query) pairs.
_DENSE_SHARE = 1 / 100
_LEAST_DENSE = 4
_MOST_DENSE_TERMS = 4096
# Queries per band (the unit of the dense/sparse choice), and bytes of postings sorted at once to group similar texts.
_BAND_QUERIES, _SORTED_BYTES = 512, 32 << 20
# Target text size per task. It is large because an encoder speeds up as it processes more text.
_TASK_BYTES = 256 << 20
# Target text size per postings file. Each file's postings are shuffled to a single task, which writes them.
_FILE_TEXT_BYTES = 16 << 20
# Compact the stored postings once used documents reach both this used-to-unused byte ratio and this minimum size.
_USED_PER_KEPT, _LEAST_DROPPED_BYTES = 2, 16 << 20
# Per-document overhead in a shard, excluding postings.
_ROW_BYTES = 256
# Weights are quantized to this step so that sums are exact and scores do not depend on sharding.
_WEIGHT_STEP = 2.0**-24
# Per-block limits on seeds, query bytes and merged hits, and the number of seeds whose hits are merged at once.
_BLOCK_SEEDS = 1 << 13
_BLOCK_BYTES = 16 << 20
_BLOCK_HITS = 1 << 21
_TILE_SEEDS = 128
# Documents scored at once against a block's queries, and documents whose inverted lists fit in a core's CPU cache.
_SCORED_AT_ONCE, _LISTED_AT_ONCE = 128, 8
# Unused chunks per seed in a block. With more seeds, most would find their hits already consumed.
_CHUNKS_PER_SEED = 10
_PLACES_AT_ONCE = 1 << 16
# A hit packs the score above the complement of the document number, so hits rank by score, then by earliest document.
_NUMBER_MASK = (1 << 32) - 1
# Sentinel that is never a valid document number.
_UNSURE = _NUMBER_MASK
# Small row groups let reads of the stored chunks be split evenly across tasks.
_ROW_GROUP_BYTES = 4 << 20

_CHUNKS = "key bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"
_POSTINGS = "key bigint, postings binary"
_TALLY = np.dtype([("term", np.int32), ("texts", np.int64), ("uses", np.int64)])
_PLACES = "key bigint, skipped bigint, length bigint, sequence_id bigint, offset bigint"
_PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"

SearchFn = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics: IDF per term and mean document length."""

    idf: np.ndarray
    mean_words: float


class QueryIndex:
    """Inverted index from each term to the queries containing it. Queries are arbitrary texts, encoded like documents.

    `rank_of` ranks terms by descending query frequency. The most frequent terms also have dense indicator `rows`.
    """

    def __init__(self, postings: np.ndarray, bounds: np.ndarray):
        self.size = len(bounds) - 1
        self._type = np.min_scalar_type(self.size)
        entries = (postings >> _COUNT_BITS).astype(np.int64)
        query_freqs = np.bincount(entries)
        query_terms = np.flatnonzero(query_freqs)
        query_terms = query_terms[
            np.argsort(query_freqs[query_terms].astype(self._type), kind="stable")[::-1]
        ]
        # Terms that appear in no query share an empty list at the last rank.
        self.list_sizes = np.append(query_freqs[query_terms], 0)
        self.rank_of = np.full(TERMS, len(query_terms), np.int32)
        self.rank_of[query_terms] = np.arange(len(query_terms))
        entries[:] = self.rank_of.take(entries)
        entries <<= 32
        entries |= np.arange(self.size, dtype=self._type).repeat(np.diff(bounds))
        entries.sort()
        query_ids = entries.astype(self._type)
        list_bounds = lengths_to_bounds(self.list_sizes)

        num_dense = min(
            np.count_nonzero(self.list_sizes >= _LEAST_DENSE), _MOST_DENSE_TERMS
        )
        self.rows = np.zeros((num_dense, self.size), np.uint8)
        for row, start, stop in zip(self.rows, list_bounds, list_bounds[1:]):
            row.put(query_ids[start:stop], 1)
        self.band_bounds = np.append(np.arange(0, self.size, _BAND_QUERIES), self.size)
        band_offsets = np.searchsorted(
            entries, np.arange(num_dense)[:, None] << 32 | self.band_bounds
        )
        self._band_sizes = np.diff(band_offsets)
        self._band_lists = to_binary_array(query_ids, np.append(0, band_offsets[:, 1:]))
        self._rare_lists = to_binary_array(query_ids, list_bounds[num_dense:])

    def split(self, ranks: np.ndarray, num_docs: int) -> tuple[np.ndarray, pa.Array]:
        """Choose between dense and sparse scoring for `num_docs` documents whose postings have the given term ranks.

        Return a mask of the query bands to score densely for each dense row, and each term's list of remaining queries.
        """
        doc_freqs = np.bincount(
            np.minimum(ranks, len(self.rows)), minlength=len(self.rows) + 1
        )[:-1, None]
        dense_mask = doc_freqs * self._band_sizes > _DENSE_SHARE * num_docs * np.diff(
            self.band_bounds
        )
        sparse_mask = ~dense_mask & (doc_freqs > 0)
        query_ids = flatten_bytes(self._band_lists.filter(sparse_mask.ravel()))[0].view(
            self._type
        )
        common_lists = to_binary_array(
            query_ids, lengths_to_bounds((self._band_sizes * sparse_mask).sum(axis=1))
        )
        return dense_mask, pa.concat_arrays([common_lists, self._rare_lists])


class Bm25Index:
    """BM25 weights for a set of documents whose concatenated `postings` are delimited by `bounds`."""

    def __init__(
        self, postings: np.ndarray, bounds: np.ndarray, corpus: CorpusStatistics
    ):
        self._postings, self._bounds = postings, bounds
        self._terms = postings >> _COUNT_BITS
        term_freqs = postings & ((1 << _COUNT_BITS) - 1)
        length_norm = _K1 * (
            1
            - _B
            + _B * np.diff(lengths_to_bounds(term_freqs)[bounds]) / corpus.mean_words
        )
        weights = (
            corpus.idf.take(self._terms)
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm.repeat(np.diff(bounds)))
        )
        self._weights = np.rint(weights / _WEIGHT_STEP) * _WEIGHT_STEP

    def scores(self, seed: int) -> np.ndarray:
        """Score every document against a query made of all the terms in document `seed`."""
        query = self._postings[self._bounds[seed] : self._bounds[seed + 1]]
        return np.vstack(
            [
                scores
                for _, scores in self.answers(
                    QueryIndex(query, lengths_to_bounds([len(query)]))
                )
            ]
        )[:, 0]

    def answers(self, queries: QueryIndex) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a document slice and its (document, query) score matrix for each small batch of documents."""
        num_docs = len(self._bounds) - 1
        nonzero_idx = np.flatnonzero(self._weights > 0)
        ranks = queries.rank_of.take(self._terms.take(nonzero_idx))
        weights = self._weights.take(nonzero_idx)
        bounds = np.searchsorted(nonzero_idx, self._bounds)
        dense_mask, inverted_lists = queries.split(ranks, num_docs)
        # Each dense term gets its own row of weights. All other terms map to row 0, which is never read.
        is_dense = np.append(dense_mask.any(axis=1), False)
        rank_to_row = np.cumsum(is_dense) * is_dense
        band_operands = [
            (
                slice(start, stop),
                rank_to_row[:-1][term_mask],
                queries.rows[term_mask, start:stop].astype(float),
            )
            for term_mask, (start, stop) in zip(
                dense_mask.T, pairwise(queries.band_bounds)
            )
        ]
        for batch_start in range(0, num_docs, _SCORED_AT_ONCE):
            batch_bounds = bounds[batch_start : batch_start + _SCORED_AT_ONCE + 1]
            posting_slice = slice(batch_bounds[0], batch_bounds[-1])
            scores = np.empty((len(batch_bounds) - 1, queries.size))
            weight_matrix = np.zeros((rank_to_row.max() + 1, len(scores)))
            weight_matrix.put(
                rank_to_row.take(ranks[posting_slice], mode="clip") * len(scores)
                + bounds_to_parent_indices(batch_bounds),
                weights[posting_slice],
            )
            for band, weight_rows, query_matrix in band_operands:
                np.matmul(
                    weight_matrix[weight_rows].T, query_matrix, out=scores[:, band]
                )
            _accumulate_scores(scores, inverted_lists, ranks, weights, batch_bounds)
            yield slice(batch_start, batch_start + len(scores)), scores


def _accumulate_scores(
    scores: np.ndarray,
    inverted_lists: pa.Array,
    ranks: np.ndarray,
    weights: np.ndarray,
    bounds: np.ndarray,
) -> None:
    """Add each posting's weight to its document's row of `scores`, for every query in the term's inverted list."""
    num_queries = scores.shape[1]
    id_dtype = np.min_scalar_type(scores.shape[1])
    for batch_start in range(0, len(scores), _LISTED_AT_ONCE):
        batch_bounds = bounds[batch_start : batch_start + _LISTED_AT_ONCE + 1]
        posting_slice = slice(batch_bounds[0], batch_bounds[-1])
        batch_bounds = (batch_bounds - batch_bounds[0]).tolist()
        _, offsets, query_ids = inverted_lists.take(ranks[posting_slice]).buffers()
        offsets = (
            np.frombuffer(offsets, np.int32, batch_bounds[-1] + 1) // id_dtype.itemsize
        )
        query_ids = np.frombuffer(query_ids or b"", id_dtype, offsets[-1])
        list_sizes = np.diff(offsets)
        batch_weights = weights[posting_slice]
        for row, (start, stop) in zip(scores[batch_start:], pairwise(batch_bounds)):
            row += np.bincount(
                query_ids[offsets[start] : offsets[stop]],
                batch_weights[start:stop].repeat(list_sizes[start:stop]),
                num_queries,
            )


class TopKHits:
    """Running top-`depth` hits for each query. A score below the cutoff is rejected with a single comparison."""

    def __init__(self, num_queries: int, depth: int):
        self._depth = depth
        self._room = depth + depth // 2
        self._hits = np.full((num_queries, self._room + _SCORED_AT_ONCE), -1)
        self._held = np.zeros(num_queries, np.int64)
        self._floors = np.full(num_queries, -1)

    def add(self, numbers: np.ndarray, scores: np.ndarray) -> None:
        """Add one score matrix from `Bm25Index.answers`, whose rows correspond to the given document `numbers`."""
        tiebreakers = _NUMBER_MASK - numbers
        thresholds = (self._floors - tiebreakers.max() >> 32).astype(np.int32)
        candidate_idx = np.flatnonzero(
            scores
            > np.where(thresholds < 0, -1, thresholds.view(np.float32)).astype(float)
        )
        doc_idx = candidate_idx // len(self._held)
        query_ids = (candidate_idx - doc_idx * len(self._held)).astype(
            np.min_scalar_type(len(self._held))
        )
        hits = scores.take(candidate_idx).astype(np.float32).view(np.int32).astype(
            np.int64
        ) << 32 | tiebreakers.take(doc_idx)
        above_cutoff = hits > self._floors.take(query_ids)
        hits = hits[above_cutoff]
        query_ids = query_ids[above_cutoff]
        counts = np.bincount(query_ids, minlength=len(self._held))
        write_offsets = np.arange(len(self._held)) * self._hits.shape[1] + self._held
        self._hits.put(
            ranges(write_offsets, counts),
            hits.take(np.argsort(query_ids, kind="stable")),
        )
        self._held += counts
        over_capacity = np.flatnonzero(self._held > self._room)
        for tile_start in range(0, len(over_capacity), _TILE_SEEDS):
            tile_queries = over_capacity[tile_start : tile_start + _TILE_SEEDS]
            top_hits = _greatest([self._hits[tile_queries]], self._depth)
            (
                self._hits[tile_queries, : self._depth],
                self._hits[tile_queries, self._depth :],
            ) = (top_hits, -1)
            self._held[tile_queries], self._floors[tile_queries] = (
                self._depth,
                top_hits.min(axis=1),
            )

    def of(self, query_ids: slice | np.ndarray) -> np.ndarray:
        """Return one unsorted row of top hits per selected query. At least one document must have been added."""
        return _greatest([self._hits[query_ids]], min(self._depth, self._held.min()))


class _StoredPostings:
    """Postings materialized in scratch storage. Every search scans `rows`, which has `tasks` partitions."""

    def __init__(self, rows: DataFrame, num_files: int, max_tasks: int):
        self._most_tasks = max_tasks
        self._files = num_files
        self._dropped_bytes = 0
        self._store(rows, num_files)

    def drop_used(
        self, keys: Broadcast, doc_sizes: np.ndarray, unused: np.ndarray
    ) -> None:
        """Compact to the `unused` documents once used ones make up most of the bytes. `doc_sizes` covers both."""
        total_bytes = int(doc_sizes.sum())
        unused_bytes = int(doc_sizes.sum(where=unused))
        if total_bytes - unused_bytes - self._dropped_bytes < max(
            _USED_PER_KEPT * unused_bytes, _LEAST_DROPPED_BYTES
        ):
            return
        unused_bitmap = self.rows.sparkSession.sparkContext.broadcast(
            np.packbits(unused)
        )
        previous_table = self._stored

        def filter_unused(batches: Batches) -> Batches:
            return (
                batch.drop_columns("number")
                for batch in _filter_unused_docs(
                    batches, keys.value, unused_bitmap.value
                )
            )

        self._store(
            map_batches(self.rows, filter_unused, _POSTINGS),
            self._files * unused_bytes // total_bytes,
        )
        self._dropped_bytes = total_bytes - unused_bytes
        previous_table.remove()
        unused_bitmap.destroy()

    def close(self) -> None:
        """Delete the stored postings."""
        self._stored.remove()

    def _store(self, rows: DataFrame, num_files: int) -> None:
        # Hash partitioning spreads each seed's neighbours roughly evenly across the postings files.
        self._stored = ScratchTable(
            rows.repartition(max(self._most_tasks, num_files), "key")
        )
        self.rows = self._stored.rows.coalesce(self._most_tasks)
        self.tasks = max(self.rows.rdd.getNumPartitions(), 1)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most `window` tokens, returning one row per document piece.

    Each document is tokenized and terminated with `end_id`, giving `doc_tokens` tokens in total. A piece holds `length`
    tokens from position `start`, encoded as little-endian 32-bit `ids`, and is placed at `offset` in the sequence
    `sequence_id`. Every token belongs to exactly one piece.

    A null or empty text produces only the end token. A long text first fills full windows of its own. Ties between
    neighbours are broken by document id. Rows with null or duplicate ids are packed too; empty input gives empty output.

    Each task indexes about `shard_bytes` of weights at a time, which does not affect the result. The driver holds a few
    numbers per document to track which are still unused.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    spark = docs.sparkSession
    sc = docs.sparkSession.sparkContext
    texts_df = keyed(select_id_and_text(docs)).select("key", "doc.*")
    num_docs, total_bytes = texts_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_tasks = max(sc.defaultParallelism, total_bytes // _TASK_BYTES)
    texts_df = texts_df.coalesce(num_tasks)
    vocabulary = sc.broadcast(Vocabulary.read(tokenizer_file))

    def tokenize_and_chunk(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES):
                yield _split_into_chunks(batch[row_slice], encoder, end_id, window)

    chunks_path = create_scratch_folder(spark)
    placements_path = create_scratch_folder(spark)
    with closing(
        _StoredPostings(
            _build_postings_df(texts_df), total_bytes // _FILE_TEXT_BYTES, num_tasks
        )
    ) as postings:
        corpus_stats = sc.broadcast(_statistics_from_postings(postings.rows, num_docs))
        map_batches(texts_df, tokenize_and_chunk, _CHUNKS).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(chunks_path)
        chunks_df = spark.read.schema(_CHUNKS).parquet(chunks_path)
        keys, tail_lengths = _collect_sizes_by_key(
            chunks_df.where(f"doc_tokens - start <= {window}"),
            f"int(doc_tokens % {window})",
        )
        keys, query_bytes = (
            sc.broadcast(keys),
            _collect_sizes_by_key(postings.rows, "octet_length(postings)")[1],
        )

        def search(seeds: np.ndarray, unused: np.ndarray, depth: int) -> np.ndarray:
            postings.drop_used(keys, query_bytes, unused)
            return _search(
                postings.rows,
                keys,
                corpus_stats,
                shard_bytes,
                postings.tasks,
                seeds,
                unused,
                depth,
            )

        Folder(spark, placements_path).create()
        placements = fill_windows(tail_lengths, query_bytes, search, window)
        while len(
            placement_batch := np.fromiter(
                islice(placements, _PLACES_AT_ONCE), (np.int64, 5)
            )
        ):
            placement_batch[:, 0] = keys.value[placement_batch[:, 0]]
            # Use a single row of arrays; with ordinary rows the driver would hold a separate object for every value.
            array_row = pa.table(
                [[column] for column in placement_batch.T],
                ["key", "skipped", "length", "sequence_id", "offset"],
            )
            spark.createDataFrame(array_row).selectExpr(
                "inline(arrays_zip(*))"
            ).write.parquet(placements_path, "append")
    pa.default_memory_pool().release_unused()

    is_tail = expr(f"doc_tokens - start < {window}")
    placed_df = chunks_df.where(is_tail).join(
        spark.read.schema(_PLACES).parquet(placements_path), "key"
    )
    placed_df = placed_df.unionByName(
        chunks_df.where(~is_tail), allowMissingColumns=True
    )
    return map_batches(
        placed_df,
        lambda batches: (_pieces(batch, keys.value, window) for batch in batches),
        _PIECES,
    )


def to_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated, unpadded `ids` and the piece `lengths` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr("sequence_id", concat_ids_expr, "pieces.length AS lengths")
    )


def build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated (term, frequency) postings of all texts, and the offsets that delimit each text."""
    postings, sizes = [], []
    for row_slice in slices_by_bytes(texts):
        words = hash_words(texts[row_slice])
        doc_terms = np.sort(
            bounds_to_parent_indices(words.bounds) * TERMS
            + (words.hashes.view(np.int64) & (TERMS - 1))
        )
        runs = run_bounds(changes(doc_terms))
        doc_terms = doc_terms[runs[:-1]]
        term_freqs = np.minimum(np.diff(runs), (1 << _COUNT_BITS) - 1)
        postings.append(
            ((doc_terms & (TERMS - 1)) << _COUNT_BITS | term_freqs).astype(np.uint32)
        )
        sizes.append(
            np.diff(np.searchsorted(doc_terms, np.arange(len(words.bounds)) * TERMS))
        )
    return np.concatenate(postings), lengths_to_bounds(np.concatenate(sizes))


def corpus_statistics(texts: DataFrame, count: int) -> CorpusStatistics:
    """Compute statistics over all `count` texts. As in classic BM25, terms in at least half of them get zero weight."""
    return _statistics_from_postings(
        _build_postings_df(texts.selectExpr("0L AS key", "text")), count
    )


def _build_postings_df(texts: DataFrame) -> DataFrame:
    """Return the `key` and encoded `postings` of each text."""

    def encode_postings(batches: Batches) -> Batches:
        for batch in batches:
            for sub_batch in (
                batch[row_slice]
                for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES)
            ):
                yield pa.record_batch(
                    {
                        "key": sub_batch["key"],
                        "postings": to_binary_array(*build_postings(sub_batch["text"])),
                    }
                )

    return map_batches(texts.select("key", "text"), encode_postings, _POSTINGS)


def _statistics_from_postings(postings: DataFrame, count: int) -> CorpusStatistics:
    def count_terms(batches: Batches) -> Batches:
        totals = np.zeros((2, TERMS), np.int64)
        for batch in batches:
            terms, term_freqs = np.divmod(
                _decode_postings(batch["postings"])[0], 1 << _COUNT_BITS
            )
            totals[0] += np.bincount(terms, minlength=TERMS)
            totals[1] += np.bincount(terms, term_freqs, TERMS).astype(np.int64)
        seen_terms = np.flatnonzero(totals.any(axis=0))
        if len(seen_terms):
            term_counts = records(
                term=seen_terms.astype(np.int32),
                texts=totals[0, seen_terms],
                uses=totals[1, seen_terms],
            )
            yield encode_payloads(seen_terms // _BUCKET_TERMS, term_counts)

    def compute_idf(payloads: pa.Table) -> pa.Table:
        term_counts = decode_payloads(payloads, _TALLY)[0]
        terms = term_counts["term"] % _BUCKET_TERMS
        doc_freqs = np.bincount(terms, term_counts["texts"], _BUCKET_TERMS)
        idf = np.log((count - doc_freqs + 0.5) / (doc_freqs + 0.5)).clip(min=0).astype(
            np.float32
        ) * (doc_freqs > 0)
        return pa.table(
            {
                "bucket": payloads["bucket"][:1],
                "idf": [idf.tobytes()],
                "uses": [term_counts["uses"].sum()],
            }
        )

    payloads_df = map_batches(postings.select("postings"), count_terms, PAYLOAD_SCHEMA)
    bucket_stats = apply_per_bucket(
        payloads_df, compute_idf, "bucket bigint, idf binary, uses bigint"
    ).toArrow()
    idf = np.zeros((TERMS // _BUCKET_TERMS, _BUCKET_TERMS), np.float32)
    for bucket, bucket_idf in zip(
        bucket_stats["bucket"].to_pylist(), bucket_stats["idf"]
    ):
        idf[bucket] = np.frombuffer(bucket_idf.as_buffer(), np.float32)
    return CorpusStatistics(
        idf.ravel(), max(sum(bucket_stats["uses"].to_pylist()) / max(count, 1), 1.0)
    )


def _split_into_chunks(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int, window: int
) -> pa.RecordBatch:
    """Tokenize documents and split them into chunks of at most `window` tokens."""
    ids, bounds = encoder.ids(batch["text"])
    ids = np.insert(ids, bounds[1:], end_id)
    bounds = bounds + np.arange(len(bounds))
    doc_tokens = np.diff(bounds)
    chunk_bounds = lengths_to_bounds(-(-doc_tokens // window))
    doc_idx = bounds_to_parent_indices(chunk_bounds)
    starts = (np.arange(len(doc_idx)) - chunk_bounds[doc_idx]) * window
    return pa.record_batch(
        {
            "key": batch["key"].take(doc_idx),
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(
                ids.astype(np.min_scalar_type(ids.max())),
                np.append(bounds[doc_idx] + starts, len(ids)),
            ),
        }
    )


def _collect_sizes_by_key(rows: DataFrame, size: str) -> list[np.ndarray]:
    """Collect the keys and the values of the SQL expression `size` to the driver, sorted by key."""
    sizes = rows.selectExpr("key", size).toArrow()
    columns = [
        np.concatenate([np.empty(0, column.type.to_pandas_dtype()), *column.chunks])
        for column in sizes.columns
    ]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def fill_windows(
    lengths: np.ndarray, query_bytes: np.ndarray, search: SearchFn, window: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield `(chunk, start, length, sequence, offset)` placements covering all chunks shorter than a window.

    `search(seeds, unused, depth)` must return one row per seed with its top `depth` unused chunks, best first.
    """
    tokens_left = lengths.copy()
    sequence_id = 0
    max_seeds = _BLOCK_SEEDS
    while num_unused := np.count_nonzero(tokens_left):
        seeds = _select_next_seeds(lengths, tokens_left, query_bytes, max_seeds)
        first_sequence_id = sequence_id
        depth = min(_BLOCK_HITS // len(seeds), num_unused)
        if len(seeds) == 1:
            depth = min(max(depth, window), num_unused)
        hits_by_seed = dict(zip(seeds.tolist(), search(seeds, tokens_left > 0, depth)))
        for seed in seeds.tolist():
            while tokens_left[seed] and seed in hits_by_seed:
                hits = hits_by_seed[seed]
                queue = np.append(seed, hits[(tokens_left[hits] > 0) & (hits != seed)])
                if depth < num_unused and tokens_left[queue].sum() < window:
                    break
                offset = 0
                for seed in queue:
                    length = min(tokens_left[seed], window - offset)
                    yield seed, lengths[seed] - tokens_left[
                        seed
                    ], length, sequence_id, offset
                    tokens_left[seed] -= length
                    offset += length
                    if offset == window:
                        break
                sequence_id += 1
        # Seeds that compete for the same neighbours fill few windows. In that case, use fewer seeds with more hits each.
        max_seeds = min(2 * (sequence_id - first_sequence_id), _BLOCK_SEEDS) or max(
            len(seeds) // 4, 1
        )
        hits_by_seed = hits = None


def _select_next_seeds(
    lengths: np.ndarray,
    tokens_left: np.ndarray,
    query_bytes: np.ndarray,
    max_seeds: int,
) -> np.ndarray:
    """Select partially placed chunks first, then an evenly spaced sample. Select all once a block can rank all pairs."""
    partial_chunks = np.flatnonzero((tokens_left > 0) & (tokens_left < lengths))
    unplaced_chunks = np.flatnonzero((tokens_left > 0) & (tokens_left == lengths))
    num_unused = len(partial_chunks) + len(unplaced_chunks)
    num_seeds = (
        num_unused
        if num_unused**2 <= _BLOCK_HITS
        else min(max_seeds, -(-num_unused // _CHUNKS_PER_SEED))
    )
    seeds = np.append(
        partial_chunks,
        unplaced_chunks[
            :: max(len(unplaced_chunks) // max(num_seeds - len(partial_chunks), 1), 1)
        ],
    )[:num_seeds]
    return seeds[lengths_to_bounds(query_bytes[seeds])[:-1] < _BLOCK_BYTES]


def _search(
    postings: DataFrame,
    keys: Broadcast,
    corpus: Broadcast,
    shard_bytes: int,
    tasks: int,
    seeds: np.ndarray,
    unused: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return each seed's top `depth` unused documents, best first. Seeds and results are indices into `keys`.

    Each of the `tasks` returns only its expected share of the hits plus a safety margin. If that limit may have dropped
    one of a seed's top hits, the seed is searched again with `depth` hits from every task.
    """
    spark = postings.sparkSession
    seed_keys = keys.value[seeds]
    hits_per_task = _hits_per_task_limit(depth, tasks)
    seed_keys_df = spark.createDataFrame(pa.table({"keys": [seed_keys]})).selectExpr(
        "explode(keys) AS key"
    )
    # Broadcast the queries unsorted. Sorting makes copies, so it is left to the executors.
    seed_postings_df = postings.join(broadcast(seed_keys_df), "key")
    block_broadcast = spark.sparkContext.broadcast(
        (seed_postings_df.toArrow(), np.packbits(unused))
    )

    def build_query_index() -> tuple[QueryIndex, np.ndarray]:
        query_postings = block_broadcast.value[0]["postings"].combine_chunks()
        order = _order_by_dominant_term(*_decode_postings(query_postings))
        seed_to_query = pc.index_in(
            seed_keys, block_broadcast.value[0]["key"].take(order)
        ).to_numpy()
        return QueryIndex(*_decode_postings(query_postings.take(order))), seed_to_query

    def search_partition(batches: Batches) -> Batches:
        query_index = None
        top_hits = TopKHits(len(seeds), hits_per_task)
        for shard in _build_shards(
            _filter_unused_docs(batches, keys.value, block_broadcast.value[1]),
            shard_bytes,
        ):
            if not query_index:
                query_index, seed_to_query = build_query_index()
            for doc_slice, scores in Bm25Index(
                *_decode_postings(shard["postings"]), corpus.value
            ).answers(query_index):
                top_hits.add(shard["number"][doc_slice].to_numpy(), scores)
        for tile, tile_start in enumerate(
            range(0, len(seeds) if query_index else 0, _TILE_SEEDS)
        ):
            hits = top_hits.of(seed_to_query[tile_start : tile_start + _TILE_SEEDS])
            yield pa.record_batch({"bucket": [tile], "parcel": [hits.tobytes()]})

    def merge_hits(payloads: pa.Table) -> pa.Table:
        tile = payloads["bucket"][0].as_py()
        tile_size = min(len(seeds) - tile * _TILE_SEEDS, _TILE_SEEDS)
        task_hits = [
            np.frombuffer(payload, np.int64).reshape(tile_size, -1)
            for payload in payloads["parcel"].to_pylist()
        ]
        return pa.table(
            {
                "bucket": [tile],
                "parcel": [_merged(task_hits, hits_per_task, depth).tobytes()],
            }
        )

    with ScratchTable(
        apply_per_bucket(
            map_batches(postings, search_partition, PAYLOAD_SCHEMA),
            merge_hits,
            PAYLOAD_SCHEMA,
        )
    ) as merged_df:
        block_broadcast.destroy()
        tiles = merged_df.toArrow()
    sorted_buffers = (
        tiles["parcel"][row].as_buffer()
        for row in np.argsort(tiles["bucket"].to_pylist())
    )
    doc_numbers = np.frombuffer(bytearray().join(sorted_buffers), np.uint32).reshape(
        len(seeds), depth
    )
    if (needs_retry := doc_numbers[:, 0] == _UNSURE).any():
        doc_numbers[needs_retry] = _search(
            postings, keys, corpus, shard_bytes, 1, seeds[needs_retry], unused, depth
        )
    return doc_numbers


def _filter_unused_docs(
    batches: Batches, keys: np.ndarray, unused_bitmap: np.ndarray
) -> Batches:
    """Keep documents whose bit is set in `unused_bitmap`, adding their index in `keys` as a `number` column."""
    is_unused = np.unpackbits(unused_bitmap).view(bool)
    for batch in batches:
        doc_numbers = np.searchsorted(keys, batch["key"].to_numpy())
        yield batch.append_column("number", pa.array(doc_numbers)).filter(
            is_unused[doc_numbers]
        )


def _hits_per_task_limit(depth: int, tasks: int) -> int:
    """Return a limit that a task's share of the top `depth` hits rarely exceeds, even with 1.5x partition skew."""
    expected = 1.5 * depth / tasks
    return min(int(expected + 4 * expected**0.5) + 8, depth)


def _merged(parts: list[np.ndarray], hits_per_task: int, depth: int) -> np.ndarray:
    """Merge parts truncated to their top `hits_per_task` hits into each row's top `depth` document numbers, best first.

    A row is set to `_UNSURE` if truncation may have dropped one of its top hits.
    """
    top_hits = np.sort(_greatest([np.full((len(parts[0]), depth), -1), *parts], depth))[
        :, ::-1
    ]
    doc_numbers = (~top_hits & _NUMBER_MASK).astype(np.uint32)
    for part in parts:
        if part.shape[1] == hits_per_task:
            doc_numbers[part.min(axis=1) > top_hits[:, -1]] = _UNSURE
    return doc_numbers


def _order_by_dominant_term(postings: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return indices that group texts by their most frequent term (a proxy for language), longest first in each group.

    Contiguous ranges then share either many terms or almost none, so matrix multiplication wastes little work on zeros.
    """
    sizes = np.diff(bounds)
    dominant_terms = np.zeros(len(bounds) - 1, np.uint32)
    freq_term_keys = postings << 32 - _COUNT_BITS
    freq_term_keys |= postings >> _COUNT_BITS
    dominant_terms[sizes > 0] = (
        np.maximum.reduceat(freq_term_keys, bounds[:-1][sizes > 0]) % TERMS
    )
    _, group_ids, group_sizes = np.unique(
        dominant_terms, return_inverse=True, return_counts=True
    )
    return np.lexsort((-sizes, group_ids, -group_sizes[group_ids]))


def _build_shards(batches: Batches, shard_bytes: int) -> Batches:
    """Group similar documents into shards. Long documents come first because their scores prune most later hits."""
    for batch_group in batch_by_size(
        batches, lambda batch: batch.nbytes, _SORTED_BYTES
    ):
        rows = pa.concat_batches(batch_group)
        batch_group.clear()
        rows = rows.take(_order_by_dominant_term(*_decode_postings(rows["postings"])))
        shards = [
            rows[row_slice]
            for row_slice in slices_by_bytes(
                rows["postings"], shard_bytes // 4, _ROW_BYTES
            )
        ]
        yield from sorted(shards, key=lambda shard: -shard.nbytes / len(shard))


def _decode_postings(postings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(postings)
    return data.view(np.uint32), bounds // 4


def _greatest(parts: list[np.ndarray], depth: int) -> np.ndarray:
    """Stack `parts` horizontally and return the `depth` largest values of each row, unsorted."""
    hits = np.hstack(parts)
    hits.partition(max(hits.shape[1] - depth, 0))
    return hits[:, -depth:].copy()


def _pieces(batch: pa.RecordBatch, keys: np.ndarray, window: int) -> pa.RecordBatch:
    """Slice pieces out of their chunks. A chunk with no placement is a full window and forms its own sequence."""
    starts = batch["start"].to_numpy()
    doc_tokens = batch["doc_tokens"].to_numpy()
    chunk_offsets = batch["skipped"].fill_null(0).to_numpy()
    lengths = batch["length"].fill_null(window).to_numpy()
    standalone_sequence_ids = (
        np.searchsorted(keys, batch["key"].to_numpy()) + 1 << 32
    ) + starts // window

    # Token ids are stored in the narrowest dtype that fit their batch. Infer it from the chunk's bytes per token.
    chunk_sizes = np.minimum(doc_tokens - starts, window)
    chunk_tokens = [
        np.frombuffer(ids, f"u{len(ids) // size}")
        for ids, size in zip(batch["ids"].to_pylist(), chunk_sizes)
    ]
    ids = np.concatenate(
        [
            tokens[offset : offset + size]
            for tokens, offset, size in zip(chunk_tokens, chunk_offsets, lengths)
        ],
        dtype="<u4",
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "start": starts + chunk_offsets,
            "length": lengths,
            "doc_tokens": doc_tokens,
            "sequence_id": batch["sequence_id"].fill_null(
                pa.array(standalone_sequence_ids)
            ),
            "offset": batch["offset"].fill_null(0),
            "ids": to_binary_array(ids, lengths_to_bounds(lengths)),
        }
    )
