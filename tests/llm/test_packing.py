"""Tests that sequence packing round-trips tokens exactly and that retrieval matches a reference BM25."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    documents,
    edge_case_rows,
    measure_peak_memory_mib,
    random_text,
)
from tests.llm.test_tokens import whole_text_encoder
from tests.support import rows_of
from trackmart.llm import packing
from trackmart.llm.packing import (
    Bm25Index,
    corpus_statistics,
    pack,
    build_postings,
    to_sequences,
)

FILE, END = "word_bpe_49k.json", 2


def ids_of(text: str | None) -> list[int]:
    return [*whole_text_encoder(FILE)(text or ""), END]


def concat_piece_ids(pieces, group_col: str, position_col: str) -> dict[int, list[int]]:
    """Concatenate token IDs per document or sequence, asserting that the pieces are contiguous."""
    ids_by_group = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert (
            piece[position_col] == len(ids_by_group[piece[group_col]])
            and 4 * piece.length == len(piece.ids) > 0
        )
        ids_by_group[piece[group_col]] += np.frombuffer(piece.ids, "<u4").tolist()
    return ids_by_group


def test_packs_each_token_exactly_once_and_fills_nearly_all_windows(spark):
    texts = [random_text(seed, seed * 37 % 150) for seed in range(120)] + [
        "a " * 127,
        "a " * 255,
    ]
    docs = documents(spark, enumerate(texts))
    packed_df = pack(docs, FILE, END, window=128, shard_bytes=30_000)
    pieces = packed_df.collect()
    assert concat_piece_ids(pieces, "doc_id", "start") == dict(
        enumerate(map(ids_of, texts))
    )
    assert all(piece.doc_tokens == len(ids_of(texts[piece.doc_id])) for piece in pieces)

    sequences = concat_piece_ids(pieces, "sequence_id", "offset")
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 128 and len(sizes) - sizes.count(128) <= 3
    assembled = to_sequences(packed_df).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    } == sequences
    assert rows_of(
        pack(docs.repartition(5), FILE, END, window=128, shard_bytes=30_000)
    ) == rows_of(packed_df)


def test_packs_same_topic_documents_together(spark):
    rng = random.Random(1)
    topics = [random_text(topic, 25).split() for topic in range(6)]
    docs = documents(
        spark, ((n, " ".join(rng.choices(topics[n % 6], k=12))) for n in range(240))
    )
    topics_by_sequence = defaultdict(set)
    for piece in pack(docs, FILE, END, window=128).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 6)
    assert (
        len(topics_by_sequence) > 40
        and sum(len(topic_ids) > 1 for topic_ids in topics_by_sequence.values()) <= 5
    )


def test_pairs_near_duplicates_across_shards_and_splits_large_duplicate_group(spark):
    near_duplicates = [
        (2 * seed + extra, random_text(seed, 20 + extra))
        for seed in range(100)
        for extra in (0, 1)
    ]
    docs = documents(
        spark,
        [*near_duplicates, *((n, random_text(500, 20)) for n in range(1000, 1200))],
    )
    pieces = pack(docs, FILE, END, shard_bytes=8000).collect()
    sequence_by_doc = {piece.doc_id: piece.sequence_id for piece in pieces}
    assert (
        sum(
            sequence_by_doc[2 * seed] == sequence_by_doc[2 * seed + 1]
            for seed in range(100)
        )
        > 90
    )
    assert set(
        sorted(map(len, concat_piece_ids(pieces, "sequence_id", "offset").values()))[1:]
    ) == {4096}


@pytest.mark.parametrize("block_hits", [400, 1 << 21])
def test_fills_each_window_with_top_unused_neighbours_across_shards(
    spark, monkeypatch, block_hits
):
    monkeypatch.setattr(packing, "_BLOCK_HITS", block_hits, raising=False)
    rng = random.Random(3)
    words = sorted(set(random_text(3, 150).split()))
    corpus = [Counter(rng.choices(words, k=rng.randint(3, 15))) for _ in range(50)]
    corpus += corpus[:1] * 20
    doc_freq = Counter(word for doc in corpus for word in doc)
    avg_doc_len = sum(doc.total() for doc in corpus) / 70
    idf = {
        word: max(math.log((70 - count + 0.5) / (count + 0.5)), 0)
        for word, count in doc_freq.items()
    }

    def bm25_score(query: Counter, text: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * text.total() / avg_doc_len)
        return round(
            sum(
                idf[word] * text[word] * 2.2 / (text[word] + length_norm)
                for word in query
            ),
            9,
        )

    docs = documents(spark, enumerate(" ".join(doc.elements()) for doc in corpus))
    pieces = pack(docs, FILE, END, window=128, shard_bytes=2000).collect()
    unused = set(range(70))
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            query = corpus[piece.doc_id]
        else:
            assert (
                piece.doc_id
                == min((-bm25_score(query, corpus[n]), n) for n in unused)[1]
            )
        if piece.start + piece.length == piece.doc_tokens:
            unused.remove(piece.doc_id)
    assert not unused


def test_searches_again_when_seed_hits_are_exhausted(monkeypatch):
    monkeypatch.setattr(packing, "_BLOCK_HITS", 30)
    monkeypatch.setattr(packing, "_BLOCK_SEEDS", 10)

    def return_identical_hits(seeds, unused, top_k):
        return np.tile(np.flatnonzero(unused)[:top_k], (len(seeds), 1))

    placements = np.array(
        list(
            packing.fill_windows(
                np.full(500, 3), np.full(500, 4), return_identical_hits, 100
            )
        )
    )
    assert list(np.bincount(placements[:, 0], placements[:, 2])) == [3] * 500
    assert list(np.bincount(placements[:, 3], placements[:, 2])) == [100] * 15


def test_index_scores_match_bm25_with_corpus_wide_statistics(spark):
    rng = random.Random(2)
    words = random_text(2, 40).split()
    corpus = [
        Counter(["the", *rng.choices(words, k=rng.randrange(20))]) for _ in range(50)
    ]
    texts = [" ".join(doc.elements()) for doc in corpus]
    avg_doc_len = sum(doc.total() for doc in corpus) / 50

    def bm25_term_score(word: str, text: Counter) -> float:
        doc_freq = sum(word in doc for doc in corpus)
        idf = max(math.log((50 - doc_freq + 0.5) / (doc_freq + 0.5)), 0)
        return (
            idf
            * text[word]
            * 2.2
            / (text[word] + 1.2 * (0.25 + 0.75 * text.total() / avg_doc_len))
        )

    index = Bm25Index(
        *build_postings(pa.array(texts[:20])),
        corpus_statistics(documents(spark, enumerate(texts)), 50),
    )
    for seed in range(20):
        expected = [
            sum(bm25_term_score(word, doc) for word in corpus[seed])
            for doc in corpus[:20]
        ]
        assert list(index.scores(seed)) == pytest.approx(expected, rel=1e-5)


def test_batched_scores_match_single_query_scores():
    rng = random.Random(4)
    words = random_text(4, 400).split()
    zipf_weights = [1 / rank for rank in range(1, 401)]
    postings = build_postings(
        pa.array(
            [" ".join(rng.choices(words, zipf_weights, k=n % 30)) for n in range(300)]
        )
    )
    index = Bm25Index(
        *postings,
        packing.CorpusStatistics(np.arange(packing.TERMS, dtype=np.float32) % 7, 15.0),
    )
    queries = packing.QueryIndex(*postings)
    assert len(queries.rows) and queries.list_sizes.any()
    batched_scores = np.vstack([scores for _, scores in index.answers(queries)])
    assert all(
        np.array_equal(batched_scores[:, seed], index.scores(seed))
        for seed in range(0, 300, 13)
    )


@pytest.mark.parametrize("distinct_scores", [1, 5, 10**6])
def test_top_k_hits_are_exact_while_ranking_few_scores(monkeypatch, distinct_scores):
    rng = np.random.default_rng(5)
    original_greatest = packing._greatest
    ranked_sizes = []
    monkeypatch.setattr(
        packing,
        "_greatest",
        lambda parts, n: ranked_sizes.append(parts[0].size)
        or original_greatest(parts, n),
    )
    scores = rng.integers(distinct_scores, size=(50_000, 3)) / 8
    top_k = packing.TopKHits(3, 20)
    for doc_indices in np.split(rng.permutation(50_000), 500):
        top_k.add(doc_indices, scores[doc_indices])
    actual = ~np.sort(top_k.of(slice(3)))[:, ::-1] & 0xFFFFFFFF
    assert np.array_equal(actual, np.argsort(-scores.T, kind="stable")[:, :20])
    assert sum(ranked_sizes) < scores.size / 10


def test_scores_frequent_terms_of_each_language_without_posting_lists(monkeypatch):
    monkeypatch.setattr(packing, "_BAND_QUERIES", 20)
    # Use 20 synthetic languages with disjoint vocabularies, so no term is frequent across the full query set.
    rng = random.Random(6)
    vocabularies = [[f"w{n}x{word}" for word in range(30)] for n in range(20)]
    texts = [
        " ".join([words[0]] * 3 + rng.sample(words, 20)) for words in vocabularies * 20
    ]
    order = packing._order_by_dominant_term(*build_postings(pa.array(texts)))
    queries = packing.QueryIndex(*build_postings(pa.array(texts).take(order)))
    dense, posting_lists = queries.split(
        queries.rank_of[build_postings(pa.array(texts[::20]))[0] >> 12], 20
    )
    assert sorted(dense.sum(axis=0)) == [0] * 19 + [30] and not any(
        posting_lists.to_pylist()
    )


@pytest.mark.parametrize("dense_share", [0, 0.01, 1])
def test_scores_do_not_depend_on_which_terms_are_dense(monkeypatch, dense_share):
    monkeypatch.setattr(packing, "_BAND_QUERIES", 64)
    monkeypatch.setattr(packing, "_DENSE_SHARE", dense_share)
    rng = random.Random(7)
    words = random_text(7, 400).split()
    zipf_weights = [1 / rank for rank in range(1, 401)]
    postings, offsets = build_postings(
        pa.array(
            [" ".join(rng.choices(words, zipf_weights, k=n % 40)) for n in range(300)]
        )
    )
    index = Bm25Index(
        postings,
        offsets,
        packing.CorpusStatistics(np.arange(packing.TERMS, dtype=np.float32) % 7, 15.0),
    )
    doc_term_indices = (
        np.repeat(np.arange(300), np.diff(offsets)),
        np.unique(postings >> 12, return_inverse=True)[1],
    )
    weights, query_terms = np.zeros((2, 300, 400))
    weights[doc_term_indices], query_terms[doc_term_indices] = index._weights, 1
    scores = np.vstack(
        [scores for _, scores in index.answers(packing.QueryIndex(postings, offsets))]
    )
    assert np.array_equal(scores, weights @ query_terms.T)


@pytest.mark.parametrize(
    ("task_of", "searched"), [("key % 4", [2]), ("key DIV 100", [2, 1])]
)
def test_retries_search_only_when_seed_neighbours_are_skewed_to_one_task(
    spark, monkeypatch, task_of, searched
):
    texts = [
        " ".join(
            ["early"] * (n < 100) + ["third"] * (n % 3 == 0) + [f"w{n}"] * (1 + n % 7)
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "key bigint, text string")
    corpus_stats = corpus_statistics(df, 400)
    original_search = packing._search
    seed_counts = []
    monkeypatch.setattr(
        packing,
        "_search",
        lambda *args: seed_counts.append(len(args[-3])) or original_search(*args),
    )
    postings_df = packing._build_postings_df(df).repartitionByRange(
        4, expr(task_of), "key"
    )
    broadcasts = map(spark.sparkContext.broadcast, (np.arange(400), corpus_stats))
    hits = packing._search(
        postings_df, *broadcasts, 20_000, 4, np.array([1, 300]), np.ones(400, bool), 100
    )
    index = Bm25Index(*build_postings(pa.array(texts)), corpus_stats)
    assert np.array_equal(
        hits,
        [np.argsort(-index.scores(seed), kind="stable")[:100] for seed in (1, 300)],
    )
    assert seed_counts == searched


def test_later_searches_skip_already_packed_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "_BLOCK_HITS", 400)
    rng = random.Random(8)
    words = random_text(8, 150).split()
    docs = documents(
        spark,
        enumerate([None, "", *(" ".join(rng.sample(words, 10)) for _ in range(60))]),
    )
    expected = rows_of(pack(docs, FILE, END, window=128))
    original_search = packing._search
    row_counts = []
    monkeypatch.setattr(packing, "_LEAST_DROPPED_BYTES", 1, raising=False)
    monkeypatch.setattr(
        packing,
        "_search",
        lambda *args: row_counts.append(args[0].count()) or original_search(*args),
    )
    assert rows_of(pack(docs, FILE, END, window=128)) == expected
    assert row_counts[0] == 62 and row_counts[-1] <= 22


def test_packs_all_edge_case_rows(spark):
    pieces = pack(documents(spark, edge_case_rows()), FILE, END).collect()
    actual = Counter(
        (piece.doc_id, token)
        for piece in pieces
        for token in np.frombuffer(piece.ids, "<u4").tolist()
    )
    assert actual == Counter(
        (doc_id, token) for doc_id, text in edge_case_rows() for token in ids_of(text)
    )
    assert (
        max(map(len, concat_piece_ids(pieces, "sequence_id", "offset").values()))
        == 4096
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert [
        piece.ids for piece in pack(documents(spark, rows), FILE, END).collect()
    ] == [b"\2\0\0\0"] * len(rows)


def test_corpus_statistics_bounds_driver_memory_for_large_vocabulary(spark):
    texts_df = spark.range(2000).selectExpr(
        "array_join(sequence(id * 1000, id * 1000 + 999), ' ') AS text"
    )
    assert corpus_statistics(texts_df, 2000).mean_words == 1000
    assert measure_peak_memory_mib(lambda: corpus_statistics(texts_df, 2000)) < 12
