"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, get_final_plan, rows_of
from trackmart.llm.simhash import (
    group_near_duplicates,
    find_near_duplicate_edges,
    remove_near_duplicates,
)
from trackmart.storage import materialize


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_pairs(fingerprints, max_distance: int):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (5, 2)])
def test_edges_yield_same_components_as_brute_force_with_skewed_bucket(
    spark, distance, segments
):
    rng = random.Random(distance)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(300):
        hashes.append(
            rng.choice(hashes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 6)))
        )
    fingerprints = set(
        map(signed, [*hashes, *(hashes[2] ^ low_bits for low_bits in range(256))])
    )
    df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    edges = find_near_duplicate_edges(df, distance, segments, tile_size=16).collect()
    pairs = brute_force_near_pairs(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 4


def test_groups_match_reference_for_near_duplicates_and_edge_cases(spark):
    texts = [
        random_text(seed, 400) + " more" * extra
        for seed in range(20, 25)
        for extra in (0, 0, 1, 3, 6, 10, 40)
    ]
    rows = [
        *enumerate(
            [*texts, "One", "one", "one two", "ONE\vtwo", "É", "é", "a\xa0b"], start=100
        ),
        *edge_case_rows(),
    ]
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    min_doc_ids = {
        fp: min(
            n
            for n, other in doc_fingerprints
            if other in components[fp] and n is not None
        )
        for fp in fingerprints
    }
    assert max(map(len, components.values())) > 2
    expected = [(doc_id, fp, min_doc_ids[fp]) for doc_id, fp in doc_fingerprints]
    assert_same_rows(group_near_duplicates(documents(spark, rows)).collect(), expected)


def test_deduplication_keeps_one_copy_of_first_document_per_group(spark):
    docs = documents(
        spark,
        [(3, "a b c"), (2, "A  b c"), (2, "A  b c"), (None, "d e"), (5, None), (6, "")],
    )
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        (None, "d e"),
        (2, "A  b c"),
        (5, None),
    ]
    assert group_near_duplicates(docs.limit(0)).count() == 0


def test_probe_and_group_joins_are_not_broadcast_for_small_inputs(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr("trackmart.llm.simhash.materialize", materialize_spy)
    grouped_df = materialize_spy(
        group_near_duplicates(
            documents(spark, ((n, random_text(n % 10, 20)) for n in range(20)))
        )
    )
    joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Join" in line and "Inner" in line
    ]
    assert len(joins) == 4 and not any("Broadcast" in line for line in joins)
    assert rows_of(grouped_df.select("doc_id", "component_id")) == [
        (n, n % 10) for n in range(20)
    ]
