"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing". Two fingerprints within
`d` bits differ by at most `d // m` bits in at least one of their `m` segments. Each segment is therefore indexed as a
hash table. Every fingerprint probes the small Hamming ball around its own segment value, and the candidates it
retrieves are verified against the full Hamming distance.

Only distinct fingerprints are indexed, skewed index entries are salted into tiles, and each task emits a spanning
forest of its edges, so neither exact nor near duplicates are expanded into all pairs.
"""

from __future__ import annotations

from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr
from xxhash import xxh64_intdigest

from trackmart.llm.batches import (
    Batches,
    apply_arrow_udf,
    map_batches,
    slices_by_bytes,
    to_utf8_bytes,
)
from trackmart.llm.documents import select_id_and_text, keyed
from trackmart.operators.graph import connected_components
from trackmart.operators.joins import lookup_join, shuffled_join
from trackmart.storage import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a bigint, with each bit set if it is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A shingle is `shingle_words` consecutive words
    joined by spaces, or all words of a shorter text. Null text and text without words have fingerprint 0.
    """

    def compute_simhash(data: bytes) -> bytes:
        words = data.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
        bit_votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
        return np.packbits(bit_votes > 0).tobytes()

    def compute_simhash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            compute_simhash(data)
            for rows in slices_by_bytes(texts)
            for data in to_utf8_bytes(texts[rows])
        )
        return pa.array(np.frombuffer(packed, np.int64))

    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return apply_arrow_udf(compute_simhash_batch, "bigint", text)


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int = 3,
    segments: int = 2,
    tile_size: int = 256,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values that are near duplicates, directly or transitively.

    The edges form the same connected components as the full set of pairs within `max_distance`. Fewer segments give
    longer index keys, which retrieve fewer false positives from a large corpus but require probing larger Hamming balls.
    """
    if not 2 <= segments <= 64 or max_distance < 0:
        raise ValueError(
            "there must be 2 to 64 segments, and the distance must not be negative"
        )
    entry_exprs, flip_mask_exprs = [], []
    for segment, (low, high) in enumerate(
        pairwise(64 * i // segments for i in range(segments + 1))
    ):
        entry_exprs.append(
            f"{segment << 32}L | shiftright(fingerprint, {low}) & {(1 << high - low) - 1}L"
        )
        radii = range(max_distance // segments + 1)
        flip_masks = [
            sum(bits)
            for radius in radii
            for bits in combinations(
                [1 << position for position in range(high - low)], radius
            )
        ]
        flip_mask_exprs.append(f"array({', '.join(f'{mask}L' for mask in flip_masks)})")
    index_df = fingerprints_df.selectExpr(
        "fingerprint",
        f"posexplode(array({', '.join(entry_exprs)})) AS (segment, entry)",
    )

    skewed_entries_df = (
        index_df.groupBy("entry")
        .agg(expr(f"ceil(count(*) / {tile_size}) AS tiles"))
        .filter("tiles > 1")
    )
    tile_id = expr("pmod(xxhash64(fingerprint), coalesce(tiles, 1)) AS tile")
    tiles = lookup_join(index_df, skewed_entries_df, ["entry"]).groupBy(
        "entry", tile_id
    )
    tiles = tiles.agg(collect_list("fingerprint").alias("held"))

    probes_df = index_df.selectExpr(
        "fingerprint",
        "entry",
        f"explode(array({', '.join(flip_mask_exprs)})[segment]) AS flip",
    )
    # Hamming distance is symmetric, so only the larger of two entries needs to probe for the smaller.
    probes_df = probes_df.filter("entry ^ flip <= entry").selectExpr(
        "fingerprint", "entry ^ flip AS entry"
    )
    neighbours_expr = f"filter(held, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance}) AS near"
    matches_df = shuffled_join(probes_df, tiles, ["entry"], "inner").selectExpr(
        "fingerprint", neighbours_expr
    )
    # A retried task may produce a different spanning forest, so materialize the edges before any shuffle.
    return materialize(
        map_batches(matches_df, _reduce_to_spanning_edges, "a bigint, b bigint")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and empty texts have fingerprint 0
    and are matched like any other; long texts are not truncated. The output has one row per input row, so empty input
    gives empty output. `component_id` is null only if every id in the component is null.
    """
    components_df = _assign_components(
        keyed(select_id_and_text(docs)), shingle_words, max_distance
    )
    return components_df.select("doc_id", "fingerprint", "component_id")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first document of each `group_near_duplicates` group, unchanged. Identical rows are deduplicated too."""
    docs = keyed(docs)
    duplicate_keys_df = (
        _assign_components(docs, shingle_words, max_distance)
        .filter("key != first_key")
        .select("key")
    )
    return docs.join(duplicate_keys_df, "key", "left_anti").select("doc.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints_df = materialize(
        docs.select(
            "key",
            "doc.doc_id",
            fingerprint("doc.text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    edges_df = find_near_duplicate_edges(
        distinct_df, max_distance, segments=max(2, max_distance // 2 + 1)
    )
    components_df = connected_components(distinct_df.toDF("node"), edges_df).selectExpr(
        "node AS fingerprint", "component"
    )
    members_df = materialize(
        shuffled_join(fingerprints_df, components_df, ["fingerprint"], "inner")
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min("key").alias("first_key")
    )
    return shuffled_join(members_df, representatives_df, ["component"], "inner")


def _reduce_to_spanning_edges(batches: Batches) -> Batches:
    """Reduce each batch's edges to a spanning forest that links every fingerprint to the smallest in its component."""
    for batch in batches:
        neighbours = batch["near"]
        endpoints = [
            np.repeat(batch["fingerprint"].to_numpy(), neighbours.value_lengths()),
            neighbours.flatten().to_numpy(),
        ]
        nodes, edges = np.unique(np.concatenate(endpoints), return_inverse=True)
        edges = edges.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
