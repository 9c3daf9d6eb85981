"""Set similarity join using MinHash LSH. Every reported pair is verified, but false negatives are possible.

Each band splits the members into two halves by hash parity and takes each set's minimum hash from both. Two sets share
a bucket only if they share these two distinct members, so a member common to every set cannot put them all in one
bucket, as it could with two independent min-hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from trackmart.operators.joins import lookup_join, shuffled_join, get_task_count
from trackmart.operators.pairing import (
    BLOCK_SIZE,
    find_large_groups,
    count_shared_groups,
)
from trackmart.storage import materialize

# Candidates estimated to be more than this many standard deviations below the threshold are pruned before verification.
_MARGIN = 3.5
_SIGNATURE_BITS = 5


def likely_similar_sets(
    rows: DataFrame,
    name: str,
    member: str,
    threshold: float,
    min_size: int,
    recall: float = 0.99,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least `threshold`.

    Each such pair is found with a probability of about `recall` or higher. Returns `<name>_a` and `<name>_b` in sorted
    order, with their exact intersection size `shared` and `similarity`. Inputs must not be null.
    """
    min_overlap = math.ceil(round(2 * min_size * threshold / (1 + threshold), 9))
    if min_overlap < 2 or threshold > 1:
        raise ValueError(
            "the threshold must be at most 1, and so high that sets of min_size share two members"
        )
    num_bands = math.ceil(
        math.log(1 - recall) / math.log(1 - threshold**2 * (1 - 1 / min_overlap))
    )

    memberships = materialize(
        rows.selectExpr(f"{name} AS name", f"{member} AS member").distinct()
    )
    sizes = (
        memberships.groupBy("name")
        .agg(count("*").alias("size"))
        .filter(f"size >= {min_size}")
    )
    sets = materialize(sizes.withColumn("id", monotonically_increasing_id()))
    members = materialize(
        lookup_join(memberships, sets, ["name"], "inner").drop("name")
    )

    candidates = _find_candidate_pairs(
        materialize(_compute_band_min_hashes(members, num_bands, block_size)),
        threshold,
        num_bands,
        block_size,
    )
    smaller_sets = candidates.withColumn("id", expr("if(a_size <= b_size, a_id, b_id)"))
    probes = lookup_join(smaller_sets, members, ["id"], "inner").withColumn(
        "id", expr("if(id = a_id, b_id, a_id)")
    )
    shared_members = probes.join(members, ["id", "member"], "left_semi")
    pairs = shared_members.groupBy(*candidates.columns).agg(count("*").alias("shared"))
    pairs = pairs.withColumn("similarity", expr("shared / (a_size + b_size - shared)"))
    pairs = pairs.filter(col("similarity") >= threshold)
    for side in "ab":
        pairs = lookup_join(
            pairs,
            sets.selectExpr(f"id AS {side}_id", f"name AS {side}"),
            [f"{side}_id"],
            "inner",
        )
    return pairs.selectExpr(
        f"least(a, b) AS {name}_a",
        f"greatest(a, b) AS {name}_b",
        "shared",
        "similarity",
    )


def _compute_band_min_hashes(
    members: DataFrame, num_bands: int, block_size: int
) -> DataFrame:
    """Compute each set's minimum `even` and `odd` hash per band, or null if it has no hash of that parity.

    Members are collected into blocks before exploding by band. Only sets spanning multiple blocks are shuffled again.
    """
    with_block = members.withColumn(
        "block", expr(f"pmod(xxhash64(member), ceil(size / {block_size}))")
    )
    blocks = with_block.repartition(get_task_count(members), "id", "block").groupBy(
        "id", "size", "block"
    )
    banded = blocks.agg(expr("collect_list(member) AS held")).selectExpr(
        "*", f"explode(sequence(1, {num_bands})) AS band"
    )
    hashed = banded.withColumn(
        "hashes", expr("transform(held, member -> xxhash64(band, member))")
    )
    parities = ("even", "odd")
    min_exprs = (
        f"array_min(filter(hashes, hash -> hash & 1 = {bit})) AS {parity}"
        for bit, parity in enumerate(parities)
    )
    min_hashes = hashed.selectExpr("id", "size", "band", *min_exprs)
    multi_block_sets = min_hashes.filter(f"size > {block_size}").groupBy(
        "id", "size", "band"
    )
    return min_hashes.filter(f"size <= {block_size}").union(
        multi_block_sets.agg(*map(F.min, parities))
    )


def _find_candidate_pairs(
    min_hashes: DataFrame, threshold: float, num_bands: int, block_size: int
) -> DataFrame:
    bucketed = min_hashes.dropna().select(
        "id", "size", xxhash64("even", "odd").alias("bucket")
    )
    large_buckets = find_large_groups(
        bucketed.groupBy("bucket").agg(count("*").alias("size")), block_size
    )
    size_filter = f"least(a_size, b_size) / greatest(a_size, b_size) >= {threshold}D"
    pairs = count_shared_groups(
        bucketed,
        ["bucket"],
        None if large_buckets.isEmpty() else large_buckets,
        size_filter,
    )

    # Signatures keep a few bits of each min-hash in bit planes of 64 bands, so they can be compared with a popcount.
    bit_planes = [
        {
            f"{parity}_{word}_{bit}": _bit_plane_sql(parity, word, bit)
            for bit in range(1, _SIGNATURE_BITS + 1)
        }
        for parity in ("even", "odd")
        for word in range(num_bands // 64 + 1)
    ]
    fields = ", ".join(
        f"{value} AS {name}"
        for plane_group in bit_planes
        for name, value in plane_group.items()
    )
    signatures = min_hashes.groupBy("id").agg(expr(f"struct({fields})"))
    for side in "ab":
        pairs = shuffled_join(
            pairs, signatures.toDF(f"{side}_id", side), [f"{side}_id"], "inner"
        )
    mismatch_count_sql = " + ".join(
        f"bit_count({' | '.join(f'(a.{name} ^ b.{name})' for name in names)})"
        for names in bit_planes
    )
    cutoff = threshold - _MARGIN * math.sqrt(
        threshold * (1 - threshold) / (2 * num_bands)
    )
    return pairs.filter(
        f"1 - ({mismatch_count_sql}) / {2 * num_bands} >= {cutoff}D"
    ).select("a_id", "b_id", "a_size", "b_size")


def _bit_plane_sql(parity: str, word: int, bit: int) -> str:
    return f"bit_or(if(band DIV 64 = {word} AND bit_get({parity}, {bit}) = 1, shiftleft(1L, band), 0))"
