"""Exact set similarity join using prefix filtering.

Two sets with Jaccard similarity t share at least a fraction t of each set's members, so a slightly smaller fraction of
each set can be pruned from candidate generation without missing a pair. The most frequent members are pruned because
they dominate the cost. Their overlap is counted afterwards, and only for the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    percentile_approx,
)

from trackmart.operators.joins import lookup_join
from trackmart.operators.pairing import (
    BLOCK_SIZE,
    find_large_groups,
    count_shared_groups,
)
from trackmart.storage import materialize

# Fraction of each set to prune, relative to the threshold. The gap to 1 is the margin used to filter out candidates.
_PRUNED_FRACTION = 0.84
_RANK_ACCURACY = 1000
_PAIR_COLUMNS = ("a_id", "b_id", "a_size", "b_size")
# Any overlap not counted during candidate generation is in the pruned suffix of the set with the lower frequency cutoff.
_A_PREFIX_ENDS_FIRST = "a_max_reach <= b_max_reach"


def similar_sets(
    rows: DataFrame,
    name: str,
    member: str,
    threshold: float,
    min_size: int = 1,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`. Inputs must not contain nulls.

    The result has `<name>_a` and `<name>_b` in ascending order, the `shared` member count, and the `similarity`.
    """
    if not 0.05 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.05 and 1")
    memberships = materialize(
        rows.selectExpr(f"{name} AS name", f"{member} AS member").distinct()
    )
    frequencies = materialize(
        memberships.groupBy("member").agg(count("*").alias("size"))
    )
    memberships = lookup_join(
        memberships, frequencies.withColumnRenamed("size", "reach"), ["member"], "inner"
    )
    set_stats = memberships.groupBy("name").agg(
        count("*").alias("size"),
        percentile_approx(
            "reach", 1 - _PRUNED_FRACTION * threshold, _RANK_ACCURACY
        ).alias("max_reach"),
    )
    sets = materialize(
        set_stats.filter(f"size >= {min_size}").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    members = materialize(
        lookup_join(memberships, sets, ["name"], "inner").drop("name")
    )

    large_groups = find_large_groups(frequencies, block_size)
    candidates = materialize(
        _search(members, None if large_groups.isEmpty() else large_groups, threshold)
    )
    pairs = _add_pruned_overlap(candidates, members).withColumn(
        "similarity", expr("shared / (a_size + b_size - shared)")
    )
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


def _search(
    members: DataFrame, large_groups: DataFrame | None, threshold: float
) -> DataFrame:
    """Return the pairs that could meet the threshold if all pruned members were shared, with their prefix overlap."""
    prefix_members = members.filter("reach <= max_reach").drop("reach")
    size_filter = f"least(a_size, b_size) / greatest(a_size, b_size) >= {threshold}D"
    max_pruned = f"floor({_PRUNED_FRACTION * threshold + 2 / _RANK_ACCURACY}D * if({_A_PREFIX_ENDS_FIRST}, a_size, b_size))"
    return (
        count_shared_groups(prefix_members, ["member"], large_groups, size_filter)
        .withColumn("at_best", expr(f"least(shared + {max_pruned}, a_size, b_size)"))
        .filter(f"at_best / (a_size + b_size - at_best) >= {threshold}D")
    )


def _add_pruned_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the overlap from pruned members to each candidate pair's `shared` count."""
    pruned_members = members.filter("reach > max_reach").select("id", "member")
    oriented_pairs = candidates.selectExpr(
        *_PAIR_COLUMNS, f"if({_A_PREFIX_ENDS_FIRST}, a_id, b_id) AS id"
    )
    probes = lookup_join(oriented_pairs, pruned_members, ["id"], "inner").withColumn(
        "id", expr("if(id = a_id, b_id, a_id)")
    )
    matches = probes.join(
        members.select("id", "member"), ["id", "member"], "left_semi"
    ).selectExpr(*_PAIR_COLUMNS, "1L")
    return (
        candidates.select(*_PAIR_COLUMNS, "shared")
        .union(matches)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
