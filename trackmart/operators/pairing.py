"""Pairwise co-occurrence counts within groups, using a blocked self-join to handle skew.

Pair generation is quadratic in group size, so callers should first filter out their largest groups after proving that
those groups cannot produce a result on their own. Any remaining large group is hashed into blocks of bounded size, and
each pair of blocks can be processed independently anywhere on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, struct, when, xxhash64

from trackmart.operators.joins import lookup_join, get_task_count

BLOCK_SIZE = 512


def find_large_groups(group_sizes: DataFrame, block_size: int) -> DataFrame:
    """Return the groups whose `size` exceeds `block_size`, with the number of `blocks` each one needs."""
    return (
        group_sizes.filter(f"size > {block_size}")
        .withColumn("blocks", expr(f"ceil(size / {block_size})"))
        .drop("size")
    )


def count_shared_groups(
    members: DataFrame,
    group_cols: Sequence[str],
    large_groups: DataFrame | None,
    condition: str = "true",
) -> DataFrame:
    """Count the groups `shared` by each pair from `generate_group_pairs`, aggregating map-side before the shuffle."""
    pairs = generate_group_pairs(members, group_cols, large_groups, condition).drop(
        *group_cols
    )
    return pairs.groupBy(*pairs.columns).agg(count("*").alias("shared"))


def generate_group_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    large_groups: DataFrame | None,
    condition: str = "true",
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per group and pair of its members that satisfies a symmetric condition.

    The output is meant to be aggregated within the same task. `members` has an `id` and any additional columns, which
    are returned with the prefixes `a_` and `b_`, ordered so that `a_id < b_id`. `large_groups` is the result of
    `find_large_groups`, or None if there are none. Small groups with equal values in the `together` columns are
    colocated in one partition.
    """
    member_cols = [name for name in members.columns if name not in group_cols]
    a_cols, b_cols = ([f"{side}_{name}" for name in member_cols] for side in "ab")
    pairs = (
        _build_block_pairs(
            members, group_cols, member_cols, large_groups, together or group_cols
        )
        .selectExpr(
            *group_cols, f"inline(left) AS ({', '.join(a_cols)})", "right", "diagonal"
        )
        .selectExpr(
            *group_cols, *a_cols, f"inline(right) AS ({', '.join(b_cols)})", "diagonal"
        )
        .filter(f"(a_id < b_id OR NOT diagonal) AND {condition}")
    )
    if large_groups is not None:
        swap_pairs = zip(a_cols + b_cols, b_cols + a_cols)
        pairs = pairs.selectExpr(
            *group_cols,
            *(
                f"if(a_id < b_id, {col}, {swapped}) AS {col}"
                for col, swapped in swap_pairs
            ),
        )
    return pairs.drop("diagonal")


def _build_block_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_cols: Sequence[str],
    large_groups: DataFrame | None,
    together: Sequence[str],
) -> DataFrame:
    """Pair each block with itself (the `diagonal`) and with each earlier block of its group, as two member arrays."""
    num_partitions = get_task_count(members)
    if large_groups is None:
        members = members.withColumn("blocks", lit(1))
    else:
        members = lookup_join(members, large_groups, group_cols).fillna({"blocks": 1})
    blocks = (
        members.withColumn("block", expr("pmod(xxhash64(id), blocks)"))
        .withColumn(
            "task",
            when(F.col("blocks") > 1, xxhash64(*group_cols, "block")).otherwise(
                xxhash64(*together)
            ),
        )
        .repartition(num_partitions, "task")
        .groupBy("task", *group_cols, "block", "blocks")
        .agg(collect_list(struct(*member_cols)).alias("left"))
    )
    diagonal = blocks.selectExpr(
        *group_cols, "left", "left AS right", "true AS diagonal"
    )
    if large_groups is None:
        return diagonal
    large_group_blocks = blocks.filter("blocks > 1")
    off_diagonal = (
        large_group_blocks.filter("block > 0")
        .selectExpr(
            *group_cols, "block", "left", "explode(sequence(0L, block - 1)) AS earlier"
        )
        .join(
            large_group_blocks.selectExpr(
                *group_cols, "block AS earlier", "left AS right"
            ),
            [*group_cols, "earlier"],
        )
        .repartition(num_partitions, *group_cols, "block", "earlier")
    )
    return diagonal.union(
        off_diagonal.selectExpr(*group_cols, "left", "right", "false")
    )
