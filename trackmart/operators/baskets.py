"""Exact item co-occurrence and frequent itemset mining for baskets of any size.

The largest baskets are encoded as bitmasks instead of being expanded into pairs. Each item gets one bit per masked
basket that contains it, so the masked baskets shared by an itemset are counted with a bitwise AND. Other large baskets
are paired block by block, and expanded rows are pre-aggregated within each task before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr, pmod, xxhash64

from trackmart.operators.joins import lookup_join
from trackmart.operators.ordering import number_rows, top_per_group
from trackmart.operators.pairing import (
    BLOCK_SIZE,
    find_large_groups,
    generate_group_pairs,
    count_shared_groups,
)
from trackmart.session import create_literal_df
from trackmart.storage import materialize

# Maximum number of masked baskets. A mask is a struct of 64-bit words with one bit per basket.
_MAX_LARGE_BASKETS = 1024
# Target number of an item's baskets per task when counting triples.
_BASKETS_PER_TASK = 2000


def _mask_word_indexes(num_masked: int) -> range:
    return range(math.ceil(num_masked / 64))


def _shared_large_baskets_sql(num_masked: int, *masks: str) -> str:
    """Return SQL that counts the baskets present in all of the masks."""
    return " + ".join(
        f"bit_count({' & '.join(f'{mask}.word_{word}' for mask in masks)})"
        for word in _mask_word_indexes(num_masked)
    )


class _EncodedBaskets(NamedTuple):
    """Baskets whose frequent items are encoded as ids, assigned in item name order.

    `giants` is the number of masked baskets, and `items` holds each item's `id`, `support` and `mask`. `members` lists
    the item ids of the unmasked baskets, and `large` identifies those that span multiple blocks.
    """

    key: Sequence[str]
    items: DataFrame
    members: DataFrame
    large: DataFrame | None
    giants: int
    min_support: int

    def frequent(self, counts: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Add the number of masked baskets containing each itemset to `shared`, then filter by minimum support."""
        if self.giants:
            counts = counts.filter(f"shared + {self.giants} >= {self.min_support}")
            for id_col in id_cols:
                masks = self.items.selectExpr(
                    f"id AS {id_col}", f"mask AS {id_col}_mask"
                )
                counts = lookup_join(counts, masks, [id_col], "inner")
            masked_count_sql = _shared_large_baskets_sql(
                self.giants, *(f"{id_col}_mask" for id_col in id_cols)
            )
            counts = counts.selectExpr(
                *id_cols, f"shared + {masked_count_sql} AS shared"
            )
        return counts.filter(f"shared >= {self.min_support}")

    def frequent_pairs(self) -> DataFrame:
        """Return the frequent pairs that co-occur in at least one unmasked basket."""
        return self.frequent(
            count_shared_groups(self.members, self.key, self.large), ["a_id", "b_id"]
        )


def top_cooccurring_items(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_cols: Sequence[str],
    top_n: int,
    min_shared: int = 2,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the `top_n` items that share the most baskets with each item, breaking ties by name.

    Returns the item columns, `position`, the co-occurring item as `other_...`, `shared`, `support` and
    `other_support`. Inputs must not be null.
    """
    baskets = _encode(
        df, basket_cols, item_cols, min_shared, 0, block_size, giants_may_suffice=True
    )
    top_pairs = _top_pairs_per_key(
        _symmetrize_pairs(baskets.frequent_pairs()), "id", top_n
    )
    if baskets.giants >= min_shared:
        candidates = top_pairs.drop("position").unionByName(
            _top_pairs_from_large_baskets(baskets, top_n, block_size)
        )
        top_pairs = _top_pairs_per_key(
            candidates.groupBy("id", "other_id").agg(F.max("shared").alias("shared")),
            "id",
            top_n,
        )
    items = baskets.items.select("id", *item_cols, "support")
    other_items = items.toDF(*(f"other_{name}" for name in items.columns))
    return lookup_join(
        top_pairs.join(items, "id"), other_items, ["other_id"], "inner"
    ).drop("id", "other_id")


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_count: int,
    min_share: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find item pairs and triples that occur in at least `min_count` baskets and a fraction `min_share` of all baskets.

    Returns the sorted items as `<item_col>_1` to `<item_col>_3` (the last is null for a pair) and the count `shared`.
    The number of masked baskets stays below the minimum support, so every frequent itemset also occurs in an unmasked
    basket.
    """
    baskets = _encode(
        df,
        basket_cols,
        [item_col],
        min_count,
        min_share,
        block_size,
        giants_may_suffice=False,
    )
    id_cols = ["a_id", "b_id", "c_id"]
    output_cols = [f"{item_col}_{position}" for position in (1, 2, 3)]
    pairs = materialize(baskets.frequent_pairs())
    triples = baskets.frequent(_count_triples(baskets, pairs, block_size), id_cols)

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    for id_col, output_col in zip(id_cols, output_cols):
        itemsets = lookup_join(
            itemsets,
            baskets.items.selectExpr(f"id AS {id_col}", f"{item_col} AS {output_col}"),
            [id_col],
        )
    return itemsets.select(*output_cols, "shared")


def _encode(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_cols: Sequence[str],
    min_count: int,
    min_share: float,
    block_size: int,
    giants_may_suffice: bool,
) -> _EncodedBaskets:
    basket_items = materialize(df.select(*basket_cols, *item_cols).distinct())
    sizes = basket_items.groupBy(*basket_cols).agg(count("*").alias("size"))
    num_baskets, num_oversized = sizes.selectExpr(
        "count(*)", f"count_if(size > {block_size})"
    ).first()
    min_support = max(min_count, math.ceil(num_baskets * Fraction(str(min_share))))
    num_masked = min(
        num_oversized,
        _MAX_LARGE_BASKETS,
        _MAX_LARGE_BASKETS if giants_may_suffice else min_support - 1,
    )

    if num_masked:
        largest = sizes.orderBy(desc("size"), *basket_cols).limit(num_masked)
        bit_indexes = [
            (*row[:-1], index) for index, row in enumerate(largest.collect())
        ]
        bit_lookup = create_literal_df(
            df.sparkSession, bit_indexes, dict(largest.dtypes)
        ).withColumnRenamed("size", "giant")
        basket_items = basket_items.join(
            broadcast(bit_lookup), list(basket_cols), "left"
        )
    else:
        basket_items = basket_items.withColumn("giant", expr("bigint(NULL)"))

    words = [
        f"bit_or(if(giant DIV 64 = {n}, shiftleft(1L, int(giant)), 0)) AS word_{n}"
        for n in _mask_word_indexes(num_masked or 1)
    ]
    item_stats = basket_items.groupBy(*item_cols).agg(
        expr("count(*) AS support"), expr(f"struct({', '.join(words)}) AS mask")
    )
    items = number_rows(item_stats.filter(f"support >= {min_support}"), item_cols, "id")
    members = lookup_join(
        basket_items.filter("giant IS NULL"), items, item_cols, "inner"
    ).select(*basket_cols, "id")
    large_groups = (
        find_large_groups(sizes, block_size) if num_oversized > num_masked else None
    )
    return _EncodedBaskets(
        basket_cols, items, members, large_groups, num_masked, min_support
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, a_id, b_id, b_id, a_id) AS (id, other_id)", "shared"
    )


def _top_pairs_per_key(pairs: DataFrame, key: str, top_n: int) -> DataFrame:
    return top_per_group(pairs, [key], [desc("shared"), "other_id"], top_n)


def _top_pairs_from_large_baskets(
    baskets: _EncodedBaskets, top_n: int, block_size: int
) -> DataFrame:
    """Return each item's top pairs counting only masked baskets, which covers pairs that co-occur nowhere else.

    Items with the same mask differ only by name here, so the first `top_n + 1` of each mask represent all of them.
    """
    num_masked = baskets.giants
    eligible_items = baskets.items.filter(
        f"{_shared_large_baskets_sql(num_masked, 'mask')} >= {baskets.min_support}"
    ).select("id", "mask")
    representatives = materialize(
        top_per_group(eligible_items, ["mask"], ["id"], top_n + 1)
    )
    words = ", ".join(f"mask.word_{word}" for word in _mask_word_indexes(num_masked))
    members = representatives.selectExpr(
        "id", "mask", f"explode(sequence(0, {num_masked - 1})) AS giant"
    )
    members = members.filter(
        f"bit_get(array({words})[int(giant DIV 64)], giant % 64) = 1"
    )
    large_groups = find_large_groups(
        members.groupBy("giant").agg(count("*").alias("size")), block_size
    )

    # The masks already give a pair's count, so emit it only from its first shared basket and skip the aggregation.
    pairs = generate_group_pairs(
        members,
        ["giant"],
        large_groups,
        " AND ".join(map(_no_earlier_overlap_sql, _mask_word_indexes(num_masked))),
    )
    pairs = pairs.withColumn(
        "shared",
        expr(f"bigint({_shared_large_baskets_sql(num_masked, 'a_mask', 'b_mask')})"),
    )
    pairs = _top_pairs_per_key(
        _symmetrize_pairs(pairs.filter(f"shared >= {baskets.min_support}")),
        "id",
        top_n + 1,
    ).drop("position")

    first_per_mask = representatives.filter("position = 1").select("id", "mask")
    self_pairs = first_per_mask.selectExpr(
        "mask",
        "id AS other_id",
        f"bigint({_shared_large_baskets_sql(num_masked, 'mask')}) AS shared",
    )
    top_pairs = _top_pairs_per_key(
        pairs.join(first_per_mask, "id").drop("id").unionByName(self_pairs),
        "mask",
        top_n + 1,
    )
    return (
        lookup_join(eligible_items, top_pairs, ["mask"], "inner")
        .filter("id != other_id")
        .select("id", "other_id", "shared")
    )


def _no_earlier_overlap_sql(word: int) -> str:
    """Return a SQL predicate that two masks share no bit in this word below the basket index in column `giant`."""
    overlap = f"a_mask.word_{word} & b_mask.word_{word}"
    return f"(giant <= {64 * word} OR shiftleft({overlap}, greatest({64 * word + 64} - giant, 0)) = 0)"


def _count_triples(
    baskets: _EncodedBaskets, pairs: DataFrame, block_size: int
) -> DataFrame:
    """Count the unmasked baskets containing each triple whose first item forms a frequent pair with both others.

    For each item in a basket, the basket is pruned to the items that form a frequent pair with it, and only those are
    paired. An item's baskets go to the same few tasks, so most of the aggregation happens before triples are shuffled.
    """
    paired_ids = pairs.selectExpr("explode(array(a_id, b_id)) AS id").distinct()
    members = lookup_join(baskets.members, paired_ids, ["id"], "left_semi")
    task_counts = baskets.items.selectExpr(
        "id AS a_id", f"ceil(support / {_BASKETS_PER_TASK}) AS tasks"
    )
    frequent_pairs = materialize(
        pairs.join(task_counts, "a_id").select("a_id", "b_id", "tasks")
    )
    basket_pairs = generate_group_pairs(members, baskets.key, baskets.large).join(
        frequent_pairs, ["a_id", "b_id"]
    )
    salt = pmod(xxhash64(*baskets.key), "tasks").alias("salt")
    group_cols = [*baskets.key, "first", "salt"]
    basket_pairs = materialize(
        basket_pairs.select(
            *baskets.key, expr("a_id AS first"), salt, expr("b_id AS id")
        )
    )

    large_groups = baskets.large and find_large_groups(
        basket_pairs.groupBy(*group_cols).agg(count("*").alias("size")), block_size
    )
    triples = generate_group_pairs(
        basket_pairs, group_cols, large_groups, together=["first", "salt"]
    )
    return (
        triples.groupBy("first", "a_id", "b_id")
        .count()
        .toDF("a_id", "b_id", "c_id", "shared")
    )
