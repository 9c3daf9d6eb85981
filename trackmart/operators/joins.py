"""Skew-tolerant equi-joins. None forces a broadcast: Spark chooses one when it knows a side is small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, count, lit, pmod, xxhash64

from trackmart.operators.filters import filter_complete_rows


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle. A lookup
    that was just aggregated by the join keys reuses that partitioning, which silently disables the split. Adding a
    hash of the keys to the join restores the shuffle, and lets the sort compare numbers before strings.
    """
    mismatched_keys = [
        key for key in keys if df.schema[key].dataType != lookup_df.schema[key].dataType
    ]
    if mismatched_keys:
        raise TypeError(
            f"the keys {mismatched_keys} need the same type on both sides, or their hashes would differ"
        )
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def shuffled_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, for when both sides grow with the input and must not be broadcast.

    Spark estimates a side's size from its compressed files and ignores the rows added by `explode`. A few megabytes of
    keys would qualify for a broadcast, then expand to a hash table of hundreds of megabytes on the driver.
    """
    return lookup_join(df, lookup_df.hint("merge"), keys, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int = 10_000
) -> DataFrame:
    """Left-join each row to all its matches, tolerating key skew on either side.

    Spark cannot split the right side of a left join. Keys with more than `rows_per_task` right rows are therefore
    salted by a hash of all right columns, and their left rows are replicated to each salt.
    """
    right = filter_complete_rows(right, keys)
    hot_keys = (
        right.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_task).alias("_salts"))
        .filter("_salts > 1")
    )
    if hot_keys.isEmpty():
        return lookup_join(left, right, keys)
    salted_right = lookup_join(right, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(*right.columns), coalesce("_salts", lit(1)))
    )
    salts_in_use = (
        salted_right.filter("_salts IS NOT NULL").select(*keys, "_salt").distinct()
    )
    salted_left = lookup_join(left, salts_in_use, keys).fillna({"_salt": 0})
    # Fix the partition count: these few rows fan out in the join, so Spark must not coalesce their small partitions.
    salted_left = salted_left.repartition(
        get_task_count(left), xxhash64(*salted_left.columns)
    )
    return lookup_join(salted_left, salted_right.drop("_salts"), [*keys, "_salt"]).drop(
        "_salt"
    )


def get_task_count(df: DataFrame) -> int:
    """Return the number of tasks to use for a stage whose work is much larger than its input.

    By default, Spark would coalesce a small input into one task. The result is the session's number of shuffle
    partitions, with a minimum of one per core.
    """
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
