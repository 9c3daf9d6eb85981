"""Fuzzy join of strings with a Levenshtein distance of at most one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein, when, xxhash64

from trackmart.operators.joins import get_task_count


def match_within_one_edit(
    df: DataFrame, known_df: DataFrame, scope_column: str, column: str
) -> DataFrame:
    """Match each distinct string to every known string in the same scope that is at most one edit away.

    Returns `scope_column`, `column`, `known_<column>` and the edit `distance`. Uses the symmetric delete algorithm: two
    such strings become equal after deleting at most one character from each, so joining on deletion variants finds
    every match without a cross join per scope. Variants are kept only as hashes, and candidates are verified against
    the original strings.
    """
    known_column = f"known_{column}"
    df, known_df = (
        _distinct_with_id(input_df, scope_column, column) for input_df in (df, known_df)
    )
    # Force a sort-merge join: Spark estimates the exploded variants at the size of their input and might broadcast them.
    known_variants = (
        _hash_deletion_variants(known_df, scope_column, column)
        .toDF("known_id", "variant")
        .hint("merge")
    )
    candidates = (
        _hash_deletion_variants(df, scope_column, column)
        .join(known_variants, "variant")
        .select("id", "known_id")
        .distinct()
    )
    distance = when(col(column) == col(known_column), 0).otherwise(
        levenshtein(column, known_column, 1)
    )
    return (
        candidates.join(df, "id")
        .join(
            known_df.toDF(scope_column, known_column, "known_id"),
            ["known_id", scope_column],
        )
        .select(scope_column, column, known_column, distance.alias("distance"))
        .filter("distance >= 0")
    )


def _distinct_with_id(df: DataFrame, scope_column: str, column: str) -> DataFrame:
    distinct_df = (
        df.select(scope_column, column)
        .distinct()
        .withColumn("id", xxhash64(scope_column, column))
    )
    return distinct_df.repartition(get_task_count(df), "id")


def _hash_deletion_variants(df: DataFrame, scope_column: str, column: str) -> DataFrame:
    """Hash each string and each of its distinct single-character deletion variants."""
    return (
        df.selectExpr("*", f"explode(sequence(0, length({column}))) AS at")
        .filter(f"at = 0 OR substr({column}, at, 1) != substr({column}, at + 1, 1)")
        .selectExpr(
            "id",
            f"xxhash64({scope_column}, concat(left({column}, at - 1), substr({column}, at + 1))) AS variant",
        )
    )
