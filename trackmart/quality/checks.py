"""SQL data quality checks with expected values, and a quality gate that fails the run if any check fails."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from trackmart.errors import QualityError
from trackmart.session import run_sql_with_tables


class Check(NamedTuple):
    """A SQL query that must return `expected` in the first column of its first row."""

    name: str
    sql: str
    expected: Any


def run_checks(
    spark: SparkSession,
    checks: Sequence[Check],
    tables: Mapping[str, DataFrame] | None = None,
    value_type: str = "bigint",
) -> DataFrame:
    """Return one row per check with `check_name`, `actual`, `expected` and `passed`. A null or missing result fails.

    The SQL can reference catalog tables and the keys of `tables`. Values are compared in their original types and
    reported as `value_type`. All checks are unioned into one query, so Spark runs them in parallel.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    return reduce(
        DataFrame.union,
        (_evaluate_check(spark, check, tables or {}, value_type) for check in checks),
    )


def enforce_checks(report: DataFrame) -> None:
    """Raise a single `QualityError` listing all failed checks in the report, if there are any."""
    failed = sorted(report.filter("NOT passed").collect())
    if failed:
        details = "; ".join(
            f"{row.check_name} gave {row.actual}, expected {row.expected}"
            for row in failed
        )
        raise QualityError(f"{len(failed)} quality checks failed: {details}")


def _evaluate_check(
    spark: SparkSession, check: Check, tables: Mapping[str, DataFrame], value_type: str
) -> DataFrame:
    df = run_sql_with_tables(spark, check.sql, tables)
    scalar_df = (
        df.toDF(*(f"_{position}" for position in range(len(df.columns))))
        .limit(1)
        .agg(F.max("_0"))
    )
    actual = scalar_df[0]
    expected = lit(check.expected)
    return scalar_df.select(
        lit(check.name).alias("check_name"),
        actual.try_cast(value_type).alias("actual"),
        expected.try_cast(value_type).alias("expected"),
        coalesce(actual == expected, lit(False)).alias("passed"),
    )
