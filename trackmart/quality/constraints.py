"""Validation of table constraints, which Parquet itself does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackmart.errors import ConstraintError
from trackmart.functions.sql_text import sql_literal, sql_name
from trackmart.storage import TableSpec

NOT_NULL = "not_null"
UNIQUE_KEY = "unique_key"
MAX_LENGTH = "max_length"


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per `rule` with the number of rows `checked` and of `violations`, computed in a single pass.

    Among rows that share a fully non-null key, all but one count as unique key violations.
    """
    has_null = (
        " OR ".join(f"{sql_name(name)} IS NULL" for name in (*spec.key, *spec.required))
        or "false"
    )
    has_key = (
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in spec.key) or "false"
    )
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and spec.max_text_bytes is not None
    ]
    too_long = (
        " OR ".join(
            f"octet_length({sql_name(name)}) > {spec.max_text_bytes}"
            for name in string_columns
        )
        or "false"
    )

    key_counts = df.groupBy(*spec.key).agg(
        expr("count(*) AS _rows"),
        expr(f"count_if({has_null}) AS _null"),
        expr(f"count_if({too_long}) AS _long"),
    )
    totals = key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS checked",
        f"coalesce(sum(_null), 0) AS {NOT_NULL}",
        f"coalesce(sum(_rows - 1) FILTER (WHERE {has_key}), 0) AS {UNIQUE_KEY}",
        f"coalesce(sum(_long), 0) AS {MAX_LENGTH}",
    )
    report = totals.unpivot(
        "checked", [NOT_NULL, UNIQUE_KEY, MAX_LENGTH], "rule", "violations"
    )
    return report.selectExpr(
        f"{sql_literal(spec.name)} AS table_name", "rule", "checked", "violations"
    )


def enforce_constraints(report: DataFrame, unique_keys: bool = False) -> None:
    """Raise on not-null violations and, if `unique_keys` is set, duplicate keys. Length violations never raise."""
    rules = [NOT_NULL, UNIQUE_KEY] if unique_keys else [NOT_NULL]
    failed = sorted(
        row for row in report.collect() if row.violations and row.rule in rules
    )
    if failed:
        details = (
            f"{row.violations} rows of {row.table_name} break {row.rule}"
            for row in failed
        )
        raise ConstraintError("; ".join(details))
