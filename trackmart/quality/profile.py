"""Table profiling: row previews, row counts and column statistics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackmart.functions.sql_text import sql_literal, sql_name

# The common type each column type is cast to for comparison. Unlisted types are compared as strings.
_TYPE_FAMILIES = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), "bigint"),
    **dict.fromkeys(("float", "double"), "double"),
    **dict.fromkeys(("date", "timestamp_ntz"), "timestamp_ntz"),
    "timestamp": "timestamp",
    "binary": "binary",
}


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` arbitrary rows. There is no sort, so Spark can stop the scan early."""
    return df.limit(num_rows)


def _union_table_reports(
    tables: Mapping[str, DataFrame], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = (
        build_report(df).selectExpr(f"{sql_literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, reports)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    return _union_table_reports(
        tables, lambda df: df.selectExpr("count(*) AS row_count")
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `null_count` of every column, scanning each table once."""

    def count_column_nulls(df: DataFrame) -> DataFrame:
        counts = df.selectExpr(
            *(
                f"count_if({name} IS NULL) AS {name}"
                for name in map(sql_name, df.columns)
            )
        )
        return counts.unpivot([], None, "column_name", "null_count")

    return _union_table_reports(tables, count_column_nulls)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, empty string and exact distinct counts for every column of each table.

    Each column is read once. All columns in the same type family share a single count-by-value aggregation.
    """
    columns: list[tuple[str, str]] = []
    dfs_by_family: dict[str, list[DataFrame]] = defaultdict(list)
    for table, df in tables.items():
        families = {
            name: _TYPE_FAMILIES.get(data_type, "string")
            for name, data_type in df.dtypes
        }
        for family in sorted(set(families.values())):
            names = [name for name in families if families[name] == family]
            cast_exprs = ", ".join(
                f"CAST({sql_name(name)} AS {family})" for name in names
            )
            exploded_df = df.selectExpr(
                f"posexplode(array({cast_exprs})) AS (index, value)"
            )
            dfs_by_family[family].append(
                exploded_df.selectExpr(f"index + {len(columns)} AS index", "value")
            )
            columns += [(table, name) for name in names]

    # Seed each column with a zero count so that columns of empty tables still appear in the result.
    spark = next(iter(tables.values())).sparkSession
    counts = spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "0L", "true", "false"
    )
    for family, dfs in dfs_by_family.items():
        value_counts = reduce(DataFrame.union, dfs).groupBy("index", "value").count()
        is_empty = "value = ''" if family == "string" else "false"
        counts = counts.union(
            value_counts.selectExpr("index", "count", "value IS NULL", is_empty)
        )

    totals = (
        counts.toDF("index", "count", "is_null", "is_empty")
        .groupBy("index")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(is_null, count, 0)) AS null_count"),
            expr("sum(if(is_empty, count, 0)) AS empty_count"),
            expr("count_if(NOT is_null) AS distinct_count"),
        )
    )
    table_name, column_name = (
        f"array({', '.join(map(sql_literal, names))})[index]" for names in zip(*columns)
    )
    return totals.selectExpr(
        f"{table_name} AS table_name",
        f"{column_name} AS column_name",
        *totals.columns[1:],
    )
