"""Audits of the input files, based on their raw lines and parsed records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from trackmart.errors import RejectedRecordsError
from trackmart.functions.sql_text import sql_literal
from trackmart.functions.text import is_blank
from trackmart.operators.filters import filter_complete_rows
from trackmart.schemas import ORIGIN_COLUMNS, Field
from trackmart.sources.json_records import json_key_types
from trackmart.sources.lines import list_files, read_lines
from trackmart.star.events import SESSION_ITEM_KEY
from trackmart.storage import Table, TableSpec

REJECTS = TableSpec(
    "rejects",
    {
        "source": "string",
        **ORIGIN_COLUMNS,
        "field": "string",
        "raw_value": "string",
        "reason": "string",
    },
    key=("source", "file_path", "line_no", "field"),
)


def build_manifest(
    spark: SparkSession, location: str, suffix: str = "", header_lines: int = 0
) -> DataFrame:
    """Count `lines`, `records` and `text_bytes` per file. A file is `loadable` if its path ends with `suffix`."""
    line_stats = read_lines(spark, location, keep_returns=True).select(
        "file_path",
        lit(1).alias("lines"),
        ((col("line_no") > header_lines) & ~is_blank(col("line")))
        .cast("int")
        .alias("records"),
        octet_length("line").alias("text_bytes"),
    )
    zero_counts = list_files(spark, location).selectExpr(
        "file_path", "0", "0", "0"
    )  # Keep empty files in the result.
    by_file = line_stats.union(zero_counts).groupBy(
        "file_path", col("file_path").endswith(suffix).alias("loadable")
    )
    return by_file.agg(*(F.sum(name).alias(name) for name in line_stats.columns[1:]))


def write_rejects(
    records_by_source: Mapping[str, DataFrame], rejects: Table, strict: bool = False
) -> None:
    """Overwrite the rejects table with one row per validation error in each source's parsed records.

    In strict mode, any error then fails the load with a `RejectedRecordsError` that points to the table.
    """
    error_dfs = (
        parsed_df.selectExpr(
            f"{sql_literal(source)} AS source", *ORIGIN_COLUMNS, "inline(problems)"
        )
        for source, parsed_df in records_by_source.items()
    )
    rejects.replace(reduce(DataFrame.union, error_dfs))
    if strict and not rejects.read().isEmpty():
        raise RejectedRecordsError(
            f"{rejects.read().count()} problems in the input; see {rejects.data_folder()}"
        )


def detect_schema_drift(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Report each observed JSON key and value type: how often it occurs, in which files, and if the key is expected."""
    file_counts = (
        json_key_types(lines).groupBy("json_key", "json_type", "file_path").count()
    )
    totals = file_counts.groupBy("json_key", "json_type").agg(
        expr("sum(count) AS records"),
        expr("count(*) AS files"),
        expr("min(file_path) AS first_file"),
        expr("max(file_path) AS last_file"),
    )
    return totals.withColumn(
        "expected", col("json_key").isin([field.source for field in fields])
    )


def reconcile_exports(json_events: DataFrame, csv_events: DataFrame) -> DataFrame:
    """Return the session items that differ between the JSON log and its CSV export, with the type of mismatch.

    The CSV cannot distinguish empty strings from nulls and truncates timestamps, so those differences are ignored.
    A union and aggregation replaces a full outer join, which would fan out on duplicate events.
    """
    value_exprs = [
        f"nullif({name}, '') AS {name}" for name in ("page", "artist", "song", "level")
    ] + ["length"]
    json_df, csv_df = (
        filter_complete_rows(events, SESSION_ITEM_KEY).selectExpr(
            *SESSION_ITEM_KEY, *value_exprs, f"{is_json} AS is_json"
        )
        for events, is_json in ((json_events, "true"), (csv_events, "false"))
    )
    value_counts = (
        json_df.union(csv_df)
        .groupBy(*json_df.columns[:-1])
        .agg(
            expr("count_if(is_json) AS json_rows"),
            expr("count_if(NOT is_json) AS csv_rows"),
        )
    )
    item_counts = value_counts.groupBy(*SESSION_ITEM_KEY).agg(
        expr("sum(json_rows) AS json_rows"),
        expr("sum(csv_rows) AS csv_rows"),
        expr("bool_or(least(json_rows, csv_rows) = 0) AS one_sided_content"),
    )
    mismatch_expr = """CASE
        WHEN csv_rows = 0 THEN 'json_only' WHEN json_rows = 0 THEN 'csv_only'
        WHEN one_sided_content THEN 'content_differs' WHEN json_rows != csv_rows THEN 'count_differs'
    END AS problem"""
    return item_counts.selectExpr(
        *SESSION_ITEM_KEY, "json_rows", "csv_rows", mismatch_expr
    ).filter("problem IS NOT NULL")
