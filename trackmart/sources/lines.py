"""Read input files as numbered lines: `(file_path, line_no, line)`.

A location is either a directory tree of text files or, if its name ends in `.parquet`, an archive of such a tree.
An archive has one row per line (`file_path`, `line_no`, `line`) or one row per file (`file_path`, `content`), which
avoids listing and opening millions of small files. Both forms produce the same lines, so every load accepts either.

Line numbers define the load order for first-wins and last-wins deduplication, and locate invalid records.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substring,
    when,
)

from trackmart.sources.tree import FileTree, require_input
from trackmart.storage import materialize

LINES_DDL = "file_path string, line_no bigint, line string"

# Files up to this size are read whole, so their lines can be numbered without a shuffle. The output is the same.
WHOLE_FILE_BYTES = 8 << 20


def is_archive(location: str) -> bool:
    """Return whether the location is a Parquet archive rather than a directory of text files."""
    return location.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession,
    location: str,
    suffix: str = "",
    prefixes: Sequence[str] | None = None,
    between: tuple[str, str] | None = None,
    keep_returns: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the lines of files whose path matches `suffix`, one of `prefixes` and the inclusive range `between`.

    Paths are relative to the location, which must exist. Non-matching files are not opened. Line numbers start at 1 in
    each file and include blank lines. Lines are normalized by `clean_lines`.
    """
    if is_archive(location):
        require_input(spark, location)
        return clean_lines(
            _read_archive_lines(spark, location, suffix, prefixes, between),
            keep_returns,
        )
    tree = FileTree(spark, location, suffix, prefixes)
    path_filter = col("file_path").between(*between) if between else lit(True)
    files = tree.scan(whole_files=True).filter(path_filter)
    is_large = col("file_size") > whole_file_bytes
    lines = _split_into_lines(
        files.filter(~is_large).withColumnRenamed("text", "content")
    )
    # File metadata filters are applied at planning time, so this check does not open or re-list any files.
    if files.filter(is_large).rdd.getNumPartitions():
        lines = lines.union(
            number_lines(tree.scan(whole_files=False).filter(path_filter & is_large))
        )
    return clean_lines(lines, keep_returns)


def clean_lines(lines: DataFrame, keep_returns: bool = False) -> DataFrame:
    """Strip each file's byte-order mark and, unless `keep_returns` is set, the carriage return of CRLF line endings."""
    without_bom = lines.withColumn(
        "line", expr(r"if(line_no = 1, trim(LEADING '\uFEFF' FROM line), line)")
    )
    if keep_returns:
        return without_bom
    return without_bom.withColumn(
        "line", expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )


def list_files(spark: SparkSession, location: str, suffix: str = "") -> DataFrame:
    """Return the `file_path` of every file ending with `suffix`, including empty files. May contain duplicates."""
    if is_archive(location):
        require_input(spark, location)
        return (
            spark.read.schema("file_path string")
            .parquet(location)
            .filter(col("file_path").endswith(suffix))
        )
    return FileTree(spark, location, suffix).paths()


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Add line numbers to an unshuffled scan (`file_path`, `block`, `text`), even if files are split across tasks.

    Each task assigns increasing IDs in read order, so only one row per block has to be sorted to compute the block's
    line offset. The IDs are materialized first because a second scan could be partitioned differently.
    """
    row_id = monotonically_increasing_id().alias("stamp")
    with_ids = materialize(
        scan_df.select("file_path", "block", "text", row_id), compression="zstd"
    )
    blocks = with_ids.groupBy("file_path", "block").agg(
        count("*").alias("lines"), F.max("stamp").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = blocks.select(
        "file_path", "block", (cumulative_lines - col("last")).alias("shift")
    )
    return with_ids.join(materialize(offsets), ["file_path", "block"]).selectExpr(
        "file_path", "stamp + shift AS line_no", "text AS line"
    )


def _read_archive_lines(
    spark: SparkSession,
    location: str,
    suffix: str,
    prefixes: Sequence[str] | None,
    between: tuple[str, str] | None,
) -> DataFrame:
    archive = spark.read.parquet(location).filter(col("file_path").endswith(suffix))
    if between:
        archive = archive.filter(col("file_path").between(*between))
    if prefixes is not None:
        # The common prefix filter is pushed down to the Parquet scan, which skips the row groups of other dates.
        archive = archive.filter(
            col("file_path").startswith(commonprefix(list(prefixes)))
        )
        archive = archive.filter(
            longest_matching_prefix(col("file_path"), prefixes).isNotNull()
        )
    return (
        _split_into_lines(archive)
        if "content" in archive.columns
        else archive.select("file_path", "line_no", "line")
    )


def longest_matching_prefix(path: Column, prefixes: Sequence[str]) -> Column:
    """Return the longest of `prefixes` that the path starts with, or null. Uses one set lookup per prefix length."""
    matches = []
    for length in sorted({len(prefix) for prefix in prefixes}, reverse=True):
        path_prefix = substring(path, 1, length)
        matches.append(
            when(
                path_prefix.isin(
                    [prefix for prefix in prefixes if len(prefix) == length]
                ),
                path_prefix,
            )
        )
    return coalesce(*matches, lit(None).cast("string"))


def _split_into_lines(files: DataFrame) -> DataFrame:
    """Split file content on line feeds. A trailing line feed adds no line, and an empty file produces no rows."""
    split_df = files.selectExpr("file_path", r"split(content, '\n') AS pieces")
    return split_df.selectExpr(
        "file_path",
        "posexplode(slice(pieces, 1, size(pieces) - if(element_at(pieces, -1) = '', 1, 0))) AS (index, line)",
    ).selectExpr("file_path", "bigint(index) + 1 AS line_no", "line")
