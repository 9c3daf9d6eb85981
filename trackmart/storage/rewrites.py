"""Copy-on-write updates, deletes and compaction that rewrite only the affected files of a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from trackmart.functions.sql_text import sql_literal
from trackmart.storage.scratch import materialize_measured, temporary_steps
from trackmart.storage.table import FILE_COLUMN, Table

# Maximum number of files replaced in one swap. This also bounds every file list in this module.
MAX_FILES_PER_SWAP = 5000
TARGET_FILE_BYTES = 128 << 20

Transform = Callable[[DataFrame], DataFrame]


class CompactionResult(NamedTuple):
    """A table's file counts before and after compaction."""

    files_before: int
    files_after: int


def rewrite_files(
    table: Table,
    matched_df: DataFrame,
    transform: Transform,
    load_no: int | None = None,
) -> None:
    """Atomically rewrite the files that contain any row of `matched_df`, applying `transform` to all their rows.

    `matched_df` must come from `table.read(with_file=True)`. `transform` must pass unaffected rows through, and may add
    rows. If every file matches, or more than `MAX_FILES_PER_SWAP` do, the whole table is rewritten as a new version.
    """
    files = (
        [
            row[0]
            for row in matched_df.select(FILE_COLUMN)
            .distinct()
            .take(MAX_FILES_PER_SWAP + 1)
        ]
        if table.is_written
        else []
    )
    if (
        len(files) > MAX_FILES_PER_SWAP
        or table.read(with_file=True).filter(f"NOT {_file_filter_sql(files)}").isEmpty()
    ):
        table.replace(transform(table.read()), load_no)
    else:
        table.swap_files(files, transform(_read_files(table, files)), load_no)


@temporary_steps()
def delete_rows(table: Table, keys: DataFrame) -> int:
    """Delete the rows that match `keys` on all of its columns, and return the number of rows deleted."""
    matched_df = table.read(with_file=True).join(keys, keys.columns, "left_semi")
    file_counts_df, metrics = materialize_measured(
        matched_df.groupBy(FILE_COLUMN).count(), total=F.sum("count")
    )
    for files in batched(
        (row[FILE_COLUMN] for row in file_counts_df.toLocalIterator()),
        MAX_FILES_PER_SWAP,
    ):
        table.swap_files(
            files, _read_files(table, files).join(keys, keys.columns, "left_anti")
        )
    return metrics["total"] or 0


def compact(
    table: Table, file_bytes: int = TARGET_FILE_BYTES, max_files: int | None = None
) -> CompactionResult:
    """Compact files smaller than half of `file_bytes` into files of about `file_bytes`, per partition if partitioned.

    Each merge commits as a separate swap, so an interruption leaves the table's rows unchanged. `max_files` caps the
    number of files compacted, e.g. to fit a maintenance window; the next call resumes with the remaining files.
    """
    if not table.is_written:
        return CompactionResult(0, 0)
    files_before = table.files().count()
    partition_expr = expr(
        f"split_part({FILE_COLUMN}, '/', 3)" if table.spec.partition_by else "''"
    )
    while max_files is None or max_files >= 2:
        small_files_df = (
            table.files()
            .filter(col("size") < file_bytes / 2)
            .withColumn("partition", partition_expr)
        )
        candidate = (
            small_files_df.groupBy("partition").count().filter("count > 1").first()
        )
        if not candidate:
            break
        sorted_files_df = (
            small_files_df.filter(col("partition") == candidate.partition)
            .select(FILE_COLUMN, "size")
            .orderBy(FILE_COLUMN)
        )
        files, sizes = zip(
            *sorted_files_df.take(
                min(max_files or MAX_FILES_PER_SWAP, MAX_FILES_PER_SWAP)
            )
        )
        table.swap_files(
            files,
            _read_files(table, files),
            count=max(round(sum(sizes) / file_bytes), 1),
        )
        max_files = max_files and max_files - len(files)
    return CompactionResult(files_before, table.files().count())


def _file_filter_sql(files: Sequence[str]) -> str:
    return (
        f"{FILE_COLUMN} IN ({', '.join(map(sql_literal, files))})" if files else "false"
    )


def _read_files(table: Table, files: Sequence[str]) -> DataFrame:
    """Read only the given files. The filter prunes files during scan planning, so no others are opened."""
    return table.read(with_file=True).filter(_file_filter_sql(files)).drop(FILE_COLUMN)
