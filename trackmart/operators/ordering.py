"""Order-dependent computations that stay parallel on skewed groups.

A plain window function sorts each group in a single task. These operators split the ordered rows into slices, process
the slices in parallel, and combine the results using one summary row per slice.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from trackmart.functions.numbers import floor_to_multiple
from trackmart.storage import materialize

# `monotonically_increasing_id` stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[str | Column],
    output_col: str,
    first: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add a gapless sequence number in the given order, using a parallel sort and per-partition row counts."""
    with_ids = materialize(
        rows.orderBy(*order).withColumn("_stamp", monotonically_increasing_id())
    )
    partition_sql = f"int(shiftright(_stamp, {_POSITION_BITS}))"
    sizes = dict(with_ids.groupBy(expr(partition_sql)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    position_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}] + _stamp % {1 << _POSITION_BITS}"
    return with_ids.withColumn(
        output_col, expr(f"{first}L + {step}L * ({position_sql})")
    ).drop("_stamp")


def number_in_file_order(
    rows: DataFrame, output_col: str, first: int = 1, lines_per_slice: int = 1 << 20
) -> DataFrame:
    """Add a gapless sequence number ordered by `file_path` and `line_no`, without materializing the rows.

    Slice boundaries are known in advance, so a column-pruned scan counts each slice and only those counts are sorted
    globally.
    """
    sliced = rows.withColumn("_slice", expr(f"line_no DIV {lines_per_slice}"))
    running_count = F.sum("count").over(Window.orderBy("file_path", "_slice"))
    offsets = (
        sliced.groupBy("file_path", "_slice")
        .count()
        .withColumn("_before", running_count - col("count"))
        .drop("count")
    )
    slice_row_number = row_number().over(
        Window.partitionBy("file_path", "_slice").orderBy("line_no")
    )
    numbered = sliced.withColumn(output_col, slice_row_number).join(
        offsets, ["file_path", "_slice"]
    )
    return numbered.withColumn(
        output_col, col("_before") + col(output_col) + (first - 1)
    ).drop("_slice", "_before")


def can_write_without_shuffle(
    rows: DataFrame,
    partition_col: str,
    file_rows: int = 5_000,
    task_rows: int = 750_000,
) -> bool:
    """Return whether materialized rows can be written partitioned by `partition_col` without a shuffle.

    The write may produce at most two files per output partition plus one per `file_rows` rows, and no task may sort
    more than `task_rows` rows.
    """
    files = rows.select(
        spark_partition_id().alias("task"), col(partition_col).alias("folder")
    ).groupBy("task", "folder")
    files = materialize(files.count())
    max_files_sql = (
        f"2 * count(DISTINCT folder) + coalesce(sum(count), 0) / {file_rows}"
    )
    within_file_limit = files.selectExpr(f"count(*) <= {max_files_sql}").first()[0]
    return (
        within_file_limit
        and files.groupBy("task")
        .agg(F.sum("count").alias("size"))
        .filter(f"size > {task_rows}")
        .isEmpty()
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based `position`.

    Spark applies the `row_number` limit within each task before the shuffle, so a large group shuffles only a few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {count}")


def with_next_row(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[str],
    slice_width: int = 1 << 16,
) -> DataFrame:
    """Add `next`, a struct of `columns` from the group's next row by position, or null on the group's last row.

    Positions must be integers that are unique within a group, so that `slice_width` bounds the slice size. Only the
    first and last row of each slice enter the cross-slice window, which is skipped if all positions fall in slice 0.
    """
    value = struct(*columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(position_col)
    sliced = rows.withColumn("_slice", expr(f"{position_col} DIV {slice_width}"))
    with_next = sliced.withColumn("next", lead(value).over(slice_window))
    if rows.filter(
        f"{position_col} >= {slice_width} OR {position_col} <= {-slice_width}"
    ).isEmpty():
        return with_next.drop("_slice")
    boundary_rows = with_next.withColumn(
        "_before", lag(position_col).over(slice_window)
    ).filter("_before IS NULL OR next IS NULL")
    cross_slice_lead = lead(value).over(Window.partitionBy(*keys).orderBy(position_col))
    last_rows = (
        boundary_rows.withColumn("_after", cross_slice_lead)
        .filter("next IS NULL")
        .select(*rows.columns, "_after")
    )
    return with_next.filter("next IS NOT NULL").drop("_slice").union(last_rows)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    totals: Mapping[str, str],
    slice_width: int,
    aggregate: Literal["sum", "max"] = "sum",
) -> DataFrame:
    """Add running sums, or running maxima starting from 0, up to and including each row.

    `totals` maps each output column to its source column. Keys must not be null. Positions must be integers that are
    unique within a group, so that a slice holds at most `slice_width` rows.
    """
    agg_fn, combine_fn = {"sum": (F.sum, operator.add), "max": (F.max, greatest)}[
        aggregate
    ]
    sliced = materialize(rows).withColumn(
        "_slice", floor_to_multiple(col(position_col), slice_width)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced.groupBy(*keys, "_slice").agg(
        *(agg_fn(value).alias(name) for name, value in totals.items())
    )
    offsets = offsets.withColumns(
        {name: coalesce(agg_fn(name).over(preceding_window), lit(0)) for name in totals}
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets, [*keys, "_slice"])
        .withColumns(
            {
                name: combine_fn(col(name), agg_fn(value).over(running_window))
                for name, value in totals.items()
            }
        )
        .drop("_slice")
    )


def run_length_encode(
    rows: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same key and value into one row. Inputs must not be null.

    Returns the key, `run` (1-based), the value, the run length `rows`, and `start` and `next_start`: the first order
    column at the start of this run and the next. Slices are range partitions, so they stay balanced on skewed data.
    """
    sliced = (
        rows.select(key, *order, value_col)
        .repartitionByRange(key, *order)
        .withColumn("slice", spark_partition_id())
    )
    slice_window = Window.partitionBy(key, "slice").orderBy(*order)
    flagged = sliced.withColumns(
        {
            "changed": ~lag(value_col).over(slice_window).eqNullSafe(col(value_col)),
            "index": row_number().over(slice_window),
            "size": F.count("*").over(
                slice_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    # Range bounds are sampled and may change on recomputation, so materialize the partial runs before using them twice.
    partial_runs = materialize(
        flagged.filter("changed").select(
            key,
            "slice",
            value_col,
            row_number().over(slice_window).alias("piece"),
            col(order[0]).alias("start"),
            lead(order[0]).over(slice_window).alias("next_start"),
            (
                coalesce(lead("index").over(slice_window), col("size") + 1)
                - col("index")
            ).alias("rows"),
        )
    )
    key_window = Window.partitionBy(key).orderBy("slice")
    continues_run = (
        lag("last_value").over(key_window).eqNullSafe(col("first_value")).cast("int")
    )
    slice_summaries = (
        partial_runs.groupBy(key, "slice")
        .agg(
            F.count("*").alias("pieces"),
            F.min("start").alias("first_start"),
            min_by(value_col, "piece").alias("first_value"),
            max_by(value_col, "piece").alias("last_value"),
        )
        .withColumn("new_runs", col("pieces") - continues_run)
        .select(
            key,
            "slice",
            (F.sum("new_runs").over(key_window) - col("pieces")).alias("runs_before"),
            lead("first_start").over(key_window).alias("next_slice_start"),
        )
    )
    return (
        partial_runs.join(slice_summaries, [key, "slice"])
        .groupBy(key, (col("runs_before") + col("piece")).alias("run"), value_col)
        .agg(
            F.sum("rows").alias("rows"),
            F.min("start").alias("start"),
            max_by(coalesce("next_start", "next_slice_start"), "slice").alias(
                "next_start"
            ),
        )
    )
