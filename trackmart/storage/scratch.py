"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from trackmart.storage.files import OwnedFolder
from trackmart.storage.table import Table, TableSpec

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_scratch_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "steps", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackmart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new, unused folder below `spark.checkpoint.dir`, grouped by application."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_root(spark).rstrip('/')}/trackmart/{app_id}/{prefix}-{uuid.uuid4().hex[:16]}"


def scratch_table(
    spark: SparkSession, spec: TableSpec, rows: DataFrame | None = None
) -> Table:
    """Create a table in scratch space, populated with `rows` if given."""
    table = Table(spark, scratch_folder(spark, spec.name), spec)
    if rows is not None:
        table.replace(rows)
    return table


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the intermediate data written by `materialize` when the block or decorated function exits.

    Use this for jobs that write their results to tables. A returned DataFrame could still depend on the deleted files.
    """
    folders: list[OwnedFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch folder path, registered for cleanup with the enclosing `temporary_steps`, if any."""
    folder = scratch_folder(spark, "step")
    if (tracked_folders := _scratch_folders.get()) is not None:
        tracked_folders.append(OwnedFolder(spark, folder))
    return folder


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write `rows` to scratch space as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and lets downstream steps prune columns and choose join
    strategies based on the actual data size. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_split(
    rows: DataFrame, flag_column: str, **options: str | int
) -> DataFrame:
    """Materialize `rows` partitioned by a boolean column, so that filters on it benefit from partition pruning.

    Each task keeps one writer open per value instead of sorting its rows. This is a session-level setting, so the write
    runs in a cloned session to avoid affecting other jobs.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    cloned_session = spark._jsparkSession.cloneSession()
    # Spark falls back to sorting at this limit, so set it above the three possible values (true, false and null).
    cloned_session.conf().set(_MAX_WRITERS_CONF, "4")
    cloned_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session, rows._jdf.logicalPlan()
    )
    DataFrame(cloned_jdf, spark).write.options(**options).parquet(
        folder, partitionBy=flag_column
    )
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result along with aggregate metrics over the written data.

    The metrics come from a second, column-pruned scan. An `Observation` would avoid that scan, but blocks forever if a
    busy cluster drops the listener event that delivers its result.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )
