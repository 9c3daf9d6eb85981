"""SparkSession creation and helper utilities."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from trackmart.functions.sql_text import sql_name

SESSION_DEFAULTS = {
    # Capturing the Python call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs rely on adaptive query execution to size shuffle partitions and handle skewed joins at scale.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # No job adds classes to its session. Isolation would still give each stream its own class loader, which
    # recompiles all generated code and makes a network request for every class name the compiler looks up.
    "spark.sql.artifact.isolation.enabled": "false",
    # One load generates more classes than the default codegen cache size of 100, so the next would start cold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If `master` is omitted, it is left to `spark-submit`."""
    builder = SparkSession.builder.appName("trackmart").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one table's straggler tasks do not leave the cluster idle.

    All actions finish before this returns or raises, so a retry never races with an earlier attempt.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from a plan literal. Unlike `createDataFrame`, reading it starts no Python workers."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    schema = f"array<struct<{', '.join(f'{sql_name(name)}: {data_type}' for name, data_type in columns.items())}>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), schema, {"mode": "FAILFAST"}))
    )


def run_sql_with_tables(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run SQL with `tables` bound as query-scoped CTEs, so that no session temp view is overwritten or leaked."""
    sql = sql.strip().rstrip(";")
    table_names = {
        f"table_{index}": name
        for index, name in enumerate(tables)
        if name.lower() in sql.lower()
    }
    if not table_names:
        return spark.sql(sql)
    ctes = ", ".join(
        f"{sql_name(name)} AS (SELECT * FROM {{{placeholder}}})"
        for placeholder, name in table_names.items()
    )
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{escaped_sql}\n)",
        **{placeholder: tables[name] for placeholder, name in table_names.items()},
    )
