"""Test helpers for comparing results and inspecting Spark execution."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb

from trackmart.sources.dataset import ARCHIVES, TYPED_TABLES, table_path

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _sort_key(row):
    rounded = [
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is not None, value) for value in (*rounded, *row)]


def rows_of(df) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point error caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )

    def is_close(left, right) -> bool:
        return left == right or (
            isinstance(left, float)
            and isinstance(right, float)
            and math.isclose(left, right)
        )

    if len(actual) != len(expected) or not all(
        all(map(is_close, *pair)) for pair in zip(actual, expected)
    ):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"extra rows such as {list(extra)[:3]}, missing rows such as {list(missing)[:3]}"
        )


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a data directory and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in (*TYPED_TABLES, *ARCHIVES):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        cursor = connection.execute(sql)
        dtypes = [(column[0], str(column[1]).lower()) for column in cursor.description]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], cursor.fetchall()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


@contextmanager
def settings(spark, changed: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def capture_event_log(spark, action, log_dir: Path) -> list[dict]:
    """Run an action and return its Spark event log. The log is written to `log_dir`, which must not exist yet."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / "events").read_text().splitlines()]


def count_rows_read(events: list[dict]) -> int:
    """Count the input rows read by all tasks in an event log, excluding shuffle reads."""
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def measure_shuffle_bytes(spark, action) -> int:
    """Run an action and return the total size in bytes of the shuffle files it leaves on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += path.stat().st_size
    return total_bytes
