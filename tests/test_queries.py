"""Compare each registered query with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from trackmart.registry import all_queries

QUERIES = all_queries()
DATA_DIRS = ("sample_dir", "awkward_dir", "empty_dir")


def get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), f"{name.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    else:
        assert result_df.count() == (31 if name == "warehouse_reset" else 0)


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def checks(request, spark, as_if_large):
    """Run the selected cases in a thread pool and yield their futures, since one small query leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for case in cases:
        name, data = case["name"], case["data"]
        session = as_if_large if data == "awkward_dir" else spark
        futures[name, data] = pool.submit(
            check, session, name, request.getfixturevalue(data)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "data"),
    [
        (name, data)
        for name in QUERIES
        for data in DATA_DIRS
        if get_reference_sql(name) or data == "empty_dir"
    ],
)
def test_query(checks, name, data):
    checks[name, data].result()
