"""Helpers for running NumPy code on size-bounded slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

# Small enough that arrays with one element per byte of a slice fit in a CPU core's cache.
SLICE_BYTES = 1 << 17
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH, in case it is not installed, and cap the Arrow batch size.

    A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 8 << 20)
    environment = spark.sparkContext.environment
    paths = [
        *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call `mapInArrow` after configuring the workers to run functions from this package."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply `func` to `columns` as a scalar Arrow UDF.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it into a filter and running it twice.
    """
    prepare_workers(SparkSession.active())
    return arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()(
        *columns
    )


def slices_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, row_cost: int = 16
) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes`, adding `row_cost` bytes per row. An oversized row gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_cost
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes,
                    max_bytes + (cumulative_bytes[start - 1] if start else 0),
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each string, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one element per slice of `values` between consecutive `bounds`."""
    offsets = pa.array(np.asarray(bounds, np.int64) * values.itemsize).cast(pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )
