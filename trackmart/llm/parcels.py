"""Helpers for shuffling many small records as binary payloads, one for all the records a task sends to a bucket.

A Spark row takes several times the space of a small numeric record and is far slower to process.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackmart.llm.arrays import changes, run_bounds
from trackmart.llm.batches import to_binary_array, flatten_bytes, prepare_workers
from trackmart.storage import scratch_folder
from trackmart.storage.files import OwnedFolder

PAYLOAD_SCHEMA = "bucket bigint, parcel binary"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet's defaults assume small values and would buffer hundreds of large ones.
_LARGE_VALUE_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def encode_payloads(buckets: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one binary payload per non-empty bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    bounds = run_bounds(changes(buckets))
    return pa.record_batch(
        {
            "bucket": buckets[bounds[:-1]],
            "parcel": to_binary_array(records.take(order), bounds),
        }
    )


def decode_payloads(
    payloads: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all payloads, and the offsets that delimit each payload."""
    data, bounds = flatten_bytes(
        payloads["parcel"].cast(pa.large_binary()).combine_chunks()
    )
    return data.view(record_dtype), bounds // record_dtype.itemsize


def apply_per_bucket(
    payloads_df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    keys: Sequence[str] = ("bucket",),
) -> DataFrame:
    """Group payloads by bucket and apply `func` to each group."""
    prepare_workers(payloads_df.sparkSession)
    return payloads_df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


class ScratchTable:
    """A DataFrame materialized in shared scratch storage until `remove` is called or the `with` block exits.

    Upstream shuffle files are cleaned up immediately, so a long pipeline needs only the disk space of its largest step.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = OwnedFolder(spark, scratch_folder(spark, "step"))
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        try:
            rows.write.options(**_LARGE_VALUE_WRITE_OPTIONS).parquet(
                self._folder.location
            )
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.location)

    def remove(self) -> None:
        """Delete the table's files."""
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.remove()
