"""Base class and shared settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trackmart.sources.dataset import ACTIVITY_LOG
from trackmart.storage import Table, TableSpec, Warehouse, temporary_steps
from trackmart.storage.rewrites import compact

BATCH_BYTES = 1 << 30
# Process every new file, regardless of how old its modification time is.
LANDING_READ_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class StreamJob(ABC):
    """A job that applies each micro-batch of a stream to tables in a dedicated warehouse.

    After a restart Spark replays the unfinished batch with the same ID, so `process` must be idempotent, even after a
    partial attempt. This provides exactly-once semantics.
    """

    INPUT_DDL = ACTIVITY_LOG.ddl
    batches_per_compaction = 50

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self._tables: list[Table] = []

    def open_table(self, spec: TableSpec) -> Table:
        """Open a table and register it for periodic compaction, so that small files do not slow down later batches."""
        self._tables.append(self.warehouse.table(spec))
        return self._tables[-1]

    @abstractmethod
    def process(self, batch_df: DataFrame, load_no: int) -> None:
        """Process one micro-batch. Load numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its output tables."""

    def follow(
        self,
        landing_dir: str,
        batch_bytes: int = BATCH_BYTES,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Stream existing and new Parquet files under `landing_dir`, about `batch_bytes` per micro-batch.

        Files must appear atomically. Files whose names start with `_` or `.` are treated as in progress and ignored.
        """
        reader = self.spark.readStream.schema(self.INPUT_DDL).options(
            **LANDING_READ_OPTIONS, maxBytesPerTrigger=batch_bytes
        )
        return self.start(reader.parquet(landing_dir), interval)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint. Without an `interval`, it stops once it has caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self._on_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/progress/{type(self).__name__}",
            )
            .trigger(**trigger)
            .start()
        )

    def compact_tables(self) -> None:
        """Compact the small files written by micro-batches."""
        for table in self._tables:
            compact(table)

    @temporary_steps()
    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.process(batch_df, batch_id + 1)
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self.compact_tables()
