"""Streaming upsert jobs that maintain one row per key.

Each row stores the ordering key of the events that supplied its values. Merging is then a simple min or max
aggregation, which is idempotent and independent of batch order.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.loads import merge_by_key
from trackmart.operators.merge import last_per_key
from trackmart.plans.serving import SONG_LISTENERS
from trackmart.schemas import USERS
from trackmart.star.events import plays
from trackmart.storage import TableSpec, Warehouse, materialize
from trackmart.streaming.job import StreamJob

_EVENT_ORDER_TYPE = "struct<ts: bigint, arrival_id: bigint>"


class KeyedUpsert(StreamJob):
    """Upserts each batch into a table, so that every reader sees one row per key regardless of table size.

    The table is clustered by its key, and a batch rewrites only the files that contain one of its keys.
    """

    TABLE: TableSpec

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = self.open_table(self.TABLE)

    @abstractmethod
    def changes(self, events_df: DataFrame) -> DataFrame:
        """Convert events to change records with the table's schema."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce the input to one row per key."""

    def process(self, batch_df: DataFrame, load_no: int) -> None:
        changes_df = materialize(self.merge(self.changes(batch_df)))
        merge_by_key(
            self.table,
            changes_df,
            lambda stored_df: self.merge(changes_df.unionByName(stored_df)),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class UserLevels(KeyedUpsert):
    """Updates the users dimension by event time, so that a late-arriving play never overwrites a newer level."""

    TABLE = replace(
        USERS,
        name="live_users",
        columns={
            **USERS.columns,
            "named_at": _EVENT_ORDER_TYPE,
            "level_at": _EVENT_ORDER_TYPE,
        },
        cluster_by=USERS.key,
    )

    def __init__(self, warehouse: Warehouse, stored_users: DataFrame):
        super().__init__(warehouse)
        if not self.table.is_written:
            # Nulls sort first, so stored rows count as older than any play.
            self.table.replace(
                stored_users.selectExpr(
                    "*", "(NULL, NULL) AS named_at", "(NULL, NULL) AS level_at"
                )
            )

    def changes(self, events_df: DataFrame) -> DataFrame:
        plays_df = plays(events_df, "user_id", "ts")
        return plays_df.selectExpr(
            *USERS.columns,
            "(ts, arrival_id) AS named_at",
            "(ts, arrival_id) AS level_at",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        earliest = expr("min((named_at, first_name, last_name, gender)) AS earliest")
        latest = expr("max((level_at, level)) AS latest")
        return (
            df.groupBy("user_id")
            .agg(earliest, latest)
            .select("user_id", "earliest.*", "latest.*")
        )

    def result(self) -> DataFrame:
        return super().result().selectExpr(*USERS.columns, "level_at.ts AS level_ts")


class SongListeners(KeyedUpsert):
    """Maintains the lookup table of listeners per song title, keeping the last row to arrive for each key."""

    TABLE = replace(
        SONG_LISTENERS,
        name="live_song_title",
        columns={**SONG_LISTENERS.columns, "arrival_id": "bigint"},
    )

    def changes(self, events_df: DataFrame) -> DataFrame:
        return filter_complete_rows(
            events_df.filter("artist != ''"), self.TABLE.key
        ).select(*self.TABLE.columns)

    def merge(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.TABLE.key, ["arrival_id"])
