"""Maintenance jobs for loaded tables: repairs, backfills and an incremental daily summary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from trackmart.functions.times import utc_date
from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.loads import DatePartitionRewriter
from trackmart.operators.merge import first_per_key
from trackmart.schemas import HASHED_SONGPLAYS
from trackmart.session import create_literal_df
from trackmart.star.events import plays
from trackmart.star.facts import (
    STORED_DECIMALS,
    build_catalog_lookup,
    build_dimension_lookup,
    look_up_songs,
)
from trackmart.storage import (
    Table,
    TableSpec,
    Warehouse,
    materialize_measured,
    temporary_steps,
)

REPAIRED_SONGPLAYS = replace(
    HASHED_SONGPLAYS,
    columns={**HASHED_SONGPLAYS.columns, "copies": "bigint", "play_date": "date"},
    partition_by="play_date",
)

# A fact table that retains the song join key, so unmatched plays can be backfilled from a later catalog.
MATCHABLE_SONGPLAYS = TableSpec(
    "matchable_songplays",
    {
        "arrival_id": "bigint",
        "start_time": "bigint",
        "user_id": "bigint",
        "song_id": "string",
        "artist_id": "string",
        "matched_in": "string",
        "artist": "string",
        "song": "string",
        "length": "double",
    },
    key=("arrival_id",),
)

DAILY_PLAYS = TableSpec(
    "daily_plays",
    {
        "play_date": "date",
        "artist": "string",
        "plays": "bigint",
        "paid_plays": "bigint",
        "late_plays": "bigint",
        "last_log_date": "date",
    },
    key=("play_date", "artist"),
    partition_by="play_date",
)
DAILY_PLAYS_LOADS = TableSpec("daily_plays_loads", {"load_id": "string"})


def deduplicate_facts(facts: DataFrame, target_table: Table) -> None:
    """Write the deduplicated fact rows, partitioned by date, with each row's occurrence count in `copies`.

    `facts` is not modified, and `target_table` is replaced atomically.
    """
    deduplicated_df = facts.groupBy(*HASHED_SONGPLAYS.columns).agg(
        count("*").alias("copies")
    )
    target_table.replace(
        deduplicated_df.withColumn("play_date", col("start_time").cast("date"))
    )


def load_matchable_plays(
    table: Table, events: DataFrame, songs: DataFrame, artists: DataFrame
) -> None:
    """Append plays, matching each against the stored dimensions where possible."""
    matched_df = look_up_songs(
        plays(events), build_dimension_lookup(songs, artists), STORED_DECIMALS
    )
    table.append(
        matched_df.selectExpr(
            "*",
            "ts AS start_time",
            "if(song_id IS NULL, 'none', 'stored') AS matched_in",
        )
    )


def backfill_unmatched_plays(table: Table, catalog: DataFrame) -> None:
    """Backfill song and artist IDs for unmatched plays from a later catalog. Matched plays bypass the join."""
    facts = table.read()
    unmatched_df = facts.filter("song_id IS NULL").drop("song_id", "artist_id")
    backfilled_df = look_up_songs(
        unmatched_df, build_catalog_lookup(catalog, STORED_DECIMALS), STORED_DECIMALS
    )
    backfilled_df = backfilled_df.withColumn(
        "matched_in", expr("if(song_id IS NULL, 'none', 'catalog')")
    )
    table.replace(facts.filter("song_id IS NOT NULL").unionByName(backfilled_df))


def add_missing_members(
    table: Table, facts: DataFrame, candidates: DataFrame, order_by: Sequence[str]
) -> None:
    """Append a dimension row for each orphaned key in `facts`, so that inner joins drop no fact rows.

    Uses the key's first row in `candidates` if there is one, and otherwise an inferred member with only the key set.
    """
    key_cols = list(table.spec.key)
    missing_keys = (
        filter_complete_rows(facts, key_cols)
        .select(*key_cols)
        .distinct()
        .join(table.read(), key_cols, "left_anti")
    )
    table.append(
        missing_keys.join(
            first_per_key(candidates, key_cols, order_by), key_cols, "left"
        )
    )


def aggregate_daily_plays(events: DataFrame) -> DataFrame:
    """Count total, paid and late-arriving plays per event date and artist."""
    plays_df = plays(events, "ts", "artist").withColumn(
        "play_date", utc_date(col("ts"))
    )
    return plays_df.groupBy(*DAILY_PLAYS.key).agg(
        expr("count(*) AS plays"),
        expr("count_if(level = 'paid') AS paid_plays"),
        expr("count_if(log_date > play_date) AS late_plays"),
        expr("max(log_date) AS last_log_date"),
    )


@temporary_steps()
def add_to_daily_plays(warehouse: Warehouse, load_id: str, events: DataFrame) -> bool:
    """Merge one load into the daily summary, rewriting only the affected date partitions.

    Idempotent: returns False and changes nothing if `load_id` has already been applied.
    """
    rewriter = DatePartitionRewriter(warehouse.table(DAILY_PLAYS))
    load_log = warehouse.table(DAILY_PLAYS_LOADS)
    last_load_no = rewriter.recover()
    if (
        last_load_no
        and not load_log.read(as_of=last_load_no)
        .filter(col("load_id") == load_id)
        .isEmpty()
    ):
        return False
    # Collect dates as strings, because a faulty clock can produce a year outside Python's date range.
    counts, metrics = materialize_measured(
        aggregate_daily_plays(events), dates=expr("collect_set(string(play_date))")
    )

    def merge_counts(existing_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in ("plays", "paid_plays", "late_plays")
        ]
        last_log_date = F.max("last_log_date").alias("last_log_date")
        return (
            existing_df.unionByName(counts)
            .groupBy(*DAILY_PLAYS.key)
            .agg(*sums, last_log_date)
        )

    # Record the ID under the new load number first. It counts as applied only once the summary commits that number.
    load_log.append(
        create_literal_df(warehouse.spark, [(load_id,)], load_log.spec.columns),
        last_load_no + 1,
    )
    rewriter.apply(last_load_no + 1, metrics["dates"], merge_counts)
    return True
