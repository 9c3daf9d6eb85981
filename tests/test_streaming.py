"""Tests for streaming jobs with out-of-order, replayed and interrupted micro-batches."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.samples import (
    make_activity_log,
    make_table_df,
    extract_archive,
    write_data_dir,
    write_files,
)
from tests.support import assert_matches_sql, rows_of, settings
from trackmart.functions.times import DAY_MS
from trackmart.sources.dataset import read_table
from trackmart.storage import Table, Warehouse
from trackmart.streaming import appends, sql, upserts, windows

JOBS = {
    appends.SongplayFeed: (["song_catalog"], sql.STREAM_SONGPLAYS_SQL),
    appends.ResendFilter: ([], sql.STREAM_DROP_RESENT_SQL),
    upserts.UserLevels: (["stored_users"], sql.STREAM_USERS_UPSERT_SQL),
    upserts.SongListeners: ([], sql.STREAM_SONG_LISTENERS_SQL),
    windows.HourlyPlays: ([], sql.STREAM_HOURLY_PLAYS_SQL),
    windows.TrendingSongs: ([], sql.STREAM_TRENDING_SONGS_SQL),
    windows.UpgradeAttribution: ([], sql.STREAM_UPGRADE_ATTRIBUTION_SQL),
    windows.ListeningSpells: ([], sql.STREAM_LISTENING_SPELLS_SQL),
}


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_handles_out_of_order_empty_and_replayed_batches(
    spark, warehouse, awkward_dir, job_class
):
    static_tables, reference_sql = JOBS[job_class]
    events_df = read_table(spark, awkward_dir, "activity_log")
    for load_no, bucket in ((1, 2), (2, None), (3, 0), (3, 0), (4, 1)):
        job = job_class(
            warehouse, *(read_table(spark, awkward_dir, name) for name in static_tables)
        )
        job.process(
            events_df.filter(
                "false" if bucket is None else f"pmod(hash(arrival_id), 3) = {bucket}"
            ),
            load_no,
        )
    assert_matches_sql(job.result(), reference_sql, awkward_dir)


@pytest.mark.parametrize("job_class", [upserts.UserLevels, upserts.SongListeners])
def test_upsert_keeps_keys_unique_for_all_readers_and_rewrites_one_file(
    spark, tmp_path, awkward_dir, job_class
):
    static_tables, reference_sql = JOBS[job_class]
    warehouse = Warehouse(spark, str(tmp_path), job_class.__name__)
    job = job_class(
        warehouse, *(read_table(spark, awkward_dir, name) for name in static_tables)
    )
    events_df = read_table(spark, awkward_dir, "activity_log")
    is_late = "(user_id <=> 10 AND song <=> 'ab')"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job.process(events_df.filter(f"NOT {is_late} OR arrival_id % 2 = 0"), 1)
    files_before = set(job.table.read().inputFiles())
    job.process(events_df.filter(is_late), 2)
    assert (
        len(files_before - set(job.table.read().inputFiles())) == 1 < len(files_before)
    )
    catalog_df = spark.table(f"{warehouse.namespace}.{job.TABLE.name}")
    assert (
        catalog_df.count()
        == catalog_df.select(*job.TABLE.key).distinct().count()
        == job.result().count()
    )
    assert_matches_sql(job.result(), reference_sql, awkward_dir)


@pytest.mark.parametrize("job_class", [appends.SongplayFeed, windows.HourlyPlays])
def test_reads_landing_dir_in_micro_batches_and_compacts_output(
    spark, warehouse, awkward_dir, tmp_path, job_class
):
    (static_tables, reference_sql), landing_dir = JOBS[job_class], str(
        tmp_path / "landing"
    )
    read_table(spark, awkward_dir, "activity_log").repartition(4).write.parquet(
        landing_dir
    )
    job = job_class(
        warehouse, *(read_table(spark, awkward_dir, name) for name in static_tables)
    )
    job.batches_per_compaction = 3
    job.follow(landing_dir, batch_bytes=1).awaitTermination()
    assert_matches_sql(job.result(), reference_sql, awkward_dir)
    assert {path.name for path in tmp_path.glob("warehouse/*/v0/load=*")} == {
        "load=3",
        "load=4",
    }


def test_plays_with_null_timestamp_or_user_are_quarantined_once(spark, warehouse):
    job = appends.SongplayFeed(warehouse, make_table_df(spark, "song_catalog", []))
    for _ in range(2):
        job.process(
            make_activity_log(
                spark, {}, {"ts": None}, {"user_id": None}, {"ts": None, "page": "Home"}
            ),
            1,
        )
    assert rows_of(job.quarantine.read().select("problems.field")) == [
        (["ts"],),
        (["user_id"],),
    ]
    assert rows_of(job.result().select("arrival_id")) == [(0,)]


def test_deduplication_keeps_distinct_events_on_hash_collision(spark, warehouse):
    # Spark's hash skips nulls, so the same value in different columns produces a collision.
    job = appends.ResendFilter(warehouse)
    artist_event = {"artist": "x"}
    auth_event = {"auth": "x"}
    for load_no, event in enumerate([artist_event, auth_event, artist_event], start=1):
        job.process(make_activity_log(spark, event), load_no)
    assert rows_of(job.result().select("artist", "auth")) == [(None, "x"), ("x", None)]
    assert job.events.read().select("event_hash").distinct().count() == 1


def test_files_are_ingested_exactly_once_after_mid_batch_crash(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    input_dir = extract_archive(awkward_dir, "log_lines", tmp_path / "logs")
    original_append = Table.append

    def append_or_crash(table, df, load_no):
        if (table.spec.name, load_no) == ("event_quarantine", 2):
            raise ConnectionError
        original_append(table, df, load_no)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_or_crash)
        appends.LogIngest(warehouse).watch(
            input_dir, files_per_batch=25
        ).awaitTermination()
    job = appends.LogIngest(warehouse)
    job.watch(input_dir, files_per_batch=25).awaitTermination()
    assert_matches_sql(job.result(), sql.STREAM_LOG_INGEST_SQL, awkward_dir)

    staged_count = job.staging.read().count()
    write_files(tmp_path / "logs", {"late.json": '\n{"ts":5}\n'})
    job.watch(input_dir).awaitTermination()
    assert job.staging.read().count() == staged_count + 1
    assert rows_of(
        job.staging.read().filter("ts = 5").select("file_path", "line_no")
    ) == [("late.json", 2)]


def test_session_updates_preserve_unaffected_partitions_and_keep_catalog_in_sync(
    spark, tmp_path
):
    job = windows.ListeningSpells(Warehouse(spark, str(tmp_path), "spells"))
    job.process(make_activity_log(spark, {"ts": 0}, {"ts": 5 * DAY_MS}), 1)
    first_day_files = {
        path for path in job.spells.read().inputFiles() if "1970-01-01" in path
    }
    for load_no in (2, 2, 3):
        job.process(
            make_activity_log(
                spark,
                {"ts": 5 * DAY_MS + load_no},
                {"ts": 9 * DAY_MS, "user_id": load_no},
            ),
            load_no,
        )
    job.compact_tables()
    expected = [
        (1, 0, 1),
        (1, 5 * DAY_MS + 3, 3),
        (2, 9 * DAY_MS, 1),
        (3, 9 * DAY_MS, 1),
    ]
    for df in (job.result(), spark.table("spells.listening_spells")):
        assert rows_of(df.select("user_id", "end_ts", "events")) == expected
    assert (
        first_day_files < set(job.spells.read().inputFiles())
        and job.spells.files().count() == 3
    )


def test_late_event_merges_two_sessions_across_midnight(spark, warehouse):
    job = windows.ListeningSpells(warehouse)
    gap_ms = windows.HALF_HOUR_MS
    job.process(
        make_activity_log(
            spark,
            {"ts": DAY_MS - gap_ms},
            {"ts": DAY_MS + gap_ms},
            {"ts": DAY_MS + 2 * gap_ms + 1},
        ),
        1,
    )
    assert job.result().count() == 3
    job.process(make_activity_log(spark, {"ts": DAY_MS, "page": "Home"}), 2)
    last_ts = DAY_MS + 2 * gap_ms + 1
    assert rows_of(job.result()) == [
        (1, DAY_MS - gap_ms, DAY_MS + gap_ms, 3, 2),
        (1, last_ts, last_ts, 1, 1),
    ]


@pytest.mark.parametrize(
    "job_class",
    [appends.ResendFilter, windows.UpgradeAttribution, windows.ListeningSpells],
)
def test_events_with_extreme_timestamps_are_retained(
    spark, warehouse, tmp_path, job_class
):
    timestamps = [-(10**15), -DAY_MS, -1, 5, 17 * 10**14, 17 * 10**17]
    page_views = [
        (ts + offset, page)
        for offset, page in ((0, "Submit Upgrade"), (-6, "Upgrade"))
        for ts in timestamps
    ]
    events = [
        {"arrival_id": n, "user_id": 1, "ts": ts, "page": page}
        for n, (ts, page) in enumerate(page_views + page_views[:1])
    ]
    data_dir = write_data_dir(tmp_path, activity_log=events)
    job = job_class(warehouse)
    for load_no, arrival_ids in enumerate(
        [(0, 4, 8), (1, 2, 3, 5), (6, 9, 10, 12), (7, 11)], start=1
    ):
        job.process(
            read_table(spark, data_dir, "activity_log").filter(
                f"arrival_id IN {arrival_ids}"
            ),
            load_no,
        )
    assert_matches_sql(job.result(), JOBS[job_class][1], data_dir)


def test_trending_songs_partition_size_stays_bounded_as_tracks_increase(
    spark, warehouse, monkeypatch
):
    original_top_per_group = windows.top_per_group
    partition_sizes = []

    def spy_top_per_group(totals_df, *args):
        partition_sizes.extend(
            row["count"]
            for row in totals_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_top_per_group(totals_df, *args)

    monkeypatch.setattr(windows, "top_per_group", spy_top_per_group)
    job = windows.TrendingSongs(warehouse)
    job.parts_per_task = 20
    job.process(
        make_activity_log(
            spark, *({"ts": 0, "artist": "a", "song": f"{n:03}"} for n in range(600))
        ),
        1,
    )
    assert max(partition_sizes) <= 2 * len(job.reach) * job.parts_per_task
    assert rows_of(job.result().groupBy("position", "song").count()) == [
        (n + 1, f"{n:03}", 4) for n in range(5)
    ]
