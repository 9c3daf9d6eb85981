"""Tests for the shuffle cost, scan cost and correctness of event deduplication."""

from __future__ import annotations

import random

from tests.samples import make_activity_log
from tests.support import (
    capture_event_log,
    rows_of,
    count_rows_read,
    measure_shuffle_bytes,
)
from trackmart.functions.times import DAY_MS
from trackmart.streaming.appends import ResendFilter


def test_unique_events_are_shuffled_once(spark, warehouse):
    # Use random user agents so that compression does not hide the shuffle size.
    user_agents = [random.Random(n).randbytes(1000).hex() for n in range(400)]
    job = ResendFilter(warehouse)
    events = [{"item_in_session": 0, "user_agent": agent} for agent in user_agents]
    job.process(make_activity_log(spark, *events[:200]), 1)
    batch_df = make_activity_log(spark, *events[198:], *events[-2:])
    assert measure_shuffle_bytes(spark, lambda: job.process(batch_df, 2)) < 1.5 * sum(
        map(len, user_agents[200:])
    )
    assert rows_of(job.result().select("user_agent")) == [
        (agent,) for agent in sorted(user_agents)
    ]


def test_batch_hashes_and_stored_hashes_for_its_dates_are_scanned_once(
    spark, warehouse, tmp_path
):
    job = ResendFilter(warehouse)
    events = [{"item_in_session": 0, "ts": ts} for ts in range(600)]
    job.process(make_activity_log(spark, *events[:300]), 1)
    batch_df = make_activity_log(spark, *events[300:], events[-1])
    event_log = capture_event_log(
        spark, lambda: job.process(batch_df, 2), tmp_path / "log"
    )
    assert len(events) <= count_rows_read(event_log) < 1.1 * len(events)
    assert job.result().count() == len(events)


def test_removes_duplicates_regardless_of_date_and_arrival_id(spark, warehouse):
    job = ResendFilter(warehouse)
    early_ts = 5
    late_ts = 9 * DAY_MS
    batches = [
        [],
        [None, None, early_ts],
        [early_ts, early_ts, late_ts, late_ts, None],
        [],
        [late_ts],
        [early_ts, early_ts + 1],
    ]
    for load_no, timestamps in enumerate(batches, start=1):
        job.process(
            make_activity_log(
                spark,
                *(
                    {"arrival_id": 1, "item_in_session": 0, "ts": ts}
                    for ts in timestamps
                ),
            ),
            load_no,
        )
    assert rows_of(job.result().select("ts")) == [
        (None,),
        (early_ts,),
        (early_ts + 1,),
        (late_ts,),
    ]
