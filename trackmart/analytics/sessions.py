"""Session analytics: summaries, track transitions and skip rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from trackmart.operators.graph import page_rank
from trackmart.operators.joins import lookup_join
from trackmart.operators.ordering import with_next_row
from trackmart.star.events import (
    IS_PLAY,
    SESSION,
    TRACK_KEY,
    get_latest_session_items,
    plays,
)
from trackmart.storage import materialize


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Return each session's time range, event, play and artist counts, listening time, and entry and exit pages."""
    items = get_latest_session_items(
        events.filter("ts IS NOT NULL"), "ts", "page", "artist", "length"
    )
    return items.groupBy(*SESSION).agg(
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr("count(*) AS events"),
        expr(f"count_if({IS_PLAY}) AS plays"),
        expr(f"count(DISTINCT if({IS_PLAY}, artist, NULL)) AS artists"),
        expr(f"coalesce(sum(if({IS_PLAY}, length, NULL)), 0) AS seconds"),
        expr("min_by(page, item_in_session) AS entry_page"),
        expr("max_by(page, item_in_session) AS exit_page"),
    )


def track_transitions(events: DataFrame) -> DataFrame:
    """Return the count and probability of each transition between consecutive tracks in a session."""
    with_next = with_next_row(
        get_latest_session_items(plays(events, *TRACK_KEY), *TRACK_KEY),
        SESSION,
        "item_in_session",
        TRACK_KEY,
    )
    pairs = with_next.filter("next IS NOT NULL").selectExpr(
        *TRACK_KEY, "next.artist AS next_artist", "next.song AS next_song"
    )
    counts = materialize(
        pairs.groupBy(*pairs.columns).agg(expr("count(*) AS transitions"))
    )
    outgoing_totals = counts.groupBy(*TRACK_KEY).agg(
        expr("sum(transitions) AS leaving")
    )
    with_totals = lookup_join(counts, outgoing_totals, TRACK_KEY, "inner")
    return with_totals.selectExpr(
        *counts.columns, "transitions / leaving AS probability"
    )


def track_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each track's PageRank `score` in the transition graph."""
    play_events = plays(events, *TRACK_KEY)
    tracks = materialize(
        play_events.select(*TRACK_KEY)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    items = get_latest_session_items(
        lookup_join(play_events, tracks, TRACK_KEY, "inner"), "node"
    )
    transitions = with_next_row(items, SESSION, "item_in_session", ["node"]).selectExpr(
        "node", "next.node AS target"
    )
    edges = transitions.groupBy("node", "target").agg(expr("count(*) AS weight"))
    return tracks.join(page_rank(edges, iterations, damping), "node").drop("node")


def skip_rates(events: DataFrame) -> DataFrame:
    """Return how often each track is skipped before its midpoint, inferred from the start of the session's next play."""
    items = get_latest_session_items(plays(events, "ts"), "ts", *TRACK_KEY, "length")
    eligible_plays = with_next_row(items, SESSION, "item_in_session", ["ts"]).filter(
        "next IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND length > 0"
    )
    # Divide the gap instead of multiplying the length, to avoid floating-point error at exactly half the track.
    return (
        eligible_plays.groupBy(*TRACK_KEY)
        .agg(
            expr("count(*) AS judged"),
            expr("count_if((next.ts - ts) / 500 < length) AS skipped"),
        )
        .withColumn("skip_rate", expr("skipped / judged"))
    )
