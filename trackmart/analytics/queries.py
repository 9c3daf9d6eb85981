"""Predefined analytics queries that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackmart.analytics import (
    audience,
    charts,
    concurrency,
    identity,
    related,
    sessions,
    sketches,
)
from trackmart.sources.dataset import read_table
from trackmart.storage import scratch_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def daily_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks for each day."""
    return charts.daily_chart(_read_events(spark, data_dir))


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top twenty artists from the star schema, with their rank in the previous week."""
    return charts.weekly_chart(
        *(
            read_table(spark, data_dir, name)
            for name in ("stored_plays", "stored_artists")
        )
    )


def plays_calendar_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and listeners by weekday, hour and level, with all subtotals."""
    return charts.calendar_cube(_read_events(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners and listening time by release decade, gender and level."""
    table_names = ("stored_plays", "stored_songs", "stored_users")
    return charts.release_decades(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three artists with the most listeners in each location."""
    return charts.local_favourites(_read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time range, event counts, listening time, and entry and exit pages."""
    return sessions.summarise_sessions(_read_events(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track-to-track transition probabilities within sessions, for next-song recommendations."""
    return sessions.track_transitions(_read_events(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each track is skipped before its midpoint."""
    return sessions.skip_rates(_read_events(spark, data_dir))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank over the track transition graph."""
    return sessions.track_pagerank(_read_events(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play count, distinct tracks, top artist and longest daily streak."""
    return audience.listening_profiles(_read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-day, 7-day and 28-day active listener counts for each day."""
    return audience.active_users(_read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for each cohort of first-time listeners."""
    return audience.cohort_retention(_read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each free listener's funnel progress: upgrade page view, upgrade submission and first paid play."""
    return audience.funnel(_read_events(spark, data_dir), audience.UPGRADE_STEPS)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent plays in each hour, for capacity planning."""
    return concurrency.hourly_peak_concurrency(_read_events(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with concurrent sessions, which may indicate account sharing."""
    return concurrency.find_overlapping_sessions(_read_events(spark, data_dir))


def songs_heard_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track, return the five tracks that most often co-occur with it in a session."""
    return related.find_cooccurring_tracks(_read_events(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist pairs and triples that frequently co-occur in a session."""
    return related.find_frequent_artist_sets(_read_events(spark, data_dir))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist pairs with similar listener sets, using an exact Jaccard similarity join."""
    return related.find_similar_artists(_read_events(spark, data_dir), exact=True)


def approx_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearly all artist pairs with similar listener sets, using MinHash candidates verified exactly."""
    return related.find_similar_artists(_read_events(spark, data_dir))


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match played tracks to the catalog, allowing formatting differences, one typo and small length differences."""
    return identity.fuzzy_match_tracks(
        _read_events(spark, data_dir), read_table(spark, data_dir, "song_catalog")
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs that are transitively linked by shared names and likely refer to the same artist."""
    return identity.group_artist_ids(read_table(spark, data_dir, "song_catalog"))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's weekly distinct listeners by merging persisted daily HyperLogLog sketches."""
    daily_sketches = sketches.daily_listener_sketches(_read_events(spark, data_dir))
    return sketches.weekly_listeners(
        scratch_table(spark, sketches.LISTENER_SKETCHES, daily_sketches).read()
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of played track lengths."""
    return sketches.length_quantiles(_read_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter tracks by share of all plays, using a bounded-size sketch."""
    return sketches.find_heavy_hitter_tracks(_read_events(spark, data_dir))
