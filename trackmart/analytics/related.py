"""Related tracks and artists, based on session co-occurrence and listener overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackmart.operators.baskets import find_frequent_itemsets, top_cooccurring_items
from trackmart.operators.minhash import likely_similar_sets
from trackmart.operators.similarity import similar_sets
from trackmart.star.events import SESSION, TRACK_KEY, plays


def find_cooccurring_tracks(
    events: DataFrame, top_n: int = 5, min_sessions: int = 2
) -> DataFrame:
    """For each track, return the `top_n` tracks that co-occur with it in the most sessions."""
    return top_cooccurring_items(
        plays(events, *SESSION, *TRACK_KEY), SESSION, TRACK_KEY, top_n, min_sessions
    ).selectExpr(
        *TRACK_KEY,
        "position",
        "other_artist",
        "other_song",
        "shared AS shared_sessions",
        "shared / sqrt(double(support) * other_support) AS cosine",
    )


def find_frequent_artist_sets(
    events: DataFrame, min_sessions: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Return the artist pairs and triples that meet the minimum session count and support."""
    itemsets = find_frequent_itemsets(
        plays(events, *SESSION, "artist"), SESSION, "artist", min_sessions, min_support
    )
    return itemsets.withColumnRenamed("shared", "sessions")


def find_similar_artists(
    events: DataFrame,
    threshold: float = 0.25,
    min_listeners: int = 5,
    exact: bool = False,
) -> DataFrame:
    """Return artist pairs whose listener sets have a Jaccard similarity of at least `threshold`.

    The default MinHash search misses about 1% of the pairs at the threshold. The `exact` search misses none but pairs
    up most of each listener's artists, so it is best used on a subset of the log or to audit the approximate results.
    """
    similarity_join = similar_sets if exact else likely_similar_sets
    pairs = similarity_join(
        plays(events, "user_id", "artist"),
        "artist",
        "user_id",
        threshold,
        min_listeners,
    )
    return pairs.withColumnRenamed("shared", "shared_listeners")
