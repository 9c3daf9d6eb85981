"""Entity resolution for songs and artists across different spellings and IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, explode, expr, rint

from trackmart.functions.text import normalize_nfc, fold
from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.graph import connected_components
from trackmart.operators.joins import lookup_join
from trackmart.operators.spelling import match_within_one_edit
from trackmart.session import run_concurrently
from trackmart.star.events import TRACK_KEY, plays
from trackmart.storage import materialize


def fuzzy_match_tracks(
    events: DataFrame, catalog: DataFrame, tolerance_seconds: float = 2
) -> DataFrame:
    """Return the best catalog match for each distinct played track and length, or null if there is none.

    After normalizing case, whitespace and Unicode form, a candidate must have the same artist name, a title within
    edit distance 1 and a duration within the tolerance. Candidates are ranked by edit distance, then by song ID.
    """
    tracks = (
        plays(events, *TRACK_KEY, "length")
        .select(*TRACK_KEY, "length")
        .distinct()
        .withColumns(_normalized_match_keys("artist", "song"))
    )
    records = filter_complete_rows(
        catalog, ["song_id", "artist_name", "title", "duration"]
    )
    records = records.select("song_id", "artist_name", "title", "duration").withColumns(
        _normalized_match_keys("artist_name", "title")
    )
    tracks, records = run_concurrently(
        events.sparkSession,
        lambda: materialize(tracks),
        lambda: materialize(_prune_candidates(records, tolerance_seconds)),
    )

    probe_buckets = explode(
        array(
            *(
                _duration_bucket("length", tolerance_seconds) + offset
                for offset in (-1, 0, 1)
            )
        )
    )
    title_matches = match_within_one_edit(tracks, records, "name", "title")
    probes = lookup_join(tracks, title_matches, ["name", "title"]).withColumn(
        "slot", probe_buckets
    )
    candidates = lookup_join(
        probes,
        records.withColumnRenamed("title", "known_title"),
        ["name", "known_title", "slot"],
    )
    # Round so that floating-point error cannot let a difference of exactly the tolerance pass the strict comparison.
    within_tolerance = f"round(abs(duration - length), 9) < {tolerance_seconds}"
    return (
        candidates.groupBy(*TRACK_KEY, "length")
        .agg(
            expr(
                f"min(struct(distance, song_id)) FILTER (WHERE {within_tolerance}) AS best"
            )
        )
        .selectExpr(
            *TRACK_KEY, "length", "best.song_id", "best.distance AS title_distance"
        )
    )


def _normalized_match_keys(name_col: str, title_col: str) -> dict[str, Column]:
    return {
        "name": fold(normalize_nfc(col(name_col))),
        "title": fold(normalize_nfc(col(title_col))),
    }


def _duration_bucket(column: str, width: float) -> Column:
    return rint(col(column) / width)


def _prune_candidates(records: DataFrame, tolerance_seconds: float) -> DataFrame:
    """Drop records that can never be the best match, to limit join fan-out for titles with many versions and lengths.

    The bucket width equals the tolerance, so the range around a played length always includes a boundary of every
    bucket it overlaps. A record can only be the best match if it has the smallest song ID between its duration and one
    of its bucket's boundaries.
    """
    per_duration = records.groupBy("name", "title", "duration").agg(
        F.min("song_id").alias("song_id")
    )
    bucketed = per_duration.withColumn(
        "slot", _duration_bucket("duration", tolerance_seconds)
    )
    window = Window.partitionBy("name", "title", "slot")
    prefix_min, suffix_min = (
        F.min("song_id").over(window.orderBy(order("duration")))
        for order in (asc, desc)
    )
    return (
        bucketed.withColumn("wins", col("song_id").isin(prefix_min, suffix_min))
        .filter("wins")
        .drop("wins")
    )


def group_artist_ids(catalog: DataFrame) -> DataFrame:
    """Group artist IDs into connected components, linking IDs that share a normalized name."""
    artists = catalog.filter("artist_id IS NOT NULL")
    names = (
        artists.select("artist_id", fold(col("artist_name")).alias("name"))
        .filter("name != ''")
        .distinct()
    )
    # Linking each ID to the smallest ID with the same name yields the same components as linking all pairs.
    min_ids = names.groupBy("name").agg(F.min("artist_id").alias("b"))
    edges = lookup_join(names, min_ids, ["name"], "inner").selectExpr(
        "artist_id AS a", "b"
    )
    components = connected_components(
        artists.selectExpr("artist_id AS node").distinct(), edges
    )
    return components.selectExpr(
        "node AS artist_id", "component AS group_id", "size AS group_size"
    )
