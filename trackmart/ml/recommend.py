"""Cluster-based track recommendations.

A cluster (the `taste` column) is a community of artists that are played consecutively. Each listener is assigned to the
cluster that best matches their tracks, and a track's score is its number of listeners in that cluster. All listeners in
a cluster share one ranking, so scanning the top of it gives the exact best unplayed tracks without scoring anyone
against the full catalog. The number of clusters is not fixed, so it grows with the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from trackmart.operators.graph import detect_communities, select_label_by_modularity
from trackmart.operators.joins import lookup_join, get_task_count
from trackmart.operators.ordering import number_rows, top_per_group
from trackmart.session import run_concurrently
from trackmart.star.events import TRACK_KEY, pair_nearby_plays, plays
from trackmart.storage import TableSpec, Warehouse, temporary_steps

# Model tables: each user's listened tracks, their cluster, and each cluster's tracks as a contiguous range of ranks.
LISTENED_TRACKS = TableSpec(
    "heard",
    {"user_id": "bigint", "artist": "string", "song": "string"},
    key=("user_id", *TRACK_KEY),
)
USER_CLUSTERS = TableSpec(
    "tastes", {"user_id": "bigint", "taste": "bigint"}, key=("user_id",)
)
CLUSTER_TRACKS = TableSpec(
    "taste_tracks",
    {
        "place": "bigint",
        "taste": "bigint",
        "artist": "string",
        "song": "string",
        "score": "double",
    },
    key=("place",),
)
RECOMMENDATIONS = TableSpec(
    "recommendations",
    {
        "user_id": "bigint",
        "position": "int",
        "artist": "string",
        "song": "string",
        "score": "double",
    },
    key=("user_id", "position"),
)

# The global popularity ranking, used as a fallback for listeners who have no cluster or have exhausted its tracks.
_GLOBAL_CLUSTER_ID = -1
# Node ids are non-negative. A hash collision would only put two artists in the same cluster.
_ARTIST_NODE = "shiftrightunsigned(xxhash64(artist), 1) AS node"
_RANKS_PER_ROW = 4096


@temporary_steps()
def train(events: DataFrame, model: Warehouse, iterations: int = 3) -> None:
    """Compute the clusters and their track rankings, and save them as tables in `model`.

    All counts are of distinct listeners, so a single account playing on repeat cannot inflate a track's score.
    """
    play_events = plays(events, "user_id", *TRACK_KEY)

    def cluster_artists() -> DataFrame:
        pairs = pair_nearby_plays(
            play_events.selectExpr("*", _ARTIST_NODE), "node", window=1
        ).filter("node != neighbour")
        edges = pairs.groupBy("node", "neighbour").agg(
            expr("count(DISTINCT user_id) AS weight")
        )
        return detect_communities(edges, iterations)

    artist_clusters, _ = run_concurrently(
        model.spark,
        cluster_artists,
        lambda: model.table(LISTENED_TRACKS).replace(
            play_events.select(*LISTENED_TRACKS.columns).distinct()
        ),
    )
    listened = model.table(LISTENED_TRACKS).read()
    cluster_votes = lookup_join(
        listened.selectExpr("user_id", _ARTIST_NODE), artist_clusters, ["node"], "inner"
    )
    user_clusters = select_label_by_modularity(
        cluster_votes.selectExpr("user_id AS node", "label", "1 AS weight")
    )
    model.table(USER_CLUSTERS).replace(user_clusters.toDF(*USER_CLUSTERS.columns))

    # Popularity is below 1, so it only breaks ties, and fallback tracks always rank below a cluster's own tracks.
    popularity = listened.groupBy(*TRACK_KEY).agg(
        expr("1 - 1 / count(*) AS popularity")
    )
    cluster_counts = (
        lookup_join(listened, model.table(USER_CLUSTERS).read(), ["user_id"], "inner")
        .groupBy("taste", *TRACK_KEY)
        .count()
    )
    scored = lookup_join(cluster_counts, popularity, TRACK_KEY, "inner").selectExpr(
        "taste", *TRACK_KEY, "count + popularity AS score"
    )
    all_scores = scored.union(
        popularity.selectExpr(str(_GLOBAL_CLUSTER_ID), *TRACK_KEY, "popularity")
    )
    model.table(CLUSTER_TRACKS).replace(
        number_rows(all_scores, ["taste", desc("score"), *TRACK_KEY], "place")
    )


def recommend(model: Warehouse, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-scoring unplayed tracks for each listener in the saved model."""
    listened, user_clusters, ranking = (
        model.table(spec).read()
        for spec in (LISTENED_TRACKS, USER_CLUSTERS, CLUSTER_TRACKS)
    )
    rank_ranges = ranking.groupBy("taste").agg(
        expr("min(place) AS first"), expr("max(place) AS last")
    )
    # The top `depth` ranks contain enough unplayed tracks, wherever the user's listened tracks fall in the ranking.
    users = (
        listened.groupBy("user_id")
        .agg((count("*") + top_n).alias("depth"))
        .join(user_clusters, "user_id", "left")
    )
    clusters_to_scan = f"if(last - first + 1 >= depth, array(taste), array(taste, {_GLOBAL_CLUSTER_ID}))"
    user_scans = lookup_join(users, rank_ranges, ["taste"]).selectExpr(
        "user_id", "depth", f"explode({clusters_to_scan}) AS taste"
    )
    candidate_ranks = (
        lookup_join(user_scans, rank_ranges, ["taste"], "inner")
        .selectExpr("user_id", "first", "least(last, first + depth - 1) AS last")
        .selectExpr(
            "user_id",
            "last",
            f"explode(sequence(first, last, {_RANKS_PER_ROW}L)) AS start",
        )
        .repartition(get_task_count(listened), "user_id", "start")
        .selectExpr(
            "user_id",
            f"explode(sequence(start, least(last, start + {_RANKS_PER_ROW - 1}))) AS place",
        )
    )
    # Hint a sort-merge join: Spark estimates the exploded ranks at one row per user and might broadcast them.
    ranked_tracks = lookup_join(
        candidate_ranks, ranking.hint("merge"), ["place"], "inner"
    )
    unplayed = ranked_tracks.join(listened, list(LISTENED_TRACKS.key), "left_anti")
    candidates = unplayed.groupBy(*LISTENED_TRACKS.key).agg(
        F.max("score").alias("score")
    )
    return top_per_group(
        candidates, ["user_id"], [desc("score"), *TRACK_KEY], top_n
    ).select(*RECOMMENDATIONS.columns)
