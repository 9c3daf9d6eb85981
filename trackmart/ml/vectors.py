"""Track embeddings for similar-song search and radio.

Tracks that co-occur with the same other tracks get similar vectors. They are trained by factorising the co-occurrence
matrix with implicit ALS, which keeps its factors distributed; Word2Vec would hold the whole catalog on one machine.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, desc, expr, lit, zip_with

from trackmart.operators.joins import lookup_join
from trackmart.operators.ordering import number_rows
from trackmart.star.events import TRACK_KEY, pair_nearby_plays, plays
from trackmart.storage import TableSpec, materialize_measured

TRACK_VECTORS = TableSpec(
    "track_vectors",
    {"artist": "string", "song": "string", "plays": "bigint", "vector": "array<float>"},
    key=TRACK_KEY,
)
_PAIRS_PER_BLOCK = 5_000_000


def train_track_vectors(
    events: DataFrame,
    vector_size: int = 16,
    window: int = 2,
    iterations: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Train a unit `vector` for every played track, using plays at most `window` items apart in the same session.

    A track's artist is added as an extra context, so even a track with no co-occurrences gets an embedding.
    """
    play_events = plays(events, *TRACK_KEY)
    tracks = number_rows(
        play_events.groupBy(*TRACK_KEY).agg(F.count("*").alias("plays")),
        TRACK_KEY,
        "id",
        first=0,
    )
    track_pairs = pair_nearby_plays(
        lookup_join(play_events, tracks, TRACK_KEY, "inner"), "id", window
    )
    track_pairs = track_pairs.selectExpr(
        "id", "neighbour AS context", "1 / distance AS weight"
    )
    artist_pairs = tracks.selectExpr(
        "id", f"-1 - pmod(xxhash64(artist), {1 << 30}) AS context", "1D AS weight"
    )
    pairs = (
        track_pairs.union(artist_pairs)
        .groupBy("id", "context")
        .agg(expr("float(log1p(sum(weight))) AS strength"))
    )
    pairs, metrics = materialize_measured(pairs, count=F.count("*"))
    if not metrics["count"]:
        return tracks.selectExpr(
            *TRACK_KEY, "plays", "CAST(NULL AS array<float>) AS vector"
        )

    num_blocks = max(
        events.sparkSession.sparkContext.defaultParallelism,
        metrics["count"] // _PAIRS_PER_BLOCK,
    )
    als = ALS(
        userCol="id",
        itemCol="context",
        ratingCol="strength",
        implicitPrefs=True,
        alpha=10,
        regParam=0.05,
        rank=vector_size,
        maxIter=iterations,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    )
    norm = expr("sqrt(aggregate(features, 0D, (sum, x) -> sum + x * x))")
    factors = als.fit(pairs).userFactors.withColumn("norm", norm)
    return tracks.join(factors, "id").selectExpr(
        *TRACK_KEY,
        "plays",
        "transform(features, x -> float(coalesce(try_divide(x, norm), 0))) AS vector",
    )


def find_similar_tracks(
    vectors: DataFrame, artist: str, song: str, count: int = 10
) -> DataFrame:
    """Return the `count` nearest neighbours of the given track, with their cosine `similarity`."""
    is_seed = (col("artist") == artist) & (col("song") == song)
    seed = vectors.filter(is_seed).select("vector").first()
    if seed is None:
        raise KeyError(f"no vector for {song!r} by {artist!r}")
    products = zip_with("vector", lit(seed.vector), lambda x, y: x * y)
    similarity = aggregate(products, lit(0.0), lambda acc, x: acc + x).alias(
        "similarity"
    )
    return (
        vectors.filter(~is_seed)
        .select(*TRACK_KEY, similarity)
        .orderBy(desc("similarity"), *TRACK_KEY)
        .limit(count)
    )
