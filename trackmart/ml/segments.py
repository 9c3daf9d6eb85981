"""Listener segmentation by time-of-day listening patterns."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, col, expr, lit, struct

from trackmart.functions.times import DAY_MS
from trackmart.session import create_literal_df, run_concurrently
from trackmart.star.events import plays
from trackmart.storage import Table, TableSpec

# Six-hour periods of the UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
SEGMENT_CENTROIDS = TableSpec(
    "segment_centres", {"segment": "int", **dict.fromkeys(DAY_PARTS, "double")}
)


def compute_day_part_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each user's plays in each part of the day."""
    part_index = f"pmod(ts, {DAY_MS}) DIV {DAY_MS // len(DAY_PARTS)}"
    shares = (
        expr(f"count_if({part_index} = {index}) / count(*) AS {name}")
        for index, name in enumerate(DAY_PARTS)
    )
    return plays(events, "user_id", "ts").groupBy("user_id").agg(*shares)


def fit_centroids(
    shares: DataFrame, centroids_table: Table, num_segments: int = 4, num_runs: int = 3
) -> None:
    """Cluster users with k-means and write the centroids, keeping the best of several runs to avoid local optima."""
    centroids = []
    if not shares.isEmpty():
        vectors = shares.select(array_to_vector(array(*DAY_PARTS)).alias("features"))
        # The block solver fails when there are fewer distinct feature vectors than segments.
        kmeans = partial(KMeans, k=num_segments, maxIter=40, tol=1e-3, solver="row")
        fit_tasks = (
            partial(kmeans(seed=seed).fit, vectors) for seed in range(num_runs)
        )
        best_model = min(
            run_concurrently(shares.sparkSession, *fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = sorted(
            (centroid.tolist() for centroid in best_model.clusterCenters()),
            reverse=True,
        )
    rows = [(segment, *centroid) for segment, centroid in enumerate(centroids)]
    centroids_table.replace(
        create_literal_df(shares.sparkSession, rows, centroids_table.spec.columns)
    )


def assign_segments(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each user to the `segment` with the nearest centroid."""
    candidates = []
    for centroid in centroids.collect():
        distance = sum((col(part) - centroid[part]) ** 2 for part in DAY_PARTS)
        candidates.append(
            struct(distance.alias("distance"), lit(centroid.segment).alias("segment"))
        )
    return shares.withColumn(
        "segment", array_min(array(*candidates))["segment"] if candidates else lit(0)
    )
