"""Bot detection with a classifier trained on account review verdicts.

A bot may run only some of an account's sessions, at the volume of a heavy listener, so totals are weak predictors.
The features instead describe an account's most suspicious session and how the account differs from others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trackmart.functions.numbers import floor_to_multiple
from trackmart.operators.joins import lookup_join
from trackmart.operators.ordering import with_next_row
from trackmart.star.events import SESSION, TRACK_KEY, get_latest_session_items, plays
from trackmart.storage import materialize

SIGNALS = ("looping", "narrow", "brief", "repeats", "places_at_once", "inflation")

_TRAINING_TASKS = 8
# Added to the play count in each share's denominator, so that a few plays cannot produce a high share.
_SMOOTHING_PLAYS = 10
# Plays within one window count as concurrent, since a person cannot change location that quickly.
_CONCURRENCY_WINDOW_MS = 600_000
# A play earns royalties after 30 seconds, so that is when bots skip to the next track.
_IS_SHORT_PLAY = "try_subtract(next.ts, ts) BETWEEN 30000 AND 65000 AND length > 90"


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` features for every user with at least one play.

    `looping`, `narrow` and `brief` are the maximum per-session shares of repeated tracks, repeated artists and short
    plays. `repeats` is the overall share of repeated tracks, `places_at_once` is the share of time windows with plays
    from multiple locations, and `inflation` measures how far the account's tracks exceed one play per listener.
    """
    items = materialize(
        get_latest_session_items(
            plays(events, "ts", *TRACK_KEY), "ts", *TRACK_KEY, "length", "location"
        )
    )
    by_session_track = with_next_row(items, SESSION, "item_in_session", ["ts"]).groupBy(
        *SESSION, *TRACK_KEY
    )
    per_track = materialize(
        by_session_track.agg(
            expr("count(*) AS plays"), expr(f"count_if({_IS_SHORT_PLAY}) AS brief")
        )
    )

    def smoothed_share(numerator: str, name: str) -> Column:
        return expr(f"({numerator}) / (sum(plays) + {_SMOOTHING_PLAYS}) AS {name}")

    session_shares = per_track.groupBy(*SESSION).agg(
        smoothed_share("sum(plays) - count(*)", "looping"),
        smoothed_share("sum(plays) - count(DISTINCT artist)", "narrow"),
        smoothed_share("sum(brief)", "brief"),
    )
    session_features = session_shares.groupBy("user_id").agg(
        *(F.max(name).alias(name) for name in SIGNALS[:3])
    )

    user_track_plays = per_track.groupBy("user_id", *TRACK_KEY).agg(
        expr("sum(plays) AS plays")
    )
    track_baselines = user_track_plays.groupBy(*TRACK_KEY).agg(
        expr("avg(ln(plays)) AS usual")
    )
    repeat_features = lookup_join(
        user_track_plays, track_baselines, TRACK_KEY, "inner"
    ).groupBy("user_id")
    repeat_features = repeat_features.agg(
        smoothed_share("sum(plays) - count(*)", "repeats"),
        expr("sum(usual * plays) / sum(plays) AS inflation"),
    )

    has_multiple_locations = expr("min(location) < max(location) AS apart")
    time_windows = items.groupBy(
        "user_id", floor_to_multiple(col("ts"), _CONCURRENCY_WINDOW_MS)
    ).agg(has_multiple_locations)
    location_features = time_windows.groupBy("user_id").agg(
        expr("count_if(apart) / (count(*) + 1) AS places_at_once")
    )
    return (
        session_features.join(repeat_features, "user_id")
        .join(location_features, "user_id")
        .select("user_id", *SIGNALS)
    )


def train(accounts: DataFrame, reviews: DataFrame) -> PipelineModel | None:
    """Fit a random forest on accounts whose `verdict` is human or machine. Return None if either class is missing."""
    labelled = accounts.join(
        reviews.filter("verdict IN ('human', 'machine')"), "user_id"
    )
    # Bootstrap sampling depends on row position, so fixed partitioning and order give the same model on any cluster.
    ordered = labelled.repartition(_TRAINING_TASKS, "user_id").sortWithinPartitions(
        "user_id"
    )
    examples = ordered.selectExpr(*SIGNALS, "int(verdict = 'machine') AS label")
    if examples.select("label").distinct().count() < 2:
        return None
    # A minimum leaf size prevents overfitting to mislabelled accounts. Bots lie in the far tail of a feature's
    # distribution, so the splits need finer bins than Spark's default.
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=6, maxBins=256, minInstancesPerNode=3, seed=1
    )
    return Pipeline(
        stages=[VectorAssembler(inputCols=list(SIGNALS), outputCol="features"), forest]
    ).fit(examples)


def score(accounts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add each account's `probability` of being a bot, or null if `model` is None."""
    if model is None:
        return accounts.withColumn("probability", lit(None).cast("double"))
    return model.transform(accounts).select(
        *accounts.columns, vector_to_array("probability")[1].alias("probability")
    )
