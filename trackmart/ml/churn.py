"""Churn prediction with logistic regression on each listener's recent activity."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trackmart.functions.times import DAY_MS, epoch_ms
from trackmart.session import create_literal_df
from trackmart.star.events import IS_PLAY
from trackmart.storage import Table, TableSpec

_log = logging.getLogger(__name__)

EVALUATIONS = TableSpec(
    "churn_evaluations", {"cutoff": "date", "held_out_auc": "double"}
)

# Each feature aggregates a user's daily activity before the cutoff. `age` counts days back from the cutoff, from 0.
FEATURES = {
    "days_since_play": "log1p(min(if(plays > 0, age, NULL)))",
    "days_since_first_seen": "log1p(max(age))",
    "active_days": "log1p(count_if(plays > 0))",
    "active_days_last_week": "log1p(count_if(plays > 0 AND age < 7))",
    "active_days_last_fortnight": "log1p(count_if(plays > 0 AND age < 14))",
    "plays": "log1p(sum(plays))",
    "paid_share": "try_divide(sum(paid_plays), sum(plays))",
    "error_share": "sum(errors) / (sum(events) + 10)",
    "downgrade_share": "sum(downgrades) / (sum(events) + 10)",
}


def build_user_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Build `features` for each user with at least one play, using only events before the cutoff."""
    history = events.filter(f"user_id IS NOT NULL AND ts < {epoch_ms(cutoff)}")
    daily_stats = history.groupBy(
        "user_id", expr(f"({epoch_ms(cutoff)} - 1 - ts) DIV {DAY_MS} AS age")
    ).agg(
        expr("count(*) AS events"),
        expr(f"count_if({IS_PLAY}) AS plays"),
        expr(f"count_if({IS_PLAY} AND level = 'paid') AS paid_plays"),
        expr("count_if(page = 'Error') AS errors"),
        expr("count_if(page IN ('Downgrade', 'Submit Downgrade')) AS downgrades"),
    )
    features = expr(f"array({', '.join(FEATURES.values())}) AS features")
    return (
        daily_stats.groupBy("user_id")
        .agg(features, expr("sum(plays) AS plays"))
        .filter("plays > 0")
        .drop("plays")
    )


def label_users(
    users: DataFrame,
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 14,
    hold_out_every: int = 5,
) -> DataFrame:
    """Add `churned` (no plays within `horizon_days` from the cutoff) and `held_out` (excluded from training)."""
    horizon_end = cutoff + timedelta(days=horizon_days)
    horizon_plays = events.filter(
        f"{IS_PLAY} AND ts >= {epoch_ms(cutoff)} AND ts < {epoch_ms(horizon_end)}"
    )
    labelled = users.join(
        horizon_plays.selectExpr("user_id", "false AS churned").distinct(),
        "user_id",
        "left",
    )
    return labelled.fillna({"churned": True}).withColumn(
        "held_out", col("user_id") % hold_out_every == 0
    )


def train(labelled: DataFrame, model_folder: str) -> None:
    """Fit the model on the users who are not held out, and save it to a new folder."""
    examples = labelled.filter("NOT held_out").selectExpr(
        "features", "double(churned) AS label", "1D AS weight"
    )
    # One low-weight example per class acts as a prior and keeps the fit defined if either or both classes are missing.
    prior = [([0.0] * len(FEATURES), label, 0.01) for label in (0.0, 1.0)]
    examples = examples.union(
        create_literal_df(labelled.sparkSession, prior, dict(examples.dtypes))
    )
    regression = LogisticRegression(
        regParam=0.01, maxIter=30, tol=1e-4, weightCol="weight"
    )
    regression.fit(_vectorize_features(examples)).save(model_folder)


def score(users: DataFrame, model_folder: str) -> DataFrame:
    """Replace `features` with the churn `probability` predicted by the saved model."""
    scored = LogisticRegressionModel.load(model_folder).transform(
        _vectorize_features(users)
    )
    passthrough_columns = [name for name in users.columns if name != "features"]
    return scored.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("probability")
    )


def held_out_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC on the held-out users, or None unless both classes are present among them."""
    held_out = scored.filter("held_out").selectExpr(
        "probability", "double(churned) AS label"
    )
    if held_out.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(held_out)


def record_evaluation(scored: DataFrame, cutoff: date, evaluations: Table) -> None:
    """Log the held-out AUC and append it to an `EVALUATIONS` table."""
    auc = held_out_auc(scored)
    _log.info("the churn model for %s has a held-out AUC of %s", cutoff, auc)
    evaluations.append(
        create_literal_df(evaluations.spark, [(cutoff, auc)], EVALUATIONS.columns)
    )


def _vectorize_features(users: DataFrame) -> DataFrame:
    return users.withColumn("features", array_to_vector("features"))
