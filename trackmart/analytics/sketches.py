"""Approximate aggregations using bounded-size sketches, for cases where exact counts would shuffle the whole log."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
)

from trackmart.functions.times import utc_date, week_start
from trackmart.star.events import TRACK_KEY, plays
from trackmart.storage import TableSpec

LISTENER_SKETCHES = TableSpec(
    "listener_sketches",
    {"play_date": "date", "artist": "string", "plays": "bigint", "listeners": "binary"},
    key=("play_date", "artist"),
)


def daily_listener_sketches(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of listeners per artist and day (at 14 bits: up to 16 KB, about 0.8% error)."""
    grouped = plays(events, "artist", "user_id", "ts").groupBy(
        utc_date(col("ts")).alias("play_date"), "artist"
    )
    return grouped.agg(
        count("*").alias("plays"),
        hll_sketch_agg("user_id", precision_bits).alias("listeners"),
    )


def weekly_listeners(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly play counts and estimated distinct listeners per artist."""
    return sketches.groupBy(
        week_start(col("play_date")).alias("week_start"), "artist"
    ).agg(
        expr("sum(plays) AS plays"),
        expr("hll_sketch_estimate(hll_union_agg(listeners)) AS listeners"),
    )


def length_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate percentiles of played track length per `log_date`. Values are observed, not interpolated."""
    quantiles = percentile_approx(
        "length", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    per_day = (
        plays(events, "length")
        .groupBy("log_date")
        .agg(count("*").alias("plays"), quantiles.alias("lengths"))
    )
    exploded = per_day.selectExpr(
        "log_date", "plays", "posexplode(lengths) AS (index, length)"
    )
    return exploded.select(
        "log_date",
        lit(list(percentiles))[col("index")].alias("percent"),
        "plays",
        "length",
    )


def find_heavy_hitter_tracks(
    events: DataFrame, min_share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Return every track with at least `min_share` of all plays and none below `min_share - error`.

    Uses a single frequent-items sketch, sized so that its count error is less than half of `error`. A threshold
    midway between the two shares therefore satisfies both guarantees.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must lie between 0 and the share")
    top_k = math.ceil(1 / (min_share - error))
    max_tracked = math.ceil(8 / error)
    # The sketch takes one string per item, so prefix the artist's length to make the composite key splittable.
    track_key_expr = "concat(length(artist), ':', artist, song)"
    summary = plays(events, *TRACK_KEY).selectExpr(
        f"approx_top_k({track_key_expr}, {top_k}, {max(top_k, max_tracked)}) AS top",
        "count(*) AS total_plays",
    )
    return (
        summary.selectExpr("inline(top)", "total_plays")
        .filter(f"count >= {min_share - error / 2}D * total_plays")
        .selectExpr(
            "*",
            "int(substring_index(item, ':', 1)) AS cut",
            "substr(item, instr(item, ':') + 1) AS track",
        )
        .selectExpr(
            "left(track, cut) AS artist",
            "substr(track, cut + 1) AS song",
            "count AS plays",
            "total_plays",
        )
    )
