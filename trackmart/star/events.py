"""Shared filters and transformations for the activity log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.merge import last_per_key

PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"
IS_PLAY = f"page = '{PLAY_PAGE}'"

TRACK_KEY = ("artist", "song")
# Session IDs are reused, even across users, so the session key needs both columns.
SESSION = ("user_id", "session_id")
SESSION_ITEM_KEY = (*SESSION, "item_in_session")


def plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the play events that have no nulls in `required_cols`."""
    return filter_complete_rows(events.filter(IS_PLAY), required_cols)


def get_latest_session_items(events: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the last-arriving event per session item, dropping duplicate and superseded events."""
    items = filter_complete_rows(events, SESSION_ITEM_KEY).select(
        *SESSION_ITEM_KEY, "arrival_id", *columns
    )
    return last_per_key(items, SESSION_ITEM_KEY, ["arrival_id"]).drop("arrival_id")


def pair_nearby_plays(plays_df: DataFrame, column: str, window: int) -> DataFrame:
    """Pair each play's `column` with that of every play at most `window` items before or after it in the session.

    Returns `user_id`, the column, its `neighbour` and their `distance`. Uses an equi-join on item number, so the
    cost per play does not depend on session length.
    """
    items = get_latest_session_items(plays_df, column)
    shifted_items = items.selectExpr(
        "*", f"explode(sequence(1, {window})) AS distance"
    ).selectExpr(
        *SESSION,
        "try_add(item_in_session, distance) AS item_in_session",
        f"{column} AS earlier",
        "distance",
    )
    symmetric_pairs = (
        f"stack(2, {column}, earlier, earlier, {column}) AS ({column}, neighbour)"
    )
    return shifted_items.join(items, list(SESSION_ITEM_KEY)).selectExpr(
        "user_id", symmetric_pairs, "distance"
    )


def split_into_loads(events: DataFrame, split_dates: Sequence[str]) -> list[DataFrame]:
    """Split events into consecutive loads by `log_date`. Each ISO date in `split_dates` starts a new load."""
    lower_bounds = [
        "true",
        *(f"log_date >= DATE '{split_date}'" for split_date in split_dates),
    ]
    upper_bounds = [
        *(f"log_date < DATE '{split_date}'" for split_date in split_dates),
        "true",
    ]
    return [
        events.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_bounds, upper_bounds)
    ]
