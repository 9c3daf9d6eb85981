"""Audits of play-to-catalog match rates, referential integrity and dimension consistency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct

from trackmart.functions.numbers import truncate_toward_zero
from trackmart.functions.sql_text import sql_literal
from trackmart.functions.text import fold
from trackmart.operators.filters import filter_complete_rows
from trackmart.operators.joins import lookup_join
from trackmart.operators.merge import last_per_key
from trackmart.star.events import TRACK_KEY, plays
from trackmart.star.facts import STORED_DECIMALS
from trackmart.storage import TableSpec

_MATCH_COLUMNS = (*TRACK_KEY, "length")


def _select_match_columns(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr(
        "artist_name AS artist", "title AS song", "duration AS length"
    )


def _explode_by_rule(**durations: Column) -> Column:
    return inline(
        array(
            *(
                struct(lit(rule).alias("rule"), col.alias("seconds"))
                for rule, col in durations.items()
            )
        )
    )


def compare_match_rules(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count total, matched and ambiguous plays, and the resulting fact rows, per delivery date and duration rule.

    Both sides are aggregated before the join, so the fan-out is measured without being materialized.
    """
    length = F.col("length")
    catalog_durations = _explode_by_rule(
        exact=length,
        stored_4=F.round(length, STORED_DECIMALS),
        whole_second=truncate_toward_zero(length),
    )
    play_durations = _explode_by_rule(
        exact=length, stored_4=length, whole_second=truncate_toward_zero(length)
    )
    join_key = [*TRACK_KEY, "rule", "seconds"]
    catalog_counts = (
        _select_match_columns(catalog)
        .select(*TRACK_KEY, catalog_durations)
        .groupBy(*join_key)
        .agg(expr("count(*) AS matches"))
    )
    play_counts = (
        plays(events)
        .groupBy("log_date", *_MATCH_COLUMNS)
        .count()
        .select("log_date", *TRACK_KEY, "count", play_durations)
    )
    return (
        lookup_join(play_counts, catalog_counts, join_key)
        .groupBy("log_date", "rule")
        .agg(
            expr("sum(count) AS plays"),
            expr("sum(if(matches >= 1, count, 0)) AS matched"),
            expr("sum(if(matches >= 2, count, 0)) AS ambiguous"),
            expr("sum(count * coalesce(matches, 1)) AS joined_rows"),
        )
    )


def find_unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays without an exact catalog match, with a `reason` based on the closest partial match."""
    tracks_df = _select_match_columns(catalog)
    plays_df = plays(events).select("arrival_id", *_MATCH_COLUMNS)
    unmatched_df = lookup_join(
        plays_df, tracks_df.distinct(), _MATCH_COLUMNS, "left_anti"
    )

    normalized_columns = {
        "folded_artist": fold(F.col("artist")),
        "folded_song": fold(F.col("song")),
    }
    keys_by_reason = {
        "length_differs": TRACK_KEY,
        "spelling_differs": tuple(normalized_columns),
        "title_unknown": ("folded_artist",),
    }
    unmatched_df = unmatched_df.withColumns(normalized_columns)
    tracks_df = tracks_df.withColumns(normalized_columns)
    for reason, join_key in keys_by_reason.items():
        unmatched_df = lookup_join(
            unmatched_df,
            tracks_df.select(*join_key).distinct().withColumn(reason, lit(reason)),
            join_key,
        )
    reason = f"""CASE WHEN artist IS NULL OR song IS NULL OR length IS NULL THEN 'incomplete'
        ELSE coalesce({', '.join(keys_by_reason)}, 'artist_unknown') END AS reason"""
    return unmatched_df.selectExpr(*plays_df.columns, reason)


def find_key_conflicts(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return each key and column with conflicting values, and the number of rows a first-write-wins load overrides.

    Null counts as a distinct value.
    """
    types = dict(df.dtypes)
    # Adding zero normalizes -0.0 to 0.0, the only two equal doubles with different string representations.
    string_casts = [
        f"string({name}{' + 0' if types[name] == 'double' else ''}) AS {name}"
        for name in columns
    ]
    values_df = filter_complete_rows(df, [key]).selectExpr(
        f"{key} AS entity_id", order_by, *string_casts
    )
    value_counts = (
        values_df.unpivot(
            ["entity_id", order_by], list(columns), "column_name", "value"
        )
        .groupBy("entity_id", "column_name", "value")
        .agg(expr("count(*) AS rows"), F.min(order_by).alias("arrived"))
    )
    column_stats = value_counts.groupBy("entity_id", "column_name").agg(
        expr("count(*) AS variants"),
        expr("sum(rows) AS records"),
        expr("sum(rows) - min_by(rows, arrived) AS overruled"),
    )
    return column_stats.filter("variants >= 2")


def find_orphan_keys(
    relationship: str, child_df: DataFrame, dimension_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the foreign key values missing from the dimension, each with the number of referencing rows."""
    key_counts = (
        filter_complete_rows(child_df, [foreign_key]).groupBy(foreign_key).count()
    )
    return key_counts.join(
        dimension_df.select(foreign_key), foreign_key, "left_anti"
    ).selectExpr(
        f"{sql_literal(relationship)} AS link",
        f"string({foreign_key}) AS missing_key",
        "count AS referring_rows",
    )


def find_stale_values(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec, order_by: str
) -> DataFrame:
    """Return each stored value that differs from the latest source row for its key, with both values as strings."""
    (key,) = spec.key
    columns = [name for name in spec.columns if name != key]
    latest_df = last_per_key(
        source_df.select(*spec.columns, order_by), spec.key, [order_by]
    )
    stack_args = ", ".join(
        f"{sql_literal(name)}, string(stored.{name}), string(latest.{name})"
        for name in columns
    )
    return (
        target_df.alias("stored")
        .join(latest_df.alias("latest"), key)
        .selectExpr(
            f"{sql_literal(spec.name)} AS table_name",
            f"string({key}) AS key",
            f"stack({len(columns)}, {stack_args}) AS (column_name, stored_value, latest_value)",
        )
        .filter("stored_value IS DISTINCT FROM latest_value")
    )
