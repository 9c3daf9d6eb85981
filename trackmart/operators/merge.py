"""Deterministic deduplication and upserts by key.

Each function takes the columns that define arrival order. All are implemented as aggregations, so every task reduces
its rows to one per key before the shuffle, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, min_by, struct


def collapse_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, taking the `latest` columns from the last row and all others from the first.

    Null values are not skipped.
    """
    earliest = [name for name in df.columns if name not in keys and name not in latest]
    agg_specs = [
        (agg_fn, names)
        for agg_fn, names in ((min_by, earliest), (max_by, latest))
        if names
    ]
    if not agg_specs:
        return df.distinct()
    if len(order) == 1:
        # Aggregating columns separately allows hash aggregation for numeric columns and pruning of unused ones.
        aggs = [
            agg_fn(name, order[0]).alias(name)
            for agg_fn, names in agg_specs
            for name in names
        ]
        return df.groupBy(*keys).agg(*aggs).select(*df.columns)
    aggs = {
        f"_{agg_fn.__name__}": agg_fn(struct(*names), struct(*order))
        for agg_fn, names in agg_specs
    }
    aggregated = df.groupBy(*keys).agg(
        *(value.alias(alias) for alias, value in aggs.items())
    )
    return aggregated.select(*keys, *(f"{alias}.*" for alias in aggs)).select(
        *df.columns
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row."""
    return collapse_by_key(df, keys, order, latest=())


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row."""
    return collapse_by_key(
        df, keys, order, latest=[name for name in df.columns if name not in keys]
    )


def new_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first `source` row of each key that is not in `target`."""
    return first_per_key(source, keys, order).join(
        target.select(*keys), list(keys), "left_anti"
    )


def apply_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Return `target` with the `source` rows upserted in order.

    For existing keys, only the `update` columns change (by default all non-key columns).
    """
    if update is None:
        update = [name for name in target.columns if name not in keys]
    invalid_cols = set(update) - (set(target.columns) - set(keys))
    if invalid_cols:
        raise ValueError(
            f"cannot update {sorted(invalid_cols)}: not among the table's columns outside the key"
        )
    incoming = source.select(
        *target.columns, struct(*order).alias("_arrival"), lit(1).alias("_source")
    )
    combined = incoming.unionByName(
        target.withColumn("_source", lit(0)), allowMissingColumns=True
    )
    return collapse_by_key(
        combined, keys, ["_source", "_arrival"], [*update, "_source", "_arrival"]
    ).select(*target.columns)
