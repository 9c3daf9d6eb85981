"""Load the star schema from the staging tables. Rows missing a required value are quarantined."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trackmart.operators.loads import LoadMode, insert_ignore, load_dimension, load_fact
from trackmart.session import run_concurrently
from trackmart.sources.records import quarantine_incomplete_rows
from trackmart.star import dimensions, facts
from trackmart.star.events import plays
from trackmart.storage import Table

# Maps a dimension's key to the function that selects its columns from the catalog.
_DIMENSION_SELECTORS_BY_KEY = {
    ("song_id",): dimensions.song_columns,
    ("artist_id",): dimensions.artist_columns,
}


def append_plays(
    table: Table, events: DataFrame, catalog: DataFrame, quarantine: Table
) -> None:
    """Append plays to a fact table with hashed IDs, matching catalog durations in whole seconds."""

    def load_songplays() -> None:
        load_fact(table, facts.build_hashed_songplays(events, catalog, ["record_id"]))

    _load_with_quarantine(
        load_songplays, plays(events), facts.HASHED_FACT_REQUIRED_COLUMNS, quarantine
    )


def load_distinct(
    table: Table, catalog: DataFrame, quarantine: Table, mode: LoadMode = "replace"
) -> None:
    """Load the songs or artists dimension with the distinct rows from the catalog."""
    dim_df = dimensions.conform_keyed_rows(
        table.spec, _DIMENSION_SELECTORS_BY_KEY[table.spec.key](catalog).distinct()
    )
    _load_with_quarantine(
        lambda: load_dimension(table, dim_df, mode), catalog, table.spec.key, quarantine
    )


def insert_if_absent(table: Table, catalog: DataFrame, quarantine: Table) -> None:
    """Insert the first catalog record for each ID that is not yet in the songs or artists dimension."""
    dim_df = dimensions.conform_keyed_rows(
        table.spec, _DIMENSION_SELECTORS_BY_KEY[table.spec.key](catalog, "record_id")
    )
    _load_with_quarantine(
        lambda: insert_ignore(table, dim_df, ["record_id"]),
        catalog,
        table.spec.key,
        quarantine,
    )


def _load_with_quarantine(
    load_fn: Callable[[], None],
    df: DataFrame,
    required_cols: Sequence[str],
    quarantine: Table,
) -> None:
    run_concurrently(
        quarantine.spark,
        load_fn,
        lambda: quarantine.append(quarantine_incomplete_rows(df, required_cols)),
    )
