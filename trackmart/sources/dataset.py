"""Data directory layout: the Parquet tables read by the predefined queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trackmart import schemas
from trackmart.storage import TableSpec

ACTIVITY_LOG = TableSpec(
    "activity_log",
    {"arrival_id": "bigint", "log_date": "date", **schemas.EVENT_COLUMNS},
)
SONG_CATALOG = TableSpec(
    "song_catalog", {"record_id": "bigint", **schemas.CATALOG_COLUMNS}
)

TYPED_TABLES = {
    "activity_log": ACTIVITY_LOG,
    "song_catalog": SONG_CATALOG,
    "stored_plays": schemas.HASHED_SONGPLAYS,
    "stored_users": schemas.USERS,
    "stored_songs": schemas.SONGS,
    "stored_artists": schemas.ARTISTS,
}
# Delivered separately: events for accounts under audit, and their review verdicts.
AUDIT_TABLES = {
    "audit_log": replace(ACTIVITY_LOG, name="audit_log"),
    "account_reviews": TableSpec(
        "account_reviews", {"user_id": "bigint", "verdict": "string"}
    ),
}
# Raw files archived as Parquet; see `trackmart.sources.lines`.
ARCHIVES = ("log_lines", "csv_lines", "song_files")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the typed tables with its declared schema."""
    return spark.read.schema((TYPED_TABLES | AUDIT_TABLES)[name].ddl).parquet(
        table_path(data_dir, name)
    )
