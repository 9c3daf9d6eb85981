"""Row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmart.functions.sql_text import sql_name


def filter_complete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Unlike `dropna`, this filter is pushed down to Parquet scans."""
    return df.filter(
        " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in required_cols)
        or "true"
    )
