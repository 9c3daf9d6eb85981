"""Read corpus tables from a data directory and assign unique keys to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, struct

from trackmart.operators.ordering import number_rows
from trackmart.sources.dataset import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that the operators expect."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def keyed(docs: DataFrame) -> DataFrame:
    """Add a unique bigint `key` and nest the original columns in a `doc` struct to avoid name collisions.

    Keys increase with `doc_id`. If all ids are unique and non-null, they are used as the keys. Otherwise the key is a
    row number, with null ids sorted last and duplicate ids ordered by text.
    """
    invalid_ids = (
        docs.groupBy("doc_id")
        .agg(count("*").alias("uses"))
        .filter("uses > 1 OR doc_id IS NULL")
    )
    wrapped = docs.select(struct("*").alias("doc"))
    if invalid_ids.isEmpty():
        return wrapped.withColumn("key", col("doc.doc_id").cast("bigint"))
    return number_rows(wrapped, [asc_nulls_last("doc.doc_id"), "doc.text"], "key")
