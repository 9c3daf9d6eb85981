"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which also contains the
`labels` and `benchmark` tables. Every stage except the last preserves its input columns. See each operator's docstring
for how it handles nulls, empty or very long texts, and duplicate rows. Empty input produces no sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from trackmart.llm import decontamination, packing, queries, repeats, simhash, toxicity
from trackmart.llm.documents import read_corpus_table
from trackmart.llm.parcels import ScratchTable
from trackmart.session import build_session
from trackmart.storage import temporary_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold for their language."""
    return toxicity.remove_toxic(docs, queries.toxicity_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Texts with no words form a single group."""
    return simhash.remove_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear earlier in the corpus, and drop documents that are left empty as a result."""
    return repeats.remove_repeats(docs, queries.MIN_REPEAT_BYTES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return decontamination.remove_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token IDs and position in the sequence."""
    return packing.pack(
        docs, queries.PACKING_TOKENIZER, queries.END_ID, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared scratch storage and deleting the previous one."""
    docs = read_corpus_table(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        with temporary_steps():
            stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.to_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output
    )
