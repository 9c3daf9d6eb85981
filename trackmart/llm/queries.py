"""Predefined jobs over the corpus tables in a data directory. Each applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from trackmart.llm import (
    chat,
    decontamination,
    language,
    licenses,
    packing,
    repeats,
    simhash,
    tokens,
    toxicity,
)
from trackmart.llm.documents import read_corpus_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_REPEAT_BYTES = 100


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 25% held out to evaluate the toxicity classifier."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are snapshots of longer ones, and render the rest as ChatML with training spans."""
    return chat.render_conversations(
        chat.collapse_snapshots(read_corpus_table(spark, data_dir, "conversations"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir), benchmark_df
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a short-context model's token limit."""
    counts_df = tokens.count_tokens(
        read_corpus_table(spark, data_dir), COUNTING_TOKENIZER
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. The rest is `held_out` for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    predictions_df = language.identify_languages(
        docs, language.learn_prototypes(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a global threshold and `rejected` a per-language threshold."""
    scores_df = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_training_labels(spark, data_dir)
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scores_df.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.group_near_duplicates(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a checksum of the deduplicated text."""
    return repeats.find_repeats(
        read_corpus_table(spark, data_dir), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their character offsets."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and a checksum of its token ids."""
    pieces_df = packing.pack(
        read_corpus_table(spark, data_dir), PACKING_TOKENIZER, END_ID, SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
