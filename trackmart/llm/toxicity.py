"""Toxicity scoring with a CNN text classifier and per-language thresholds.

The network is trained on a size-limited sample of the labelled documents, with text as its only input. It is less
confident in languages with few labels, so each language's threshold is calibrated on all its labelled documents.
Documents in the training sample are calibrated on out-of-fold scores, from networks trained without them.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, floor, least, lit

from trackmart.llm import convnet
from trackmart.llm.batches import apply_arrow_udf, slices_by_bytes
from trackmart.llm.documents import keyed
from trackmart.llm.parcels import apply_per_bucket
from trackmart.operators.joins import lookup_join, shuffled_join
from trackmart.storage import materialize

DEFAULT_THRESHOLD = 0.3
# Thresholds are multiples of 0.01. A language's own threshold gets full weight once both classes have enough examples.
_STEPS = 100
_LEAST_EXAMPLES = 10
# Labelled texts are assigned to folds by hash. Fold 0 is held out from training.
_CALIBRATION_FOLDS = 8
_DRAWS = 1 << 62
_FITS = pa.schema(
    {"draw": pa.int64(), "unseen_score": pa.float64(), "network": pa.binary()}
)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample's distinct texts and total bytes. Each class may use half of each limit.

    Texts longer than `longest_text` bytes are never sampled. Like all unsampled texts, they are used for calibration.
    """

    rows: int = 40_000
    text_bytes: int = 32 << 20
    longest_text: int = 64 << 10


def score_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return each document's `doc_id`, `score` from 0 to 1, language `threshold` and `rejected` flag.

    `labels` has `doc_id` and `toxic` (1 or 0). Rows with a null in either are ignored, and conflicting labels resolve
    to toxic. Texts are scored in full, with null treated as empty. A document is rejected if its score is at or above
    its threshold. The default threshold applies when `lang` is missing, null or has no labels. Unless both classes are
    labelled, all texts get the same score, near 0 if none is toxic. The output has exactly one row per input row,
    regardless of its id, so empty input gives empty output.
    """
    return _score_and_flag(keyed(docs), labels, limits).select(
        "doc_id", "score", "threshold", "rejected"
    )


def remove_toxic(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Return the documents that `score_toxicity` does not reject, unchanged."""
    docs = keyed(docs)
    return docs.join(
        _score_and_flag(docs, labels, limits).filter("rejected").select("key"),
        "key",
        "left_anti",
    ).select("doc.*")


def toxicity_score(text: Column | str, network: convnet.TextCnn) -> Column:
    """Score the full text with the network, which has a fixed size of 8 MiB and is broadcast."""
    broadcast_network = SparkSession.active().sparkContext.broadcast(network)
    return apply_arrow_udf(
        lambda texts: _predict_scores(broadcast_network.value, texts), "double", text
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the `threshold` that maximises F1 for each `lang`, given rows with `score` and `toxic`.

    Ties go to the threshold nearest the default. A language with too few examples is shrunk towards the global
    threshold in proportion to the shortfall. The global threshold is shrunk towards the default in the same way.
    """
    global_row = _tune_thresholds(
        scored.withColumn("lang", lit("")), DEFAULT_THRESHOLD
    ).first()
    return _tune_thresholds(
        scored.filter("lang IS NOT NULL"),
        global_row.threshold if global_row else DEFAULT_THRESHOLD,
    )


def _tune_thresholds(scored: DataFrame, prior: float) -> DataFrame:
    step = least(floor(col("score") * _STEPS), lit(_STEPS - 1)).alias("step")
    binned = scored.select("lang", step, "toxic", (1 - col("toxic")).alias("clean"))
    all_steps = (
        binned.select("lang")
        .distinct()
        .selectExpr("lang", f"explode(sequence(0, {_STEPS - 1}))", "0", "0")
    )
    counts = (
        binned.union(all_steps)
        .groupBy("lang", "step")
        .agg(*(F.sum(n).alias(n) for n in ("toxic", "clean")))
    )
    cumulative_counts = counts.selectExpr(
        "lang",
        f"step / {_STEPS} AS threshold",
        *(
            f"sum({label}) OVER (PARTITION BY lang ORDER BY step DESC) AS {label}_above"
            for label in ("toxic", "clean")
        ),
        *(
            f"sum({label}) OVER (PARTITION BY lang) AS {label}"
            for label in ("toxic", "clean")
        ),
    )
    f1 = "2 * toxic_above / (toxic_above + clean_above + toxic)"
    sort_key = f"struct({f1}, -abs(threshold - {DEFAULT_THRESHOLD}), threshold)"
    weight = expr(f"least(max(least(toxic, clean)) / {_LEAST_EXAMPLES}, 1)")
    shrunk = prior + weight * (expr(f"max({sort_key}).threshold") - prior)
    return (
        cumulative_counts.filter("threshold > 0")
        .groupBy("lang")
        .agg((F.round(shrunk * _STEPS) / _STEPS).alias("threshold"))
    )


def _score_and_flag(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    lang = "doc.lang" if "lang" in docs.select("doc.*").columns else "NULL"
    texts = docs.selectExpr(
        "key", "doc.doc_id", f"string({lang}) AS lang", "coalesce(doc.text, '') AS text"
    )
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("int(max(int(toxic)) > 0) AS toxic"))
    )
    text_metadata = texts.selectExpr(
        "key",
        "doc_id",
        f"pmod(xxhash64(text), {_DRAWS}) AS draw",
        "octet_length(text) AS size",
    )
    labelled = materialize(text_metadata.join(doc_labels, "doc_id"))

    sample = materialize(_sample_training_texts(labelled, limits))
    toxic_share = labelled.selectExpr(
        "(coalesce(sum(toxic), 0) + 0.01D) / (count(*) + 1)"
    ).first()[0]
    examples = materialize(
        texts.join(broadcast(sample), "key").select("draw", "text", "toxic")
    )
    fold_results = materialize(_fit_folds(examples, toxic_share))
    # Collect the network through Arrow. Collecting it as a Row would copy and re-encode it several times.
    score = toxicity_score(
        "text",
        pickle.loads(
            fold_results.select("network").dropna().toArrow()[0][0].as_buffer()
        ),
    )

    scored = materialize(texts.select("key", "doc_id", "lang", score.alias("score")))
    out_of_sample = labelled.join(
        broadcast(fold_results.select("draw", "unseen_score")), "draw", "left"
    )
    out_of_sample = shuffled_join(scored, out_of_sample, ["key"], "inner")
    out_of_sample = out_of_sample.select(
        "lang", "toxic", coalesce("unseen_score", "score").alias("score")
    )
    thresholds = materialize(calibrate_thresholds(materialize(out_of_sample)))
    with_thresholds = lookup_join(scored, thresholds, ["lang"]).fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def _sample_training_texts(labelled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Select the distinct texts with the smallest hashes in each class, up to the sample limits."""
    eligible = labelled.filter(
        f"draw % {_CALIBRATION_FOLDS} != 0 AND size <= {limits.longest_text}"
    )
    deduplicated = eligible.groupBy("draw").agg(
        *(F.max(name).alias(name) for name in ("key", "toxic", "size"))
    )
    is_sampled = lit(False)
    for label in (0, 1):
        candidates = (
            deduplicated.filter(f"toxic = {label}")
            .orderBy("draw")
            .limit(limits.rows // 2)
            .toArrow()
        )
        sampled_hashes = candidates["draw"].to_numpy()[
            np.cumsum(candidates["size"].to_numpy()) <= limits.text_bytes // 2
        ]
        is_sampled |= expr(
            f"toxic = {label} AND draw <= {sampled_hashes.max(initial=-1)}"
        )
    return deduplicated.filter(is_sampled).select("key", "draw", "toxic")


def _fit_folds(examples: DataFrame, toxic_share: float) -> DataFrame:
    """Compute each example's out-of-fold `unseen_score` by cross-validation, with one task per fold.

    Fold 0 is empty, so its task trains on the full sample and returns a single row with the pickled `network`.
    """

    def fit_without_fold(sample: pa.Table) -> pa.Table:
        fold_id = sample["bucket"][0].as_py()
        fold_ids = sample["fold"].fill_null(-1).to_numpy()
        held_out = sample.filter(fold_ids == fold_id)
        network = _fit(sample.filter(~np.isin(fold_ids, [-1, fold_id])), toxic_share)
        if fold_id == 0:
            return pa.Table.from_pylist([{"network": pickle.dumps(network)}], _FITS)
        scores = _predict_scores(network, held_out["text"].combine_chunks())
        return pa.table(
            [held_out["draw"], scores, pa.nulls(len(held_out), pa.binary())],
            schema=_FITS,
        )

    replicated = examples.selectExpr(
        "*",
        f"draw % {_CALIBRATION_FOLDS} AS fold",
        f"explode(sequence(0, {_CALIBRATION_FOLDS - 1})) AS bucket",
    )
    # Add a placeholder row with a null fold so that the task for fold 0 runs even without examples.
    replicated = replicated.unionByName(
        examples.sparkSession.range(1, numPartitions=1).toDF("bucket"), True
    )
    replicated = replicated.repartitionByRange(2 * _CALIBRATION_FOLDS, "bucket")
    return apply_per_bucket(
        replicated, fit_without_fold, "draw bigint, unseen_score double, network binary"
    )


def _predict_scores(network: convnet.TextCnn, texts: pa.Array) -> pa.Array:
    scores = [
        network.scores(convnet.extract_word_features(texts[batch_slice]))
        for batch_slice in slices_by_bytes(texts)
    ]
    return pa.array(np.concatenate([np.empty(0), *scores]))


def _fit(sample: pa.Table, toxic_share: float) -> convnet.TextCnn:
    examples = sample.sort_by("draw")
    word_features = []
    for batch_slice in slices_by_bytes(examples["text"]):
        hashes, bounds = convnet.extract_word_features(examples["text"][batch_slice])
        word_features += np.split(hashes, bounds[1:-1])
    return convnet.fit(word_features, examples["toxic"].to_numpy(), toxic_share)
