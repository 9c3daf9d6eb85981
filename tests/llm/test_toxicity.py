"""Tests for the convolutional toxicity classifier and threshold calibration. All insults are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    measure_peak_memory_mib,
    random_text,
)
from tests.support import assert_same_rows, rows_of
from trackmart.llm import convnet, toxicity
from trackmart.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    remove_toxic,
    score_toxicity,
)

INSULTS = ["grubwit", "snorkle", "dullwick", "mudge"]
ORDINARY = random_text(1, 300).split()
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_comment(seed: int, toxic: bool) -> str:
    rng = random.Random(seed)
    words = rng.choices(ORDINARY, k=rng.randint(5, 40)) + rng.choices(
        INSULTS, k=2 * toxic
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture
def briefly_trained():
    labels = np.arange(12) % 2
    features = convnet.extract_word_features(
        pa.array([make_comment(seed, toxic) for seed, toxic in enumerate(labels)])
    )
    return (
        convnet.fit(
            np.split(features.hashes, features.bounds[1:-1]), labels, 0.5, steps=3
        ),
        features,
        labels,
    )


def test_gradients_match_finite_differences(briefly_trained):
    model, features, labels = briefly_trained
    rows, bounds = convnet.pad_between_texts(
        model.rows_of(features.hashes), features.bounds
    )
    *gradients, input_grads = model.gradients(model.embedded(rows), bounds, labels)
    weights = [model.filters[-1], model.filter_bias, model.output, model.output_bias]
    row = rows[5, 0]
    row_grads = input_grads.reshape(*rows.shape, -1)
    embedding = model.embeddings[row]
    embedding_grad = row_grads[rows == row].sum(axis=0)
    for weight, gradient in zip(
        [*weights, embedding], [gradients[0][-1], *gradients[1:], embedding_grad]
    ):
        for index, analytic_grad in enumerate(gradient):
            losses = []
            for step in (1e-4, -2e-4, 1e-4):
                weight[index] += step
                losses.append(-np.log(abs(1 - labels - model.scores(features))).mean())
            assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
                analytic_grad, abs=2e-3
            )


def test_scores_are_independent_of_block_size(briefly_trained, monkeypatch):
    model, features, _ = briefly_trained
    expected = model.scores(features)
    monkeypatch.setattr(convnet, "_WINDOWS_AT_ONCE", 7)
    assert model.scores(features) == pytest.approx(expected, rel=1e-5)


def test_generalizes_to_unseen_inflections_with_same_stems():
    labels = (np.arange(200) % 5 == 0).astype(int)
    features = convnet.extract_word_features(
        pa.array([make_comment(seed, toxic) for seed, toxic in enumerate(labels)])
    )
    model = convnet.fit(np.split(features.hashes, features.bounds[1:-1]), labels, 0.2)
    plurals = [
        re.sub(r"(\w{6,})", r"\1es", make_comment(seed, seed % 2))
        for seed in range(1000, 1020)
    ]
    assert (
        list(model.scores(convnet.extract_word_features(pa.array(plurals))) >= 0.3)
        == [False, True] * 10
    )


def test_removes_unlabelled_toxic_documents_and_keeps_edge_case_rows(
    spark, monkeypatch, tmp_path
):
    original_fit = toxicity._fit
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda sample, *args: (tmp_path / str(len(sample))).touch()
        or original_fit(sample, *args),
    )
    rows = [(n, make_comment(n, n % 5 == 0)) for n in range(100, 900)]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(100, 700)),
        (100, 0),
        (None, 1),
        (701, None),
        (10**9, 1),
    ]
    docs = documents(spark, [*rows, *edge_case_rows()])
    filtered_df = remove_toxic(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), SampleLimits(rows=160)
    )
    sample_sizes = sorted((int(path.name) for path in tmp_path.iterdir()), reverse=True)
    assert filtered_df.dtypes == docs.dtypes and 100 < sample_sizes[0] <= 160
    assert_same_rows(
        filtered_df.select("doc_id", "text").collect(),
        [*(row for row in rows if row[0] % 5), *edge_case_rows()],
    )


def test_model_is_not_trained_on_driver(spark, monkeypatch):
    monkeypatch.setattr(
        convnet, "fit", lambda *_: pytest.fail("the sample reached the calling process")
    )
    docs = documents(spark, ((n, make_comment(n, n % 2)) for n in range(100)))
    scored_df = score_toxicity(
        docs, spark.createDataFrame([(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    )
    assert rows_of(scored_df.select("doc_id", "rejected")) == [
        (n, n % 2 == 1) for n in range(100)
    ]


def test_calibrates_separating_threshold_per_language(spark):
    scores_by_lang = {
        "shy": (0.05, 0.125),
        "bold": (0.705, 0.9),
        "usual": (0.0, 1.0),
        None: (0.8, 0.9),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 10
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.5, 1), ("rare", 0.4, 0)],
        "lang string, score double, toxic int",
    )
    # With one example per class, "rare" is shrunk toward the global threshold: 0.9 * 0.81 (global) + 0.1 * 0.41 (own).
    assert rows_of(calibrate_thresholds(scored_df)) == [
        ("bold", 0.71),
        ("rare", 0.77),
        ("shy", 0.12),
        ("usual", 0.3),
    ]


def test_calibration_uses_out_of_fold_scores_for_all_labels(spark, monkeypatch):
    calibration_rows = []

    def calibrate_spy(scored_df):
        calibration_rows.extend(scored_df.collect())
        return calibrate_thresholds(scored_df)

    monkeypatch.setattr(toxicity, "calibrate_thresholds", calibrate_spy)
    # Labels are independent of the text, so a model can only predict them for documents it was trained on.
    docs = documents(spark, ((n, random_text(n, 12)) for n in range(200)))
    score_toxicity(
        docs, spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    )
    clean_scores, toxic_scores = (
        [row.score for row in calibration_rows if row.toxic == label]
        for label in (0, 1)
    )
    assert (
        len(clean_scores) == len(toxic_scores) == 100
        and np.greater.outer(toxic_scores, clean_scores).mean() < 0.7
    )


@pytest.mark.parametrize("rows", [[], [(1, "mudge"), (2, None)]])
def test_rejects_nothing_without_labels(spark, rows):
    scored_df = score_toxicity(
        documents(spark, rows), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert rows_of(scored_df.selectExpr("doc_id", "score < 0.1", "rejected")) == [
        (row[0], True, False) for row in rows
    ]


def test_driver_holds_at_most_two_copies_of_8_mib_model(spark):
    docs = documents(spark, [(1, "mudge")])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    # Warm up first so that module imports do not count toward peak memory.
    score_toxicity(docs, labels)
    assert measure_peak_memory_mib(lambda: score_toxicity(docs, labels)) < 20
