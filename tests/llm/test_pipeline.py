"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import documents, random_text
from tests.llm.test_decontamination import benchmark
from tests.llm.test_packing import ids_of, concat_piece_ids
from tests.llm.test_toxicity import LABELS_SCHEMA, make_comment


def write_corpus(spark, data_dir, doc_rows, label_rows, benchmark_texts) -> str:
    documents(spark, doc_rows).write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(label_rows, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark(spark, benchmark_texts).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    original = random_text(1000, 600, "abcdefgh")
    item = random_text(1001, 20)
    clean = {n: make_comment(n, False) for n in range(300) if n % 5} | {
        300: original,
        301: None,
        None: random_text(1002, 30),
    }
    toxic = {n: make_comment(n, True) for n in range(0, 300, 5)}
    overlapping = [
        (300, original),
        (302, original.upper()),
        (303, f"Quote:{original[500:900]}:end"),
        (304, f"See {item}"),
    ]
    rows = [*clean.items(), *toxic.items(), *overlapping]
    labels = [(n, int(n in toxic)) for n in range(250)]
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [item])
    ).collect()
    expected = clean | {303: "Quote::end"}
    assert concat_piece_ids(pieces, "doc_id", "start") == {
        doc_id: ids_of(text) for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).count()
        == 0
    )
