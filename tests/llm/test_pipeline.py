"""Tests that each stage of the corpus pipeline processes the output of the previous stage."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.brute_force import (
    base_measurements,
    jaccard_groups,
    remove_repeated_bytes,
)
from tests.support import collect_sorted_rows


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path):
    source = docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    stage_texts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == source.dtypes
        stage_texts.append(dict(docs.select("doc_id", "text").collect()))
    score_filtered, rule_filtered, doc_deduped, passage_deduped = stage_texts

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    assert (
        np.mean([(row.doc_id in score_filtered) == row.quality for row in labels])
        > 0.95
    )
    assert (
        rule_filtered.items() <= score_filtered.items()
        and min(base_measurements(text)[0] for text in rule_filtered.values()) >= 10
    )
    assert (
        doc_deduped.keys()
        == {root for _, root, _ in jaccard_groups(rule_filtered).values()}
        != rule_filtered.keys()
    )

    # Up to three bytes may be retained at each end of a removed span to avoid splitting a UTF-8 character.
    for doc_id, (_, _, n_spans, expected_bytes) in remove_repeated_bytes(
        doc_deduped, 50
    ).items():
        assert (
            0
            <= len(passage_deduped.get(doc_id, "").encode()) - len(expected_bytes)
            <= 6 * n_spans
        )
    assert (
        passage_deduped != doc_deduped
        and docs.filter(F.length("text") != F.col("n_chars")).isEmpty()
    )

    segments = corpus_pipeline.run(spark, sample_dir)
    assert collect_sorted_rows(segments) == collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    )


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, sample_dir, unruly_documents, odd_texts
):
    documents = unruly_documents.withColumns(
        {"document": F.lit(1), "n_chars": F.lit(None).cast("long")}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, sample_dir)
        assert result.dtypes == documents.dtypes
        assert {"c"} <= {row.kept for row in result.collect()} <= {"c", None}
    segments = corpus_pipeline.pack_sequences(spark, documents, sample_dir).collect()
    assert {segment.doc_id for segment in segments} == set(odd_texts)


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
