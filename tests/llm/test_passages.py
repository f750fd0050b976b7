"""Tests for passage deduplication against a brute-force reference that stores every window."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from stowage.llm import passages
from stowage.llm.repeats import (
    SHUFFLE_CLEANUP_CONF,
    HashedSpans,
    _saltable_indices,
    find_repeated_spans,
)
from stowage.sources.parquet import TASK_VALUE_BYTES
from tests.llm.brute_force import remove_repeated_bytes, remove_repeated_words
from tests.support import counting_rows, create_df, collect_sorted_rows


def test_deduplicated_words_hashes_remaining_text(spark, sample_dir, sample_texts):
    expected = remove_repeated_words(sample_texts, 20).items()
    digests = [
        (doc_id, *counts, hashlib.sha256(deduped.encode()).hexdigest())
        for doc_id, (*counts, deduped) in expected
    ]
    assert (
        collect_sorted_rows(passages.deduplicated_words(spark, sample_dir)) == digests
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_deduplicated_bytes_hashes_remaining_bytes(spark, sample_dir, sample_texts):
    expected = remove_repeated_bytes(sample_texts, 50).items()
    digests = [
        (doc_id, *counts, hashlib.sha256(deduped).hexdigest())
        for doc_id, (*counts, deduped) in expected
    ]
    assert (
        collect_sorted_rows(passages.deduplicated_bytes(spark, sample_dir)) == digests
    )


def deduplicate_by_words(documents, window_size: int) -> dict:
    rows = passages.remove_repeated_words(documents, window_size).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(
        row.n_removed == sum(span.stop - span.start for span in row.spans)
        for row in rows
    )
    return {row.doc_id: (row.n_words, row.n_removed, row.kept_words) for row in rows}


def deduplicate_by_bytes(documents, window_size: int) -> dict:
    rows = passages.remove_repeated_bytes(documents, window_size).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, row.n_removed, len(row.spans), row.kept)
        for row in rows
    }


def test_word_dedup_matches_brute_force_on_edge_case_rows(
    unruly_documents, odd_texts, like_a_cluster
):
    assert deduplicate_by_words(unruly_documents, 20) == remove_repeated_words(
        odd_texts, 20
    )


def test_byte_dedup_matches_brute_force_on_edge_case_rows(
    unruly_documents, odd_texts, like_a_cluster
):
    assert deduplicate_by_bytes(unruly_documents, 50) == remove_repeated_bytes(
        odd_texts, 50
    )


def test_dedup_matches_brute_force_on_two_symbol_alphabet(spark):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("a\0", k=rng.randrange(80)))
        for doc_id in range(60)
    }
    documents = create_df(
        spark, "doc_id int, text string", list(texts.items())
    ).repartition(4)
    assert deduplicate_by_words(documents, 12) == remove_repeated_words(texts, 12)
    assert deduplicate_by_bytes(documents, 27) == remove_repeated_bytes(texts, 27)


def test_byte_dedup_does_not_reshuffle_texts_and_spans_at_each_step(
    spark, like_a_cluster
):
    # Synthetic data: each text shares 20 passages with one other text, with unique filler after each passage.
    def digest(*parts: int) -> str:
        return hashlib.sha256(repr(parts).encode()).hexdigest()

    texts = {
        n: "".join(digest(n // 2, i) + digest(n, i, 0) * 2 for i in range(20))
        for n in range(1000)
    }
    documents = create_df(spark, "doc_id int, text string", list(texts.items()))
    with counting_rows(spark) as counts:
        assert deduplicate_by_bytes(documents, 50) == remove_repeated_bytes(texts, 50)
    # The 20,000 spans are shuffled twice, and half of them once more as matches.
    assert counts["shuffled"] < 70_000

    result = passages.remove_repeated_bytes(documents.limit(10))
    with counting_rows(spark) as counts:
        assert len(result.collect()) == 10
    # Only the list of all IDs and the list of the five shortened texts are shuffled.
    assert counts["shuffled"] == 15


def test_byte_dedup_leaves_catalog_unchanged(spark):
    databases_before = spark.catalog.listDatabases()
    documents = create_df(
        spark,
        "doc_id int, text string",
        [(1, None), (2, None), (None, "x"), (3, ""), (3, "y")],
    )
    assert deduplicate_by_bytes(documents, 50) == {
        1: (0, 0, 0, b""),
        2: (0, 0, 0, b""),
        3: (1, 0, 0, b"y"),
    }
    assert spark.catalog.listDatabases() == databases_before


def test_bucket_count_exceeds_shuffle_partitions_for_large_input(spark, tmp_path):
    bucketed_df = passages._write_bucketed(
        spark.range(1000), "id", 20 * TASK_VALUE_BYTES, f"{tmp_path}/stored"
    )
    assert len(bucketed_df.inputFiles()) == 20 and bucketed_df.count() == 1000


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    shared = "0123456789" * 6
    documents = create_df(
        spark, "doc_id int, text string", [(1, f"é{shared}è"), (2, f"ĩ{shared}ê")]
    )
    result = passages.remove_repeated_bytes(documents, whole_characters=True).select(
        "doc_id", "kept"
    )
    assert collect_sorted_rows(result)[1] == (2, "ĩê".encode())


def test_hot_fingerprint_is_salted_and_matched_in_every_document(spark):
    def hash_shared_and_unique_spans(texts: pa.Array) -> HashedSpans:
        rows, starts = np.divmod(np.arange(2 * len(texts)), 2)
        return HashedSpans(
            rows,
            starts,
            starts + 1,
            texts.cast(pa.uint64()).to_numpy()[rows] * starts.astype(np.uint64),
        )

    assert _saltable_indices(
        hash_shared_and_unique_spans(pa.array(range(1, 101)))
    ).tolist() == list(range(4, 200, 2))
    documents = spark.range(1, 401, numPartitions=5).toDF("doc_id")
    result = find_repeated_spans(
        documents.withColumn("text", documents.doc_id.cast("string")),
        hash_shared_and_unique_spans,
        1,
    )
    assert collect_sorted_rows(result.select("doc_id", "n_places", "spans.stop")) == [
        (doc_id, 1, [1]) for doc_id in range(1, 401)
    ]


@pytest.mark.parametrize(
    "job", [passages.deduplicated_words, passages.deduplicated_bytes]
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []
