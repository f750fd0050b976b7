"""Tests that no text operator truncates a 20 MB document. A second, short document duplicates its last words."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stowage.llm import (
    infill,
    language,
    near_duplicates,
    passages,
    pieces,
    quality,
    tokens,
)

N_WORDS, N_SHARED = 2_000_000, 100


@pytest.fixture(scope="module")
def long_text() -> str:
    rng = np.random.default_rng(0)
    vocabulary = ["".join(letters) for letters in rng.choice([*"abcdefghé"], (5000, 9))]
    return " ".join(
        vocabulary[index] for index in rng.integers(5000, size=N_WORDS).tolist()
    )


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory, long_text) -> str:
    corpus_dir = tmp_path_factory.mktemp("long")
    suffix = " ".join(long_text.split()[-N_SHARED:])
    documents = pa.table(
        {"doc_id": [1, 2], "text": [long_text, suffix], "lang": ["xx", "xx"]}
    )
    pq.write_table(documents, corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1, 2], "quality": [1, 0]}), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (language.document_languages, "lang_pred", ["xx", "xx"]),
        (quality.quality_verdicts, "n_words", [N_WORDS, N_SHARED]),
        (quality.quality_scores, "predicted", [1, 0]),
        (near_duplicates.similar_documents, "n_shingles", [N_WORDS - 4, N_SHARED - 4]),
        (passages.deduplicated_words, "n_removed", [0, N_SHARED]),
        (passages.deduplicated_bytes, "n_spans", [0, 1]),
    ],
)
def test_processes_long_text_without_truncation(spark, long_dir, job, column, expected):
    assert [row[column] for row in sorted(job(spark, long_dir).collect())] == expected


@pytest.mark.parametrize(
    "job", [tokens.token_round_trip, pieces.piece_round_trip, infill.infill_round_trip]
)
def test_round_trip_preserves_long_text(spark, long_dir, long_text, job):
    assert (
        min(job(spark, long_dir).collect())[-1]
        == hashlib.sha256(long_text.encode()).hexdigest()
    )
