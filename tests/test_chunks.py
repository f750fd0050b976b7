import hashlib
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowage.model import SCHEMAS
from stowage.operators.chunks import (
    chunk_values,
    reassemble_chunks,
    reassemble_unique_chunks,
)
from stowage.plans.chunks import UploadTracker
from tests.support import create_df, collect_sorted_rows


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.text(max_size=12), min_size=20, max_size=40),
    st.integers(1, 7),
)
def test_text_round_trips_when_chunks_split_multibyte_characters(
    spark, texts, chunk_size
):
    chunks_df = chunk_values(
        create_df(spark, "id int, text string", list(enumerate(texts))),
        ["id"],
        "text",
        chunk_size,
    )
    assert all(len(row.chunk) <= chunk_size for row in chunks_df.collect())
    reassembled_df = reassemble_unique_chunks(
        chunks_df.repartition(3), ["id"]
    ).selectExpr("id", "n_chunks", "string(value)")
    expected = [
        (i, -(-len(text.encode()) // chunk_size) or 1, text)
        for i, text in enumerate(texts)
        if text is not None
    ]
    assert collect_sorted_rows(reassembled_df) == expected


def test_multi_megabyte_value_round_trips(spark):
    chunks_df = chunk_values(
        spark.range(1).selectExpr("id", "repeat(id || '123456', 3000000) AS v"),
        ["id"],
        "v",
    )
    [reassembled] = (
        reassemble_chunks(chunks_df, ["id"])
        .select("n_chunks", F.sha2("value", 256))
        .collect()
    )
    assert tuple(reassembled) == (
        2625,
        hashlib.sha256(b"0123456" * 3_000_000).hexdigest(),
    )


def test_latest_chunk_takes_precedence_even_if_upload_becomes_incomplete(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 1, 2)
    chunks = [
        *[(1, 1, 5, 1, 2, early, b"b")] * 2,
        (2, 1, 5, 0, 2, early, b"cut"),
        (3, 1, 6, 0, 2, late, b"a"),
        (4, 1, 5, 2, 3, early, b"beyond"),
        (5, 2, 5, 0, 1, early, b"whole"),
        (6, 2, 5, 0, 1, early, None),
        (7, 3, 5, 0, 1, early, b""),
        (8, 4, 5, 0, 0, early, b"nothing announced"),
    ]
    chunks = create_df(spark, SCHEMAS["logo_chunks"], chunks)
    uploads_df = UploadTracker(
        chunks.withColumn("filled", F.isnotnull("chunk"))
    ).with_values(chunks)
    assert collect_sorted_rows(
        uploads_df.select("upload_id", "c_custkey", "n_present", "complete", "value")
    ) == [
        (1, 6, 2, True, b"ab"),
        (2, 5, 0, False, None),
        (3, 5, 1, True, b""),
        (4, 5, 0, False, None),
    ]
