"""Shared steps for the text deduplication jobs: filter a corpus down to candidate duplicate spans.

Most of a corpus is unique, and exact matching costs tens of bytes per position. Each job therefore first
shuffles short fingerprints and keeps only the spans whose fingerprint occurs more than once. Identical
content always has the same fingerprint, so there are no false negatives; a hash collision only adds work.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.texts import (
    run_indices,
    pack_runs,
    run_bounds,
    mix_hash,
    slice_batches,
    unpack_runs,
)

SPANS_PER_BUCKET = 1 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of full buckets per task, however few shuffle partitions the session has.
BUCKETS_PER_TASK = 4

# Per session: the number of jobs inside `early_shuffle_cleanup`, and the original config value to restore.
_cleanup_ref_counts: dict[SparkSession, tuple[int, str]] = {}
_CLEANUP_LOCK = threading.Lock()

SPAN_DTYPES = {
    "doc_id": np.int64,
    "start": np.int32,
    "length": np.int16,
    "fingerprint": np.int32,
}
PACKED_SCHEMA = (
    "bucket int, doc_id binary, start binary, length binary, fingerprint binary"
)
SPANS_SCHEMA = "doc_id long, n_places long, spans array<struct<start: int, stop: int, likeness: int>>"


class HashedSpans(NamedTuple):
    """Spans of ``length`` positions from ``start`` in a batch of texts, in text order, each with a 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hash: np.ndarray


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files as soon as that step's table is written.

    By default they remain until the driver runs garbage collection, so a multi-step job would need disk space
    for all of them at once. The setting does not affect results, including those of other queries in the session.
    Jobs may run concurrently: the last one to exit restores the original value.
    """
    with _CLEANUP_LOCK:
        n_jobs, original_value = _cleanup_ref_counts.get(
            spark, (0, spark.conf.get(SHUFFLE_CLEANUP_CONF))
        )
        _cleanup_ref_counts[spark] = n_jobs + 1, original_value
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            n_jobs, original_value = _cleanup_ref_counts.pop(spark)
            if n_jobs > 1:
                _cleanup_ref_counts[spark] = n_jobs - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_CONF, original_value)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_column`` value.

    Ties go to the row with the greatest JSON representation. The ids are checked first, to avoid shuffling
    the content when there are no duplicates.
    """
    df = df.withColumn(id_column, F.col(id_column).cast("long")).filter(
        F.col(id_column).isNotNull()
    )
    if df.groupBy(id_column).count().filter(F.col("count") > 1).isEmpty():
        return df
    tiebreaker = F.to_json(
        F.col("row").dropFields(content_column), {"ignoreNullFields": "false"}
    )
    dedup_window = Window.partitionBy(f"row.{id_column}").orderBy(
        F.desc(f"row.{content_column}"), tiebreaker.desc()
    )
    return (
        df.select(F.struct("*").alias("row"))
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter(F.col("rank") == 1)
        .select("row.*")
    )


def find_repeated_spans(
    texts: DataFrame,
    extract_spans: Callable[[pa.Array], HashedSpans],
    n_spans: int,
    within_documents: bool = False,
) -> DataFrame:
    """Find the spans in ``texts`` (doc_id, text) whose hash also occurs in another document.

    With ``within_documents``, repeats within the same document count too. ``n_spans`` is an estimated total,
    used only to size the buckets. Returns one row per document with repeated spans: its ``doc_id``, their
    count before merging (``n_places``), and the sorted, merged ``spans``. Similar spans tend to have the
    same ``likeness``, which is their minimum fingerprint (a MinHash).

    Spans are bucketed by one half of their hash and compared by the other half, the fingerprint. Repeated
    spans are then rebucketed by document. Tasks shuffle one row of packed arrays per bucket, which takes
    a fraction of the time and space of one row per span. Frequent hashes are salted per batch, so a retried
    task must read ``texts`` in the same order, as it does from file scans and sorts.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * (n_spans // (n_partitions * SPANS_PER_BUCKET) + 1)

    def pack_by_bucket(
        columns: dict[str, np.ndarray], bucket_keys: np.ndarray
    ) -> dict[str, pa.Array]:
        buckets = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        bounds = run_bounds(buckets[order])
        packed = {
            name: pack_runs(columns[name].astype(dtype)[order], bounds)
            for name, dtype in SPAN_DTYPES.items()
        }
        return {"bucket": pa.array(buckets[order[bounds[:-1]]], pa.int32()), **packed}

    def bucket_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            spans = extract_spans(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            hashes = mix_hash(spans.hash)
            bucket_keys = hashes >> 32
            bucket_keys[_saltable_indices(spans)] += (
                mix_hash(doc_ids[:1].astype(np.uint64)) >> 32
            )
            columns = spans._asdict() | {
                "doc_id": doc_ids[spans.row],
                "fingerprint": hashes,
            }
            yield pa.record_batch(pack_by_bucket(columns, bucket_keys))

    def keep_repeated(bucket: pa.Table) -> pa.Table:
        columns = {
            name: unpack_runs(bucket[name], dtype)
            for name, dtype in SPAN_DTYPES.items()
        }
        keys = np.sort(
            columns["fingerprint"].astype(np.int64) << 32
            | np.arange(len(columns["fingerprint"]))
        )
        order = keys & 0xFFFFFFFF
        bounds = run_bounds(keys >> 32)
        source_ids = order if within_documents else columns["doc_id"][order]
        group_ids = run_indices(bounds)
        is_repeated = np.zeros(len(bounds), bool)
        is_repeated[group_ids[source_ids != source_ids[bounds[group_ids]]]] = True
        columns = {
            name: values[order[is_repeated[group_ids]]]
            for name, values in columns.items()
        }
        return pa.table(
            pack_by_bucket(columns, mix_hash(columns["doc_id"].astype(np.uint64)))
        )

    def merge_by_document(bucket: pa.Table) -> pa.Table:
        columns = {
            name: unpack_runs(bucket[name], dtype)
            for name, dtype in SPAN_DTYPES.items()
        }
        doc_ids, doc_indices, counts = np.unique(
            columns["doc_id"], return_inverse=True, return_counts=True
        )
        order = np.argsort(doc_indices << 32 | columns["start"])
        doc_indices = doc_indices[order]
        starts = columns["start"][order]
        stops = starts + columns["length"][order]
        offsets = np.flatnonzero(
            np.append(
                True, (doc_indices[1:] != doc_indices[:-1]) | (starts[1:] > stops[:-1])
            )
        )
        merged = {
            "start": starts[offsets],
            "stop": np.maximum.reduceat(stops, offsets),
            "likeness": np.minimum.reduceat(columns["fingerprint"][order], offsets),
        }
        spans = pa.ListArray.from_arrays(
            run_bounds(doc_indices[offsets]), pa.record_batch(merged).to_struct_array()
        )
        return pa.table({"doc_id": doc_ids, "n_places": counts, "spans": spans})

    return (
        texts.select("doc_id", "text")
        .mapInArrow(bucket_by_hash, PACKED_SCHEMA)
        .repartitionById(max(n_partitions, n_buckets // BUCKETS_PER_TASK), "bucket")
        .groupBy("bucket")
        .applyInArrow(keep_repeated, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_by_document, SPANS_SCHEMA)
    )


def _saltable_indices(spans: HashedSpans) -> np.ndarray:
    """Return the indices of the spans that can be salted to prevent bucket skew from frequent passages.

    If four or more documents in the batch share a hash, the first two stay unsalted, so the repeat is still
    detected in the original bucket. The rest share a salt and match each other in the salted bucket.
    """
    sorted_hashes = np.sort(spans.hash)
    frequent_hashes = pa.array(
        sorted_hashes[3:][sorted_hashes[3:] == sorted_hashes[:-3]]
    )
    candidates = np.flatnonzero(
        pc.is_in(pa.array(spans.hash), frequent_hashes).to_numpy(zero_copy_only=False)
    )
    candidates = candidates[np.argsort(spans.hash[candidates], kind="stable")]
    bounds = run_bounds(spans.hash[candidates])
    doc_ranks = run_indices(run_bounds(spans.hash[candidates], spans.row[candidates]))
    first_rank = doc_ranks[bounds[:-1]][run_indices(bounds)]
    last_rank = doc_ranks[bounds[1:] - 1][run_indices(bounds)]
    return candidates[(doc_ranks - first_rank >= 2) & (last_rank - first_rank >= 3)]
