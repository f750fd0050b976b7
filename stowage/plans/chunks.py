"""Jobs that split large values into size-limited chunks and reassemble uploaded chunks into logos.

Uploaded chunks may be late, duplicated, resent or missing. Each has a ``piece_id``, an ``upload_id``, the
key of its target row, ``chunk_no``, ``chunk_count``, ``sent_at`` and its bytes in ``chunk``. The latest
chunk is the one with the greatest ``sent_at``, with ties broken by the greatest ``piece_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.concurrency import run_concurrently
from stowage.functions import byte_length
from stowage.model import CUSTOMERS, FINGERPRINTS, KEY, LOGO, SCHEMAS
from stowage.operators.chunks import (
    chunk_values,
    reassemble_chunks,
    reassemble_unique_chunks,
)
from stowage.operators.joins import broadcast_if_small, lookup_join
from stowage.operators.ordering import get_latest_per_key
from stowage.operators.updates import update_by_key
from stowage.scratch import materialize, new_scratch_path
from stowage.sources.parquet import LARGE_VALUE_OPTIONS
from stowage.sources.table import Table
from stowage.spec import Field

UPLOAD_STATUS_COLUMNS = ("upload_id", KEY, "chunk_count", "n_present", "complete")


def chunk_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logo as numbered chunks, then read them back and return their sizes and hashes."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    path = new_scratch_path(spark, "logo_chunks")
    chunk_values(customers_df, [KEY], LOGO).write.options(
        **LARGE_VALUE_OPTIONS
    ).parquet(path)
    return spark.read.parquet(path).select(
        KEY,
        "chunk_no",
        "chunk_count",
        byte_length("chunk").alias("chunk_bytes"),
        F.sha2("chunk", 256).alias("chunk_sha256"),
    )


def text_chunk_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document as byte chunks, reassemble the text, and return its chunk count, lengths and hash."""
    documents_df = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    path = new_scratch_path(spark, "text_chunks")
    chunk_values(documents_df, ["doc_id"], "text").write.options(
        **LARGE_VALUE_OPTIONS
    ).parquet(path)
    text = F.col("value").cast("string")
    restored_df = reassemble_unique_chunks(spark.read.parquet(path), ["doc_id"]).select(
        "doc_id",
        "n_chunks",
        byte_length(text).alias("text_bytes"),
        F.length(text).cast("bigint").alias("text_chars"),
        F.sha2(text, 256).alias("text_sha256"),
    )
    return (
        documents_df.select("doc_id")
        .join(restored_df, "doc_id", "left")
        .fillna({"n_chunks": 0})
    )


def assemble_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all uploads, with logos for the complete ones, and return each upload's status, logo size and hash."""
    chunks_df = spark.read.schema(SCHEMAS["logo_chunks"]).parquet(
        f"{data_dir}/logo_chunks.parquet"
    )
    uploads_df = UploadTracker(
        chunks_df.withColumn("filled", F.isnotnull("chunk"))
    ).with_values(chunks_df)
    path = new_scratch_path(spark, "uploads")
    uploads_df.write.options(**LARGE_VALUE_OPTIONS).parquet(path)
    written_df = spark.read.schema(uploads_df.schema).parquet(path)
    return written_df.select(
        *UPLOAD_STATUS_COLUMNS,
        byte_length("value").alias("logo_bytes"),
        F.sha2("value", 256).alias("logo_sha256"),
    )


def attach_uploaded_logos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's logo from their latest complete upload, and return every customer's logo fingerprint.

    Uploads that are incomplete or match no stored customer are written to a report.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    chunks_df = spark.read.schema(SCHEMAS["logo_chunks"]).parquet(
        f"{data_dir}/logo_chunks.parquet"
    )
    home = new_scratch_path(spark, "uploads")
    spec = CUSTOMERS.with_fields(Field("upload_id", "bigint", bookkeeping=True))
    table = Table.create(spark, f"{home}/customers", spec, f"{home}/values")
    snapshot, tracker = run_concurrently(
        spark,
        lambda: table.append(customers_df, check_key=False),
        lambda: UploadTracker(chunks_df.withColumn("filled", F.isnotnull("chunk"))),
    )

    latest_df = get_latest_per_key(
        tracker.status.filter(F.col("complete") & F.isnotnull(KEY)),
        [KEY],
        ["sent_at", "piece_id"],
    )
    logos_df = tracker.assemble(latest_df, chunks_df).select(
        KEY, "upload_id", F.col("value").alias(LOGO)
    )
    rejected_df = (
        lookup_join(
            tracker.status,
            snapshot.read([KEY]).withColumn("stored", F.lit(True)),
            [KEY],
            "left",
        )
        .select("upload_id", KEY, "complete", F.isnotnull("stored").alias("key_stored"))
        .filter(~(F.col("complete") & F.col("key_stored")))
    )
    updated_snapshot, _ = run_concurrently(
        spark,
        lambda: update_by_key(table, logos_df, name="attach uploads", keys=latest_df),
        lambda: rejected_df.write.parquet(f"{table.path}/reports/unusable_uploads"),
    )
    return updated_snapshot.read([KEY, "upload_id", LOGO], FINGERPRINTS).select(
        KEY,
        "upload_id",
        F.col(LOGO).bytes.alias("logo_bytes"),
        F.col(LOGO).sha256.alias("logo_sha256"),
    )


class UploadTracker:
    """Track upload completeness from chunk metadata. ``chunks_df`` needs a ``filled`` flag but not the chunk bytes.

    ``status`` has one row per upload, with the key, ``chunk_count``, ``sent_at`` and ``piece_id`` of
    its latest chunk. Chunks are deduplicated to the latest per expected chunk number, and ``n_present``
    counts those that have data. An upload is ``complete`` if no chunk is missing.
    """

    def __init__(self, chunks_df: DataFrame):
        metadata = F.struct("sent_at", "piece_id", KEY, "chunk_count", "filled")
        self._slots = materialize(
            chunks_df.groupBy("upload_id", "chunk_no").agg(
                F.max(metadata).alias("piece")
            )
        )
        self._present = (
            F.col("piece.filled")
            & (F.col("chunk_no") >= 0)
            & (F.col("chunk_no") < F.col("chunk_count"))
        )
        latest_df = self._slots.groupBy("upload_id").agg(F.max("piece").alias("latest"))
        headers_df = latest_df.select("upload_id", "latest.*").drop("filled")
        self.status = materialize(
            lookup_join(self._slots, headers_df, ["upload_id"])
            .groupBy(*headers_df.columns)
            .agg(F.count_if(self._present).alias("n_present"))
            .withColumn(
                "complete",
                (F.col("n_present") > 0) & (F.col("n_present") == F.col("chunk_count")),
            )
        )

    def assemble(self, uploads_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
        """Return the complete uploads in ``uploads_df``, a subset of ``status``, with their reassembled ``value``.

        If the required chunk IDs are small enough to broadcast, all other chunks are dropped during the scan
        and the required ones are shuffled only once.
        """
        required_df = (
            lookup_join(
                self._slots, uploads_df.filter(F.col("complete")), ["upload_id"]
            )
            .filter(self._present)
            .select(F.col("piece.piece_id").alias("used_id"), *uploads_df.columns)
        )
        data_df = chunks_df.select(
            F.col("piece_id").alias("used_id"), "chunk_no", "chunk"
        )
        return reassemble_chunks(
            data_df.join(broadcast_if_small(required_df), "used_id"), uploads_df.columns
        ).drop("n_chunks")

    def with_values(self, chunks_df: DataFrame) -> DataFrame:
        """Return all rows of ``status`` with their reassembled ``value``, which is null for incomplete uploads."""
        incomplete_df = self.status.filter(~F.col("complete"))
        return self.assemble(self.status, chunks_df).unionByName(
            incomplete_df, allowMissingColumns=True
        )
