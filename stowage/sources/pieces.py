"""Store large values as chunks with a Merkle tree, so that byte ranges can be read and verified independently.

The chunks' SHA-256 digests are hashed in pairs from left to right, level by level, up to the value's root. An
unpaired last digest is promoted unchanged. Levels at a fixed interval are persisted as tiers, in *pages* of adjacent
digests, so no step collects more than one page of a value, regardless of its size. Reads trust only the roots:
each required page is verified against the tier above, and each chunk against its page.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import byte_length
from stowage.operators.chunks import CHUNK_BYTES, reassemble_chunks
from stowage.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_with_size,
)
from stowage.sources.location import Location
from stowage.sources.parquet import LARGE_VALUE_OPTIONS, clustered, build_pruning_filter

SERVED = "served"
REFUSED = "refused"
UNKNOWN = "unknown"

# Bytes that a digest adds to a row's in-memory size.
DIGEST_CELL_BYTES = 40


class ChunkStore:
    """An immutable chunk store created by `write` in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        layout = json.loads((Location(spark, path) / "layout.json").read_text())
        self.key = layout["key"]
        self.piece_bytes = layout["piece_bytes"]
        self._page_bits = layout["page_bits"]
        self._n_tiers = layout["n_tiers"]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        key: Sequence[str],
        piece_bytes: int = CHUNK_BYTES,
        page_bits: int = 8,
    ) -> ChunkStore:
        """Write ``df`` (key, chunk_no, chunk) to a new directory, with 2 ** ``page_bits`` digests per page.

        Each value's chunks must be numbered from 0 without gaps or duplicates, and all but the last must be
        ``piece_bytes`` long. A value never has to fit in one cell, so it may exceed Spark's 2 GB limit. The store
        can be opened only after the write completes.
        """
        spark, key = df.sparkSession, list(key)
        chunks_df = df.select(*key, F.col("chunk_no").cast("bigint"), "chunk")
        metadata_cols = {
            "bytes": byte_length("chunk"),
            "sha256": _digest(F.col("chunk")),
        }
        chunks_df = clustered(chunks_df, [*key, "chunk_no"]).withColumns(metadata_cols)
        chunks_df.write.options(**LARGE_VALUE_OPTIONS).parquet(f"{path}/pieces")
        chunks_df = spark.read.schema(chunks_df.schema).parquet(f"{path}/pieces")
        max_chunk_no = chunks_df.agg(F.max("chunk_no")).first()[0] or 1

        nodes_df = chunks_df.select(
            *key, F.col("chunk_no").alias("node_no"), "bytes", "sha256"
        )
        n_tiers = -(-max_chunk_no.bit_length() // page_bits)
        for tier in range(n_tiers):
            pages_df = _build_pages(
                nodes_df, key, page_bits, piece_bytes << tier * page_bits
            )
            pages_df.sortWithinPartitions(*key, "page_no").write.parquet(
                f"{path}/tree/{tier}"
            )
            pages_df = spark.read.schema(pages_df.schema).parquet(f"{path}/tree/{tier}")
            nodes_df = pages_df.select(
                *key, "page_no", "bytes", _page_merkle_root(page_bits)
            ).toDF(*nodes_df.columns)
        nodes_df.drop("node_no").toDF(*key, "value_bytes", "root").write.parquet(
            f"{path}/roots"
        )
        layout = {
            "key": key,
            "piece_bytes": piece_bytes,
            "page_bits": page_bits,
            "n_tiers": n_tiers,
        }
        (Location(spark, path) / "layout.json").publish_text(json.dumps(layout))
        return cls(spark, path)

    @property
    def roots(self) -> DataFrame:
        """The key, ``value_bytes`` and Merkle ``root`` of every value."""
        return self._spark.read.parquet(f"{self.path}/roots")

    def read_ranges(self, requests_df: DataFrame) -> DataFrame:
        """Read and verify the byte ranges in ``requests_df`` (key, 0-based ``offset``, ``length``, any other columns).

        Adds the value's ``root``, the range clamped to the value's bounds (``range_offset``, ``range_bytes``), the
        number of chunks it overlaps (``n_pieces``), its ``content`` and a ``status``. The status is ``served`` on
        success, ``refused`` if a chunk or an ancestor page is corrupt or missing, or ``unknown`` if the value does not
        exist or the key, offset or length is null. Only served ranges have content. Duplicate ranges are reassembled
        once, and each range must fit in a single cell.
        """
        range_key = [*self.key, "range_offset", "range_bytes"]
        chunk_no = F.col("chunk_no")
        start = F.col("range_offset")
        stop = F.col("range_offset") + F.col("range_bytes")
        first_chunk, last_chunk = (
            F.call_function("div", offset, F.lit(self.piece_bytes))
            for offset in (start, stop - 1)
        )

        def clamp_offset(offset: Column) -> Column:
            return F.least(F.greatest(offset, F.lit(0)), "value_bytes")

        # Cast to decimal so that offset + length cannot overflow.
        request_start = F.col("offset")
        request_stop = F.col("offset").cast("decimal(20,0)") + F.col("length")
        range_cols = {
            "range_offset": clamp_offset(request_start),
            "range_bytes": clamp_offset(F.greatest(request_start, request_stop))
            - clamp_offset(request_start),
        }
        is_known = F.isnotnull("root") & request_stop.isNotNull()
        ranges_df = (
            lookup_join(
                requests_df,
                self.roots.filter(build_pruning_filter(requests_df, self.key[0])),
                self.key,
                "left",
            )
            .withColumns(
                {
                    name: F.when(is_known, value).cast("bigint")
                    for name, value in range_cols.items()
                }
            )
            .withColumn(
                "n_pieces",
                F.when(stop > start, last_chunk - first_chunk + 1)
                .when(is_known, 0)
                .cast("int"),
            )
        )

        overlaps_df = ranges_df.filter(stop > start).select(*range_key).distinct()
        overlaps_df = overlaps_df.withColumn(
            "chunk_no", F.explode(F.sequence(first_chunk, last_chunk))
        )
        chunk_keys_df, n_chunks, n_bytes = materialize_with_size(
            overlaps_df.select(*self.key, "chunk_no").distinct()
        )
        chunks_df = self._verified(
            chunk_keys_df, n_bytes + n_chunks * DIGEST_CELL_BYTES
        )
        low = F.greatest(start - chunk_no * self.piece_bytes, F.lit(0))
        high = stop - chunk_no * self.piece_bytes
        slices_df = lookup_join(
            overlaps_df,
            chunks_df,
            chunk_keys_df.columns,
            n_bytes=n_bytes + n_chunks * self.piece_bytes,
        )
        slices_df = slices_df.withColumn(
            "chunk",
            F.substring("chunk", (low + 1).cast("int"), (high - low).cast("int")),
        )

        content = F.coalesce("value", F.lit(b""))
        is_complete = byte_length(content) == F.col("range_bytes")
        status = F.when(is_complete, SERVED).when(is_known, REFUSED).otherwise(UNKNOWN)
        result_cols = F.when(is_complete, content).alias("content"), status.alias(
            "status"
        )
        result_df = lookup_join(
            ranges_df, reassemble_chunks(slices_df, range_key), range_key, "left"
        )
        return result_df.select(
            *requests_df.columns, "root", *range_cols, "n_pieces", *result_cols
        )

    def _verified(self, chunk_keys_df: DataFrame, n_bytes: int) -> DataFrame:
        """Return the requested chunks that have a valid Merkle path. ``chunk`` is null on a digest mismatch.

        ``n_bytes`` is an upper bound on the size of their digests. Digests are compared in projections because Spark
        would turn a filter into a join key and hash every scanned row.
        """
        key = self.key
        page_bits = self._page_bits
        key_filter = build_pruning_filter(chunk_keys_df, self.key[0])
        trusted_df = self.roots.filter(key_filter).select(
            *key, F.lit(0).alias("node_no"), F.col("root").alias("expected")
        )
        for tier in reversed(range(self._n_tiers + 1)):
            path_nodes_df = chunk_keys_df.select(
                *key, F.shiftright("chunk_no", tier * page_bits).alias("node_no")
            ).distinct()
            trusted_df = trusted_df.join(
                broadcast_if_small(path_nodes_df, n_bytes),
                path_nodes_df.columns,
                "left_semi",
            )
            trusted_df = broadcast_if_small(trusted_df, n_bytes)
            if tier:
                pages_df = self._spark.read.parquet(
                    f"{self.path}/tree/{tier - 1}"
                ).filter(key_filter)
                digests = F.when(
                    _page_merkle_root(page_bits) == F.col("expected"), F.col("digests")
                )
                trusted_df = (
                    pages_df.join(
                        trusted_df.withColumnRenamed("node_no", "page_no"),
                        [*key, "page_no"],
                    )
                    .select(
                        *key,
                        "page_no",
                        F.posexplode(digests).alias("place", "expected"),
                    )
                    .select(
                        *key,
                        (F.shiftleft("page_no", page_bits) + F.col("place")).alias(
                            "node_no"
                        ),
                        "expected",
                    )
                )
        digest_matches = _digest(F.col("chunk")) == F.col("expected")
        return (
            self._spark.read.parquet(f"{self.path}/pieces")
            .filter(key_filter & build_pruning_filter(chunk_keys_df, "chunk_no"))
            .join(
                trusted_df.withColumnRenamed("node_no", "chunk_no"),
                chunk_keys_df.columns,
            )
            .select(
                *chunk_keys_df.columns,
                F.when(digest_matches, F.col("chunk")).alias("chunk"),
            )
        )


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _build_pages(
    nodes_df: DataFrame, key: Sequence[str], page_bits: int, full_node_bytes: int
) -> DataFrame:
    """Group one tier's nodes into pages. Fails unless the nodes in each page cover contiguous byte ranges."""
    members = F.col("members")
    n_members = F.size("members")
    node_checks = F.transform(
        members,
        lambda node, index: (node.node_no == F.shiftleft("page_no", page_bits) + index)
        & (
            (node.bytes == full_node_bytes)
            | ((node.bytes < full_node_bytes) & (index == n_members - 1))
        ),
    )
    is_valid = F.forall(node_checks, lambda passed: passed) & (F.col("page_no") >= 0)
    error_msg = F.concat(
        F.lit("pieces are missing, repeated or of the wrong length in "),
        F.to_json(F.struct(*key)),
    )
    return (
        nodes_df.groupBy(*key, F.shiftright("node_no", page_bits).alias("page_no"))
        .agg(
            F.sort_array(F.collect_list(F.struct("node_no", "bytes", "sha256"))).alias(
                "members"
            ),
            F.sum("bytes"),
        )
        .select(
            *key,
            "page_no",
            "sum(bytes)",
            F.when(is_valid, members.sha256).otherwise(F.raise_error(error_msg)),
        )
        .toDF(*key, "page_no", "bytes", "digests")
    )


def _page_merkle_root(page_bits: int) -> Column:
    """Compute the Merkle root of a page's ``digests``."""

    def hash_pairs(level: Column, _: Column) -> Column:
        left_indices = F.sequence(
            F.lit(0), F.greatest(F.size(level) - 1, F.lit(0)), F.lit(2)
        )
        return F.transform(
            left_indices,
            lambda i: F.coalesce(
                _digest(F.concat(F.get(level, i), F.get(level, i + 1))), F.get(level, i)
            ),
        )

    return F.get(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(page_bits)), F.col("digests"), hash_pairs
        ),
        0,
    )
