"""Split large values into numbered chunks of bounded size, and reassemble them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8000


def chunk_values(
    df: DataFrame, key: Sequence[str], column: str, chunk_size: int = CHUNK_BYTES
) -> DataFrame:
    """Split ``column`` into one row per chunk, with the key, a zero-based ``chunk_no``, ``chunk_count`` and ``chunk``.

    Text is split by bytes, even within a multi-byte character. An empty value produces one empty chunk and a
    null produces none, so the two remain distinguishable.
    """
    if chunk_size < 1:
        raise ValueError("a chunk must hold at least one byte")
    chunk = F.substring("_value", F.col("chunk_no") * chunk_size + 1, chunk_size)
    return (
        df.filter(F.isnotnull(column))
        .select(*key, F.col(column).cast("binary").alias("_value"))
        .withColumn(
            "chunk_count",
            F.greatest(
                F.ceil(F.octet_length("_value") / chunk_size).cast("int"), F.lit(1)
            ),
        )
        .withColumn(
            "chunk_no", F.explode(F.sequence(F.lit(0), F.col("chunk_count") - 1))
        )
        .select(*key, "chunk_no", "chunk_count", chunk.alias("chunk"))
    )


def reassemble_chunks(chunks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reassemble `chunk_values` output into the key, ``n_chunks`` and the binary ``value``, ignoring duplicates.

    Chunks are deduplicated before the single shuffle, so a group is no larger than its reassembled value.
    """
    # The Column API does not support ordered aggregates.
    ordered_concat = F.expr("listagg(chunk) WITHIN GROUP (ORDER BY chunk_no)")
    return (
        chunks.groupBy(*key)
        .agg(F.collect_set(F.struct("chunk_no", "chunk")).alias("_pieces"))
        .select(*key, F.inline("_pieces"))
        .groupBy(*key)
        .agg(F.count("*").cast("int").alias("n_chunks"), ordered_concat.alias("value"))
    )


def reassemble_unique_chunks(chunks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like `reassemble_chunks`, but for deduplicated input, so single-chunk values skip the shuffle."""
    single_chunk_df = chunks.filter(F.col("chunk_count") == 1).select(
        *key, "chunk_count", "chunk"
    )
    return reassemble_chunks(chunks.filter(F.col("chunk_count") > 1), key).union(
        single_chunk_df
    )
