"""Joins that broadcast a side only when its size is known, and salt hot keys when it is too large to broadcast.

Spark's automatic broadcast decision uses compressed file sizes, which greatly underestimate
tables with large values.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from stowage.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 << 20

# Split hot keys into salt buckets smaller than a partition, because hashing distributes the buckets unevenly.
PIECES_PER_PARTITION = 8


class SizedDataFrame(NamedTuple):
    rows: DataFrame
    n_rows: int
    n_bytes: int


def fits_broadcast(n_bytes: float) -> bool:
    return n_bytes <= BROADCAST_LIMIT_BYTES


def materialize_with_size(side: DataFrame) -> SizedDataFrame:
    """Materialize ``side`` and return it with its row count and in-memory size in bytes."""
    observation = Observation()
    n_bytes = F.sum(_row_bytes(side.schema)).alias("n_bytes")
    side = materialize(side.observe(observation, F.count("*").alias("n_rows"), n_bytes))
    return SizedDataFrame(
        side, observation.get["n_rows"], observation.get["n_bytes"] or 0
    )


def broadcast_if_small(side: DataFrame, n_bytes: float | None = None) -> DataFrame:
    """Hint a join on unique keys: broadcast ``side`` up to `BROADCAST_LIMIT_BYTES`, otherwise use sort-merge.

    The side is measured with `materialize_with_size` unless ``n_bytes`` gives an upper bound on its size.
    """
    if n_bytes is None:
        side, _, n_bytes = materialize_with_size(side)
    return side.hint("broadcast" if fits_broadcast(n_bytes) else "merge")


def null_safe_filter_join(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a semi or anti join on ``key``, using null-safe equality."""
    return rows.join(
        keys.select(F.struct(*key).alias("_sought")),
        F.struct(*key) == F.col("_sought"),
        how,
    )


def lookup_join(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    n_bytes: float | None = None,
    keys: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``side`` with one row per key (inner, left, semi or anti).

    A small side is broadcast, as in `broadcast_if_small`; an infinite ``n_bytes`` disables the broadcast
    without measuring. Otherwise each hot key, including null, is salted in proportion to its share of
    ``rows``, and its lookup row is replicated for every salt. Counting keys takes one extra narrow
    scan of ``rows``, or of ``keys`` if the caller has a cheaper source of the same keys. That scan is
    skipped if ``counted_in`` names a column of ``side`` that holds precomputed counts.
    """
    on = list(on)
    if n_bytes is None:
        side, _, n_bytes = materialize_with_size(side)
    if fits_broadcast(n_bytes):
        return rows.join(F.broadcast(side), on, how)

    key_counts = (
        side.select(*on, counted_in)
        if counted_in
        else (rows if keys is None else keys).groupBy(*on).count()
    )
    hot_keys = F.broadcast(_find_hot_keys(key_counts.toDF(*on, "_count"), on))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            hot_keys, F.struct(*on) == F.col("_hot_key"), "left"
        ).fillna({"_n_salts": 1})
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    # The salt is deterministic per row, so a retried task sends each row to the same partition.
    hash_columns = [
        f"`{field.name}`"
        for field in rows.schema
        if not isinstance(field.dataType, BinaryType)
    ]
    salted_df = with_salt(rows, F.pmod(F.xxhash64(*hash_columns), F.col("_n_salts")))
    replicated_df = with_salt(
        side, F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _find_hot_keys(key_counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one equal-sized salt bucket. There are fewer such keys than buckets."""
    n_buckets = PIECES_PER_PARTITION * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = F.ceil(
        F.col("_count") * n_buckets / key_counts.agg(F.sum("_count")).scalar()
    )
    return key_counts.select(
        F.struct(*on).alias("_hot_key"), n_salts.alias("_n_salts")
    ).filter(F.col("_n_salts") > 1)


def _row_bytes(schema: StructType, prefix: str = "") -> Column:
    """Estimate a row's in-memory size: an 8-byte word per field, plus its variable-length data."""
    total = F.lit(8 * (len(schema) + 1)).cast("bigint")
    for field in schema:
        column = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            total += _row_bytes(field.dataType, f"{column}.")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            total += F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType)):
            raise TypeError(f"cannot measure the collection column {field.name}")
    return total
