"""Split rows into narrow base rows and offloaded values, and rehydrate them with joins.

Offloaded values are content-addressed: a reference holds the ID of the write that stored the
value, its SHA-256 and its length. As a result, values are deduplicated within a write, size and
equality checks need no fetch, and base rows can be rewritten independently.
"""

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from stowage.functions import byte_length
from stowage.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from stowage.operators.placement import (
    moves,
    ref_of,
    size_column_name,
    with_offload_flags,
    with_sizes,
)
from stowage.scratch import materialize
from stowage.spec import TableSpec

REF_TYPE = "struct<stored_in: string, sha256: string, bytes: bigint>"
SIDE_SCHEMA = "stored_in string, sha256 string, bytes bigint, value binary"

# Bytes allowed for a side table row's address and value summary when estimating broadcast size.
SIDE_ROW_BYTES = 256

# Maps a column to a function whose small result, such as a length or a digest, is returned instead of the value.
Summaries = Mapping[str, Callable[[Column], Column]]

# Maps a column to the values that its pending references point to, as a DataFrame with a single ``value`` column.
SharedValues = Mapping[str, DataFrame]


class Side(NamedTuple):
    """The side table of one column's offloaded values, with upper bounds on their count and total size.

    ``rows`` is partitioned by ``write_id`` and by ``prefix``, the first ``prefix_bits`` bits of the digest.
    """

    rows: DataFrame
    n_values: int
    value_bytes: int
    prefix_bits: int

    def only(self, refs: Collection[Row]) -> "Side":
        """Filter to the values of a few references, using predicates that prune partitions, row groups and pages."""
        write_ids = {ref.stored_in for ref in refs}
        lengths = {ref.sha256: ref.bytes for ref in refs}
        prefixes = {int(digest, 16) >> (256 - self.prefix_bits) for digest in lengths}
        partition_filter = F.col("write_id").isin(write_ids) & F.col("prefix").isin(
            prefixes
        )
        df = self.rows.filter(partition_filter & F.col("sha256").isin(set(lengths)))
        return Side(
            df,
            len(write_ids) * len(lengths),
            len(write_ids) * sum(lengths.values()),
            self.prefix_bits,
        )

    def holding(self, base_df: DataFrame, name: str) -> "Side":
        """Filter to the values referenced by column ``name`` of ``base_df``, which can be any size.

        Spark applies dynamic partition pruning, and no references are collected to the driver.
        """
        metrics = Observation()
        refs = base_df.select(f"{ref_of(name)}.*").dropna().distinct()
        lookup_df = materialize(
            refs.observe(
                metrics, F.count("*").alias("n_values"), F.sum("bytes").alias("n_bytes")
            )
        )
        n_values = metrics.get["n_values"]
        # At most one row per partition. Dynamic partition pruning requires a filter on this side of the join.
        partitions = (
            lookup_df.filter(F.col("bytes") >= 0)
            .select(
                F.col("stored_in").alias("write_id"),
                digest_prefix(self.prefix_bits).alias("prefix"),
            )
            .distinct()
        )
        addresses = broadcast_if_small(
            lookup_df.select("stored_in", "sha256"), n_values * SIDE_ROW_BYTES
        )
        df = self.rows.join(F.broadcast(partitions), partitions.columns, "left_semi")
        df = df.join(addresses, addresses.columns, "left_semi")
        return Side(df, n_values, metrics.get["n_bytes"] or 0, self.prefix_bits)


def digest_prefix(n_bits: int) -> Column:
    """Return the first ``n_bits`` bits of the ``sha256`` column as an integer."""
    return F.expr(digest_prefix_sql("sha256", n_bits))


def digest_prefix_sql(digest: str, n_bits: int) -> str:
    """Build SQL that returns the first ``n_bits`` bits of a hexadecimal ``digest`` as an integer."""
    return f"int(shiftright(bigint(conv(left({digest}, 8), 16, 10)), {32 - n_bits}))"


def base_schema(spec: TableSpec) -> str:
    """Return the base row DDL: the table's columns, plus a reference for each offloadable column."""
    return ", ".join(
        [spec.ddl, *(f"{ref_of(field.name)} {REF_TYPE}" for field in spec.movable)]
    )


def to_base_rows(df: DataFrame, spec: TableSpec, write_id: str) -> DataFrame:
    """Replace each value that must be offloaded with a reference into write ``write_id``.

    ``df`` must have the columns of `base_schema`. References to earlier writes are preserved.
    """
    if not spec.movable:
        return df
    columns = {}
    for name in (field.name for field in spec.movable):
        ref = F.col(ref_of(name))
        should_offload = F.col(moves(name))
        new_ref = F.struct(
            F.coalesce(ref["stored_in"], F.lit(write_id)).alias("stored_in"),
            F.coalesce(ref["sha256"], F.sha2(name, 256)).alias("sha256"),
            F.col(size_column_name(name)).alias("bytes"),
        )
        columns |= {
            name: F.when(~should_offload, F.col(name)),
            ref_of(name): F.when(should_offload, new_ref),
        }
    return (
        with_offload_flags(with_sizes(df, spec), spec)
        .withColumns(columns)
        .select(*df.columns)
    )


def extract_offloaded_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the values that `to_base_rows` offloads as ``(column_name, sha256, value)``, including duplicates."""
    names = [field.name for field in spec.movable]
    return (
        with_offload_flags(with_sizes(df, spec), spec)
        .select(
            *(
                F.when(F.col(moves(name)), F.col(name).cast("binary")).alias(name)
                for name in names
            )
        )
        .unpivot([], names, "column_name", "value")
        .filter(F.isnotnull("value"))
        .select("column_name", F.sha2("value", 256).alias("sha256"), "value")
    )


def is_always_offloaded(value: Column, spec: TableSpec, name: str) -> Column:
    """Return whether ``value`` would be offloaded regardless of the other values in its row."""
    policy = spec.placement
    if spec[name] not in spec.movable:
        return F.lit(False)
    if spec[name].large and policy.large_apart:
        return value.isNotNull()
    return value.isNotNull() & (
        F.octet_length(value) > max(policy.budget, policy.ref_bytes)
    )


def pending_ref(value: Column) -> Column:
    """Build a pending reference to ``value``. The next write must receive the value through ``shared``."""
    return F.struct(F.lit(None), F.sha2(value, 256), byte_length(value)).cast(REF_TYPE)


def summarize_inline_values(base_df: DataFrame, summaries: Summaries) -> DataFrame:
    """Replace inline values with their summaries, leaving references unchanged."""
    return base_df.withColumns(
        {name: summary_fn(F.col(name)) for name, summary_fn in summaries.items()}
    )


def rehydrate(
    base_df: DataFrame, sides: Mapping[str, Side], spec: TableSpec, summaries: Summaries
) -> DataFrame:
    """Join offloaded values back into their base rows, from the side table of each column in ``sides``.

    Pass only the side tables that are needed: Spark does not eliminate a left join even if its output is unused.

    Columns in ``summaries`` must already have been processed by `summarize_inline_values`. Their offloaded
    values are summarized before the join, once per stored value, so the full values are never shuffled.

    Side tables too large to broadcast are joined only to the rows that reference one of them. The
    remaining rows, usually the majority, bypass the shuffle.
    """
    n_bytes = {
        name: side.n_values * SIDE_ROW_BYTES
        + (0 if name in summaries else side.value_bytes)
        for name, side in sides.items()
    }

    def rehydrate_columns(df: DataFrame, names: list[str]) -> DataFrame:
        input_df = df
        # Join unbounded columns last so that their values are not carried through further joins.
        for name in sorted(names, key=lambda name: spec[name].large):
            ref = F.col(ref_of(name))
            value = F.col("value").cast(spec[name].stored_type)
            payload = F.struct(
                (summaries[name](value) if name in summaries else value).alias("value")
            )
            lookup = sides[name].rows.select(
                F.concat("stored_in", "sha256").alias("_address"),
                payload.alias("_found"),
            )
            join_key = F.concat(ref["stored_in"], ref["sha256"]).alias("_address")
            rehydrated_value = (
                F.when(ref.isNull(), F.col(name))
                .when(F.isnotnull("_found"), F.col("_found.value"))
                .otherwise(
                    F.raise_error(
                        F.concat(
                            F.lit(f"the side table of {name} lacks the value "),
                            ref["sha256"],
                        )
                    )
                )
            )
            df = df.select("*", join_key)
            keys = input_df.select(join_key)
            joined_df = lookup_join(
                df, lookup, ["_address"], "left", n_bytes=n_bytes[name], keys=keys
            )
            df = joined_df.withColumn(name, rehydrated_value).drop("_address", "_found")
        return df

    if shuffle_columns := [name for name in sides if not fits_broadcast(n_bytes[name])]:
        has_ref = F.coalesce(*map(ref_of, shuffle_columns)).isNotNull()
        base_df = base_df.filter(~has_ref).unionByName(
            rehydrate_columns(base_df.filter(has_ref), shuffle_columns)
        )
    return rehydrate_columns(
        base_df, [name for name in sides if name not in shuffle_columns]
    )
