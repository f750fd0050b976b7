"""Compute row sizes and decide which values stay inline and which are offloaded.

Each decision depends only on the value lengths within one row, so placement is a pure projection:
no shuffle, and no array functions that would fall back from codegen.

These functions accept both plain rows and the base rows of a stored table. In a base row, an
offloaded value is null and its reference is in the column named by `ref_of`.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import byte_length
from stowage.spec import Field, Placement, TableSpec

IN_ROW, ROW_OVERFLOW, LOB = TIERS = ("IN_ROW", "ROW_OVERFLOW", "LOB")


def ref_of(name: str) -> str:
    """Return the name of the reference column for offloaded values of column ``name``."""
    return f"{name}__ref"


def size_column_name(name: str) -> str:
    """Return the name of the byte-length column that `with_sizes` adds for column ``name``."""
    return f"{name}__bytes"


def moves(name: str) -> str:
    """Return the name of the flag column that `with_offload_flags` adds for column ``name``."""
    return f"{name}__moves"


def with_sizes(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the byte length of each variable-width value, inline or offloaded. Null values have a null length."""
    return df.withColumns(_sizes(spec, _fields_with_refs(df, spec)))


def with_offload_flags(sized_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a flag for each variable-width value indicating whether it is offloaded.

    Values are offloaded longest first until the row fits, so a value is offloaded exactly when the
    row is still over budget after offloading all longer values. Ties go to the earlier column.
    A value no longer than a reference is never worth offloading, and one that is already
    offloaded stays offloaded.
    """
    return sized_df.withColumns(move_decisions(spec, _fields_with_refs(sized_df, spec)))


def compute_placement_from_sizes(sized_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute placement like `place`, for rows that have only the length columns named by `size_column_name`."""
    return with_offload_flags(sized_df, spec).withColumns(_placement_metrics(spec))


def place(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add per-row storage metrics under the table's placement policy.

    ``row_bytes`` and ``base_bytes`` are the row size before and after offloading. ``n_moved`` and
    ``moved_bytes`` cover offloaded values; ``n_large`` and ``large_bytes`` cover non-null values of
    unbounded columns, inline or offloaded. ``tier`` is LOB if an unbounded value is offloaded,
    ROW_OVERFLOW if only bounded values are, and IN_ROW otherwise. Rows that still do not fit are
    kept, with ``base_bytes`` above the budget.

    Base rows are reported as written: a value counts as offloaded if it has a reference.
    """
    if _fields_with_refs(df, spec):
        spec = spec.but(
            placement=Placement(budget=None, ref_bytes=spec.placement.ref_bytes)
        )
    return compute_placement_from_sizes(with_sizes(df, spec), spec)


def footprint(
    placement_df: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate the output of `place` into row counts, byte totals and any ``extra_aggs`` per group and tier.

    ``payload_bytes`` and ``n_payloads`` cover non-null values of unbounded columns, inline or
    offloaded. A value counts once for each row that contains it, even if it is deduplicated in storage.
    """
    return placement_df.groupBy(*by, "tier").agg(
        F.count("*").alias("n_rows"),
        F.sum("n_moved").alias("n_moved"),
        F.sum("n_large").alias("n_payloads"),
        F.sum("base_bytes").alias("base_bytes"),
        F.max("base_bytes").alias("max_base_bytes"),
        F.sum("moved_bytes").alias("moved_bytes"),
        F.sum("large_bytes").alias("payload_bytes"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def total_width(fields: Sequence[Field]) -> Column:
    """Return the total size of ``fields`` in bytes. Requires the columns added by `with_sizes`."""
    fixed_bytes = F.lit(sum(field.fixed_bytes or 0 for field in fields)).cast("bigint")
    return sum(
        (
            F.zeroifnull(size_column_name(field.name))
            for field in fields
            if field.fixed_bytes is None
        ),
        fixed_bytes,
    )


def max_tier(fields: Sequence[Field]) -> Column:
    """Return the highest storage tier among ``fields``. Requires the columns added by `with_offload_flags`."""
    large_first = sorted(fields, key=lambda field: not field.large)
    tiers = (
        F.when(F.col(moves(field.name)), LOB if field.large else ROW_OVERFLOW)
        for field in large_first
    )
    return F.coalesce(*tiers, F.lit(IN_ROW))


def _fields_with_refs(df: DataFrame, spec: TableSpec) -> tuple[Field, ...]:
    """Return the fields that have a reference column in ``df``."""
    return tuple(field for field in spec.variable if ref_of(field.name) in df.columns)


# Cache the expressions below: they take hundreds of JVM calls to build, and every write needs them.


@lru_cache
def _sizes(spec: TableSpec, referring: tuple[Field, ...]) -> dict[str, Column]:
    sizes = {field: byte_length(field.name) for field in spec.variable}
    sizes |= {
        field: F.coalesce(f"{ref_of(field.name)}.bytes", sizes[field])
        for field in referring
    }
    return {size_column_name(field.name): size for field, size in sizes.items()}


@lru_cache
def move_decisions(
    spec: TableSpec, referring: tuple[Field, ...] = ()
) -> dict[str, Column]:
    """Build the columns for `with_offload_flags`. Only fields in ``referring`` are checked for existing references."""
    policy = spec.placement
    forced_flags = dict.fromkeys(spec.variable, F.lit(False))
    forced_flags |= {field: F.isnotnull(ref_of(field.name)) for field in referring}
    if policy.large_apart:
        forced_flags |= {
            field: F.isnotnull(size_column_name(field.name))
            for field in spec.movable
            if field.large
        }

    offload_flags = dict(forced_flags)
    if policy.budget is not None:
        inline_sizes = [
            F.when(forced_flags[f], policy.ref_bytes).otherwise(
                F.zeroifnull(size_column_name(f.name))
            )
            for f in spec.movable
        ]
        unmovable_bytes = total_width(
            [field for field in spec.stored if field not in spec.movable]
        )
        for i, (field, size) in enumerate(zip(spec.movable, inline_sizes, strict=True)):
            earlier_sizes = (
                F.when(other >= size, policy.ref_bytes).otherwise(other)
                for other in inline_sizes[:i]
            )
            later_sizes = (
                F.when(other > size, policy.ref_bytes).otherwise(other)
                for other in inline_sizes[i + 1 :]
            )
            remaining_width = sum(
                (*earlier_sizes, *later_sizes), unmovable_bytes + size
            )
            offload_flags[field] |= (size > policy.ref_bytes) & (
                remaining_width > policy.budget
            )
    return {moves(field.name): flag for field, flag in offload_flags.items()}


@lru_cache
def _placement_metrics(spec: TableSpec) -> dict[str, Column]:
    names = [field.name for field in spec.variable]
    large_fields = [field for field in spec.variable if field.large]
    zero = F.lit(0).cast("bigint")
    row_bytes = total_width(spec.stored)
    n_moved = sum((F.col(moves(name)).cast("int") for name in names), F.lit(0))
    moved_bytes = sum(
        (
            F.when(F.col(moves(name)), F.col(size_column_name(name))).otherwise(0)
            for name in names
        ),
        zero,
    )
    return {
        "row_bytes": row_bytes,
        "base_bytes": row_bytes - moved_bytes + spec.placement.ref_bytes * n_moved,
        "moved_bytes": moved_bytes,
        "n_moved": n_moved,
        "large_bytes": total_width(large_fields),
        "n_large": sum(
            (
                F.isnotnull(size_column_name(field.name)).cast("int")
                for field in large_fields
            ),
            zero,
        ),
        "tier": max_tier(spec.variable),
    }
