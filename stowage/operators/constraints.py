"""Column constraints that Parquet does not enforce: defaults, not-null, length limits and keys."""

import operator
from collections.abc import Mapping, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import byte_length
from stowage.operators.offload import REF_TYPE
from stowage.operators.placement import ref_of
from stowage.spec import Field, TableSpec

VIOLATION_TYPE = "struct<column_name: string, rule: string, value_bytes: bigint, limit_bytes: bigint>"


class WriteRejectedError(ValueError):
    """The entire write was rejected, and the table is unchanged."""


class KeyViolationError(WriteRejectedError):
    """The write would have left a null or duplicate key in the table."""


class RuleViolationError(WriteRejectedError):
    """The write contains rows that violate column rules. ``n_rows`` holds their counts by column and rule."""

    def __init__(self, n_rows: Mapping[tuple[str, str], int]):
        super().__init__(
            "; ".join(
                f"{n} rows break {rule} on {column}"
                for (column, rule), n in n_rows.items()
            )
        )
        self.n_rows = n_rows


class ColumnRule(NamedTuple):
    column: str
    name: str
    is_broken: Column
    limit_bytes: int | None = None


def column_default(field: Field) -> Column:
    """Return the default value for a column omitted from a write."""
    return (F.expr(field.default) if field.default else F.lit(None)).cast(
        field.stored_type
    )


def conform_to_spec(
    df: DataFrame, spec: TableSpec, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Conform ``df`` to the table's write schema, matching columns by name.

    An omitted column gets its default, or null; an explicit null stays null. An unknown column
    raises an error unless it is listed in ``passthrough``. In a base row, a non-null inline value
    overrides the column's reference.
    """
    given = frozenset(name.lower() for name in df.columns)
    if unknown := given - {
        *spec.stored_names,
        *(ref_of(field.name) for field in spec.movable),
        *passthrough,
    }:
        raise ValueError(f"the table stores no columns named {sorted(unknown)}")
    return df.select(*_base_columns(spec, given), *passthrough)


@lru_cache
def _base_columns(spec: TableSpec, given: frozenset[str]) -> list[Column]:
    columns = {}
    for field in spec.stored:
        columns[field.name] = (
            F.col(field.name).cast(field.stored_type)
            if field.name in given
            else column_default(field)
        )
    for field in spec.movable:
        ref = ref_of(field.name)
        columns[ref] = (
            F.when(F.isnull(field.name), F.col(ref))
            if ref in given
            else F.lit(None).cast(REF_TYPE)
        )
    return [column.alias(name) for name, column in columns.items()]


def rename_by_position(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename the columns of ``df`` by position to match the table, skipping the identity column."""
    identity_column = spec.identity and spec.identity.column
    names = [name for name in spec.stored_names if name != identity_column]
    if len(df.columns) != len(names):
        raise ValueError(f"{len(df.columns)} columns were given for {names}")
    return df.toDF(*names)


def select_with_computed(
    df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` from stored rows, evaluating any computed columns."""

    def resolve_column(field: Field) -> Column | str:
        return (
            F.expr(field.computed).cast(field.stored_type).alias(field.name)
            if field.computed
            else field.name
        )

    return df.select(*(resolve_column(spec[name]) for name in columns))


def apply_defaults(
    df: DataFrame, spec: TableSpec, omitted: Mapping[str, str]
) -> DataFrame:
    """Apply defaults per row. ``omitted`` maps each column to the flag column that marks it as omitted."""
    return df.withColumns(
        {
            name: F.when(F.col(flag), column_default(spec[name])).otherwise(F.col(name))
            for name, flag in omitted.items()
        }
    )


def is_valid(spec: TableSpec) -> Column:
    """Return whether a row satisfies all not-null and length constraints. The result is never null."""
    return reduce(
        operator.and_,
        (~rule.is_broken.eqNullSafe(True) for rule in _column_rules(spec)),
        F.lit(True),
    )


def broken_rules(spec: TableSpec) -> Column:
    """Return an array with one ``(column_name, rule, value_bytes, limit_bytes)`` per rule that a row violates."""
    violations = []
    for rule in _column_rules(spec):
        value_bytes = (
            F.lit(None) if rule.limit_bytes is None else byte_length(rule.column)
        )
        violation = F.struct(
            F.lit(rule.column), F.lit(rule.name), value_bytes, F.lit(rule.limit_bytes)
        )
        violations.append(F.when(rule.is_broken, violation.cast(VIOLATION_TYPE)))
    return F.array_compact(F.array(*violations).cast(f"array<{VIOLATION_TYPE}>"))


def require_valid(df: DataFrame, spec: TableSpec) -> None:
    """Raise `RuleViolationError` if any row violates a column rule. ``df`` must come from `conform_to_spec`."""
    rules = _column_rules(spec, referring=spec.movable)
    counts = (
        df.agg(*(F.count_if(rule.is_broken) for rule in rules)).first() if rules else ()
    )
    if violations := {
        (rule.column, rule.name): count
        for rule, count in zip(rules, counts, strict=True)
        if count
    }:
        raise RuleViolationError(violations)


def require_unique_key(
    df: DataFrame,
    key: Sequence[str],
    existing: DataFrame | None = None,
    n_buckets: int = 0,
) -> int:
    """Return the row count of ``df``, or raise `KeyViolationError` if a key is null, duplicated or in ``existing``.

    If ``existing`` is bucketed into ``n_buckets``, the incoming keys are repartitioned to match, so the existing
    keys are not shuffled.
    """
    key_counts = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    is_violation = reduce(operator.or_, map(F.isnull, key), F.col("_rows") > 1)
    flagged = key_counts.withColumn("_offends", is_violation)
    if existing is not None:
        incoming_keys = (
            key_counts.repartition(n_buckets, *key) if n_buckets else key_counts
        )
        collisions = existing.select(*key).join(incoming_keys, list(key), "left_semi")
        flagged = flagged.union(collisions.select(*key, F.lit(0), F.lit(True)))
    n_rows, example = flagged.agg(
        F.sum("_rows"), F.min(F.when(F.col("_offends"), F.to_json(F.struct(*key))))
    ).first()
    if example is not None:
        raise KeyViolationError(
            f"the key on {', '.join(key)} is null, repeated or already stored, as in {example}"
        )
    return n_rows or 0


def _column_rules(spec: TableSpec, referring: Sequence[Field] = ()) -> list[ColumnRule]:
    """Build the table's column rules. Offloaded values in ``referring`` columns are checked via their references."""
    rules = []
    for field in spec.stored:
        offloaded_bytes = (
            F.col(f"{ref_of(field.name)}.bytes") if field in referring else F.lit(None)
        )
        if not field.nullable and not (
            spec.identity and spec.identity.column == field.name
        ):
            rules.append(
                ColumnRule(
                    field.name,
                    "not_null",
                    F.isnull(field.name) & offloaded_bytes.isNull(),
                )
            )
        if field.max_bytes is not None:
            too_long = (
                F.coalesce(byte_length(field.name), offloaded_bytes) > field.max_bytes
            )
            rules.append(ColumnRule(field.name, "max_bytes", too_long, field.max_bytes))
    return rules
