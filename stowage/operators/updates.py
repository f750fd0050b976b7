"""Table modifications: identity appends, literal inserts, idempotent loads, column updates and snapshot diffs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import fingerprint
from stowage.operators.constraints import column_default
from stowage.operators.joins import lookup_join, materialize_with_size
from stowage.operators.offload import (
    REF_TYPE,
    SharedValues,
    is_always_offloaded,
    pending_ref,
)
from stowage.operators.ordering import Order, number_rows
from stowage.operators.placement import ref_of, size_column_name, with_sizes
from stowage.sources.catalog import CatalogTable
from stowage.sources.parquet import build_pruning_filter
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.spec import Field, TableSpec

# Size limit for inlining a lookup value as a literal, which passes through the driver and is sent to every task.
MAX_LITERAL_BYTES = 4 << 20


def next_identity(table: Table | CatalogTable) -> int:
    """Return the next identity value: one step past the last stored value, or the start value if there is none."""
    identity = table.spec.identity
    agg_func = F.max if identity.step > 0 else F.min
    last_id = table.read([identity.column]).agg(agg_func(identity.column)).first()[0]
    return identity.start if last_id is None else last_id + identity.step


def append_with_identity(
    table: Table | CatalogTable, df: DataFrame, order: Order
) -> None:
    """Append ``df`` with gapless identity values assigned by ``order``. Existing rows keep their values.

    ``order`` may use columns that are not in the table; they are dropped before writing.
    """
    spec = table.spec
    numbered_df = number_rows(
        df, order, spec.identity.column, next_identity(table), spec.identity.step
    )
    columns = [name for name in numbered_df.columns if name.lower() in spec.names]
    table.append(
        numbered_df.select(*columns), check_key=spec.identity.column not in spec.key
    )


def insert_values(table: Table | CatalogTable, *rows: Mapping[str, object]) -> None:
    """Append a few literal rows, each a mapping from column name to a Python value or a constant expression."""
    spec = table.spec
    if unknown_cols := {name for row in rows for name in row} - set(spec.names):
        raise ValueError(f"the table stores no columns named {sorted(unknown_cols)}")
    if spec.identity:
        first_id = next_identity(table)
        rows = [
            {**row, spec.identity.column: first_id + i * spec.identity.step}
            for i, row in enumerate(rows)
        ]

    def to_literal(row: Mapping[str, object], field: Field) -> Column:
        value = row.get(field.name, column_default(field))
        # Pass datetimes as strings, since a datetime literal would be interpreted in the local time zone.
        return (
            F.lit(str(value) if isinstance(value, datetime) else value)
            .cast(field.stored_type)
            .alias(field.name)
        )

    literals = F.array(
        *(F.struct(*(to_literal(row, field) for field in spec.stored)) for row in rows)
    )
    has_identity_key = spec.identity is not None and spec.identity.column in spec.key
    table.append(table.spark.tvf.inline(literals), check_key=not has_identity_key)


def exclude_already_loaded(df: DataFrame, table: Table, guard: str) -> DataFrame:
    """Drop rows whose ``guard`` value already exists in the table, making the load idempotent.

    Reads only the table's guard column, pruned using the values in ``df``.
    """
    snapshot = table.snapshot()
    if not snapshot.version.parts:
        return df
    loaded_df = (
        snapshot.read([guard]).filter(build_pruning_filter(df, guard)).distinct()
    )
    return lookup_join(df, loaded_df, [guard], "left_anti")


def filter_by_subquery(df: DataFrame, condition: Column) -> DataFrame:
    """Return all rows if the subquery ``condition``, such as ``~probe.exists()``, is true, and no rows otherwise.

    The condition is part of the plan, so it is not evaluated until the rows are written. A plain filter would scan
    every row before dropping it. Instead, the condition filters a small DataFrame that ``df`` is semi-joined with,
    so adaptive query execution skips the scan of ``df`` when that DataFrame is empty.
    """
    condition_df = (
        df.sparkSession.range(2, numPartitions=1).filter(condition).toDF("_lane")
    )
    return df.join(
        F.broadcast(condition_df),
        F.pmod(F.hash(df[0]), F.lit(2)) == F.col("_lane"),
        "left_semi",
    )


@dataclass(frozen=True)
class Payload:
    """A lookup result: ``cells`` holds the per-row column assignments and ``shared`` the values to write once."""

    found: bool
    cells: dict[str, Column]
    shared: SharedValues


def to_base_cells(value: Column, spec: TableSpec, name: str) -> dict[str, Column]:
    """Build the base-row assignments that store ``value`` in column ``name``.

    A value that is always offloaded is passed as a reference, so it is hashed and stored only once.
    """
    if spec[name] not in spec.movable:
        return {name: value}
    is_offloaded = is_always_offloaded(value, spec, name)
    return {
        name: F.when(~is_offloaded, value),
        ref_of(name): F.when(is_offloaded, pending_ref(value)),
    }


def lookup_payload(
    lookup_df: DataFrame, payload_id: int, source_col: str, spec: TableSpec, name: str
) -> Payload:
    """Fetch ``source_col`` from the lookup row with ``payload_id`` as a payload for target column ``name``.

    The value becomes a literal, so assigning it needs no join regardless of table size. A value over
    `MAX_LITERAL_BYTES` is rejected unless the table offloads it, since it would be copied into every row.
    """
    value_df = lookup_df.filter(F.col("id") == payload_id).select(
        F.col(source_col).alias("value")
    )
    exprs = to_base_cells(F.col("value"), spec, name)
    too_large = (F.octet_length(exprs[name]) > MAX_LITERAL_BYTES).eqNullSafe(True)
    exprs |= {name: F.when(~too_large, exprs[name]), "_too_large": too_large}
    matches = value_df.select(
        *(expr.alias(column) for column, expr in exprs.items())
    ).take(2)
    if len(matches) > 1:
        raise ValueError(f"the lookup has several rows with id {payload_id}")
    if not matches:
        return Payload(False, {}, {})
    if matches[0]["_too_large"]:
        raise ValueError(
            f"payload {payload_id} is too large to copy into every row; give the table a row budget"
        )
    literals = {name: F.lit(matches[0][name]).cast(spec[name].stored_type)}
    if (ref := matches[0].asDict().get(ref_of(name))) is None:
        return Payload(True, literals, {})
    return Payload(
        True,
        literals | {ref_of(name): F.struct(*map(F.lit, ref)).cast(REF_TYPE)},
        {name: value_df},
    )


def update_where(
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
    *,
    reads: Sequence[str] | None = None,
    name: str | None = None,
    shared: SharedValues | None = None,
) -> Snapshot:
    """Apply ``assignments`` to the rows matching ``condition``, recording the update as ``name``.

    All expressions are evaluated against the pre-update row. ``reads`` lists the non-key columns they
    use (default: all); offloaded values of other columns are not read. The length columns named by
    `size_column_name` are always available. Only files with matching rows are rewritten, and
    offloaded values are written only if they are assigned.
    """
    snapshot = table.snapshot()
    spec, base_df = snapshot.spec, snapshot.base
    assignments = {column.lower(): value for column, value in assignments.items()}
    if assigned_key_cols := set(assignments) & set(spec.key):
        raise ValueError(
            f"an update cannot change the key columns {sorted(assigned_key_cols)}"
        )
    read_cols = [
        column
        for column in spec.stored_names
        if reads is None or column in (*spec.key, *reads)
    ]
    replaced_cols = {*assignments, *map(ref_of, assignments)}
    updated_df = (
        snapshot.fetch(
            with_sizes(base_df.withColumn("_old", F.struct(*base_df.columns)), spec),
            read_cols,
        )
        .select(
            "_old",
            *read_cols,
            *(size_column_name(field.name) for field in spec.variable),
        )
        .withColumn("_matches", condition)
        .filter(F.col("_matches"))
        .select(
            *(
                f"_old.{column}"
                for column in base_df.columns
                if column not in replaced_cols
            ),
            *(value.alias(column) for column, value in assignments.items()),
        )
    )
    return table.upsert(
        updated_df, name=name, shared=shared, check_key=False, based_on=snapshot
    )


def update_from_payload(
    table: Table,
    condition: Column,
    payload: Payload,
    *,
    reads: Sequence[str] | None = None,
    name: str | None = None,
) -> Snapshot:
    """Assign a lookup payload to the matching rows. No rows change if the payload was not found."""
    condition = condition & F.lit(payload.found)
    return update_where(
        table, condition, payload.cells, reads=reads, name=name, shared=payload.shared
    )


def update_by_key(
    table: Table,
    changes_df: DataFrame,
    *,
    name: str | None = None,
    keys: DataFrame | None = None,
) -> Snapshot:
    """Update existing rows by key with the columns of ``changes_df``, which must have one row per key.

    If ``changes_df`` is expensive to compute, pass the same keys in ``keys`` so it is evaluated only once.
    """
    snapshot = table.snapshot()
    key_cols = list(snapshot.spec.key)
    update_cols = [column for column in changes_df.columns if column not in key_cols]
    matched_df = snapshot.join_base(
        materialize_with_size(
            (changes_df if keys is None else keys).select(*key_cols).distinct()
        ),
        "left_semi",
    )
    updated_df = matched_df.drop(*update_cols, *map(ref_of, update_cols)).join(
        changes_df.hint("merge"), key_cols
    )
    return table.upsert(updated_df, name=name, based_on=snapshot)


def diff_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare the variable-width columns of two snapshots of a table. See `list_changes` for the output.

    Reads only the base files the snapshots do not share. Side tables are skipped, as references hold the fingerprints.
    """
    key_cols = list(after.spec.key)
    columns = [
        field.name for field in after.spec.variable if field.name not in key_cols
    ]
    old_df = before.without(after).base.select(
        *key_cols, comparison_struct(before.spec, columns).alias("old")
    )
    new_df = after.without(before).base.select(
        *key_cols, comparison_struct(after.spec, columns).alias("new")
    )
    return list_changes(
        old_df.join(new_df, key_cols, "full"), key_cols, after.version.name
    )


def comparison_struct(spec: TableSpec, columns: Sequence[str]) -> Column:
    """Pack a base row's ``columns`` into a small struct, fingerprinting variable-width values, inline or offloaded."""
    exprs = []
    for name in columns:
        expr = fingerprint(name) if spec[name] in spec.variable else F.col(name)
        ref = F.col(ref_of(name))
        if spec[name] in spec.movable:
            ref_fingerprint = F.struct(
                ref["bytes"].alias("bytes"), ref["sha256"].alias("sha256")
            )
            expr = F.when(ref.isNull(), expr).otherwise(ref_fingerprint)
        exprs.append(expr.alias(name))
    return F.struct(*exprs)


def list_changes(
    pairs_df: DataFrame, key_cols: Sequence[str], name: str | None
) -> DataFrame:
    """Return one row per key and column whose fingerprint differs between the ``old`` and ``new`` structs.

    ``operation`` is SET if the old value is null, CLEAR if the new value is null, and REPLACE otherwise.
    """
    column_pairs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"old.{c}").alias("was"),
            F.col(f"new.{c}").alias("now"),
        )
        for c in pairs_df.schema["old"].dataType.names
    ]
    operation = (
        F.when(F.isnull("was.bytes"), "SET")
        .when(F.isnull("now.bytes"), "CLEAR")
        .otherwise("REPLACE")
    )
    return (
        pairs_df.select(*key_cols, F.inline(F.array(*column_pairs)))
        .filter(~F.equal_null("was.sha256", "now.sha256"))
        .select(
            *key_cols,
            "column_name",
            F.lit(name).cast("string").alias("transaction_name"),
            operation.alias("operation"),
            F.col("was.bytes").alias("old_bytes"),
            F.col("now.bytes").alias("new_bytes"),
        )
    )
