"""Covering copies: secondary tables with a different sort order and all the columns that a given query needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.joins import broadcast_if_small, materialize_with_size
from stowage.operators.placement import ref_of
from stowage.operators.updates import comparison_struct
from stowage.scratch import materialize
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.sources.versions import IdempotencyKey
from stowage.spec import TableSpec

# The idempotency key name under which a copy records the last source version it was synced to.
SOURCE_VERSION = "source version"


def covering_spec(
    spec: TableSpec,
    by: Sequence[str],
    include: Sequence[str],
    partition_by: Sequence[str] = (),
) -> TableSpec:
    """Build the spec for a copy that is sorted by ``by`` and contains the key and the ``include`` columns.

    The key is part of the sort order, so a skewed value of ``by`` is spread across many files
    and tasks. A copy needs ``partition_by`` to stay sorted across refreshes.
    """
    order = (*by, *spec.key)
    return spec.but(
        order=order, identity=None, partition_by=tuple(partition_by)
    ).select(*order, *include)


def build_covering_copy(
    source: Snapshot,
    path: str,
    by: Sequence[str],
    include: Sequence[str],
    partition_by: Sequence[str] = (),
) -> Table:
    """Write a covering copy of a table, with the same placement policy and its own copy of the offloaded values."""
    spec = covering_spec(source.spec, by, include, partition_by)
    df, shared = source.detach(_project_to_copy(source, source.base, spec))
    copy = Table.create(source.spark, path, spec)
    copy.overwrite(
        df,
        shared=shared,
        step=IdempotencyKey(SOURCE_VERSION, source.version.number),
        check_key=False,
    )
    return copy


def refresh_covering_copy(
    copy: Table, source: Table, keys: DataFrame | None = None
) -> Snapshot:
    """Incrementally refresh a copy to the latest source version in one commit, however many versions behind it is.

    The refresh is idempotent and recovers from an interruption between the source commit and the copy's commit.
    Changes are detected from the files that differ between the two versions, so retention must not have removed
    them yet. Rows that were only rewritten, or changed only in columns outside the copy, cause no updates.

    Optionally pass the ``keys`` of all rows written or deleted since the last refresh.
    Only those rows are then compared, and each file is read once.
    """
    current = copy.snapshot()
    after = source.snapshot()
    before = source.snapshot(current.version.steps[SOURCE_VERSION])
    spec = current.spec
    key = list(current.spec.key)
    removed_df, added_df = before.without(after).base, after.without(before).base
    old_df = removed_df.select(
        *key, comparison_struct(before.spec, spec.stored_names).alias("_old")
    )
    if keys is not None:
        keys = broadcast_if_small(keys.select(*key).distinct())
        # Spark would push a semi join below the fingerprint projection, and might then shuffle the full values.
        old_df = old_df.join(keys, key)
        columns = [
            name
            for name in added_df.columns
            if name in (*spec.stored_names, *map(ref_of, spec.stored_names))
        ]
        added_df = materialize(added_df.select(*columns).join(keys, key, "left_semi"))
    new_df = added_df.select(
        *key, comparison_struct(after.spec, spec.stored_names).alias("_new")
    )
    diff_df = old_df.join(new_df, key, "full").filter(~F.equal_null("_old", "_new"))
    changed_keys, _, n_bytes = materialize_with_size(
        diff_df.select(*key, F.isnull("_new").alias("_gone"))
    )

    changed_df = added_df.join(
        broadcast_if_small(changed_keys, n_bytes), key, "left_semi"
    )
    upsert_df, shared = after.detach(
        _project_to_copy(after, changed_df, spec), selective=True
    )
    return copy.upsert(
        upsert_df,
        delete=changed_keys.filter(F.col("_gone")),
        shared=shared,
        step=IdempotencyKey(SOURCE_VERSION, after.version.number),
        check_key=False,
        based_on=current,
    )


def _project_to_copy(
    source: Snapshot, base_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Project source base rows to the copy's base schema, which stores its sort columns inline."""
    return source.fetch(base_df, spec.order).select(
        *spec.stored_names, *(ref_of(field.name) for field in spec.movable)
    )
