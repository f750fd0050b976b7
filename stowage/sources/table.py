"""Versioned tables that commit base rows and offloaded values atomically.

Plain Parquet supports neither row updates nor atomic writes to multiple directories. Every change
is therefore written to new directories first, then committed with one small version record. Files are
never overwritten, so readers get snapshot isolation and failed writes are invisible. Updates are
copy-on-write: they replace the affected files, so a read is always a plain scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stowage.operators.constraints import (
    conform_to_spec,
    require_unique_key,
    require_valid,
)
from stowage.operators.joins import (
    broadcast_if_small,
    materialize_with_size,
    null_safe_filter_join,
)
from stowage.operators.offload import SharedValues, Summaries
from stowage.operators.placement import move_decisions, moves, ref_of, with_sizes
from stowage.scratch import materialize
from stowage.sources import parquet, views
from stowage.sources.location import Location, path_with_ancestors, normalize_uri
from stowage.sources.snapshot import Snapshot, partition_name
from stowage.sources.versions import IdempotencyKey, Version, VersionLog
from stowage.sources.writer import EMPTY_WRITE_RESULT, Writer, WriteResult
from stowage.spec import Placement, TableSpec


class Table:
    """A versioned table stored at ``path``. Supports concurrent readers and a single writer.

    A write evaluates its input twice, for the base rows and for the offloaded values, so the input
    must be deterministic. Write methods return the resulting snapshot and share these
    options:

    ``shared``
        Values that the input rows hold as pending references instead of inline bytes.
    ``step``
        Makes the write idempotent and resumable after an interruption. See `IdempotencyKey`.
    ``check_key``
        Reject null and duplicate keys before writing. Disable it only for rows that are unique
        by construction.
    ``based_on``
        The snapshot the input was derived from. The write fails if the table has changed since.

    An ``enforced`` table also validates its column constraints first. A rejected write leaves the
    table unchanged, and an empty append or upsert is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._log = VersionLog(Location(spark, self.path) / "versions")
        self._own_folders: set[str] = set()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        side_path: str | None = None,
    ) -> Table:
        """Create an empty table, replacing any existing one. Values are offloaded to ``side_path`` if given."""
        if spec.buckets:
            raise ValueError(
                "only a catalog table can be bucketed; partition this one by its key instead"
            )
        table = cls(spark, path)
        previous = table._log.latest()
        table._log.add(
            Version(previous.number + 1 if previous else 1, "create", spec, side_path)
        )
        views.follow(table.snapshot())
        return table

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        side_path: str | None = None,
    ) -> Table:
        """Open the table at ``path`` with its existing spec, or create it if it does not exist."""
        table = cls(spark, path)
        return table if table.exists() else cls.create(spark, path, spec, side_path)

    def exists(self) -> bool:
        latest = self._log.latest()
        return latest is not None and latest.operation != "drop"

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot at version ``number``, defaulting to the latest."""
        version = self._log.latest() if number is None else self._log.get(number)
        if version is None or version.operation == "drop":
            raise FileNotFoundError(f"there is no table at {self.path}")
        return Snapshot(self.spark, self.path, version)

    def history(self) -> Iterator[Snapshot]:
        """Yield a snapshot of every version committed at this path, newest first."""
        latest = self._log.latest()
        for number in range(latest.number if latest else 0, 0, -1):
            yield Snapshot(self.spark, self.path, self._log.get(number))

    @property
    def spec(self) -> TableSpec:
        return self.snapshot().spec

    def read(
        self, columns: Sequence[str] | None = None, summaries: Summaries | None = None
    ) -> DataFrame:
        """Read the latest version. See `Snapshot.read`."""
        return self.snapshot().read(columns, summaries)

    def append(
        self,
        df: DataFrame,
        *,
        fill: Mapping[str, Column] | None = None,
        shared: SharedValues | None = None,
        step: IdempotencyKey | None = None,
        check_key: bool = True,
        based_on: Snapshot | None = None,
    ) -> Snapshot:
        """Append ``df``, matching columns by name. Missing columns get a constant from ``fill``, or their default."""
        current = based_on or self.snapshot()
        if current.version.includes(step):
            return self._repeated(current)
        df = conform_to_spec(df, current.spec)
        if current.spec.enforced:
            require_valid(df.withColumns(dict(fill or {})), current.spec)
        if check_key and current.spec.key:
            require_unique_key(
                df,
                current.spec.key,
                current.rows_near(df) if current.version.parts else None,
            )
        result = Writer(current, step).write_rows(df, shared or {}, fill)
        return (
            self._commit(current, "append", result, step) if result.n_rows else current
        )

    def overwrite(
        self,
        df: DataFrame,
        *,
        shared: SharedValues | None = None,
        step: IdempotencyKey | None = None,
        check_key: bool = True,
        based_on: Snapshot | None = None,
    ) -> Snapshot:
        """Atomically replace all rows with ``df``.

        ``df`` may be read from this table. If it consists of the table's base rows, their references
        stay valid and the offloaded values are not rewritten.
        """
        current = based_on or self.snapshot()
        if current.version.includes(step):
            return self._repeated(current)
        retained_folders = [
            folder
            for folder in current.version.values
            if ref_of(folder.column) in df.columns
        ]
        df = conform_to_spec(df, current.spec)
        if current.spec.enforced:
            require_valid(df, current.spec)
        if check_key and current.spec.key:
            require_unique_key(df, current.spec.key)
        result = Writer(current, step).write_rows(df, shared or {})
        return self._commit(
            _replace_version_fields(current, parts=(), values=tuple(retained_folders)),
            "overwrite",
            result,
            step,
        )

    def attach(self, folder: str) -> Snapshot:
        """Register existing Parquet files with the table in place, without validation or offloading."""
        if not (location := Location(self.spark, folder)).exists():
            raise FileNotFoundError(folder)
        current = self.snapshot()
        return self._commit(
            _replace_version_fields(
                current, parts=(*current.version.parts, location.uri())
            ),
            "attach",
        )

    def stage_values(self, df: DataFrame, step: IdempotencyKey) -> None:
        """Run only the first phase of a write: stage the values offloaded from ``df``.

        Staged values are invisible to readers. A later write with the same ``step`` reuses them.
        """
        current = self.snapshot()
        if not current.version.includes(step):
            Writer(current, step).write_values(conform_to_spec(df, current.spec), {})

    def upsert(
        self,
        df: DataFrame,
        *,
        delete: Column | DataFrame | None = None,
        name: str | None = None,
        shared: SharedValues | None = None,
        step: IdempotencyKey | None = None,
        check_key: bool = True,
        based_on: Snapshot | None = None,
    ) -> Snapshot:
        """Upsert ``df``, replacing rows with matching keys and inserting the rest.

        ``delete`` is either a condition that marks rows of ``df`` as deletes, or a DataFrame of additional keys
        to delete. The new version is labelled ``name``.

        Runs as an anti join and a union over the files containing matching keys or, in a partitioned table, over
        the partitions that lose or gain a row. All other files and existing offloaded values are left unchanged.
        """
        current = based_on or self.snapshot()
        if not current.spec.key:
            raise ValueError(f"the table at {self.path} has no key to match rows by")
        if current.version.includes(step):
            return self._repeated(current)
        key_columns = current.spec.key
        if isinstance(delete, DataFrame):
            deletes_df = delete.select(*key_columns, F.lit(True).alias("_deletes"))
            df = df.unionByName(deletes_df, allowMissingColumns=True)
            delete = F.col("_deletes")
        df = df.withColumn("_deletes", F.lit(delete).eqNullSafe(True))
        df, n_rows, n_bytes = materialize_with_size(
            conform_to_spec(df, current.spec, ["_deletes"])
        )
        if not n_rows:
            return current
        upserts_df = df.filter(~F.col("_deletes")).drop("_deletes")
        if current.spec.enforced:
            require_valid(upserts_df, current.spec)
        if check_key:
            require_unique_key(df, key_columns)
        writer = Writer(current, step)
        if not current.version.parts:
            return self._commit(
                current,
                "upsert",
                writer.write_rows(upserts_df, shared or {}),
                step,
                name,
            )

        keys = broadcast_if_small(
            df.select(*key_columns), min(n_bytes, n_rows * current.spec.max_key_bytes)
        )
        if partition_by := current.spec.partition_by:
            partitions = {
                partition
                for (partition,) in upserts_df.select(partition_name(partition_by))
                .distinct()
                .collect()
            }
            # If the key alone determines the partition, the old and new versions of a row share a partition.
            is_partitioned_by_key = (
                current.spec.mentioned_in(*partition_by) <= set(key_columns)
                and None not in current.partitions
            )
            if delete is not None or not is_partitioned_by_key:
                partitions.update(current.holding(keys).partitions)
            affected = current.in_partitions(partitions)
        else:
            affected = current.holding(keys)
        result = writer.write_beside(
            null_safe_filter_join(affected.base, keys, key_columns, "left_anti"),
            upserts_df,
            shared or {},
        )
        return self._commit(current.without(affected), "upsert", result, step, name)

    def truncate(self) -> Snapshot:
        """Remove all rows and offloaded values from the table, keeping its spec."""
        return self._commit(
            _replace_version_fields(self.snapshot(), parts=(), values=()), "truncate"
        )

    def drop(self) -> None:
        """Drop the table if it exists. File cleanup is left to the storage retention policy."""
        if self.exists():
            self._commit(
                _replace_version_fields(self.snapshot(), parts=(), values=()), "drop"
            )

    def compact(self, n_files: int | None = None) -> Snapshot:
        """Rewrite the whole table in its sort order, dropping unreferenced values."""
        current = self.snapshot()
        result = Writer(current).write_rows(
            *current.detach(current.base), n_files=n_files
        )
        return self._commit(
            _replace_version_fields(current, parts=(), values=()),
            "compact",
            result,
            name=current.version.name,
        )

    def merge_small_files(
        self, threshold_bytes: int = parquet.TARGET_FILE_BYTES // 16
    ) -> Snapshot:
        """Compact only the small base files produced by frequent small writes. Offloaded values are not rewritten."""
        current = self.snapshot()
        files_df = (
            current.base.filter(F.col("_metadata.file_size") < threshold_bytes)
            .select("_metadata.file_path")
            .distinct()
        )
        small_files = current.only(
            [normalize_uri(file) for (file,) in files_df.collect()]
        )
        if len(small_files.partitions) == len(set(small_files.partitions)):
            return current
        result = Writer(current).write_rows(small_files.base, {})
        return self._commit(
            current.without(small_files), "compact", result, name=current.version.name
        )

    def reorganize(self, placement: Placement | None = None) -> Snapshot:
        """Like `compact`, but re-evaluate which values to offload. If given, ``placement`` becomes the table's policy.

        Placement is decided from value lengths first, so only the values being inlined are joined to their rows.
        Values that stay offloaded are copied directly between side tables. The base files are scanned twice: for
        rows with references, which determine what to copy and rehydrate, and for rows that need no rehydration.
        """
        current = self.snapshot()
        spec = current.spec.but(placement=placement or current.spec.placement)
        movable_columns = [field.name for field in current.spec.movable]
        refs = {}
        for name in movable_columns:
            ref = F.col(ref_of(name))
            should_offload = F.col(moves(name))
            refs |= {
                ref_of(name): F.when(should_offload, ref),
                f"_{name}_other": F.when(~should_offload, ref),
            }
        refs_to_inline = [f"_{name}_other" for name in movable_columns]
        has_ref, needs_inlining = (
            F.coalesce(*columns, F.lit(None)).isNotNull()
            for columns in (map(ref_of, movable_columns), refs_to_inline)
        )

        def apply_placement(base: DataFrame) -> DataFrame:
            decisions_df = with_sizes(base, spec).withColumns(move_decisions(spec))
            return decisions_df.withColumns(refs).select(*spec.stored_names, *refs)

        observation = Observation()
        inline_counts = F.struct(*map(F.count, refs_to_inline)).alias("n_returning")
        with_refs_df = materialize(
            apply_placement(current.base.filter(has_ref)).observe(
                observation, inline_counts
            )
        )
        with_refs_df, shared = current.detach(with_refs_df)
        passthrough_df, _ = current.detach(
            apply_placement(current.base).filter(~needs_inlining)
        )

        # Temporarily swap the reference columns so that only the values being inlined are rehydrated.
        swapped_refs = {
            ref_of(name): F.col(f"_{name}_other") for name in movable_columns
        }
        swapped_refs |= {
            f"_{name}_other": F.col(ref_of(name)) for name in movable_columns
        }
        columns_to_inline = [
            name
            for i, name in enumerate(movable_columns)
            if observation.get["n_returning"][i]
        ]
        inlined_df = current.fetch(
            with_refs_df.filter(needs_inlining).withColumns(swapped_refs),
            columns_to_inline,
        ).withColumns(swapped_refs)
        output_columns = [
            *spec.stored_names,
            *(ref_of(name) for name in movable_columns if spec[name] in spec.movable),
        ]
        df = materialize(
            passthrough_df.select(*output_columns).union(
                inlined_df.select(*output_columns)
            )
        )

        empty_snapshot = _replace_version_fields(
            current, spec=spec, parts=(), values=()
        )
        return self._commit(
            empty_snapshot,
            "reorganize",
            Writer(empty_snapshot).write_rows(conform_to_spec(df, spec), shared),
        )

    def purge(self, keys: DataFrame) -> Snapshot:
        """Rewrite the table without the rows matching ``keys`` or the values that only those rows reference.

        Unlike a delete through `upsert`, this also removes the values from the new version's side table. Earlier
        versions retain their copies until `erase_retired` or a retention job deletes them.
        """
        current = self.snapshot()
        key_columns = list(current.spec.key)
        if current.base.join(keys, key_columns, "left_semi").isEmpty():
            return current
        retained_df, shared = current.detach(
            current.base.join(keys, key_columns, "left_anti").select(
                *current.base.columns
            )
        )
        return self._commit(
            _replace_version_fields(current, parts=(), values=()),
            "purge",
            Writer(current).write_rows(retained_df, shared),
        )

    def retired_paths(self, keep_versions: int = 1) -> list[str]:
        """List the directories and files referenced only by versions older than the latest ``keep_versions``.

        Intended for retention jobs. Retain enough versions for the slowest reader. Externally attached
        directories are also listed once their rows have been rewritten. Directories from uncommitted
        writes are excluded because those writes may resume.
        """

        def get_side_folders(snapshots: list[Snapshot]) -> set[str]:
            return set().union(
                *(
                    folders
                    for snapshot in snapshots
                    for folders in snapshot.side_folders.values()
                )
            )

        history = list(self.history())
        retained = history[:keep_versions]
        expired = history[keep_versions:]
        candidate_paths = {path for snapshot in expired for path in snapshot.base_paths}
        top_level_paths = [
            path
            for path in candidate_paths
            if candidate_paths.isdisjoint(path_with_ancestors(path)[:-1])
        ]
        base_paths = (
            expired[0].only(top_level_paths).without(*retained).base_paths
            if expired
            else []
        )
        return sorted(
            {*base_paths, *get_side_folders(expired) - get_side_folders(retained)}
        )

    def erase_retired(self) -> list[str]:
        """Delete the `retired_paths` written by this instance, and return the rest without deleting them."""
        skipped_paths = []
        for path in self.retired_paths():
            if self._own_folders.isdisjoint(path_with_ancestors(path)):
                skipped_paths.append(path)
            else:
                Location(self.spark, path).erase()
        return skipped_paths

    def enforce_rules(self) -> Snapshot:
        """Enforce column constraints on future writes. Existing rows are not validated."""
        current = self.snapshot()
        return self._commit(
            _replace_version_fields(current, spec=current.spec.but(enforced=True)),
            "enforce",
        )

    def expose(self, name: str, columns: Sequence[str] | None = None) -> None:
        """Expose the rehydrated ``columns`` to SQL under the case-insensitive ``name``.

        Creates a permanent view, in the current namespace unless ``name`` is qualified. The view is visible to
        every session sharing the catalog and reflects commits from all of them. See `stowage.sources.views`.
        """
        views.publish(self.snapshot(), name, columns or self.spec.names)

    def _repeated(self, current: Snapshot) -> Snapshot:
        """Handle a retry of a committed write, whose first attempt may have stopped before refreshing the views."""
        if current.version.number == self._log.latest().number:
            views.follow(current)
        return current

    def _commit(
        self,
        retained: Snapshot,
        operation: str,
        result: WriteResult = EMPTY_WRITE_RESULT,
        step: IdempotencyKey | None = None,
        name: str | None = None,
    ) -> Snapshot:
        """Commit the version after ``retained``, combining its files with the new files in ``result``."""
        version = replace(
            retained.version,
            number=retained.version.number + 1,
            operation=operation,
            name=name,
            parts=(*retained.version.parts, *result.parts),
            values=(*retained.version.values, *result.values),
            n_written=result.n_rows,
            steps=retained.version.steps | ({step.name: step.number} if step else {}),
        )
        self._log.add(version)
        new_files = _replace_version_fields(
            retained,
            parts=result.parts,
            values=tuple(f for f in result.values if f.attempt == result.attempt),
        )
        self._own_folders.update(new_files.base_paths, *new_files.side_folders.values())
        committed = Snapshot(self.spark, self.path, version)
        views.follow(committed)
        return committed


def _replace_version_fields(snapshot: Snapshot, **changes) -> Snapshot:
    return replace(snapshot, version=replace(snapshot.version, **changes))
