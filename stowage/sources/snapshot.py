"""Read access to a single version of a table."""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.constraints import select_with_computed
from stowage.operators.joins import (
    SizedDataFrame,
    broadcast_if_small,
    materialize_with_size,
    null_safe_filter_join,
)
from stowage.operators.offload import (
    SIDE_SCHEMA,
    SharedValues,
    Side,
    Summaries,
    base_schema,
    rehydrate,
    summarize_inline_values,
)
from stowage.operators.placement import ref_of
from stowage.sources import parquet
from stowage.sources.location import Location, path_with_ancestors, normalize_uri
from stowage.sources.versions import SIDE_PARTITION_SCHEMA, Version
from stowage.spec import TableSpec

# Partition column of the base table. Directories are named `_part=<partition_name>`.
PARTITION = "_part"

# Maximum number of offloaded values to look up by digest. Larger lookups use a join with partition pruning.
MAX_SOUGHT_VALUES = 200


def partition_name(expressions: Sequence[str]) -> Column:
    """Concatenate the values of integer ``expressions`` into a partition name, such as ``7_12``."""
    values = (
        F.coalesce(F.expr(expr).cast("bigint").cast("string"), F.lit("null"))
        for expr in expressions
    )
    return F.concat_ws("_", *values)


@dataclass(frozen=True)
class Snapshot:
    """A table as of one commit. Its files are immutable, so it stays readable after later writes."""

    spark: SparkSession
    path: str
    version: Version

    @property
    def spec(self) -> TableSpec:
        return self.version.spec

    @property
    def n_stored_bytes(self) -> int:
        """The size on disk of the base rows and offloaded values."""
        return sum(
            map(parquet.scanned_bytes, (self.base, *map(self.side, self.side_folders)))
        )

    @property
    def side_path(self) -> str:
        """The root path for offloaded values. Defaults to the table's ``side`` subdirectory."""
        return self.version.side_path or f"{self.path}/side"

    @cached_property
    def uri(self) -> str:
        return Location(self.spark, self.path).uri()

    @property
    def base_paths(self) -> list[str]:
        """The URIs of the directories and individual files that contain base rows."""
        return [
            part if ":" in part else f"{self.uri}/{part}" for part in self.version.parts
        ]

    @property
    def side_folders(self) -> dict[str, list[str]]:
        """The side table directories for each column that has offloaded values."""
        folders = {}
        for folder in self.version.values:
            folders.setdefault(folder.column, []).append(
                f"{self.side_path}/{folder.relative_path}"
            )
        return folders

    @property
    def partitions(self) -> list[str | None]:
        """The partition name for each entry in `base_paths`, or None for unpartitioned tables and attached files."""
        matches = (
            re.match(rf"base/\w+/{PARTITION}=([^/]+)", part)
            for part in self.version.parts
        )
        return [match and match[1] for match in matches]

    @cached_property
    def base(self) -> DataFrame:
        """The base rows as a single Parquet scan, with inline values and references to offloaded values."""
        return parquet.read(self.spark, base_schema(self.spec), self.base_paths)

    def side(self, column: str) -> DataFrame:
        """Read the side table for ``column``. Unreferenced values remain until compaction."""
        folders = self.side_folders.get(column, [])
        return parquet.read(
            self.spark,
            f"{SIDE_SCHEMA}, {SIDE_PARTITION_SCHEMA}",
            folders,
            partitioned_below=self.side_path,
        )

    def read(
        self, columns: Sequence[str] | None = None, summaries: Summaries | None = None
    ) -> DataFrame:
        """Read ``columns`` with offloaded values rehydrated, opening only the required side tables.

        ``summaries`` maps a column to a function, such as length, whose result is returned instead
        of the value. It is pushed down to the scans, which is much cheaper than applying it afterwards.
        """
        columns = columns or self.spec.names
        return select_with_computed(
            self.fetch(self.base, columns, summaries), self.spec, columns
        )

    def read_where(
        self,
        condition: Column,
        columns: Sequence[str] | None = None,
        summaries: Summaries | None = None,
    ) -> DataFrame:
        """Like `read`, but filter by ``condition``, which must not reference offloadable columns."""
        # Resolve the condition without the offloadable columns so that analysis fails if it references one.
        self.base.drop(*(field.name for field in self.spec.movable)).select(condition)
        return self._read_selection(
            self.base.filter(condition), columns or self.spec.names, summaries
        )

    def read_keys(
        self,
        keys: DataFrame,
        columns: Sequence[str] | None = None,
        summaries: Summaries | None = None,
    ) -> DataFrame:
        """Like `read`, but filter by any number of ``keys``. Duplicate, null and unmatched keys add no rows."""
        matched_df = self.join_base(
            materialize_with_size(keys.select(*self.spec.key).distinct()), "left_semi"
        )
        return self._read_selection(matched_df, columns or self.spec.names, summaries)

    def find(
        self,
        *key,
        columns: Sequence[str] | None = None,
        summaries: Summaries | None = None,
    ) -> DataFrame:
        """Look up the row with ``key``, if any. If the table is sorted by key, all other data is skipped."""
        predicates = (
            F.col(name) == value for name, value in zip(self.spec.key, key, strict=True)
        )
        return self.read_where(reduce(operator.and_, predicates), columns, summaries)

    def fetch(
        self,
        base: DataFrame,
        columns: Sequence[str],
        summaries: Summaries | None = None,
    ) -> DataFrame:
        """Rehydrate the offloaded values of ``columns`` in ``base``, which must derive from this table's base rows."""
        summaries = self._summaries_of(columns, summaries)
        return rehydrate(
            summarize_inline_values(base, summaries),
            self._sides(columns),
            self.spec,
            summaries,
        )

    def join_base(self, other: SizedDataFrame, how: str = "inner") -> DataFrame:
        """Inner join or semi join the base rows with ``other``, which must have one row per key.

        If there are fewer keys than the table has files, only the key columns are scanned to find
        the matching files, and only those files are read in full.
        """
        right_df = broadcast_if_small(other.rows, other.n_bytes)
        has_few_keys = (
            other.n_rows < parquet.scanned_bytes(self.base) // parquet.TARGET_FILE_BYTES
        )
        return (
            self.holding(right_df).base if has_few_keys else self.rows_near(other.rows)
        ).join(right_df, list(self.spec.key), how)

    def rows_near(self, keys: DataFrame) -> DataFrame:
        """Return a pruned scan containing a superset of the base rows that match ``keys``.

        Partitions are pruned by key. If the remaining data exceeds the target file size, files and
        pages whose key ranges cannot match are skipped too.
        """
        spec, pruned = self.spec, self
        key_expr_indices = [
            i
            for i, expr in enumerate(spec.partition_by)
            if spec.mentioned_in(expr) <= set(spec.key)
        ]
        if key_expr_indices and self.version.parts:
            partition_values = {
                name: "_".join(name.split("_")[i] for i in key_expr_indices)
                for name in self.partitions
                if name
            }
            partition_col = partition_name(
                [spec.partition_by[i] for i in key_expr_indices]
            )
            matched_values = {
                name
                for (name,) in keys.filter(
                    partition_col.isin(*partition_values.values())
                )
                .select(partition_col)
                .distinct()
                .collect()
            }
            pruned = self.in_partitions(
                {
                    None,
                    *(
                        name
                        for name in partition_values
                        if partition_values[name] in matched_values
                    ),
                }
            )
        if parquet.scanned_bytes(pruned.base) <= parquet.TARGET_FILE_BYTES:
            return pruned.base
        return pruned.base.filter(
            parquet.build_pruning_filter(keys, spec.key[0]) | F.isnull(spec.key[0])
        )

    def holding(self, keys: DataFrame) -> Snapshot:
        """Return a snapshot of the files containing any of ``keys`` (null-safe). Only key columns are read."""
        candidates_df = self.rows_near(keys).select(
            *self.spec.key, F.col("_metadata.file_path").alias("_file")
        )
        files = (
            null_safe_filter_join(candidates_df, keys, self.spec.key)
            .select("_file")
            .distinct()
            .collect()
        )
        return self.only(sorted(normalize_uri(file) for (file,) in files))

    def only(self, paths: Sequence[str]) -> Snapshot:
        """Return this snapshot restricted to the base rows in ``paths``."""
        parts = tuple(path.removeprefix(f"{self.uri}/") for path in paths)
        return replace(self, version=replace(self.version, parts=parts))

    def in_partitions(self, names: Collection[str | None]) -> Snapshot:
        """Return this snapshot restricted to the base rows in the named `partitions`."""
        return self.only(
            [
                path
                for path, name in zip(self.base_paths, self.partitions, strict=True)
                if name in names
            ]
        )

    def without(self, *others: Snapshot) -> Snapshot:
        """Return this snapshot excluding the base files it shares with ``others``."""
        excluded_paths = {path for other in others for path in other.base_paths}
        overlapping_folders = {
            folder for path in excluded_paths for folder in path_with_ancestors(path)
        }

        def iter_remaining_paths(path: str) -> Iterator[str]:
            if not excluded_paths.isdisjoint(path_with_ancestors(path)):
                return
            if path not in overlapping_folders:
                yield path
                return
            for name in filter(parquet.is_data, Location(self.spark, path).names()):
                yield from iter_remaining_paths(f"{path}/{name}")

        return self.only(
            [
                remaining
                for path in self.base_paths
                for remaining in iter_remaining_paths(path)
            ]
        )

    def detach(
        self, base: DataFrame, *, selective: bool = False
    ) -> tuple[DataFrame, SharedValues]:
        """Prepare a subset of the base rows for a write that stores its own copy of their offloaded values.

        Returns the rows with pending references, and the values to pass as ``shared``. Each value
        is copied once, directly between side tables, and is never joined to the rows that reference it.
        If ``selective`` is set, the references are scanned first to prune the side tables.
        """
        write_ids = {folder.write_id for folder in self.version.values}
        pending_refs, shared = {}, {}
        for name, side in self._sides(
            [name for name in self.side_folders if ref_of(name) in base.columns]
        ).items():
            ref = F.col(ref_of(name))
            refs_df = base.select(
                f"{ref_of(name)}.stored_in", f"{ref_of(name)}.sha256"
            ).distinct()
            values_df = (
                side.holding(base, name).rows
                if selective
                else side.rows.join(refs_df, refs_df.columns, "left_semi")
            )
            shared[name] = values_df.select("value")
            pending_refs[ref_of(name)] = ref.withField(
                "stored_in", F.when(~ref.stored_in.isin(write_ids), ref.stored_in)
            )
        return base.withColumns(pending_refs), shared

    def _read_selection(
        self, base: DataFrame, columns: Sequence[str], summaries: Summaries | None
    ) -> DataFrame:
        """Rehydrate a subset of the base rows, reading only the side table partitions they reference."""
        summaries, sides = self._summaries_of(columns, summaries), self._sides(columns)
        if sides:
            refs_df = base.select(
                *(F.col(ref_of(name)).alias(name) for name in sides)
            ).dropna("all")
            ref_rows = refs_df.take(MAX_SOUGHT_VALUES + 1)
            if len(ref_rows) <= MAX_SOUGHT_VALUES:
                sides = {
                    name: side.only({row[name] for row in ref_rows} - {None})
                    for name, side in sides.items()
                }
            else:
                sides = {name: side.holding(base, name) for name, side in sides.items()}
        return select_with_computed(
            rehydrate(
                summarize_inline_values(base, summaries), sides, self.spec, summaries
            ),
            self.spec,
            columns,
        )

    def _sides(self, columns: Sequence[str]) -> dict[str, Side]:
        """Return the side tables required to read ``columns``."""
        required_columns = {
            self.spec[name].name for name in columns
        } | self.spec.inputs_of(columns)
        return {
            name: Side(
                self.side(name),
                *self.version.side_size(name),
                self.spec.placement.prefix_bits,
            )
            for name in self.side_folders
            if name in required_columns
        }

    def _summaries_of(
        self, columns: Sequence[str], summaries: Summaries | None
    ) -> Summaries:
        requested = {name.lower() for name in columns}
        selected = {
            name.lower(): summary
            for name, summary in (summaries or {}).items()
            if name.lower() in requested
        }
        if conflicting_columns := self.spec.inputs_of(columns) & selected.keys():
            raise ValueError(
                f"{sorted(conflicting_columns)} cannot be summarized while a computed column reads them"
            )
        return selected
