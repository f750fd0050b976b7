"""Parquet writer for a table's base rows and offloaded values."""

import hashlib
import operator
import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from stowage.concurrency import run_concurrently
from stowage.functions import byte_length
from stowage.operators.offload import (
    SIDE_SCHEMA,
    SharedValues,
    to_base_rows,
    digest_prefix,
    extract_offloaded_values,
)
from stowage.operators.placement import ref_of
from stowage.sources import parquet
from stowage.sources.location import Location
from stowage.sources.snapshot import PARTITION, Snapshot, partition_name
from stowage.sources.versions import SideFolder, IdempotencyKey

SIDE_WRITE_OPTIONS = parquet.LARGE_VALUE_OPTIONS | {
    # Values are unique and never filtered on, so dictionary encoding and statistics only add overhead.
    "parquet.enable.dictionary#value": "false",
    "parquet.column.statistics.enabled#value": "false",
    # Digests are evenly distributed across files and sorted within each. A point lookup uses
    # the Bloom filter to find the row group, then the page index to find a small page.
    "parquet.bloom.filter.enabled#sha256": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "128",
    # The _SUCCESS marker distinguishes completed attempts from failed ones.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class WriteResult(NamedTuple):
    """The directories written for base rows and offloaded values, and the base row count.

    Value directories with a different ``attempt`` come from an earlier run of the same step.
    """

    parts: tuple[str, ...]
    values: tuple[SideFolder, ...]
    n_rows: int
    attempt: str


EMPTY_WRITE_RESULT = WriteResult((), (), 0, "")


class Writer:
    """Writes rows to new table directories, which are invisible to readers until committed."""

    def __init__(self, snapshot: Snapshot, step: IdempotencyKey | None = None):
        self._table, self._attempt = snapshot, _new_id()
        hex_id = (
            hashlib.sha256(repr(tuple(step)).encode()).hexdigest()
            if step
            else _new_id()
        )
        # Views infer the ID's type from directory names. The letter prefix prevents it being inferred as numeric.
        self._write_id = f"w{hex_id[:15]}"

    def write_rows(
        self,
        df: DataFrame,
        shared_values: SharedValues,
        literals: Mapping[str, Column] | None = None,
        n_files: int | None = None,
    ) -> WriteResult:
        """Write ``df`` in the table's sort order. ``literals`` are added after the sort to avoid shuffling them."""
        spec = self._table.spec
        if literals and spec.mentioned_in(*spec.partition_by).isdisjoint(literals):
            base_df = to_base_rows(
                self._arranged(df, n_files).withColumns(literals), spec, self._write_id
            )
            columns_without_refs = [
                field.name
                for field in spec.movable
                if ref_of(field.name) not in literals
            ]
            return self._write(
                df.withColumns(literals),
                base_df,
                shared_values,
                seldom_moved=columns_without_refs,
            )
        df = df.withColumns(literals) if literals else df
        return self._write(
            df,
            self._arranged(to_base_rows(df, spec, self._write_id), n_files),
            shared_values,
        )

    def write_beside(
        self, retained_df: DataFrame, new_df: DataFrame, shared_values: SharedValues
    ) -> WriteResult:
        """Write ``new_df`` together with ``retained_df``, the unchanged base rows from replaced files.

        Each partition is fully re-sorted. In an unpartitioned table, the retained rows are not shuffled.
        """
        spec = self._table.spec
        new_base_df = to_base_rows(new_df, spec, self._write_id)
        if spec.partition_by:
            return self._write(
                new_df,
                self._arranged(retained_df.unionByName(new_base_df)),
                shared_values,
            )
        base_df = retained_df.unionByName(new_base_df.hint("rebalance", *spec.key))
        return self._write(
            new_df,
            base_df.sortWithinPartitions(*spec.order) if spec.order else base_df,
            shared_values,
        )

    def write_values(
        self, df: DataFrame, shared_values: SharedValues
    ) -> tuple[SideFolder, ...]:
        """Deduplicate and write offloaded values, skipping any stored by an earlier successful attempt."""
        if not self._table.spec.movable:
            return ()
        values_df = extract_offloaded_values(df, self._table.spec)
        for name, shared_df in shared_values.items():
            values_df = values_df.union(
                shared_df.select(
                    F.lit(name), F.sha2("value", 256), F.col("value").cast("binary")
                )
            )
        prefix_bits = self._table.spec.placement.prefix_bits
        key_columns = ["column_name", "sha256"]
        if prefix_bits:
            # Deduplicate per source partition first, so a frequently repeated value does not cause skew.
            range_bits = self._range_bits(values_df)
            values_df = values_df.withColumn("origin", F.spark_partition_id())
            values_df = values_df.repartition(1 << range_bits, "sha256", "origin")
            values_df = values_df.dropDuplicates([*key_columns, "origin"]).drop(
                "origin"
            )
        else:
            values_df = values_df.dropDuplicates(key_columns)

        folders = []
        for name in self._side_folder.names():
            if (self._side_folder / name / "_SUCCESS").exists():
                reader = self._table.spark.read.schema(
                    f"{SIDE_SCHEMA}, column_name string"
                )
                existing_df = reader.parquet((self._side_folder / name).path)
                folders += self._described(
                    name.removeprefix("attempt="),
                    existing_df.agg(*self._sizes()).first().asDict(),
                )
                values_df = values_df.join(
                    existing_df.select(*key_columns), key_columns, "left_anti"
                )

        if prefix_bits:
            values_df = values_df.withColumn(
                "range", digest_prefix(range_bits)
            ).repartitionById(1 << range_bits, "range")
            values_df = values_df.dropDuplicates(["range", *key_columns]).drop("range")
        values_df = values_df.withColumn("prefix", digest_prefix(prefix_bits))

        attempt = self._attempt
        observation = Observation()
        (
            values_df.withColumns(
                {"stored_in": F.lit(self._write_id), "bytes": byte_length("value")}
            )
            .observe(observation, *self._sizes())
            .sortWithinPartitions("column_name", "prefix", "sha256")
            .write.options(**SIDE_WRITE_OPTIONS)
            .partitionBy("column_name", "prefix")
            .parquet((self._side_folder / f"attempt={attempt}").path)
        )
        return (*folders, *self._described(attempt, observation.get))

    def _range_bits(self, values_df: DataFrame) -> int:
        """Return the number of digest bits that split ``values_df`` into one range per task. Scans the value lengths.

        A partition is split only if it is too large for one task, so a small write produces one file per partition.
        """
        n_tasks = parquet.estimate_sort_tasks(
            values_df.agg(F.sum(byte_length("value"))).first()[0] or 0
        )
        n_shuffle_partitions = int(
            self._table.spark.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            max(
                n_tasks,
                min(n_shuffle_partitions, 1 << self._table.spec.placement.prefix_bits),
            )
            - 1
        ).bit_length()

    def _arranged(self, df: DataFrame, n_files: int | None = None) -> DataFrame:
        """Sort by partition and sort key. Range partitioning on both spreads a large partition across tasks."""
        spec = self._table.spec
        if not spec.partition_by:
            return parquet.clustered(df, spec.order, n_files)
        with_partition_df = df.withColumn(PARTITION, partition_name(spec.partition_by))
        return parquet.clustered(
            with_partition_df, [PARTITION, *(spec.order or spec.key)], n_files
        )

    @property
    def _side_folder(self) -> Location:
        return Location(
            self._table.spark, f"{self._table.side_path}/write_id={self._write_id}"
        )

    def _sizes(self) -> list[Column]:
        """Build aggregate expressions for the value count and total bytes of each offloadable column."""
        lengths = {
            f.name: F.when(F.col("column_name") == f.name, F.col("bytes"))
            for f in self._table.spec.movable
        }
        return [
            F.struct(F.count(length), F.sum(length)).alias(name)
            for name, length in lengths.items()
        ]

    def _described(
        self, attempt: str, column_stats: Mapping[str, Row]
    ) -> list[SideFolder]:
        return [
            SideFolder(name, self._write_id, attempt, *stats)
            for name, stats in column_stats.items()
            if stats[0]
        ]

    def _write(
        self,
        df: DataFrame,
        base_df: DataFrame,
        shared_values: SharedValues,
        seldom_moved: Sequence[str] = (),
    ) -> WriteResult:
        """Write base rows and offloaded values concurrently, unless new values are limited to ``seldom_moved`` columns.

        In that case the base rows are written first, and their metrics determine whether to rescan ``df`` for values.
        """
        spark = self._table.spark
        base_dir = f"base/{_new_id()}"
        destination = Location(spark, f"{self._table.path}/{base_dir}")
        observation = Observation()
        base_df = base_df.observe(
            observation,
            F.count("*").alias("n_rows"),
            F.bool_or(self._is_stray()).alias("strays"),
            F.count(F.coalesce(*map(ref_of, seldom_moved), F.lit(None))).alias(
                "n_moved"
            ),
        )
        partition_columns = [PARTITION] if self._table.spec.partition_by else None
        writer = base_df.write.options(**parquet.LARGE_VALUE_OPTIONS)
        write_base = partial(
            writer.parquet, destination.path, partitionBy=partition_columns
        )
        if seldom_moved:
            write_base()
            has_offloaded = observation.get["n_moved"] > 0
            side_folders = (
                self.write_values(df.filter(F.lit(has_offloaded)), shared_values)
                if has_offloaded or shared_values
                else ()
            )
        else:
            side_folders, _ = run_concurrently(
                spark, lambda: self.write_values(df, shared_values), write_base
            )
        if observation.get["strays"]:
            raise ValueError(
                "the rows refer to values that this table does not hold; detach them from their own table"
            )
        if not observation.get["n_rows"]:
            return EMPTY_WRITE_RESULT
        parts = (
            (
                f"{base_dir}/{name}"
                for name in filter(parquet.is_data, destination.names())
            )
            if partition_columns
            else [base_dir]
        )
        return WriteResult(
            tuple(parts), side_folders, observation.get["n_rows"], self._attempt
        )

    def _is_stray(self) -> Column:
        """Build a predicate for dangling references: those to a write that is neither this one nor in the table."""
        known_write_ids = {
            self._write_id,
            *(folder.write_id for folder in self._table.version.values),
        }
        conditions = (
            ~F.col(f"{ref_of(field.name)}.stored_in").isin(known_write_ids)
            for field in self._table.spec.movable
        )
        return reduce(operator.or_, conditions, F.lit(False))


def _new_id() -> str:
    return uuid.uuid4().hex[:16]
