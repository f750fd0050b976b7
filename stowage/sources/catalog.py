"""Manage Spark catalog namespaces and expose their tables and space usage report to SQL users."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.constraints import (
    conform_to_spec,
    require_unique_key,
    select_with_computed,
)
from stowage.operators.placement import TIERS
from stowage.scratch import new_scratch_path, unique_name
from stowage.sources import views
from stowage.sources.location import Location
from stowage.sources.parquet import build_pruning_filter
from stowage.sources.table import Table
from stowage.spec import TableSpec, identifier

# Names of the view that reports space usage per published table in a namespace, and the function that queries it.
SPACE_VIEW = "table_space"
SPACE_REPORT = "space_report"


@dataclass(frozen=True)
class CatalogTable:
    """An append-only external Parquet table that stores all values inline.

    If ``spec.buckets`` is set, the table is bucketed by key and each append writes one sorted file per bucket.
    Each bucket is read by a single task, so choose the bucket count for the table's eventual size.
    """

    spark: SparkSession
    name: str
    spec: TableSpec
    home: Location

    def read(self, columns: Sequence[str] | None = None) -> DataFrame:
        return select_with_computed(
            self.spark.table(self.name), self.spec, columns or self.spec.names
        )

    def append(self, df: DataFrame, *, check_key: bool = True) -> None:
        """Append ``df``, matching columns by name and filling omitted columns with their defaults."""
        df = conform_to_spec(df, self.spec)
        if check_key and self.spec.key:
            existing_df = self.spark.table(self.name)
            if self.spec.buckets:
                existing_df = existing_df.filter(
                    build_pruning_filter(df, self.spec.key[0])
                )
            require_unique_key(df, self.spec.key, existing_df, self.spec.buckets)
        self._by_bucket(df).write.insertInto(self.name)

    def join(self, other_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the table key with ``other_df``, which has one row per key. A bucketed table is not shuffled."""
        return self.read().join(
            self._by_bucket(other_df).hint("merge"), list(self.spec.key), how
        )

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return (
            df.repartition(self.spec.buckets, *self.spec.key)
            if self.spec.buckets
            else df
        )

    def describe(self) -> DataFrame:
        """Return one row per column with its name, 1-based position, data type, row count and null count."""
        df = self.read()
        column_stats = [
            F.struct(
                F.lit(name),
                F.lit(position),
                F.lit(data_type),
                F.count("*"),
                F.count_if(F.isnull(name)),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        stats_df = df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )
        return stats_df.toDF(
            "column_name", "column_no", "data_type", "n_rows", "n_null"
        )

    def compact(self) -> None:
        """Compact the appended files without a shuffle, writing one sorted file per bucket.

        The table switches to the new directory only after it is fully written, so an interruption loses no data and
        existing readers keep their files. Fails on a concurrent append. Other sessions must run ``REFRESH TABLE``
        afterwards.
        """
        session = self.spark.newSession()
        staging_name = unique_name("draft")
        staging_table = f"{self.name}_{staging_name}"
        staging_dir = self.home / staging_name
        # Force a bucketed scan. Nothing in this plan requires one, so Spark would otherwise split the input by size.
        session.conf.set(
            "spark.sql.sources.bucketing.autoBucketedScan.enabled", "false"
        )
        df = session.table(self.name)
        input_files = set(df.inputFiles())
        staging_dir.make_folder()
        session.sql(
            f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {_quote_path(staging_dir)}"
        )
        try:
            df.write.insertInto(staging_table)
        finally:
            session.sql(f"DROP TABLE {staging_table}")
        session.catalog.refreshTable(self.name)
        if set(session.table(self.name).inputFiles()) != input_files:
            raise RuntimeError(f"{self.name} changed while it was being compacted")
        data_dir = _numbered_dir(self.home, _get_latest_dir_number(self.home) + 1)
        staging_dir.rename_to(data_dir)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {_quote_path(data_dir)}")

    def truncate(self) -> None:
        """Point the table at a new, empty directory, keeping its definition."""
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_path(_resolve_data_dir(self.home, empty=True))}"
        )


class Namespace:
    """A catalog namespace that stores its tables under ``root``. Created if it does not exist.

    Names are case-insensitive. Tables are external, so dropping or replacing one never deletes data, and
    existing DataFrames remain readable. Exiting a ``with`` block calls `teardown`.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = identifier(name)
        self.root = Location(spark, root)
        self._created_here = not spark.catalog.databaseExists(self.name)
        # Spark deletes a namespace's directory on drop, so give it a dedicated empty one.
        namespace_dir = self.root / unique_name("catalog")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION {_quote_path(namespace_dir)}"
        )

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> Namespace:
        """Create a uniquely named namespace for this run in the cluster's shared scratch directory."""
        return cls(spark, unique_name(label), new_scratch_path(spark, label))

    def __enter__(self) -> Namespace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.teardown()

    def catalog_table(
        self, name: str, spec: TableSpec, *, recreate: bool = False
    ) -> CatalogTable:
        """Get or create the unversioned table ``name``. With ``recreate``, drop any existing table first."""
        if spec.movable or spec.partition_by:
            raise ValueError(
                "a catalog table has no values apart and no partitions; use versioned_table"
            )
        if recreate:
            self.drop_table(name)
        qualified_name = f"{self.name}.{identifier(name)}"
        table_dir = self.root / "plain" / identifier(name)
        columns_ddl = ", ".join(
            f"{field.name} {field.stored_type}"
            + (f" DEFAULT {field.default}" if field.default else "")
            for field in spec.stored
        )
        location = _quote_path(_resolve_data_dir(table_dir, empty=False))
        key = ", ".join(spec.key)
        bucket_ddl = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {spec.buckets:d} BUCKETS"
            if spec.buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING parquet {bucket_ddl} LOCATION {location}"
        )
        return CatalogTable(self.spark, qualified_name, spec, table_dir)

    def versioned_table(
        self,
        name: str,
        spec: TableSpec,
        *,
        recreate: bool = False,
        side_path: str | None = None,
    ) -> Table:
        """Get or create the versioned table ``name``. With ``recreate``, drop any existing table first."""
        if recreate:
            self.drop_table(name)
        return Table.open_or_create(
            self.spark, self._versioned(name).path, spec, side_path
        )

    def publish(self, *names: str) -> None:
        """Expose the versioned tables ``names`` (default: all) in SQL and add them to the space report.

        Any session can then query ``<namespace>.<name>``. Querying ``space_report('<name>')`` requires
        ``USE <namespace>`` first, because Spark resolves table functions only in the current namespace. The report
        returns item and byte counts per storage tier, for all published tables if the name is null. Both reflect
        later commits. The report scans only the requested table's base rows, never its side tables.
        """
        for name in names or filter(
            lambda name: self._versioned(name).exists(),
            (self.root / "versioned").names(),
        ):
            self._versioned(name).expose(f"{self.name}.{name}")
        self._define_space_report()

    def drop_table(self, name: str) -> None:
        """Drop the versioned or unversioned table ``name`` if it exists."""
        qualified_name = f"{self.name}.{identifier(name)}"
        table_dir = self.root / "plain" / identifier(name)
        self._versioned(name).drop()
        if self.spark.catalog.tableExists(
            latest_view := views.get_latest_view_name(
                self.spark, self._versioned(name).path
            )
        ):
            self._define_space_report()
            self.spark.sql(f"DROP VIEW {latest_view}")
        if self.spark.catalog.tableExists(qualified_name):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is not an external table; dropping it would delete its files"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        if table_dir.exists():
            _resolve_data_dir(table_dir, empty=True)

    def teardown(self) -> None:
        """Drop all tables stored under ``root``, then the namespace. This operation is idempotent.

        A pre-existing namespace is kept, since dropping it would delete a directory this instance does not own.
        """
        for name in {
            *(self.root / "plain").names(),
            *(self.root / "versioned").names(),
        }:
            self.drop_table(name)
        if self._created_here:
            self.spark.sql(f"DROP NAMESPACE IF EXISTS {self.name}")
            self._created_here = False

    def _define_space_report(self) -> None:
        view_name = f"{self.name}.{SPACE_VIEW}"
        function_name = f"{self.name}.{SPACE_REPORT}"
        queries = []
        tier_totals = ", ".join(
            f"'{tier}', zeroifnull(sum({views.UNITS_COLUMN}.{tier}.n_items)), zeroifnull(sum({views.UNITS_COLUMN}.{tier}.bytes))"
            for tier in TIERS
        )
        for name in (self.root / "versioned").names():
            latest_view = views.get_latest_view_name(
                self.spark, self._versioned(name).path
            )
            if (
                self.spark.catalog.tableExists(latest_view)
                and self._versioned(name).exists()
            ):
                unpivot_expr = f"stack({len(TIERS)}, {tier_totals}) AS (unit, n_items, total_bytes)"
                queries.append(
                    f"SELECT '{name}' AS table_name, * FROM (SELECT {unpivot_expr} FROM {latest_view})"
                )
        if not queries:
            self.spark.sql(f"DROP FUNCTION IF EXISTS {function_name}")
            self.spark.sql(f"DROP VIEW IF EXISTS {view_name}")
            return
        views.define(self.spark, view_name, " UNION ALL ".join(queries))
        self.spark.sql(
            f"""CREATE FUNCTION IF NOT EXISTS {function_name}(wanted STRING DEFAULT NULL)
                RETURNS TABLE (table_name STRING, unit STRING, n_items BIGINT, total_bytes BIGINT, space_mb DOUBLE)
                RETURN SELECT *, total_bytes / 1048576 FROM {view_name} WHERE wanted IS NULL OR table_name = lower(wanted)"""
        )

    def _versioned(self, name: str) -> Table:
        return Table(self.spark, (self.root / "versioned" / identifier(name)).path)


def _resolve_data_dir(table_dir: Location, empty: bool) -> Location:
    """Return an unversioned table's current data directory. With ``empty``, create a new one that supersedes it.

    Directories are numbered so that a session without a persistent catalog can still locate the current data.
    """
    latest_number = _get_latest_dir_number(table_dir)
    data_dir = _numbered_dir(
        table_dir, latest_number + 1 if empty or not latest_number else latest_number
    )
    data_dir.make_folder()
    return data_dir


def _get_latest_dir_number(table_dir: Location) -> int:
    return max(map(int, filter(str.isdigit, table_dir.names())), default=0)


def _numbered_dir(table_dir: Location, number: int) -> Location:
    return table_dir / f"{number:06d}"


def _quote_path(location: Location) -> str:
    return views.quote_literal(location.path)
