"""Tests for constraint enforcement, table reorganization, purges and side store repair."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stowage import Field, Placement, Table, TableSpec
from stowage.model import CUSTOMERS_WITH_UPDATE_IDS
from stowage.operators.constraints import RuleViolationError
from stowage.operators.placement import place
from stowage.plans import updates, upkeep
from stowage.spec import INLINE, OFFLOAD_LARGE_ONLY
from tests.support import (
    counting_rows,
    create_df,
    read_input,
    collect_sorted_rows,
    create_customer_table,
)

SPEC = TableSpec(
    (
        Field("id", "bigint"),
        Field("note", "varchar(300)", nullable=False),
        Field("picture", "binary"),
    ),
    key=("id",),
    placement=Placement(budget=100),
)
ROWS = [
    (1, "a" * 60, b"p" * 50),
    (2, "b" * 200, b"shared" * 50),
    (3, "", b"shared" * 50),
    (4, "d", b"own" * 50),
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    new_table = Table.create(spark, str(tmp_path), SPEC)
    new_table.append(create_df(spark, SPEC.ddl, ROWS))
    return new_table


@pytest.mark.parametrize("write", [Table.append, Table.overwrite, Table.upsert])
def test_rejected_write_reports_violations_and_leaves_version_unchanged(
    spark, table, write
):
    initial_snapshot = table.enforce_rules()
    with pytest.raises(
        RuleViolationError,
        match="1 rows break not_null on note; 2 rows break max_bytes on note",
    ):
        write(
            table,
            create_df(
                spark,
                "id int, note string",
                [(5, None), (6, "ä" * 151), (7, "x" * 301), (8, "x" * 300)],
            ),
        )
    assert Table(spark, table.path).snapshot().version == initial_snapshot.version


def test_offloaded_values_and_deletes_do_not_violate_constraints(spark, table):
    table.upsert(table.enforce_rules().base)
    assert (
        collect_sorted_rows(table.upsert(spark.range(1, 2), delete=F.lit(True)).read())
        == ROWS[1:]
    )


def test_reorganize_inlines_values_that_fit_and_persists_new_placement(spark, table):
    def get_offloaded_counts(snapshot):
        return [
            n
            for _, n in collect_sorted_rows(
                place(snapshot.base, snapshot.spec).select("id", "n_moved")
            )
        ]

    updated = table.upsert(
        table.snapshot().base.filter(F.col("id") == 1).withColumn("picture", F.lit(b""))
    )
    expected = collect_sorted_rows(updated.read())
    assert get_offloaded_counts(table.compact()) == [1, 2, 1, 1]
    for placement, expected_counts in (
        (None, [0, 2, 1, 1]),
        (INLINE, [0, 0, 0, 0]),
        (OFFLOAD_LARGE_ONLY, [1, 1, 1, 1]),
    ):
        reorganized = table.reorganize(placement)
        assert (
            get_offloaded_counts(reorganized) == expected_counts
            and collect_sorted_rows(reorganized.read()) == expected
        )
    assert (
        get_offloaded_counts(
            Table(spark, table.path).append(create_df(spark, SPEC.ddl, [(5, "", b"")]))
        )
        == [1] * 5
    )


def test_reorganize_scans_rows_twice_regardless_of_offloaded_column_count(
    spark, table, like_a_cluster
):
    table.append(spark.range(10, 1010).withColumn("note", F.lit("short")))
    table.upsert(
        table.snapshot().base.filter(F.col("id") == 1).withColumn("picture", F.lit(b""))
    )
    expected = collect_sorted_rows(table.read())
    for placement in (None, OFFLOAD_LARGE_ONLY):
        with counting_rows(spark) as counts:
            reorganized = table.reorganize(placement)
        assert (
            counts["read"] < 2100
            and collect_sorted_rows(reorganized.read()) == expected
        )


def test_reorganize_preserves_null_and_duplicate_rows_and_handles_empty_table(
    spark, table
):
    edge_case_rows = [
        (None, None, None),
        (None, "n" * 200, None),
        ROWS[1],
        (5, "", b""),
        (5, "", b""),
    ]
    expected = collect_sorted_rows(
        table.append(create_df(spark, SPEC.ddl, edge_case_rows), check_key=False).read()
    )
    assert (
        collect_sorted_rows(table.reorganize(OFFLOAD_LARGE_ONLY).read()) == expected
        and len(expected) == 9
    )
    table.truncate()
    assert (
        table.reorganize(SPEC.placement).read().isEmpty()
        and table.spec.placement == SPEC.placement
    )


def test_reorganized_table_tiers_match_forecast(spark, awkward_dir):
    table = create_customer_table(spark, awkward_dir, CUSTOMERS_WITH_UPDATE_IDS)
    backlog_df = read_input(spark, awkward_dir, "payload_updates")
    lookup_df = read_input(spark, awkward_dir, "blob_data")
    updates.apply_backlog(table, backlog_df, lookup_df)
    forecast_df = (
        updates.update_growth(spark, awkward_dir).groupBy("new_tier").sum("n_rows")
    )
    assert collect_sorted_rows(
        place(table.reorganize().base, table.spec).groupBy("tier").count()
    ) == collect_sorted_rows(forecast_df)


def test_purge_removes_deleted_rows_and_unreferenced_values_from_all_files(
    spark, table, tmp_path
):
    purged = table.purge(spark.range(3, 5))
    assert Table(spark, table.path).erase_retired() == table.retired_paths() != []
    assert collect_sorted_rows(table.snapshot(2).read()) == ROWS
    assert table.erase_retired() == []

    stored_rows = [
        row
        for file in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert sorted(row["id"] for row in stored_rows if "id" in row) == [1, 2]
    assert sorted(row["value"] for row in stored_rows if "value" in row) == [
        b"a" * 60,
        b"b" * 200,
        b"shared" * 50,
    ]
    assert (
        collect_sorted_rows(purged.read()) == ROWS[:2]
        and table.purge(spark.range(3, 5)).version == purged.version
    )


def test_purge_job_reports_deletions_from_both_datasets(spark, awkward_dir):
    result_df = upkeep.purge_customers(spark, awkward_dir)
    deleted_keys = {row.c_custkey for row in result_df.collect() if not row.in_table}
    output_dir = Path(
        urlparse(
            next(file for file in result_df.inputFiles() if "/by_nation/" in file)
        ).path
    ).parents[3]
    report = spark.read.parquet(str(output_dir / "customers/reports/purged")).collect()
    assert [(row.n_deleted, row.freed_bytes > 0) for row in report] == [
        (len(deleted_keys), True)
    ] * 2
    remaining_keys = {
        key
        for file in output_dir.glob("*/base/*/*.parquet")
        for key in pq.read_table(file)["c_custkey"].to_pylist()
    }
    assert remaining_keys and deleted_keys and remaining_keys.isdisjoint(deleted_keys)


def test_repair_preserves_rows_drops_orphaned_values_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first_run_dir = str(tmp_path / "first")
    second_run_dir = str(tmp_path / "second")
    references = upkeep.side_store_repair(
        spark, awkward_dir, home=first_run_dir
    ).collect()
    outcome_counts = Counter(row.outcome for row in references)
    assert set(outcome_counts) == {"kept", "relinked", "lost"}
    assert (
        spark.read.parquet(f"{first_run_dir}/lost_references.parquet").count()
        == outcome_counts["lost"]
    )

    original, repaired = (
        read_input(spark, folder, "split_customers")
        for folder in (awkward_dir, first_run_dir)
    )
    assert [row[:8] for row in collect_sorted_rows(repaired)] == [
        row[:8] for row in collect_sorted_rows(original)
    ]
    original, repaired = (
        dict(collect_sorted_rows(read_input(spark, folder, "side_values")))
        for folder in (awkward_dir, first_run_dir)
    )
    assert repaired == {
        row.value_id: original[row.value_id]
        for row in references
        if row.outcome != "lost"
    }
    dropped_sizes = [
        len(payload or b"")
        for value_id, payload in original.items()
        if value_id not in repaired
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{first_run_dir}/dropped_values.parquet")
    ) == [(len(dropped_sizes), sum(dropped_sizes))]

    assert {
        row.outcome
        for row in upkeep.side_store_repair(
            spark, first_run_dir, home=second_run_dir
        ).collect()
    } == {"kept"}
    for name in ("split_customers", "side_values"):
        assert collect_sorted_rows(
            read_input(spark, second_run_dir, name)
        ) == collect_sorted_rows(read_input(spark, first_run_dir, name))
