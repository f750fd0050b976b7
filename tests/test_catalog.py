"""Namespaces, catalog tables, identity columns and the loader."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stowage import Field, Identity, Namespace, Table, TableSpec
from stowage.functions import byte_length
from stowage.model import KEY, LOGO, MASTER, MASTER_WITH_LOGO, RUN_LOG, SCHEMAS
from stowage.operators.constraints import KeyViolationError
from stowage.operators.updates import (
    append_with_identity,
    insert_values,
    exclude_already_loaded,
    filter_by_subquery,
)
from stowage.plans.loads import Loader, append_if_not_logged, location_usage
from stowage.scratch import unique_name
from stowage.spec import OFFLOAD_LARGE_ONLY
from tests.support import counting_rows, create_df, collect_sorted_rows

NOTES = TableSpec(
    (
        Field("id", "bigint"),
        Field("title", "string", default="'untitled'"),
        Field("seen", "timestamp_ntz"),
    ),
    key=("id",),
    identity=Identity("id"),
)
SMALL, LARGE = b"s" * 4582, b"L" * 475_993


@pytest.fixture
def namespace(spark, tmp_path):
    with Namespace(spark, unique_name("test"), str(tmp_path)) as temp_namespace:
        yield temp_namespace


@pytest.fixture
def loader(spark, namespace) -> Loader:
    keys = (-1, 0, 1, 2, 4, 9)
    customers_df = create_df(
        spark,
        MASTER.ddl,
        [(key, None, 1, "name", None, None, None, None) for key in keys],
    )
    return Loader(
        namespace,
        customers_df,
        create_df(spark, SCHEMAS["blob_data"], [(1, SMALL, None), (2, LARGE, None)]),
    )


def test_catalog_table_is_accessible_from_sql_with_column_defaults(spark, namespace):
    table = namespace.catalog_table("Notes", NOTES)
    spark.sql(f"INSERT INTO {namespace.name}.NOTES (id) VALUES (7)")
    assert collect_sorted_rows(table.read()) == [(7, "untitled", None)]
    with pytest.raises(KeyViolationError):
        table.append(spark.range(7, 9))
    table.truncate()
    assert spark.table(table.name).count() == 0 and table.read().columns == list(
        NOTES.names
    )


def test_recreate_ignores_name_case_and_replaces_data_and_schema(spark, namespace):
    namespace.catalog_table("notes", NOTES).append(spark.range(3))
    assert namespace.catalog_table("NOTES", NOTES).read().count() == 3
    recreated = namespace.catalog_table(
        "Notes", TableSpec((Field("other", "int"),)), recreate=True
    )
    assert (
        spark.table(recreated.name).dtypes == [("other", "int")]
        and recreated.read().count() == 0
    )


def test_teardown_is_idempotent_and_drops_tables_without_deleting_data(
    spark, namespace
):
    catalog_table = namespace.catalog_table("plain", NOTES)
    versioned_table = namespace.versioned_table("versioned", NOTES)
    catalog_table.append(spark.range(3))
    df = catalog_table.read()
    namespace.teardown()
    namespace.teardown()
    assert (
        not spark.catalog.databaseExists(namespace.name)
        and not versioned_table.exists()
    )
    assert df.count() == 3


def test_teardown_preserves_tables_created_outside_the_run(spark, namespace, tmp_path):
    spark.sql(f"CREATE TABLE {namespace.name}.managed (a int) USING parquet")
    non_owner_namespace = Namespace(spark, namespace.name, str(tmp_path / "guest"))
    with pytest.raises(ValueError, match="delete its files"):
        non_owner_namespace.drop_table("managed")
    non_owner_namespace.teardown()
    assert spark.catalog.tableExists(f"{namespace.name}.managed")
    spark.sql(f"DROP TABLE {namespace.name}.managed")


@pytest.mark.parametrize("kind", [Namespace.catalog_table, Namespace.versioned_table])
def test_identity_sequence_continues_across_appends_and_literal_inserts(
    spark, namespace, like_a_cluster, kind
):
    table = kind(
        namespace, "notes", NOTES.but(identity=Identity("id", start=100, step=-10))
    )
    append_with_identity(
        table,
        create_df(spark, "rank int, title string", [(2, "b"), (1, "a")]),
        order=["rank"],
    )
    append_with_identity(table, create_df(spark, "title string", []), order=["title"])
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    insert_values(
        table, {"title": F.repeat(F.lit("c"), 2)}, {"seen": dst_gap_timestamp}
    )
    expected = [
        (70, "untitled", dst_gap_timestamp),
        (80, "cc", None),
        (90, "b", None),
        (100, "a", None),
    ]
    assert collect_sorted_rows(table.read()) == expected


def test_exclude_already_loaded_skips_groups_present_in_target(spark, namespace):
    table = namespace.versioned_table("notes", NOTES)
    table.append(create_df(spark, "id bigint, title string", [(1, "b")]))
    incoming_df = create_df(
        spark, "id bigint, title string", [(2, "a"), (3, "b"), (4, "c")]
    )
    assert collect_sorted_rows(
        exclude_already_loaded(incoming_df, table, guard="title").select("id")
    ) == [(2,), (4,)]


def test_loader_loads_keys_up_to_row_count_and_deduplicates_large_logo(loader):
    [run] = loader.run("defaults").collect()
    assert collect_sorted_rows(loader.target.read([KEY, LOGO])) == [
        (1, LARGE),
        (2, LARGE),
        (4, LARGE),
    ]
    assert loader.target.snapshot().side(LOGO).count() == 1
    assert (run.id, run.name, run.num_of_rows, run.rows_written) == (
        1,
        "defaults",
        6,
        3,
    )
    assert (
        run.start_date < run.end_date
        and run.diff_text == f"{run.diff_ms:,} ms".replace(",", ".")
    )


def test_truncate_preserves_target_spec_and_recreate_resets_it(namespace, loader):
    namespace.versioned_table(
        "customers", MASTER_WITH_LOGO.but(placement=OFFLOAD_LARGE_ONLY)
    )
    loader.run("kept apart", row_count=2, small_picture=True)
    assert ("side", 2, 2 * len(SMALL)) in collect_sorted_rows(
        location_usage(loader.target.snapshot())
    )

    run_log_df = loader.run(
        "in the row", row_count=1, small_picture=True, recreate=True
    )
    assert ("side", 0, 0) in collect_sorted_rows(
        location_usage(loader.target.snapshot())
    )
    assert collect_sorted_rows(
        loader.target.read([KEY, LOGO], {LOGO: byte_length})
    ) == [(1, len(SMALL))]
    assert [(run.id, run.name) for run in run_log_df.collect()] == [
        (1, "kept apart"),
        (2, "in the row"),
    ]


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, namespace):
    table = namespace.catalog_table("notes", NOTES)
    table.append(spark.range(3))
    table.truncate()
    table.append(spark.range(5, 6))
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_rows(
        namespace.catalog_table("notes", NOTES).read(["id"])
    ) == [(5,)]


@pytest.mark.parametrize("is_open", [True, False])
def test_subquery_filter_is_lazy_and_skips_scan_when_false(spark, tmp_path, is_open):
    spark.range(10_000).selectExpr("nullif(id, 5) AS id").write.parquet(
        f"{tmp_path}/rows"
    )
    source_df = spark.read.schema("id bigint").parquet(f"{tmp_path}/rows")
    with counting_rows(spark) as planning_counts:
        filtered_df = filter_by_subquery(
            source_df,
            ~spark.range(3).filter(F.col("id") == (7 if is_open else 1)).exists(),
        )
    with counting_rows(spark) as execution_counts:
        filtered_df.write.parquet(f"{tmp_path}/loaded")
    assert planning_counts["read"] == 0 and (execution_counts["read"] > 100) == is_open
    assert spark.read.parquet(f"{tmp_path}/loaded").count() == 10_000 * is_open


def test_scheduled_load_maps_columns_by_position_and_is_idempotent_after_failure(
    spark, namespace, monkeypatch
):
    target = namespace.versioned_table(
        "pairs", TableSpec((Field("a", "int"), Field("b", "int")))
    )
    log = namespace.versioned_table("runs", RUN_LOG)
    noon = datetime(2025, 3, 3, 12)
    prior_runs = [
        (1, "fill", 0, noon, None),
        (2, "fill", 0, noon, datetime(2025, 3, 3)),
        (7, "Fill ", 0, noon, noon),
    ]
    log.append(create_df(spark, SCHEMAS["load_runs"], prior_runs))
    df = create_df(spark, "b int, a int", [(1, 2)])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(log, "append", lambda *_, **__: 1 / 0)
        append_if_not_logged(target, log, "fill", df)
    assert append_if_not_logged(Table(spark, target.path), log, "fill", df)

    versions = target.snapshot().version, log.snapshot().version
    assert not append_if_not_logged(
        target, log, "fill", df
    ) and not append_if_not_logged(target, log, "Fill ", df)
    assert versions == (
        target.snapshot().version,
        log.snapshot().version,
    ) and collect_sorted_rows(target.read()) == [(1, 2)]
    assert append_if_not_logged(target, log, "again", df)
    new_runs_df = (
        log.read()
        .filter("id > 7 AND end_date >= start_date")
        .select("id", "name", "rows_written")
    )
    assert collect_sorted_rows(new_runs_df) == [(8, "fill", None), (9, "again", 1)]
