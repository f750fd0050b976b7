"""SQL queries in any session return the same results on an offloaded, updated table as on the source rows."""

from contextlib import nullcontext
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from stowage import Field, Namespace, Placement, Table, TableSpec
from stowage.model import COMMENT, CUSTOMERS, KEY, LOGO
from stowage.operators import joins
from stowage.operators.updates import update_where
from stowage.plans import logs_sql
from stowage.plans.logs import log_block_audit, with_decoded_lsn
from stowage.plans.reads import sql_by_name
from stowage.scratch import unique_name
from stowage.sources import parquet
from stowage.sources.versions import IdempotencyKey
from stowage.spec import OFFLOAD_LARGE_ONLY
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    cluster_conditions,
    count_files_read,
    create_df,
    largest_partition_share,
    get_physical_plan,
    read_input,
    collect_sorted_rows,
    settings,
    create_customer_table,
)

PICTURES_SPEC = TableSpec(
    (Field("id", "bigint"), Field("value", "binary")),
    key=("id",),
    placement=OFFLOAD_LARGE_ONLY,
)

QUERIES = {
    "range and remainder": "SELECT c.* FROM stored_customers c WHERE c_custkey <= 20 AND c_custkey % 2 = 0",
    "inequality on a moved value": "SELECT c_custkey FROM stored_customers WHERE c_comment <> repeat('a', 8000)",
    "prefix of a moved value": "SELECT c_custkey FROM stored_customers WHERE c_comment ILIKE 'bb%'",
    "null test": "SELECT count(*) AS n FROM stored_customers WHERE c_companylogo IS NULL",
    "grouped count": "SELECT c_companylogo, count(*) AS n FROM stored_customers GROUP BY c_companylogo",
    "top rows in mixed order": """
        SELECT c_custkey FROM stored_customers ORDER BY c_comment DESC NULLS LAST, c_custkey LIMIT 10""",
    "named lookup": """
        WITH picked(picture) AS (SELECT blob_binary FROM blob_data WHERE id = CASE WHEN 1 = 0 THEN 2 ELSE 6 END)
        SELECT c_custkey FROM stored_customers WHERE c_companylogo = (SELECT picture FROM picked)""",
    "existence": """
        SELECT id FROM blob_data WHERE NOT EXISTS (SELECT * FROM stored_customers WHERE c_companylogo = blob_binary)""",
    "membership by a computed key": """
        SELECT c_custkey FROM stored_customers
        WHERE left(c_comment, 2) IN (SELECT left(blob_string, 2) FROM blob_data)""",
    "lateral": """
        SELECT c_custkey, letters FROM stored_customers, LATERAL (SELECT length(rtrim(c_comment)) AS letters)""",
}


@pytest.fixture(
    scope="module",
    params=[nullcontext, cluster_conditions],
    ids=["small sides", "large sides"],
)
def views(request, spark, awkward_dir):
    table = create_customer_table(spark, awkward_dir)
    table.expose("stored_customers")
    with request.param(spark):
        update_where(table, F.col(KEY) > 30, {COMMENT: F.col(COMMENT)})
    read_input(spark, awkward_dir, "blob_data").createTempView("blob_data")
    yield
    table.drop()
    spark.catalog.dropTempView("blob_data")


@pytest.mark.parametrize("name", QUERIES)
def test_sql_results_are_independent_of_storage_layout(spark, awkward_dir, views, name):
    assert_matches_sql(spark.sql(QUERIES[name]), awkward_dir, QUERIES[name])


def test_query_prunes_unused_side_tables(spark, views):
    plan = get_physical_plan(
        spark.sql("SELECT c_custkey FROM stored_customers WHERE c_nationkey = 7")
    )
    assert (
        plan.count("FileScan") == 1
        and "Join" not in plan
        and "EqualTo(c_nationkey,7)" in plan
    )
    assert not any(
        LOGO in file
        for file in spark.sql("SELECT c_comment FROM stored_customers").inputFiles()
    )


def test_full_and_projected_views_track_commits_across_sessions(
    spark, awkward_dir, tmp_path
):
    sql_by_name(spark, awkward_dir, home=str(tmp_path))
    assert (
        spark.table("CUSTOMERS").dtypes
        == read_input(spark, awkward_dir, "stored_customers").dtypes
    )
    assert not any(
        LOGO in file for file in spark.table("customers_without_logo").inputFiles()
    )

    update_where(
        Table(spark, f"{tmp_path}/customers"),
        F.col(KEY) == 1,
        {COMMENT: F.lit("z" * 9000)},
        reads=(),
    )
    new_session = spark.newSession()
    for session in (spark, new_session):
        assert collect_sorted_rows(
            session.sql("SELECT c_comment FROM Customers WHERE c_custkey = 1")
        ) == [("z" * 9000,)]

    Table(new_session, f"{tmp_path}/customers").truncate()
    assert [
        spark.table(name).count() for name in ("customers", "customers_without_logo")
    ] == [0, 0]
    Table.create(new_session, f"{tmp_path}/customers", CUSTOMERS.select(KEY))
    assert not spark.catalog.tableExists("customers")


def test_view_avoids_skew_from_duplicate_and_null_values(
    spark, tmp_path, like_a_cluster
):
    value_expr = "binary(CASE id % 5 WHEN 0 THEN string(id) WHEN 1 THEN 'stock' WHEN 2 THEN 'stock' END) AS value"
    df = spark.range(20_000).selectExpr("id", value_expr)
    table = Table.create(spark, str(tmp_path), PICTURES_SPEC)
    table.append(df, check_key=False)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        table.expose("pictures")
        assert (
            largest_partition_share(spark.table("pictures").filter("hash(value) != id"))
            < 0.1
        )
    assert collect_sorted_rows(spark.table("pictures")) == collect_sorted_rows(df)


def test_filtered_query_prunes_side_files(spark, tmp_path, like_a_cluster):
    spec = TableSpec(
        (Field("id", "bigint"), Field("scan", "binary")),
        placement=Placement(None, True, prefix_bits=2),
    )
    scan_expr = "binary(array_join(transform(sequence(1, 100), n -> sha2(id || '-' || n, 256)), ''))"
    df = spark.range(600).selectExpr("id", f"IF(id = 5, NULL, {scan_expr}) AS scan")
    table = Table.create(spark, f"{tmp_path}/scans", spec, f"{tmp_path}/it's apart")
    table.expose("scans")
    for batch_filter in ("id < 300", "id >= 300"):
        table.append(df.filter(batch_filter))

    reader_session = spark.newSession()
    for condition, n_files in {
        "true": 8,
        "id >= 300": 4,
        "id IN (7, 307)": 2,
        "id = 7": 1,
        "id = 5": 0,
    }.items():
        filtered_df = reader_session.sql(f"SELECT * FROM scans WHERE {condition}")
        assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
            df.filter(condition)
        )
        assert count_files_read(filtered_df, "value") == n_files, condition


def test_read_and_write_tasks_are_sized_by_uncompressed_bytes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet, "TASK_VALUE_BYTES", 500_000, raising=False)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    df = spark.range(1000, numPartitions=3).selectExpr(
        "id", "binary(rpad(string(id % 800), 10000, '.')) AS value"
    )
    table = Table.create(
        spark,
        str(tmp_path),
        PICTURES_SPEC.but(placement=Placement(None, True, prefix_bits=1)),
    )
    side_df = table.append(df, check_key=False).side("value")
    rows_per_file = [
        count for _, count in side_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 800 and max(rows_per_file) * 10_000 <= 500_000

    table.expose("padded")
    assert (
        largest_partition_share(spark.table("padded").filter("hash(value) != id"))
        < 0.12
    )
    assert collect_sorted_rows(spark.table("padded")) == collect_sorted_rows(df)


@pytest.mark.parametrize("write", [Table.append, Table.overwrite, Table.upsert])
def test_retried_write_refreshes_view_after_post_commit_failure(spark, tmp_path, write):
    table = Table.create(spark, str(tmp_path), PICTURES_SPEC)
    df = create_df(spark, PICTURES_SPEC.ddl, [(1, b"a")])
    table.expose("resumed")
    with patch(
        "stowage.sources.views.follow", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        write(table, df, step=IdempotencyKey("load", 1))
    assert spark.table("resumed").isEmpty()
    committed = write(table, df, step=IdempotencyKey("load", 1))
    assert collect_sorted_rows(spark.table("resumed")) == [(1, b"a")]

    table.truncate()
    write(table, df, step=IdempotencyKey("load", 1), based_on=committed)
    assert spark.table("resumed").isEmpty()


def test_expose_includes_attached_files_and_computed_columns_and_preserves_user_views(
    spark, tmp_path
):
    spec = PICTURES_SPEC.with_fields(Field("n", "int", computed="len(value)"))
    table = Table.create(spark, f"{tmp_path}/it's a table", spec)
    table.expose("mixed")
    create_df(spark, PICTURES_SPEC.ddl, [(1, b"a")]).write.parquet(f"{tmp_path}/landed")
    table.attach(f"{tmp_path}/landed")
    table.append(create_df(spark, PICTURES_SPEC.ddl, [(2, b"bb")]))
    assert collect_sorted_rows(spark.table("mixed")) == [(1, b"a", 1), (2, b"bb", 2)]

    spark.sql("CREATE OR REPLACE VIEW mixed AS SELECT 'a view of a user' AS note")
    with pytest.raises(ValueError, match="taken"):
        table.expose("mixed")
    table.drop()
    assert collect_sorted_rows(spark.table("mixed")) == [("a view of a user",)]


def test_space_report_scans_only_requested_table_and_handles_dropped_tables(
    spark, tmp_path
):
    with Namespace(spark, unique_name("space"), str(tmp_path)) as namespace:
        for name in ("first", "second"):
            df = create_df(spark, PICTURES_SPEC.ddl, [(1, name.encode()), (2, None)])
            namespace.versioned_table(name, PICTURES_SPEC).append(df)
        namespace.publish()
        reader_session = spark.newSession()
        reader_session.sql(f"USE {namespace.name}")
        report = reader_session.sql(
            "SELECT unit, n_items, total_bytes FROM space_report('SECOND')"
        )
        assert get_physical_plan(report).count("FileScan") == 1 and all(
            "/second/base/" in file for file in report.inputFiles()
        )
        assert collect_sorted_rows(report) == [
            ("IN_ROW", 2, 40),
            ("LOB", 1, 6),
            ("ROW_OVERFLOW", 0, 0),
        ]
        assert reader_session.sql("SELECT * FROM space_report()").count() == 6

        namespace.drop_table("first")
        assert collect_sorted_rows(
            reader_session.sql("SELECT DISTINCT table_name FROM space_report()")
        ) == [("second",)]
    assert not spark.catalog.databaseExists(namespace.name)


def test_decode_lsn_compiles_to_projection_and_works_across_sessions(spark, sample_dir):
    plan = get_physical_plan(
        with_decoded_lsn(read_input(spark, sample_dir, "log_records"), "current_lsn")
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    query = "SELECT decoded.* FROM VALUES ('FFFFFFFF:0000001a:0003') other(lsn), LATERAL decode_lsn(lsn) decoded"
    assert collect_sorted_rows(spark.newSession().sql(query)) == [(2**32 - 1, 26, 3)]


def test_block_audit_deduplicates_equivalent_lsns_and_groups_invalid_lsns_separately(
    spark, tmp_path
):
    block = "0000002a:00000010"
    valid = [
        f"{block}:{position}" for position in ("0000", "0001", "000a", "000A", "000a  ")
    ]
    invalid = [
        f"{block}:0001\n",
        f" {block}:0001",
        f"{block}:001",
        f"{block}:000g",
        f"{block}:000١",
        "",
    ]
    records = [
        (lsn, "op", None, n % 3 or None, None, None, 10, *[None] * 3)
        for n, lsn in enumerate(valid + invalid)
    ]
    audit = log_block_audit(spark, write_tables(tmp_path, {"log_records": records}))
    assert collect_sorted_rows(audit) == [
        (42, 16, 5, 50, 2, 10, 8),
        (None, None, 6, 60, 2, None, None),
    ]
    assert_matches_sql(audit, str(tmp_path), logs_sql.LOG_BLOCK_AUDIT)
