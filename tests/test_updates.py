"""Tests for updates, snapshot diffs, intake upserts and covering copies."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stowage import Field, Placement, Table, TableSpec
from stowage.model import (
    CUSTOMERS,
    KEY,
    LOGO,
    NATION,
    OMITTED_FLAGS,
    SCHEMAS,
    CUSTOMERS_WITH_UPDATE_IDS,
)
from stowage.operators.copies import build_covering_copy
from stowage.operators.updates import (
    MAX_LITERAL_BYTES,
    diff_snapshots,
    lookup_payload,
    update_by_key,
    update_from_payload,
    update_where,
)
from stowage.plans import intake_sql, updates_sql
from stowage.plans.intake import append_intake_records, upsert_intake_records
from stowage.plans.updates import apply_backlog, get_last_applied_updates
from stowage.spec import INLINE
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    create_df,
    get_physical_plan,
    read_input,
    collect_sorted_rows,
    create_customer_table,
)

SPEC = TableSpec(
    (
        Field("id", "int"),
        Field("a", "varchar(500)"),
        Field("b", "varchar(500)"),
        Field("picture", "binary"),
    ),
    key=("id",),
    placement=Placement(budget=100),
)
LONG, PICTURE = "long" * 50, b"p" * 300
ROWS = [(1, "x", LONG, PICTURE), (2, None, "y", None), (3, "z", "", b"")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    new_table = Table.create(spark, str(tmp_path / "table"), SPEC)
    new_table.append(create_df(spark, SPEC.ddl, ROWS), check_key=False)
    return new_table


def test_assignments_use_pre_update_row_including_offloaded_values(table):
    updated = update_where(table, F.col("a") != "z", {"a": F.col("b"), "b": F.col("a")})
    assert collect_sorted_rows(updated.read()) == [(1, LONG, "x", PICTURE), *ROWS[1:]]


def test_update_writes_only_matching_files_and_assigned_values(spark, table):
    before = table.append(spark.range(10, 500))
    updated = update_where(
        table, F.col("id") == 1, {"b": F.lit(LONG.upper())}, reads=()
    )
    new_side_folders = updated.version.values[len(before.version.values) :]
    assert updated.version.n_written == 1 and [
        folder.column for folder in new_side_folders
    ] == ["b"]
    assert collect_sorted_rows(updated.find(1)) == [(1, "x", LONG.upper(), PICTURE)]


def test_update_rejects_undeclared_columns_and_key_changes(table):
    with pytest.raises(AnalysisException):
        update_where(table, F.col("b").isNull(), {"a": F.lit("")}, reads=["a"])
    with pytest.raises(ValueError, match="key"):
        update_where(table, F.lit(True), {"id": F.lit(9)})


def test_missing_payload_is_noop_and_ambiguous_payload_raises(spark, table):
    lookup_df = create_df(
        spark, SCHEMAS["blob_data"], [(1, b"a", None), (1, b"b", None)]
    )
    missing_payload = lookup_payload(lookup_df, 2, "blob_binary", SPEC, "picture")
    assert (
        collect_sorted_rows(
            update_from_payload(table, F.lit(True), missing_payload).read()
        )
        == ROWS
    )
    with pytest.raises(ValueError, match="several rows"):
        lookup_payload(lookup_df, 1, "blob_binary", SPEC, "picture")


def test_payload_over_literal_limit_is_shared_by_reference_or_rejected(spark):
    lookup_df = create_df(
        spark, SCHEMAS["blob_data"], [(1, bytes(MAX_LITERAL_BYTES + 1), None)]
    )
    assert list(
        lookup_payload(lookup_df, 1, "blob_binary", SPEC, "picture").shared
    ) == ["picture"]
    with pytest.raises(ValueError, match="too large"):
        lookup_payload(
            lookup_df, 1, "blob_binary", SPEC.but(placement=INLINE), "picture"
        )


def test_update_by_key_ignores_unmatched_keys(spark, table):
    updated = update_by_key(
        table, create_df(spark, "id int, picture binary", [(1, None), (9, PICTURE)])
    )
    assert collect_sorted_rows(updated.read()) == [(1, "x", LONG, None), *ROWS[1:]]


def test_diff_snapshots_reports_changes_without_scanning_side_tables(table):
    before = table.snapshot()
    assignments = {"a": F.lit("x"), "b": F.upper("b"), "picture": F.lit(None)}
    after = update_where(table, F.col("id") < 3, assignments, name="tidy")
    expected = [
        (1, "b", "tidy", "REPLACE", 200, 200),
        (1, "picture", "tidy", "CLEAR", 300, None),
        (2, "a", "tidy", "SET", None, 1),
        (2, "b", "tidy", "REPLACE", 1, 1),
    ]
    changes = diff_snapshots(before, after)
    assert collect_sorted_rows(changes) == expected
    assert not any("/side/" in file for file in changes.inputFiles())
    assert collect_sorted_rows(diff_snapshots(before, table.compact())) == expected


def test_supports_string_keys_and_sql_keyword_column_names(spark, tmp_path):
    fields = (
        Field("order", "string"),
        Field("from", "string"),
        Field("value", "binary"),
    )
    spec = TableSpec(fields, key=("order",), placement=SPEC.placement)
    table = Table.create(spark, str(tmp_path), spec)
    before = table.append(
        create_df(spark, spec.ddl, [("a", LONG, PICTURE), ("b", "short", None)])
    )
    after = update_where(table, F.col("order") == "b", {"from": F.lit(LONG)}, reads=())
    assert collect_sorted_rows(diff_snapshots(before, after)) == [
        ("b", "from", None, "REPLACE", 5, 200)
    ]
    assert collect_sorted_rows(table.compact().read()) == [
        ("a", LONG, PICTURE),
        ("b", LONG, None),
    ]


def test_apply_backlog_is_order_independent_and_idempotent(spark, awkward_dir):
    table = create_customer_table(spark, awkward_dir, CUSTOMERS_WITH_UPDATE_IDS)
    updates_df = read_input(spark, awkward_dir, "payload_updates")
    lookup_df = read_input(spark, awkward_dir, "blob_data")
    for batch_filter in ("update_id >= 1000", "update_id < 1000"):
        snapshot = apply_backlog(table, updates_df.filter(batch_filter), lookup_df)
    assert_matches_sql(
        get_last_applied_updates(snapshot),
        awkward_dir,
        updates_sql.APPLY_PAYLOAD_UPDATES_SQL,
    )
    assert apply_backlog(table, updates_df, lookup_df).version == snapshot.version


def test_validated_append_preserves_existing_rows_and_quarantines_rejected_records_once(
    spark, awkward_dir, tmp_path
):
    table = create_customer_table(spark, awkward_dir)
    rows_before = collect_sorted_rows(table.read())
    append_intake_records(
        table,
        read_input(spark, awkward_dir, "customer_intake"),
        OMITTED_FLAGS,
        str(tmp_path / "refused"),
    )
    outcomes = [
        (intake_id, outcome)
        for intake_id, _, outcome, _ in run_duckdb_query(
            awkward_dir, intake_sql.VALIDATED_APPEND
        )[1]
    ]

    quarantine_df = spark.read.parquet(str(tmp_path / "refused"))
    assert collect_sorted_rows(quarantine_df.select("intake_id", "outcome")) == [
        row for row in outcomes if row[1] != "loaded"
    ]
    assert quarantine_df.filter(
        "(outcome = 'invalid') != (size(broken_rules) > 0)"
    ).isEmpty()
    rows_after = collect_sorted_rows(table.read())
    assert set(rows_before) < set(rows_after) and len(
        {row[0] for row in rows_after}
    ) == len(rows_after)


def test_upsert_intake_records_is_idempotent(spark, awkward_dir, tmp_path):
    table = create_customer_table(spark, awkward_dir)
    intake_df = read_input(spark, awkward_dir, "customer_intake")
    upsert_intake_records(table, intake_df, OMITTED_FLAGS, str(tmp_path / "first"))
    expected = collect_sorted_rows(table.read())
    actions = upsert_intake_records(
        table, intake_df, OMITTED_FLAGS, str(tmp_path / "second")
    )
    assert collect_sorted_rows(table.read()) == expected and collect_sorted_rows(
        actions.select("action").distinct()
    ) == [("updated",)]


def test_covering_copy_does_not_scan_source_table(spark, awkward_dir, tmp_path):
    source = create_customer_table(spark, awkward_dir).snapshot()
    copy_df = build_covering_copy(
        source, str(tmp_path), by=[NATION], include=[LOGO]
    ).read()
    assert all(str(tmp_path) in file for file in copy_df.inputFiles())
    assert collect_sorted_rows(copy_df) == collect_sorted_rows(
        source.read([NATION, KEY, LOGO])
    )


def test_covering_copy_splits_skewed_key_and_clusters_rare_key_in_few_files(
    spark, awkward_dir, tmp_path, like_a_cluster
):
    source = create_customer_table(
        spark, awkward_dir, CUSTOMERS.but(placement=INLINE)
    ).snapshot()
    copy_df = build_covering_copy(
        source, str(tmp_path), by=[NATION], include=[LOGO]
    ).read()
    files_per_nation = dict(
        copy_df.select(NATION, "_metadata.file_name")
        .distinct()
        .groupBy(NATION)
        .count()
        .collect()
    )
    assert files_per_nation[7] >= 3 and files_per_nation[0] <= 2
    assert f"EqualTo({NATION},0)" in get_physical_plan(
        copy_df.filter(F.col(NATION) == 0)
    )
