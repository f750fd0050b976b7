"""Tests for partition and bucket layouts that keep write cost proportional to change size, and for collated keys."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stowage import Field, Namespace, Table, TableSpec
from stowage.model import KEY, LOGO, NATION
from stowage.operators.constraints import KeyViolationError
from stowage.operators.copies import build_covering_copy, refresh_covering_copy
from stowage.operators.updates import update_where
from stowage.plans import keyed, keyed_sql
from stowage.sources.snapshot import Snapshot
from stowage.sources.versions import IdempotencyKey
from stowage.spec import IGNORE_CASE_AND_PADDING, INLINE, OFFLOAD_LARGE_ONLY
from tests.datasets import write_tables
from tests.support import (
    assert_matches_sql,
    counting_rows,
    create_df,
    get_physical_plan,
    read_input,
    collect_sorted_rows,
)

SPEC = TableSpec(
    (
        Field("id", "bigint"),
        Field("region", "int"),
        Field("mark", "int"),
        Field("picture", "binary"),
    ),
    key=("id",),
    order=("id",),
    placement=OFFLOAD_LARGE_ONLY,
    partition_by=("id DIV 1000",),
)
BUCKETED_SPEC = SPEC.but(placement=INLINE, partition_by=(), buckets=3)


@pytest.fixture
def rows(spark):
    picture_expr = "binary(string(id % 50)) AS picture"
    return spark.range(4000).selectExpr(
        "id", "int(id % 3) AS region", "0 AS mark", picture_expr
    )


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    partitioned_table = Table.create(spark, f"{tmp_path}/table", SPEC)
    partitioned_table.append(rows, check_key=False)
    return partitioned_table


@pytest.fixture
def namespace(spark):
    with Namespace.temporary(spark, "keyed") as temp_namespace:
        yield temp_namespace


def get_rewritten_partitions(before: Snapshot, after: Snapshot) -> list[str]:
    return sorted(
        {*before.without(after).partitions, *after.without(before).partitions}
    )


def test_key_check_scans_only_candidate_partitions(spark, table):
    with counting_rows(spark) as counts, pytest.raises(KeyViolationError):
        table.append(create_df(spark, "id bigint", [(2500,), (9000,)]))
    assert 1000 <= counts["read"] < 1100
    with counting_rows(spark) as counts:
        table.append(create_df(spark, "id bigint", [(9000,)]))
    assert counts["read"] < 100


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before = table.snapshot()
    after = table.upsert(
        create_df(spark, "id bigint, mark int", [(5, 1), (7000, 1)]),
        delete=spark.range(3000, 4000),
    )
    assert get_rewritten_partitions(before, after) == ["0", "3", "7"] and sorted(
        after.partitions
    ) == ["0", "1", "2", "7"]
    assert collect_sorted_rows(after.read(["id", "mark"])) == [
        (key, int(key in (5, 7000))) for key in (*range(3000), 7000)
    ]


def test_upsert_skips_lookup_when_key_determines_partition(spark, table):
    with counting_rows(spark) as counts:
        after = table.upsert(create_df(spark, "id bigint, mark int", [(5, 1)]))
    # A single partition is read twice: once to compute range boundaries and once to rewrite it.
    assert counts["read"] < 2100
    assert collect_sorted_rows(after.read(["id", "mark"])) == [
        (key, int(key == 5)) for key in range(4000)
    ]


def test_upsert_replaces_null_keys_duplicate_keys_and_attached_rows(
    spark, table, tmp_path
):
    def create_marked_df(mark: int, *keys: int | None):
        return create_df(spark, "id bigint, mark int", [(key, mark) for key in keys])

    table.append(create_marked_df(1, None, None, 5), check_key=False)
    table.upsert(create_marked_df(2, None, 5), check_key=False)
    create_marked_df(3, 9000).write.parquet(f"{tmp_path}/attached")
    table.attach(f"{tmp_path}/attached")
    result_df = table.upsert(create_marked_df(4, 9000)).read(["id", "mark"])
    assert (
        collect_sorted_rows(result_df.filter("mark > 0"))
        == [(5, 2), (9000, 4), (None, 2)]
        and result_df.count() == 4002
    )


def test_copy_refresh_with_changed_keys_reads_table_once(
    spark, table, tmp_path, like_a_cluster
):
    copy = build_covering_copy(
        table.snapshot(),
        f"{tmp_path}/copy",
        ["region"],
        ["picture"],
        ["region", "id DIV 1000"],
    )
    before = copy.snapshot()
    changed_rows = [
        (3, 1, b"new"),
        (4, 1, b"4"),
        (5000, None, None),
        (5000, None, None),
    ]
    changes_df = create_df(spark, "id bigint, region int, picture binary", changed_rows)
    table.upsert(changes_df, delete=spark.range(6, 7), check_key=False)
    keys_df = create_df(
        spark, "id bigint", [(3,), (4,), (6,), (5000,), (5000,), (None,), (8000,)]
    )
    with counting_rows(spark) as counts:
        after = refresh_covering_copy(copy, table, keys_df)
    # Reads one key range in the old snapshot, the new snapshot and the copy, then two thirds of it twice to rewrite.
    assert counts["read"] < 5500
    assert get_rewritten_partitions(before, after) == ["0_0", "1_0", "null_5"]
    assert collect_sorted_rows(after.read()) == collect_sorted_rows(
        table.read(["region", "id", "picture"])
    )


def test_copy_refresh_rewrites_only_affected_partitions(spark, table, tmp_path):
    copy = build_covering_copy(
        table.snapshot(),
        f"{tmp_path}/copy",
        ["region"],
        ["picture"],
        ["region", "id DIV 1000"],
    )
    before = copy.snapshot()
    update_where(table, F.col("id") == 3, {"region": F.lit(1)}, reads=())
    update_where(table, F.col("id") == 1001, {"picture": F.lit(b"new")}, reads=())
    update_where(table, F.col("id") >= 2000, {"mark": F.lit(9)}, reads=())
    table.upsert(
        create_df(spark, "id bigint", [(5000,)]), delete=spark.range(3000, 3001)
    )

    after = refresh_covering_copy(copy, table)
    assert get_rewritten_partitions(before, after) == [
        "0_0",
        "0_3",
        "1_0",
        "2_1",
        "null_5",
    ]
    assert collect_sorted_rows(after.read()) == collect_sorted_rows(
        table.read(["region", "id", "picture"])
    )
    assert all(f"{tmp_path}/copy" in file for file in after.read().inputFiles())
    for file in Path(tmp_path, "copy/base").rglob("*.parquet"):
        keys = pq.ParquetFile(file).read()["id"].to_pylist()
        assert keys == sorted(keys)

    table.compact()
    assert refresh_covering_copy(copy, table).version == after.version


def test_copy_matches_table_after_each_batch_and_replay_is_idempotent(
    spark, sample_dir, tmp_path
):
    partition_sizes = {"keys_per_partition": 10, "keys_per_copy_partition": 50}
    report_df = keyed.incremental_table_upkeep(
        spark, sample_dir, home=str(tmp_path), **partition_sizes
    )
    assert_matches_sql(report_df, sample_dir, keyed_sql.INCREMENTAL_TABLE_UPKEEP)
    table = Table(spark, f"{tmp_path}/customers")
    copy = Table(spark, f"{tmp_path}/by_nation")
    snapshots = list(copy.history())[:-1]
    for snapshot in snapshots:
        [source_version] = snapshot.version.steps.values()
        assert collect_sorted_rows(snapshot.read()) == collect_sorted_rows(
            table.snapshot(source_version).read([NATION, KEY, LOGO])
        )
    assert (
        0
        < len(get_rewritten_partitions(snapshots[1], snapshots[0]))
        < len(snapshots[0].partitions)
    )

    batch_dfs = (
        read_input(spark, sample_dir, name)
        for name in ("customer_intake", "payload_updates", "blob_data")
    )
    latest_version = table.snapshot().version
    assert (
        keyed.apply_incremental_batch(
            table, *batch_dfs, IdempotencyKey("delivery", 1)
        ).isEmpty()
        and table.snapshot().version == latest_version
    )


def test_bucketed_key_check_and_join_do_not_shuffle_stored_rows(
    spark, namespace, rows, like_a_cluster
):
    bucketed_table = namespace.catalog_table("bucketed", BUCKETED_SPEC)
    incoming_df = spark.range(-5, 4010, 100)
    bucketed_table.append(rows)
    assert len(bucketed_table.read().inputFiles()) == BUCKETED_SPEC.buckets
    with counting_rows(spark) as check_counts, pytest.raises(KeyViolationError):
        bucketed_table.append(incoming_df)
    joined_df = bucketed_table.join(incoming_df)
    assert get_physical_plan(joined_df).count(
        "Exchange"
    ) == 1 and "SortMergeJoin" in get_physical_plan(joined_df)
    with counting_rows(spark) as join_counts:
        assert len(joined_df.collect()) == 40
    assert (
        check_counts["read"] >= 4000
        and check_counts["shuffled"] < 200
        and join_counts["shuffled"] == 41
    )
    with counting_rows(spark) as lookup_counts:
        assert len(bucketed_table.read().filter("id = 7").collect()) == 1
    assert lookup_counts["read"] < 1500


def test_compaction_writes_one_sorted_file_per_bucket_without_shuffle(
    spark, namespace, rows, like_a_cluster
):
    bucketed_table = namespace.catalog_table("merged", BUCKETED_SPEC)
    bucketed_table.compact()
    for remainder in range(3):
        bucketed_table.append(
            rows.filter(F.col("id") % 3 == remainder), check_key=False
        )
    uncompacted_df = bucketed_table.read()
    assert len(uncompacted_df.inputFiles()) == 3 * BUCKETED_SPEC.buckets
    with counting_rows(spark) as counts:
        bucketed_table.compact()

    ids = [
        pq.read_table(file)["id"].to_pylist()
        for file in bucketed_table.read().inputFiles()
    ]
    assert (
        len(ids) == BUCKETED_SPEC.buckets
        and ids == [*map(sorted, ids)]
        and counts["shuffled"] == 0
    )
    assert (
        collect_sorted_rows(bucketed_table.read())
        == collect_sorted_rows(uncompacted_df)
        and sum(map(len, ids)) == rows.count()
    )
    joined_df = bucketed_table.join(spark.range(0, 4000, 100))
    assert (
        get_physical_plan(joined_df).count("Exchange") == 1
        and len(joined_df.collect()) == 40
    )


def test_compaction_aborts_on_concurrent_append_without_exposing_staged_data(
    spark, namespace, rows
):
    bucketed_table = namespace.catalog_table("contended", BUCKETED_SPEC)
    original_insert = DataFrameWriter.insertInto
    bucketed_table.append(rows.filter("id < 10"), check_key=False)

    def insert_with_concurrent_append(writer: DataFrameWriter, table_name: str) -> None:
        original_insert(writer, table_name)
        if table_name != bucketed_table.name:
            bucketed_table.append(rows.filter("id = 10"), check_key=False)

    with patch.object(
        DataFrameWriter, "insertInto", insert_with_concurrent_append
    ), pytest.raises(RuntimeError):
        bucketed_table.compact()
    assert bucketed_table.read().count() == 11
    spark.sql(f"DROP TABLE {bucketed_table.name}")
    assert namespace.catalog_table("contended", BUCKETED_SPEC).read().count() == 11


def test_master_sync_shuffles_rows_only_on_write(spark, larger_dir, like_a_cluster):
    n_stored, n_master = (
        read_input(spark, larger_dir, f"{prefix}_customers").count()
        for prefix in ("stored", "source")
    )
    with counting_rows(spark) as counts:
        report_df = keyed.bucketed_master_sync(spark, larger_dir, buckets=5)
    assert counts["shuffled"] < n_stored + n_master + 500
    assert (
        get_physical_plan(report_df).count("Exchange") == 1
        and get_physical_plan(report_df).count("Bucketed: true") == 2
    )


def test_rejects_unsupported_layouts_and_collations(spark, namespace, tmp_path):
    with pytest.raises(ValueError, match="key or the order"):
        SPEC.but(partition_by=("mark",))
    with pytest.raises(ValueError, match="catalog table"):
        Table.create(spark, str(tmp_path), BUCKETED_SPEC)
    with pytest.raises(ValueError, match="versioned_table"):
        namespace.catalog_table("plain", SPEC.but(placement=INLINE))
    with pytest.raises(ValueError, match="no text"):
        Field("id", "int", collation=IGNORE_CASE_AND_PADDING)


@pytest.mark.parametrize("kind", [Namespace.catalog_table, Namespace.versioned_table])
def test_key_collation_rejects_duplicates_and_persists_across_sessions(
    spark, namespace, kind
):
    spec = TableSpec(
        (Field("name", "varchar(20)", collation=IGNORE_CASE_AND_PADDING),),
        key=("name",),
    )
    names_table = kind(namespace, "names", spec)
    names_table.append(
        create_df(spark, "name string", [("Müller ",), (" müller",), ("Muller",)])
    )
    for variants in (["MÜLLER"], ["new", "New  "]):
        with pytest.raises(KeyViolationError):
            names_table.append(
                create_df(spark, "name string", [(name,) for name in variants])
            )
    namespace.publish()
    result_df = spark.newSession().sql(
        f"SELECT name FROM {namespace.name}.names WHERE name = 'MÜLLER'"
    )
    assert (
        collect_sorted_rows(result_df) == [("Müller ",)]
        and TableSpec.like(result_df)["name"].collation == IGNORE_CASE_AND_PADDING
    )


def test_upsert_matches_collated_key_ignoring_case_and_padding(spark, tmp_path):
    spec = TableSpec(
        (Field("name", "string", collation=IGNORE_CASE_AND_PADDING), Field("n", "int")),
        key=("name",),
    )
    Table.create(spark, str(tmp_path), spec).append(
        create_df(spark, "name string, n int", [("Ab ", 1), ("c", 1)])
    )
    snapshot = Table(spark, str(tmp_path)).upsert(
        create_df(spark, "name string, n int", [("aB", 2)])
    )
    assert collect_sorted_rows(snapshot.read()) == [
        ("aB", 2),
        ("c", 1),
    ] and collect_sorted_rows(snapshot.find("C  ")) == [("c", 1)]


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "salted"])
def test_name_matching_uses_unicode_lowercase_and_ignores_trailing_spaces(
    request, spark, tmp_path, is_large
):
    if is_large:
        request.getfixturevalue("like_a_cluster")
    # Synthetic names. Those in the same inner list are equal under the collation.
    equivalent_groups = [
        ["Klee", "KLEE  ", "Klee"],
        ["ΟΔΟΣ", "οδος", "οδοσ "],
        ["İl", "i̇l"],
        ["", "  "],
        ["kl "] * 40,
    ]
    distinct_names = [
        " klee",
        "klee\t",
        "kleé",
        "kleé",
        "Maß",
        "mass",
        "k",
        None,
        None,
    ]
    names = [*(name for group in equivalent_groups for name in group), *distinct_names]
    stored_rows = [
        (i, ("HardWare  ", " hardware", None)[i % 3], 1, name, *[None] * 5)
        for i, name in enumerate(names)
    ]
    source_rows = [
        (-i, None, 1, name, *[None] * 4)
        for i, name in enumerate(["kLEE", "klee ", "MASS", None, "other"])
    ]
    data_dir = write_tables(
        tmp_path, {"stored_customers": stored_rows, "source_customers": source_rows}
    )

    matched_df = keyed.customer_name_matching(spark, data_dir)
    assert_matches_sql(matched_df, data_dir, keyed_sql.CUSTOMER_NAME_MATCHING)
    actual = collect_sorted_rows(matched_df)
    assert [row[2] for row in actual] == [
        len(group) - 1 for group in equivalent_groups for _ in group
    ] + [0] * len(distinct_names)
    assert (
        actual[2] == (2, "Klee", 2, 2, -1, False, True)
        and dict(matched_df.dtypes)["c_name"] == "string"
    )
