"""Tests for versioned tables: round trips, atomic writes, retries, upserts, compaction and reads."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow.fs import LocalFileSystem
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from stowage import Field, Placement, Table, TableSpec
from stowage.functions import byte_length
from stowage.operators.constraints import KeyViolationError, rename_by_position
from stowage.operators.joins import materialize_with_size
from stowage.plans.layout import (
    get_dataset_paths,
    list_files,
    locate_rows,
    read_footers,
)
from stowage.plans.upkeep import audit_references, compact_small_files
from stowage.sources import parquet
from stowage.sources import snapshot as snapshot_module
from stowage.sources.versions import IdempotencyKey
from stowage.spec import INLINE, OFFLOAD_LARGE_ONLY
from tests.support import create_df, get_physical_plan, collect_sorted_rows

SPEC = TableSpec(
    (
        Field("id", "bigint"),
        Field("note", "varchar(500)"),
        Field("picture", "binary", default="X'00'"),
    ),
    key=("id",),
    order=("id",),
    placement=Placement(budget=100),
)
ROWS = [
    (1, None, None),
    (2, "", b""),
    (3, "short", b"\0"),
    (4, "€" * 100, b"small"),
    (5, "fits", b"\xff" * 200),
    (6, "ä" * 60, b"\xff" * 200),
    (7, "x" * 92, None),
    (8, "x" * 93, None),
]
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table.create(
        spark, str(tmp_path / "table"), SPEC, side_path=str(tmp_path / "side")
    )


@pytest.fixture
def rows(spark):
    return create_df(spark, SPEC.ddl, ROWS)


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.mark.parametrize(
    "placement",
    [INLINE, SPEC.placement, OFFLOAD_LARGE_ONLY, Placement(100, large_apart=True)],
)
def test_rows_round_trip_unchanged(spark, tmp_path, rows, placement, like_a_cluster):
    Table.create(spark, str(tmp_path), SPEC.but(placement=placement)).append(rows)
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == ROWS


def test_offloaded_values_are_deduplicated_under_side_path(table, rows, tmp_path):
    snapshot = table.append(rows)
    assert collect_sorted_rows(snapshot.side("picture").select("value")) == [
        (b"\xff" * 200,)
    ]
    assert all(
        folder.startswith(str(tmp_path / "side"))
        for folder in snapshot.side_folders["picture"]
    )
    assert collect_sorted_rows(
        snapshot.base.filter("picture IS NOT NULL").select("id")
    ) == [(2,), (3,), (4,)]


def test_read_prunes_unused_side_tables(table, rows):
    table.append(rows)
    projected_df = table.read(["id", "note"])
    assert "picture" not in get_physical_plan(projected_df) and not any(
        "picture" in file for file in projected_df.inputFiles()
    )
    assert "Join" not in get_physical_plan(table.read(["id"]))


def test_summary_matches_result_on_full_value(table, rows):
    table.append(rows)
    assert collect_sorted_rows(
        table.read(["id", "note"], {"note": byte_length})
    ) == collect_sorted_rows(rows.select("id", byte_length("note")))


def test_find_pushes_down_key_and_digest_filters(table, rows):
    snapshot = table.append(rows)
    assert [collect_sorted_rows(snapshot.find(key)) for key in (1, 6, 99)] == [
        [ROWS[0]],
        [ROWS[5]],
        [],
    ]
    plan = get_physical_plan(snapshot.find(6))
    assert "EqualTo(id,6)" in plan and plan.count("EqualTo(sha256,") == 2


@pytest.mark.parametrize("limit", [1, 200], ids=["too many to seek", "few"])
def test_filtered_read_is_complete_with_or_without_digest_pushdown(
    table, rows, monkeypatch, limit
):
    monkeypatch.setattr(snapshot_module, "MAX_SOUGHT_VALUES", limit)
    snapshot = table.append(rows)
    filtered_df = snapshot.read_where(F.col("id") > 3)
    assert collect_sorted_rows(filtered_df) == ROWS[3:]
    assert ("In(sha256" in get_physical_plan(filtered_df)) == (limit == 200)
    with pytest.raises(AnalysisException):
        snapshot.read_where(F.col("note").isNull())


def test_join_on_small_key_set_prunes_files(spark, table, monkeypatch, like_a_cluster):
    monkeypatch.setattr(parquet, "TARGET_FILE_BYTES", 100)
    table.append(spark.range(800))
    snapshot = table.upsert(
        create_df(spark, "id bigint, note string", [(1, "new"), (2, None)]),
        delete=F.isnull("note"),
    )
    joined_df = snapshot.join_base(materialize_with_size(spark.range(-1, 3)))
    assert collect_sorted_rows(joined_df.select("id", "note")) == [
        (0, None),
        (1, "new"),
    ]
    expected_files = (
        snapshot.base.filter("id < 3").select("_metadata.file_name").distinct()
    )
    assert sorted(
        (Path(file).name,) for file in joined_df.inputFiles()
    ) == collect_sorted_rows(expected_files)
    assert len(joined_df.inputFiles()) == 2 and len(snapshot.base.inputFiles()) > 8


def test_append_applies_defaults_to_omitted_columns_and_preserves_explicit_nulls(
    spark, table
):
    table.append(create_df(spark, "ID int", [(1,)]))
    table.append(create_df(spark, "picture binary, id bigint", [(None, 2)]))
    table.append(
        rename_by_position(
            create_df(spark, "a int, b string, c binary", [(3, "by position", b"p")]),
            SPEC,
        )
    )
    assert collect_sorted_rows(table.read()) == [
        (1, None, b"\0"),
        (2, None, None),
        (3, "by position", b"p"),
    ]
    with pytest.raises(ValueError, match="surprise"):
        table.append(create_df(spark, "id bigint, surprise int", []))


def test_computed_column_uses_offloaded_values(spark, tmp_path, rows):
    spec = SPEC.with_fields(Field("letters", "int", computed="length(note)"))
    snapshot = Table.create(spark, str(tmp_path), spec).append(rows)
    assert collect_sorted_rows(snapshot.read(["id", "letters"])) == collect_sorted_rows(
        rows.select("id", F.length("note"))
    )
    with pytest.raises(ValueError, match="computed"):
        snapshot.read(summaries={"NOTE": byte_length})


@pytest.mark.parametrize(
    "keys", [[20, 20], [None], [21, 3]], ids=["repeated", "null", "stored"]
)
def test_key_violation_raises_before_writing_files(spark, table, rows, tmp_path, keys):
    table.append(rows)
    files = list_data_files(tmp_path)
    with pytest.raises(KeyViolationError):
        table.append(create_df(spark, "id bigint", [(key,) for key in keys]))
    assert list_data_files(tmp_path) == files


def test_self_overwrite_preserves_snapshot_isolation(table, rows):
    original_df = table.append(rows).read()
    table.overwrite(original_df.filter("id > 4"))
    assert collect_sorted_rows(table.read()) == ROWS[4:]
    assert (
        collect_sorted_rows(original_df)
        == collect_sorted_rows(table.snapshot(2).read())
        == ROWS
    )


def test_overwrite_with_base_rows_reuses_side_files(table, rows, tmp_path):
    base_df = table.append(rows).base
    side_files = list_data_files(tmp_path / "side")
    table.overwrite(base_df.filter("id != 4"))
    assert list_data_files(tmp_path / "side") == side_files
    assert collect_sorted_rows(table.snapshot().find(6)) == [ROWS[5]]
    assert collect_sorted_rows(table.compact().read()) == ROWS[:3] + ROWS[4:]


def test_failed_write_is_not_visible_and_retry_reuses_staged_values(
    spark, tmp_path, rows
):
    spec = SPEC.with_fields(Field("flag", "int"))
    table = Table.create(
        spark, str(tmp_path / "table"), spec, side_path=str(tmp_path / "side")
    )
    table.append(rows.filter("id = 1"))
    idempotency_key = IdempotencyKey("reload", 1)
    failing_df = rows.repartition(2).withColumn(
        "flag", F.expr("if(id = 5, raise_error('made-up failure'), 0)")
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="made-up failure"):
        table.overwrite(failing_df, step=idempotency_key)
    assert collect_sorted_rows(table.read(SPEC.names)) == ROWS[:1]

    side_files = list_data_files(tmp_path / "side")
    retry_snapshot = Table(spark, table.path).overwrite(rows, step=idempotency_key)
    assert collect_sorted_rows(retry_snapshot.read(SPEC.names)) == ROWS
    assert list_data_files(tmp_path / "side") == side_files != set()
    assert (
        table.overwrite(rows.limit(0), step=idempotency_key).version
        == retry_snapshot.version
    )


def test_retry_writes_values_added_since_first_attempt(table, rows):
    table.stage_values(rows.filter("id <= 4"), IdempotencyKey("reload", 1))
    assert (
        collect_sorted_rows(
            table.overwrite(rows, step=IdempotencyKey("reload", 1)).read()
        )
        == ROWS
    )


def test_write_from_stale_snapshot_fails_with_commit_conflict(spark, table, rows):
    stale_snapshot = table.append(rows)
    Table(spark, table.path).truncate()
    with pytest.raises(FileExistsError):
        table.upsert(stale_snapshot.read(), based_on=stale_snapshot)
    assert table.read().count() == 0


def test_value_set_in_base_row_replaces_reference(table, rows):
    edited_df = (
        table.append(rows).base.filter("id = 6").withColumn("note", F.lit("edited"))
    )
    assert collect_sorted_rows(table.upsert(edited_df).find(6)) == [
        (6, "edited", ROWS[5][2])
    ]


def test_cross_table_references_are_rejected_unless_detached(
    spark, table, rows, tmp_path
):
    source = table.append(rows)
    target = Table.create(spark, str(tmp_path / "other"), SPEC)
    with pytest.raises(ValueError, match="does not hold"):
        target.append(source.base)
    detached_df, shared = source.detach(source.base)
    assert collect_sorted_rows(target.append(detached_df, shared=shared).read()) == ROWS


def test_truncate_preserves_spec_and_drop_preserves_data_files(
    spark, table, rows, tmp_path
):
    table.append(rows)
    files = list_data_files(tmp_path)
    assert table.truncate().read().count() == 0 and table.spec == SPEC
    table.drop()
    table.drop()
    assert not table.exists() and list_data_files(tmp_path) == files
    with pytest.raises(FileNotFoundError):
        table.read()
    assert Table.open_or_create(
        spark, table.path, SPEC.select("id")
    ).read().columns == ["id"]


def test_retired_paths_are_unreferenced_by_retained_versions(table, rows):
    first = table.append(rows)
    second = table.overwrite(first.base.filter("id > 4"))
    assert table.retired_paths() == first.base_paths
    table.compact()
    assert table.retired_paths(keep_versions=2) == first.base_paths
    old_side_paths = [
        folder for folders in first.side_folders.values() for folder in folders
    ]
    assert table.retired_paths() == sorted(
        [*first.base_paths, *second.base_paths, *old_side_paths]
    )


def test_upsert_rewrites_and_retires_only_file_with_matching_key(
    spark, tmp_path, like_a_cluster
):
    table = Table.create(spark, str(tmp_path / "a folder with ä, + and %20"), SPEC)
    before = table.append(spark.range(800))
    after = table.upsert(create_df(spark, "id bigint, note string", [(1, "new")]))
    assert (
        len(set(before.base.inputFiles()) - set(after.base.inputFiles()))
        == len(table.retired_paths())
        == 1
    )
    assert table.erase_retired() == []
    assert collect_sorted_rows(Table(spark, table.path).read()) == [
        (n, "new" if n == 1 else None, b"\0") for n in range(800)
    ]


@pytest.mark.parametrize(
    "partition_by",
    [(), ("id DIV 250", "pmod(id, 2)")],
    ids=["unpartitioned", "partitioned"],
)
def test_random_writes_with_compaction_match_reference_model(
    spark, tmp_path, partition_by
):
    table = Table.create(spark, str(tmp_path), SPEC.but(partition_by=partition_by))
    rng = random.Random(1)

    def make_row(key):
        return (
            key,
            rng.choice([None, "n", "n" * 150]),
            rng.choice([None, b"s" * 150, rng.randbytes(3000)]),
        )

    expected = {key: make_row(key) for key in range(1000)}
    table.append(create_df(spark, SPEC.ddl, list(expected.values())))
    for iteration in range(9):
        if iteration % 3 == 2:
            added = {key: make_row(key) for key in range(-5, 12) if key not in expected}
            table.append(create_df(spark, SPEC.ddl, list(added.values())))
            assert len(table.merge_small_files().version.parts) == (
                8 if partition_by else 1
            )
            expected |= added
        else:
            changed = {key: make_row(key) for key in rng.sample(range(-5, 12), 8)}
            table.upsert(
                create_df(spark, SPEC.ddl, list(changed.values())),
                delete=F.col("note").isNull(),
            )
            expected = {
                key: row
                for key, row in (expected | changed).items()
                if key not in changed or row[1]
            }
        assert collect_sorted_rows(table.read()) == sorted(
            expected.values(), key=lambda row: row[0]
        )

    compacted = table.compact()
    assert compacted.version.n_written == len(expected)
    assert collect_sorted_rows(compacted.read()) == sorted(
        expected.values(), key=lambda row: row[0]
    )
    assert (
        collect_sorted_rows(
            audit_references(compacted).select("n_dangling", "n_corrupt", "n_unused")
        )
        == [(0, 0, 0)] * 2
    )


def test_corrupt_side_table_fails_read_and_is_reported_by_audit(table, rows):
    snapshot = table.append(rows)
    [file] = list_data_files(snapshot.side_folders["note"][0])
    # Simulate corruption: drop one of the three values and modify another.
    values = pq.ParquetFile(file).read().slice(1).to_pylist()
    values[0]["value"] = b"altered"
    pq.write_table(pq.ParquetFile(file).read().from_pylist(values), file)
    file.with_name(f".{file.name}.crc").unlink()

    audit = audit_references(snapshot).filter("column_name = 'note'").first()
    assert (audit.n_references, audit.n_dangling, audit.n_corrupt) == (3, 1, 1)
    with pytest.raises(SPARK_EXCEPTIONS, match="side table of note lacks"):
        snapshot.read().collect()


def test_compaction_merges_small_files_into_fewer_sorted_files(spark, tmp_path):
    spec = TableSpec((Field("id", "bigint"),), order=("id",))
    spark.range(300).selectExpr("id % 100 AS id").repartition(12).write.parquet(
        str(tmp_path / "landed")
    )
    table = Table.create(spark, str(tmp_path / "table"), spec)
    before = collect_sorted_rows(table.attach(str(tmp_path / "landed")).read())
    n_bytes = sum(file.stat().st_size for file in list_data_files(tmp_path / "landed"))

    report = compact_small_files(table, target_bytes=n_bytes // 3 + 1)
    assert collect_sorted_rows(report.select("stage", "n_files")) == [
        ("after", 3),
        ("before", 12),
    ]
    row_locations = locate_rows(table.snapshot()).orderBy("row_no").collect()
    assert [(row.id,) for row in row_locations] == before
    assert len({(row.id, row.file_no) for row in row_locations}) == 100


def test_each_row_has_one_position_after_upsert(table, rows):
    table.append(rows)
    row_locations = locate_rows(table.upsert(rows.filter("id = 1")))
    assert collect_sorted_rows(row_locations.select("id", "row_no")) == [
        (key, key) for key, _, _ in ROWS
    ]


def test_read_footers_accepts_explicit_filesystem(spark, table, rows):
    files = list_files(spark, get_dataset_paths(table.append(rows)))
    assert (
        collect_sorted_rows(read_footers(files, LocalFileSystem()))
        == collect_sorted_rows(read_footers(files))
        != []
    )
