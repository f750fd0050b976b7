"""Tests for selective reads, verified byte-range reads, and archive export and import."""

import hashlib
import io
import json
import random
import tracemalloc
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stowage import Field, Placement, Table, TableSpec
from stowage.model import COMMENT, KEY, LOGO
from stowage.operators.chunks import chunk_values
from stowage.plans import serving, serving_sql
from stowage.sources import archives, snapshot
from stowage.sources.archives import write_archives
from stowage.sources.pieces import ChunkStore
from tests.support import (
    assert_matches_sql,
    counting_rows,
    count_files_read,
    create_df,
    read_input,
    collect_sorted_rows,
)

PICTURES_SPEC = TableSpec(
    (Field("id", "bigint"), Field("picture", "binary")), key=("id",)
)
VALUES = {
    key: random.Random(key).randbytes(size)
    for key, size in enumerate([0, 1, 9, 10, 11, 40, 41, 163, 700])
}


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    if request.param == "awkward_dir":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> ChunkStore:
    """Return a store of 10-byte chunks, four per page, so the longest value's Merkle tree has four tiers."""
    chunks_df = chunk_values(
        create_df(spark, "id bigint, value binary", list(VALUES.items())),
        ["id"],
        "value",
        10,
    )
    return ChunkStore.write(
        chunks_df, f"{tmp_path}/store", ["id"], piece_bytes=10, page_bits=2
    )


def compute_merkle_root(value: bytes, chunk_bytes: int) -> bytes:
    level = [
        hashlib.sha256(value[i : i + chunk_bytes]).digest()
        for i in range(0, len(value) or 1, chunk_bytes)
    ]
    while len(level) > 1:
        pairs = [level[i : i + 2] for i in range(0, len(level), 2)]
        level = [
            hashlib.sha256(b"".join(pair)).digest() if len(pair) == 2 else pair[0]
            for pair in pairs
        ]
    return level[0]


def corrupt_parquet_rows(directory: str, transform) -> None:
    """Rewrite each row of the Parquet files in ``directory`` with ``transform``, which returns None to drop it."""
    for file in Path(directory).glob("*.parquet"):
        table = pq.read_table(file)
        pq.write_table(
            table.from_pylist(
                [*filter(None, map(transform, table.to_pylist()))], table.schema
            ),
            file,
        )
        file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["broadcast", "too many to broadcast"]
)
def test_bulk_lookup_reads_only_side_files_with_requested_values(
    request, spark, tmp_path, is_large
):
    df = spark.range(4000).withColumn(
        "picture", F.col("id").cast("string").cast("binary")
    )
    spec = PICTURES_SPEC.but(placement=Placement(large_apart=True, prefix_bits=4))
    table_snapshot = Table.create(spark, str(tmp_path), spec).append(
        df, check_key=False
    )
    if is_large:
        request.getfixturevalue("like_a_cluster")
    expected_df = df.filter(F.sha2("picture", 256).rlike("^[27c]"))
    keys_df = (
        expected_df.select("id")
        .union(expected_df.select("id"))
        .union(create_df(spark, "id bigint", [(None,), (-1,)]))
    )

    assert expected_df.count() > 3 * snapshot.MAX_SOUGHT_VALUES and collect_sorted_rows(
        table_snapshot.read_keys(keys_df)
    ) == collect_sorted_rows(expected_df)
    result_dfs = (
        table_snapshot.read(),
        table_snapshot.read_keys(keys_df),
        table_snapshot.find(7),
    )
    assert [count_files_read(result_df, "value") for result_df in result_dfs] == [
        16,
        3,
        1,
    ]


def test_bulk_lookup_skips_side_files_from_other_writes(spark, tmp_path):
    table = Table.create(
        spark, str(tmp_path), PICTURES_SPEC.but(placement=Placement(large_apart=True))
    )
    for start in (0, 1000, 2000):
        table_snapshot = table.append(
            spark.range(start, start + 1000).selectExpr(
                "id", "binary(string(id)) AS picture"
            )
        )
    assert (
        count_files_read(
            table_snapshot.read_where(F.col("id").between(1100, 1900)), "value"
        )
        == 1
    )


def test_split_table_import_preserves_all_side_values(spark, awkward_dir, tmp_path):
    customers_df, values_df = (
        read_input(spark, awkward_dir, name)
        for name in ("split_customers", "side_values")
    )
    table = Table.create(spark, str(tmp_path), serving.IMPORTED_CUSTOMERS)
    table_snapshot = serving.import_split_table(table, customers_df, values_df)
    stored_values_df = (
        table_snapshot.side(COMMENT)
        .union(table_snapshot.side(LOGO))
        .select("value")
        .distinct()
    )
    assert set(collect_sorted_rows(stored_values_df)) >= set(
        collect_sorted_rows(values_df.select("payload").dropna())
    )
    assert table_snapshot.read().count() == customers_df.count()


def test_logo_range_read_matches_byte_slicing(spark, data_dir):
    expected = []
    for key, logo in collect_sorted_rows(
        read_input(spark, data_dir, "stored_customers").select(KEY, LOGO).dropna()
    ):
        for name, start, length in (
            ("head", 0, 16),
            ("middle", len(logo) // 2, 8000),
            ("tail", len(logo[:-16]), 16),
        ):
            content = logo[start : start + length]
            n_chunks = len(
                {offset // 8000 for offset in range(start, start + len(content))}
            )
            digests = (
                hashlib.sha256(content).hexdigest(),
                compute_merkle_root(logo, 8000).hex(),
            )
            expected.append(
                (key, name, start, len(content), digests[0], n_chunks, digests[1])
            )
    assert collect_sorted_rows(serving.logo_range_read(spark, data_dir)) == expected


def test_read_ranges_clamps_to_value_bounds_with_deep_merkle_tree(
    spark, store, like_a_cluster
):
    offsets = (-(2**63), -3, 0, 9, 10, 39, 160, 699, 2**63 - 1)
    lengths = (-1, 0, 1, 2, 10, 155, 2**63 - 1)
    valid_requests = [
        (key, offset, length)
        for key in VALUES
        for offset in offsets
        for length in lengths
    ] + [(8, 0, 1)] * 50
    invalid_requests = [(99, 0, 1), (None, 0, 1), (8, None, 1), (8, 0, None)]
    requests_df = create_df(
        spark,
        "id bigint, offset bigint, length bigint",
        valid_requests + invalid_requests,
    )
    responses = ChunkStore(spark, store.path).read_ranges(requests_df).collect()
    assert len(responses) == requests_df.count()
    for row in responses:
        if row[:3] in invalid_requests:
            assert (row.status, row.content, row.range_bytes) == ("unknown", None, None)
        else:
            content = VALUES[row.id][
                max(row.offset, 0) : max(row.offset + row.length, 0)
            ]
            assert (row.status, row.content, row.root) == (
                "served",
                content,
                compute_merkle_root(VALUES[row.id], 10),
            )


def test_read_ranges_rejects_only_ranges_affected_by_corruption(spark, store):
    # Simulate corruption: modify chunk 1, drop chunk 10, and forge chunk 41 along with its digests.
    forged_fields = {
        "chunk": b"0123456789",
        "sha256": hashlib.sha256(b"0123456789").digest(),
    }

    def corrupt_chunk(row):
        if row["id"] != 8:
            return row
        return {1: row | {"chunk": bytes(10)}, 10: None, 41: row | forged_fields}.get(
            row["chunk_no"], row
        )

    def forge_page_digest(row):
        if (row["id"], row["page_no"]) == (8, 10):
            row["digests"][1] = forged_fields["sha256"]
        return row

    corrupt_parquet_rows(f"{store.path}/pieces", corrupt_chunk)
    corrupt_parquet_rows(f"{store.path}/tree/0", forge_page_digest)
    requests = [(8, 10 * chunk_no, 10) for chunk_no in range(70)] + [
        (8, 95, 10),
        (7, 0, 163),
    ]
    responses = store.read_ranges(
        create_df(spark, "id bigint, offset bigint, length bigint", requests)
    ).collect()
    assert sorted(row.offset for row in responses if row.status == "refused") == [
        10,
        95,
        100,
        400,
        410,
        420,
        430,
    ]
    for row in responses:
        assert row.content == (
            VALUES[row.id][row.offset : row.offset + row.length]
            if row.status == "served"
            else None
        )


def test_range_read_of_prechunked_value_scans_few_chunks(spark, tmp_path):
    chunks_df = spark.range(40_000).selectExpr(
        "1 AS id", "id AS chunk_no", "binary(lpad(string(id), 10, '.')) AS chunk"
    )
    store = ChunkStore.write(chunks_df, f"{tmp_path}/store", ["id"], piece_bytes=10)
    with counting_rows(spark) as counts:
        [response] = store.read_ranges(
            create_df(spark, "id int, offset int, length int", [(1, 300_005, 15)])
        ).collect()
    assert response.content == b"30000.....30001" and counts["read"] < 3000


@pytest.mark.parametrize(
    "pieces",
    [[(0, b"ab"), (2, b"c")], [(0, b"a"), (1, b"bc")], [(0, b"ab"), (0, b"ab")]],
)
def test_chunk_store_rejects_missing_duplicate_or_wrong_length_chunks(
    spark, tmp_path, pieces
):
    chunks_df = create_df(spark, "chunk_no int, chunk binary", pieces).withColumn(
        "id", F.lit(1)
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="missing, repeated or of the wrong length",
    ):
        ChunkStore.write(
            chunks_df, f"{tmp_path}/store", ["id"], piece_bytes=2, page_bits=1
        )
    assert not (tmp_path / "store/layout.json").exists()


def test_logos_round_trip_through_standard_zip_archives(spark, data_dir, tmp_path):
    imported_df = serving.logo_archive_exchange(
        spark, data_dir, home=str(tmp_path), target_bytes=15_000
    )
    assert_matches_sql(
        imported_df.drop("archive_no"), data_dir, serving_sql.EXCHANGED_LOGOS_SQL
    )

    entries = []
    for archive_no, file in enumerate(sorted(tmp_path.glob("archives/*.zip")), start=1):
        with zipfile.ZipFile(file) as archive:
            assert (
                archive.testzip() is None
                and archive.infolist()[-1].header_offset < 15_000
            )
            entries += [
                (name, hashlib.sha256(archive.read(name)).hexdigest(), archive_no)
                for name in archive.namelist()
            ]
    assert collect_sorted_rows(
        imported_df.select("file_name", "logo_sha256", "archive_no")
    ) == sorted(entries)
    manifest_files = tmp_path.glob("archives/manifest/*.json")
    records = [
        json.loads(line)
        for file in manifest_files
        for line in file.read_text().splitlines()
    ]
    assert sorted(
        (record["file_name"], record["sha256"]) for record in records
    ) == sorted(entry[:2] for entry in entries)
    with pytest.raises(FileExistsError):
        serving.logo_archive_exchange(spark, data_dir, home=str(tmp_path))


def test_archive_packer_uses_bounded_memory():
    contents = (random.Random(seed).randbytes(1 << 16) for seed in range(400))
    files = (
        {"archive_no": [1], "file_name": [f"{i}.bin"], "content": [content]}
        for i, content in enumerate(contents)
    )
    tracemalloc.start()
    try:
        batch_sizes = [
            batch.nbytes
            for batch in archives._make_archive_packer(1 << 18)(
                map(pa.RecordBatch.from_pydict, files)
            )
        ]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        sum(batch_sizes) > 25 << 20
        and max(batch_sizes) < 1 << 19
        and peak_bytes < 4 << 20
    )


def test_chunked_archive_matches_zipfile_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_BYTES", 100)
    contents = [
        b"",
        b"\n",
        b"\n" * 300,
        b"\r\n\xff" * 99,
        bytes(500),
        bytes(501),
        *VALUES.values(),
    ]
    files = [(f"{i:02}.bin", content) for i, content in enumerate(contents)]
    expected_zip = io.BytesIO()
    write_archives(
        create_df(spark, "file_name string, content binary", files[::-1]),
        f"{tmp_path}/archives",
    )
    with zipfile.ZipFile(expected_zip, "w") as archive:
        archive.comment = b"\n"
        for name, content in files:
            entry = zipfile.ZipInfo(name)
            entry.external_attr = 0o644 << 16
            archive.writestr(entry, content)
    assert [file.read_bytes() for file in tmp_path.glob("archives/*.zip")] == [
        expected_zip.getvalue()
    ]


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_archive_import_reports_and_skips_invalid_files(spark, tmp_path):
    files = [(f"{name}.bin", f"logo {name}".encode()) for name in ("01", 1, 2, 3, 4, 5)]
    files += [("6.bin", bytes(900)), ("7.bin", b"in the second archive")]
    write_archives(
        create_df(spark, "file_name string, content binary", files),
        f"{tmp_path}/archives",
        target_bytes=1000,
    )

    # Simulate corruption: drop, modify, duplicate and add files, change one byte, and truncate an archive.
    first_zip, second_zip = sorted(tmp_path.glob("archives/*.zip"))
    with zipfile.ZipFile(first_zip, "w") as archive:
        for name, content in [
            *files[:2],
            ("3.bin", b"other"),
            files[4],
            *files[4:7],
            ("8.bin", b""),
        ]:
            archive.writestr(name, content)
    first_zip.write_bytes(first_zip.read_bytes().replace(b"logo 5", b"logo ?"))
    second_zip.write_bytes(second_zip.read_bytes()[:40])
    for checksum_file in tmp_path.glob("archives/.*.crc"):
        checksum_file.unlink()

    imported_df = serving.logo_archive_exchange(
        spark, "no input is needed", home=str(tmp_path), export=False
    )
    assert collect_sorted_rows(imported_df.select(KEY)) == [(1,), (6,)]
    rejected_df = spark.read.parquet(f"{tmp_path}/logos/reports/refused_files")
    assert dict(rejected_df.select("file_name", "problem").collect()) == {
        "01.bin": "misnamed",
        "2.bin": "missing",
        "3.bin": "different",
        "4.bin": "repeated",
        "5.bin": "different",
        "7.bin": "missing",
        "8.bin": "unlisted",
        None: "unreadable",
    }
