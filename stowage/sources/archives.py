"""Export and import values as regular files in ZIP archives, with a manifest.

An export directory contains ``archive-000001.zip`` and so on, plus a JSON Lines ``manifest`` with each file's
``archive``, ``file_name``, ``bytes`` and ``sha256``. Executors pack and unpack the archives. All I/O goes through
Spark, so any file system it supports works, and task retries never leave a partially written archive.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import fingerprint
from stowage.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_with_size,
)
from stowage.operators.ordering import look_back
from stowage.scratch import materialize, new_scratch_path, unique_name
from stowage.sources.location import Location
from stowage.sources.parquet import LARGE_VALUE_OPTIONS, is_data

MANIFEST_SCHEMA = "archive string, file_name string, bytes bigint, sha256 string"
ARCHIVE_NAME = "archive-%06d.zip"
ARCHIVE_BYTES = 64 << 20

# Bytes of archive data or extracted files that a Python worker buffers before yielding a batch to Spark.
PIECE_BYTES = 2 << 20

# Size of a ZIP entry's local and central directory headers, excluding the file name stored in each.
HEADER_BYTES = 76


def write_archives(
    files_df: DataFrame, folder: str, target_bytes: int = ARCHIVE_BYTES
) -> None:
    """Atomically write ``files_df`` (file_name, content) as ZIP archives in the new directory ``folder``.

    File names must be unique. Files are stored uncompressed in name order, and rows with null content are skipped.
    An archive is closed after the file that takes it past ``target_bytes``. Archives are streamed on write, but each
    must fit in a task's memory to be read back.
    """
    spark = files_df.sparkSession
    files_df = files_df.filter(F.isnotnull("content"))
    output_dir = Location(spark, folder)
    staging_dir = Location(spark, f"{folder.rstrip('/')}.{unique_name('draft')}")
    if output_dir.exists():
        raise FileExistsError(folder)

    # Cap each entry's size at the target archive size so that archive numbers have no gaps.
    entry_bytes = F.least(
        F.col("bytes") + HEADER_BYTES + 2 * F.octet_length("file_name"),
        F.lit(target_bytes),
    )
    metadata_df = materialize(
        files_df.select("file_name", F.inline(F.array(fingerprint("content"))))
    )
    layout_df = look_back(metadata_df, [], ["file_name"], sums={"before": entry_bytes})
    layout_df = layout_df.withColumn(
        "archive_no", F.call_function("div", F.col("before"), F.lit(target_bytes)) + 1
    )
    partitions_dir = staging_dir / "bodies"
    (
        files_df.join(
            broadcast_if_small(layout_df.select("file_name", "archive_no")), "file_name"
        )
        .select("archive_no", "file_name", F.col("content").cast("binary"))
        .repartition("archive_no")
        .sortWithinPartitions("archive_no", "file_name")
        .mapInArrow(
            _make_archive_packer(PIECE_BYTES),
            "archive_no bigint, piece_no bigint, piece binary",
        )
        .sortWithinPartitions("archive_no", "piece_no")
        .select("archive_no", F.col("piece").cast("string"))
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("archive_no")
        .text(partitions_dir.path, compression="none", lineSep="\n")
    )

    def rename_part_file(partition: str) -> None:
        [file] = filter(is_data, (partitions_dir / partition).names())
        (partitions_dir / partition / file).rename_to(
            staging_dir / (ARCHIVE_NAME % int(partition.removeprefix("archive_no=")))
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(rename_part_file, filter(is_data, partitions_dir.names())))
    partitions_dir.erase()
    manifest_df = layout_df.select(
        F.format_string(ARCHIVE_NAME, "archive_no").alias("archive"),
        *metadata_df.columns,
    )
    manifest_df.write.json((staging_dir / "manifest").path)
    staging_dir.rename_to(output_dir)


def _make_archive_packer(piece_bytes: int) -> Callable:
    """Return a ``mapInArrow`` function that packs sorted (archive_no, file_name, content) into numbered ZIP chunks.

    Spark's text writer appends a newline to every row, so each archive is split at existing newline bytes, which are
    dropped here and restored on write. The final newline is the ZIP's end-of-archive comment.
    """

    def pack(batches):
        # Self-contained, so that executors need PyArrow but not this library.
        import io
        import itertools
        import zipfile

        import pyarrow as pa

        class TailBuffer(io.BytesIO):
            """Buffer for a file's unflushed bytes. Seekable, so sizes go in the headers, where all tools find them."""

            start = 0

            def tell(self):
                return self.start + super().tell()

            def seek(self, position):
                return self.start + super().seek(position - self.start)

            def take(self):
                self.start, data = self.tell(), self.getvalue()
                self.truncate(super().seek(0))
                return data

        def iter_chunks(members):
            buffer, pending = TailBuffer(), []
            with zipfile.ZipFile(buffer, "w") as archive:
                archive.comment = b"\n"
                for _, name, content in members:
                    entry = zipfile.ZipInfo(name)
                    entry.external_attr = 0o644 << 16
                    archive.writestr(entry, content)
                    if buffer.tell() - buffer.start >= piece_bytes:
                        before, newline, after = buffer.take().rpartition(b"\n")
                        if newline:
                            yield b"".join([*pending, before])
                            pending.clear()
                        pending.append(after)
            yield b"".join([*pending, buffer.take()[:-1]])

        rows = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns, strict=True)
        )
        for archive_no, members in itertools.groupby(rows, lambda row: row[0]):
            for chunk_no, chunk in enumerate(iter_chunks(members)):
                yield pa.RecordBatch.from_pydict(
                    {
                        "archive_no": [archive_no],
                        "piece_no": [chunk_no],
                        "piece": [chunk],
                    }
                )

    return pack


def read_archives(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Extract the archives in ``folder`` and validate every file against the manifest.

    Returns the valid files (archive, file_name, content) and the invalid ones with their ``problem``: ``missing``,
    ``unlisted``, ``repeated`` (duplicated in its archive or in the manifest) or ``different``. An archive that cannot
    be opened is reported as ``unreadable`` with a null file name, and its files as ``missing``. Extraction of an entry
    stops once it exceeds the largest file size in the manifest.
    """
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder}/manifest", mode="FAILFAST"
    )
    max_file_bytes = manifest_df.agg(F.max("bytes")).first()[0] or 0

    def unpack(batches):
        import io
        import lzma
        import zipfile
        import zlib

        import pyarrow as pa

        schema = pa.schema(
            {"archive": pa.string(), "file_name": pa.string(), "content": pa.binary()}
        )
        read_errors = (
            zipfile.BadZipFile,
            zlib.error,
            lzma.LZMAError,
            EOFError,
            OSError,
            RuntimeError,
            ValueError,
        )

        def iter_entries(zip_data):
            try:
                archive = zipfile.ZipFile(io.BytesIO(zip_data))
            except read_errors:
                yield None, None
                return
            for entry in (entry for entry in archive.infolist() if not entry.is_dir()):
                try:
                    with archive.open(entry) as stream:
                        content = stream.read(max_file_bytes + 1)
                except read_errors:
                    content = None
                yield entry.filename, content

        buffer, n_bytes = [], 0
        for path, zip_data in (
            row
            for batch in batches
            for row in zip(batch["path"], batch["content"], strict=True)
        ):
            for name, content in iter_entries(zip_data.as_py()):
                buffer.append(
                    {
                        "archive": path.as_py().rpartition("/")[2],
                        "file_name": name,
                        "content": content,
                    }
                )
                n_bytes += len(content or b"") + 256
                if n_bytes > PIECE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    archives_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    )
    files_df = archives_df.select("path", "content").mapInArrow(
        unpack, "archive string, file_name string, content binary"
    )
    files_df.write.options(**LARGE_VALUE_OPTIONS).parquet(
        scratch_path := new_scratch_path(spark, "unpacked")
    )
    files_df = spark.read.schema(files_df.schema).parquet(scratch_path)
    join_keys = ["archive", "file_name"]

    actual_df = files_df.groupBy(*join_keys).agg(
        F.count("*").alias("n_found"), F.max(fingerprint("content")).alias("actual")
    )
    expected_df = manifest_df.groupBy(*join_keys).agg(
        F.max(F.struct("bytes", "sha256")).alias("expected")
    )
    duplicates_df = manifest_df.groupBy("file_name").count().filter(F.col("count") > 1)
    problem = (
        F.when(F.isnull("file_name"), "unreadable")
        .when(F.isnull("expected"), "unlisted")
        .when(F.isnull("actual"), "missing")
        .when((F.col("n_found") > 1) | F.isnotnull("count"), "repeated")
        .when(
            F.isnull("actual.bytes") | (F.col("actual") != F.col("expected")),
            "different",
        )
    )
    joined_df = lookup_join(
        actual_df.join(expected_df, join_keys, "full"),
        duplicates_df,
        ["file_name"],
        "left",
    )
    invalid_df, _, n_bytes = materialize_with_size(
        joined_df.select(*join_keys, problem.alias("problem")).filter(
            F.isnotnull("problem")
        )
    )
    valid_df = files_df.filter(F.isnotnull("file_name")).join(
        broadcast_if_small(invalid_df, n_bytes), join_keys, "left_anti"
    )
    return valid_df, invalid_df
