"""Jobs that serve large values by customer key, as byte ranges, or as files in archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import byte_length
from stowage.model import (
    COMMENT,
    CUSTOMERS,
    FINGERPRINTS,
    KEY,
    LOGO,
    LOGO_FIELD,
    MASTER_WIDENED,
    SCHEMAS,
)
from stowage.operators.chunks import CHUNK_BYTES, chunk_values
from stowage.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_with_size,
)
from stowage.operators.offload import pending_ref
from stowage.operators.placement import ref_of
from stowage.scratch import new_scratch_path
from stowage.sources.archives import ARCHIVE_BYTES, read_archives, write_archives
from stowage.sources.parquet import prefix_bits_for
from stowage.sources.pieces import SERVED, ChunkStore
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.spec import OFFLOAD_OVERSIZED, Field, Placement, TableSpec

# Maps each large column to the column holding its side-table value id in an external split table.
VALUE_ID_COLUMNS = {COMMENT: "comment_value_id", LOGO: "logo_value_id"}

# Spec for the imported split table. Comments are binary because a corrupt one may not be valid UTF-8.
IMPORTED_CUSTOMERS = MASTER_WIDENED.with_fields(
    Field(COMMENT, "binary"),
    LOGO_FIELD,
    *(
        Field(f"{prefix}_{suffix}", data_type, bookkeeping=True)
        for prefix in ("comment", "logo")
        for suffix, data_type in (
            ("value_id", "bigint"),
            ("bytes", "bigint"),
            ("sha256", "string"),
        )
    ),
)

IMPORTED_LOGOS = TableSpec(
    (
        Field(KEY, "bigint", nullable=False),
        LOGO_FIELD,
        Field("archive", "string", bookkeeping=True),
        Field("file_name", "string", bookkeeping=True),
    ),
    key=(KEY,),
    placement=OFFLOAD_OVERSIZED,
)
LOGO_FILE_NAME = "%d.bin"


def fetch_requested_customers(
    spark: SparkSession,
    data_dir: str,
    transaction_name: str = "RefreshLogo",
    min_prefix_bits: int = 6,
) -> DataFrame:
    """Import a split table, then fetch the customers updated by ``transaction_name``, pruning side-table partitions.

    The side table is sized for about one file per partition, with at least 2 ** ``min_prefix_bits`` partitions.
    A reference to a missing or null value counts as unresolved and reads as null.
    """
    customers = spark.read.schema(SCHEMAS["split_customers"]).parquet(
        f"{data_dir}/split_customers.parquet"
    )
    side_values = spark.read.schema(SCHEMAS["side_values"]).parquet(
        f"{data_dir}/side_values.parquet"
    )
    updates = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    n_bits = max(min_prefix_bits, prefix_bits_for(side_values))
    root = new_scratch_path(spark, "split_table")
    spec = IMPORTED_CUSTOMERS.but(placement=Placement(prefix_bits=n_bits))
    snapshot = import_split_table(
        Table.create(spark, f"{root}/customers", spec, f"{root}/values"),
        customers,
        side_values,
    )

    requested = updates.filter(F.col("transaction_name") == transaction_name)
    fetched = snapshot.read_keys(
        requested, [KEY, "c_name", *VALUE_ID_COLUMNS, *VALUE_ID_COLUMNS.values()]
    )
    lengths = [
        F.when(F.isnotnull(id_column), byte_length(column))
        for column, id_column in VALUE_ID_COLUMNS.items()
    ]
    n_references = sum(
        F.isnotnull(id_column).cast("int") for id_column in VALUE_ID_COLUMNS.values()
    )
    n_fetched = sum(length.isNotNull().cast("int") for length in lengths)
    return fetched.select(
        KEY,
        "c_name",
        n_fetched.alias("n_fetched"),
        (n_references - n_fetched).alias("n_unresolved"),
        sum(map(F.zeroifnull, lengths)).alias("fetched_bytes"),
        F.sha2(COMMENT, 256).alias("read_comment_sha256"),
        F.sha2(LOGO, 256).alias("read_logo_sha256"),
    )


def import_split_table(
    table: Table, customers: DataFrame, side_values: DataFrame
) -> Snapshot:
    """Overwrite a table that has the `IMPORTED_CUSTOMERS` schema with base rows referencing ``side_values`` by id.

    Ids are mapped to digests to avoid joining payloads to rows. Unreferenced values are stored with the logos.
    """
    side_values = side_values.filter(F.isnotnull("payload")).withColumnRenamed(
        "payload", "value"
    )
    refs, _, n_bytes = materialize_with_size(
        side_values.select("value_id", pending_ref(F.col("value")).alias("ref"))
    )
    base_rows = customers.withColumn(
        COMMENT, F.when(F.isnull(VALUE_ID_COLUMNS[COMMENT]), F.col(COMMENT))
    )
    for column, id_column in VALUE_ID_COLUMNS.items():
        ref_lookup = refs.toDF(id_column, ref_of(column))
        base_rows = lookup_join(
            base_rows, ref_lookup, [id_column], "left", n_bytes=n_bytes, keys=customers
        )

    comment_ids, logo_ids = (
        customers.select(F.col(name).alias("value_id")).distinct()
        for name in VALUE_ID_COLUMNS.values()
    )
    shared_values = {
        COMMENT: side_values.join(
            broadcast_if_small(comment_ids), "value_id", "left_semi"
        ),
        LOGO: side_values.join(
            broadcast_if_small(comment_ids.subtract(logo_ids)), "value_id", "left_anti"
        ),
    }
    return table.overwrite(base_rows, shared=shared_values, check_key=False)


def logo_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each logo as chunks with a Merkle tree, then read and verify its head, middle and tail byte ranges."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    store = ChunkStore.write(
        chunk_values(customers, [KEY], LOGO),
        new_scratch_path(spark, "logo_pieces"),
        [KEY],
    )

    size = F.col("value_bytes")
    range_specs = {
        "head": (F.lit(0), 16),
        "middle": (F.shiftright(size, 1), CHUNK_BYTES),
        "tail": (size - 16, 16),
    }
    ranges = (
        F.struct(
            F.lit(name).alias("range_name"),
            offset.alias("offset"),
            F.lit(length).alias("length"),
        )
        for name, (offset, length) in range_specs.items()
    )
    read_error = F.raise_error(
        F.format_string(
            "the logo of customer %d is damaged in its %s", KEY, "range_name"
        )
    )
    return store.read_ranges(
        store.roots.select(KEY, F.inline(F.array(*ranges)))
    ).select(
        KEY,
        "range_name",
        "range_offset",
        "range_bytes",
        F.when(F.col("status") == SERVED, F.sha2("content", 256))
        .otherwise(read_error)
        .alias("range_sha256"),
        "n_pieces",
        F.lower(F.hex("root")).alias("root_sha256"),
    )


def logo_archive_exchange(
    spark: SparkSession,
    data_dir: str,
    home: str = "",
    target_bytes: int = ARCHIVE_BYTES,
    export: bool = True,
) -> DataFrame:
    """Export logos as files in ZIP archives with a manifest, import them into a table, and return their metadata.

    Archives are written to a new ``archives`` directory under ``home``, and the table to ``logos``. If ``export``
    is false, the existing archives are imported.
    """
    home = home or new_scratch_path(spark, "exchange")
    if export:
        customers = spark.read.schema(CUSTOMERS.ddl).parquet(
            f"{data_dir}/stored_customers.parquet"
        )
        files = customers.select(F.format_string(LOGO_FILE_NAME, KEY), LOGO).toDF(
            "file_name", "content"
        )
        write_archives(files, f"{home}/archives", target_bytes)
    snapshot = import_logos(
        Table.open_or_create(spark, f"{home}/logos", IMPORTED_LOGOS), f"{home}/archives"
    )
    return snapshot.read(summaries=FINGERPRINTS).select(
        KEY,
        "file_name",
        F.col(LOGO).bytes.alias("logo_bytes"),
        F.col(LOGO).sha256.alias("logo_sha256"),
        F.regexp_substr("archive", F.lit("[0-9]+")).try_cast("int").alias("archive_no"),
    )


def import_logos(table: Table, archive_dir: str) -> Snapshot:
    """Overwrite a table that has the `IMPORTED_LOGOS` schema with the valid files archived in ``archive_dir``.

    Rejected files are listed in ``reports/refused_files`` under the table path. A file is also rejected, as
    ``misnamed``, unless its name is exactly a key formatted with `LOGO_FILE_NAME`.
    """
    base_snapshot, (files, rejected) = table.snapshot(), read_archives(
        table.spark, archive_dir
    )
    files = files.withColumn(
        KEY, F.substring_index("file_name", ".", 1).try_cast("bigint")
    )
    has_valid_name = F.isnotnull(KEY) & (
        F.format_string(LOGO_FILE_NAME, KEY) == F.col("file_name")
    )
    misnamed = files.filter(~has_valid_name).select(
        "archive", "file_name", F.lit("misnamed")
    )
    snapshot = table.overwrite(
        files.filter(has_valid_name).withColumnRenamed("content", LOGO),
        based_on=base_snapshot,
    )
    rejected.union(misnamed).write.parquet(
        f"{table.path}/reports/refused_files/version={snapshot.version.number}"
    )
    return snapshot
