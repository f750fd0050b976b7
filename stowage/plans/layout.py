"""Jobs that write customers with a given sort order or storage layout, and report on the resulting files."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.concurrency import run_concurrently
from stowage.functions import byte_length
from stowage.model import (
    COMMENT,
    CUSTOMERS,
    CUSTOMERS_BY_KEY,
    KEY,
    LOGO,
    MASTER,
    NATION,
)
from stowage.operators.chunks import chunk_values
from stowage.operators.copies import covering_spec
from stowage.operators.joins import broadcast_if_small
from stowage.scratch import materialize, new_scratch_path
from stowage.sources.parquet import LARGE_VALUE_OPTIONS, TARGET_FILE_BYTES
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.spec import INLINE, OFFLOAD_LARGE_ONLY

INVENTORY_SCHEMA = (
    "dataset string, file_name string, row_group int, column_name string, n_values bigint,"
    " stored_bytes bigint, uncompressed_bytes bigint"
)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys, write the customers clustered by key, and return each row's physical location."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    table = Table.create(
        spark,
        new_scratch_path(spark, "clustered"),
        CUSTOMERS_BY_KEY.but(placement=INLINE),
    )
    return locate_rows(table.append(customers_df)).select(
        KEY,
        "file_no",
        "row_no",
        F.sha2(COMMENT, 256).alias("comment_sha256"),
        F.sha2(LOGO, 256).alias("logo_sha256"),
    )


def covering_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a by-nation covering copy with inline logos, so a query for one nation reads only its files."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    spec = covering_spec(CUSTOMERS.but(placement=INLINE), [NATION], [LOGO])
    copy_table = Table.create(spark, new_scratch_path(spark, "by_nation"), spec)
    return locate_rows(
        copy_table.append(customers_df.select(*spec.names), check_key=False)
    ).select(
        KEY,
        NATION,
        "row_no",
        byte_length(LOGO).alias("logo_bytes"),
        F.sha2(LOGO, 256).alias("logo_sha256"),
    )


def row_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master in key order, and return each row's file number, position and formatted address."""
    customers_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    table = Table.create(
        spark, new_scratch_path(spark, "clustered"), MASTER.but(placement=INLINE)
    )
    return locate_rows(table.append(customers_df)).select(
        KEY, "c_name", "file_no", "slot_no", "address", "row_no"
    )


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master in key order, and return the row count and key range of each file."""
    customers_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    table = Table.create(
        spark, new_scratch_path(spark, "clustered"), MASTER.but(placement=INLINE)
    )
    return file_ranges(table.append(customers_df)).select(
        "file_no",
        "n_rows",
        F.col("least")[KEY].alias("min_key"),
        F.col("greatest")[KEY].alias("max_key"),
    )


def file_fill(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the customers, and report each base and side file's fill ratio. Files under 25% are flagged as small."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    scratch_dir = new_scratch_path(spark, "file_fill")
    snapshot = Table.create(
        spark, f"{scratch_dir}/customers", CUSTOMERS, f"{scratch_dir}/values"
    ).append(customers_df, check_key=False)
    used_bytes = F.col("used_bytes")
    return list_files(spark, get_dataset_paths(snapshot)).select(
        "dataset",
        "file_name",
        used_bytes,
        F.greatest(target_bytes - used_bytes, F.lit(0)).alias("free_bytes"),
        (used_bytes / target_bytes).alias("fill_ratio"),
        (4 * used_bytes < target_bytes).alias("is_small"),
    )


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers, and list value counts and byte sizes, sorted by dataset, file, row group and column."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    scratch_dir = new_scratch_path(spark, "inventory")
    snapshot = Table.create(
        spark, f"{scratch_dir}/customers", CUSTOMERS, f"{scratch_dir}/values"
    ).append(customers_df, check_key=False)
    inventory_df = read_footers(list_files(spark, get_dataset_paths(snapshot)))
    return materialize(inventory_df).orderBy(
        "dataset", "file_name", "row_group", "column_name"
    )


def layout_stored_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers with inline, offloaded and chunked logos, and compare the compressed sizes.

    A full read scans every column of a layout. A narrow read scans only the base columns,
    excluding the logo and its reference.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    scratch_dir = new_scratch_path(spark, "layouts")
    inline_spec = CUSTOMERS.but(placement=INLINE)
    tables = {
        "inline": Table.create(spark, f"{scratch_dir}/inline", inline_spec),
        "offloaded": Table.create(
            spark,
            f"{scratch_dir}/offloaded",
            CUSTOMERS.but(placement=OFFLOAD_LARGE_ONLY),
            f"{scratch_dir}/values",
        ),
        "chunked": Table.create(
            spark, f"{scratch_dir}/chunked", inline_spec.select(*MASTER.names)
        ),
    }
    run_concurrently(
        spark,
        lambda: tables["inline"].append(customers_df, check_key=False),
        lambda: tables["offloaded"].append(customers_df, check_key=False),
        lambda: tables["chunked"].append(customers_df.drop(LOGO), check_key=False),
        lambda: chunk_values(customers_df, [KEY], LOGO)
        .write.options(**LARGE_VALUE_OPTIONS)
        .parquet(f"{scratch_dir}/chunks"),
    )

    dataset_paths = {"chunked/side": [f"{scratch_dir}/chunks"]}
    for layout, table in tables.items():
        dataset_paths |= {
            f"{layout}/{name}": paths
            for name, paths in get_dataset_paths(table.snapshot()).items()
        }
    in_base = F.col("dataset").endswith("/base")
    stored_bytes = F.col("stored_bytes")
    in_narrow_read = in_base & ~F.col("column_name").startswith(LOGO)
    return (
        read_footers(list_files(spark, dataset_paths))
        .groupBy(F.substring_index("dataset", "/", 1).alias("layout"))
        .agg(
            F.count_distinct("file_name").alias("n_files"),
            F.sum(F.when(in_base, stored_bytes).otherwise(0)).alias("base_bytes"),
            F.sum(F.when(~in_base, stored_bytes).otherwise(0)).alias("side_bytes"),
            F.sum(F.when(in_narrow_read, stored_bytes).otherwise(0)).alias(
                "narrow_read_bytes"
            ),
            F.sum(stored_bytes).alias("full_read_bytes"),
            F.sum("uncompressed_bytes").alias("uncompressed_bytes"),
        )
    )


def file_ranges(snapshot: Snapshot) -> DataFrame:
    """Return the row count and the minimum and maximum sort key of each non-empty base file.

    ``file_no`` numbers the files from 1 by minimum sort key, and ``rows_before`` counts the rows in
    all preceding files. Only this summary, one row per file, is ranked in a single partition.
    """
    sort_key = F.struct(*snapshot.spec.order)
    file_window = Window.orderBy("least", "file_path")
    return (
        _with_file_columns(snapshot)
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(sort_key).alias("least"),
            F.max(sort_key).alias("greatest"),
        )
        .select(
            "*",
            F.row_number().over(file_window).alias("file_no"),
            (F.sum("n_rows").over(file_window) - F.col("n_rows")).alias("rows_before"),
        )
    )


def locate_rows(snapshot: Snapshot) -> DataFrame:
    """Return the base rows with their physical locations. These change on rewrite, so do not use them as keys.

    ``slot_no`` is the 0-based row index in file ``file_no``, ``address`` formats both as ``(file:slot)``,
    and ``row_no`` is the 1-based row number across all files in order.
    """
    files_df = broadcast_if_small(
        file_ranges(snapshot).select("file_path", "file_no", "rows_before")
    )
    return (
        _with_file_columns(snapshot)
        .join(files_df, "file_path")
        .withColumn("address", F.format_string("(%d:%d)", "file_no", "slot_no"))
        .withColumn("row_no", F.col("rows_before") + F.col("slot_no") + 1)
        .drop("file_path", "rows_before")
    )


def _with_file_columns(snapshot: Snapshot) -> DataFrame:
    return snapshot.base.select(
        "*", "_metadata.file_path", F.col("_metadata.row_index").alias("slot_no")
    )


def get_dataset_paths(snapshot: Snapshot) -> dict[str, list[str]]:
    """Return the snapshot's directories by dataset: ``base``, and ``side/<column>`` for offloaded values."""
    return {"base": snapshot.base_paths} | {
        f"side/{name}": paths for name, paths in snapshot.side_folders.items()
    }


def list_files(
    spark: SparkSession, dataset_paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """List the ``dataset``, ``path``, ``file_name`` and ``used_bytes`` of each Parquet file without opening it."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    listing_dfs = [
        reader.load(list(paths)).select(F.lit(name), "path", "length")
        for name, paths in dataset_paths.items()
        if paths
    ]
    empty_df = (
        spark.range(0)
        .select(F.lit(""), F.lit(""), "id")
        .toDF("dataset", "path", "used_bytes")
        .limit(0)
    )
    return reduce(DataFrame.union, listing_dfs, empty_df).withColumn(
        "file_name", F.substring_index("path", "/", -1)
    )


def read_footers(
    files_df: DataFrame, file_system: FileSystem | None = None
) -> DataFrame:
    """Read footers on the executors for the files from `list_files`, returning one row per row group and column.

    PyArrow opens the files and does not use the Hadoop configuration. If its defaults cannot access
    the storage, pass a ``file_system`` configured with the endpoint and credentials.
    """

    def read_partition_footers(batches):
        # Keep this function self-contained, so executors need PyArrow but not this library.
        from urllib.parse import quote, urlsplit

        import pyarrow as pa
        import pyarrow.parquet as pq

        string_type, long_type = pa.string(), pa.int64()
        column_types = [
            string_type,
            string_type,
            pa.int32(),
            string_type,
            long_type,
            long_type,
            long_type,
        ]
        for file in (file for batch in batches for file in batch.to_pylist()):
            if file_system:
                uri = urlsplit(file["path"])
                fs = file_system
                path = (
                    uri.path
                    if uri.scheme == "hdfs"
                    else uri.netloc.split("@")[0] + uri.path
                )
            else:
                fs, path = FileSystem.from_uri(
                    quote(file["path"].replace("s3a://", "s3://", 1), safe=":/@")
                )
            footer = pq.read_metadata(path, filesystem=fs)
            chunk_stats = [
                (
                    file["dataset"],
                    file["file_name"],
                    row_group_index,
                    chunk.path_in_schema,
                    chunk.num_values,
                    chunk.total_compressed_size,
                    chunk.total_uncompressed_size,
                )
                for row_group_index in range(footer.num_row_groups)
                for chunk in map(
                    footer.row_group(row_group_index).column, range(footer.num_columns)
                )
            ]
            if chunk_stats:
                yield pa.record_batch(
                    [
                        pa.array(*column)
                        for column in zip(zip(*chunk_stats), column_types)
                    ],
                    names=column_names,
                )

    column_names = [column.split()[0] for column in INVENTORY_SCHEMA.split(",")]
    return files_df.select("dataset", "path", "file_name").mapInArrow(
        read_partition_footers, INVENTORY_SCHEMA
    )
