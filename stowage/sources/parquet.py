"""Parquet helpers for wide rows: file layout, data skipping and streaming from a directory."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

from stowage.sources.location import Location
from stowage.spec import MAX_PREFIX_BITS

TARGET_FILE_BYTES = 128 << 20

# Uncompressed value bytes per sort task. Spark sizes tasks by compressed size, which can be much smaller.
TASK_VALUE_BYTES = 128 << 20

# Parquet's defaults suit narrow rows: page size is checked only every 100 rows, and with 20,000 rows
# per page, a single-key lookup would decode the values of every other key in the page.
LARGE_VALUE_OPTIONS = {
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "1000",
    "parquet.page.row.count.limit": "2048",
}

# Process a backlog in bounded micro-batches. Also raise maxFileAge, since by default Spark silently
# skips files more than a week older than the newest one it has seen.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(64 << 30), "maxFileAge": "36500d"}

MAX_RANGES = 32


def read(
    spark: SparkSession,
    schema: str,
    paths: Sequence[str],
    partitioned_below: str | None = None,
) -> DataFrame:
    """Read ``paths`` with an explicit schema, returning an empty DataFrame if there are no paths.

    Partition discovery is enabled only when ``partitioned_below`` gives the table's base path.
    """
    if not paths:
        return spark.read.schema(schema).parquet()
    options = (
        {"basePath": partitioned_below}
        if partitioned_below
        else {"recursiveFileLookup": True}
    )
    return spark.read.schema(schema).options(**options).parquet(*paths)


def is_data(name: str) -> bool:
    """Return whether Spark treats the directory entry ``name`` as data rather than a marker or checksum file."""
    return not name.startswith(".") and ("=" in name or not name.startswith("_"))


def scanned_bytes(scan: DataFrame) -> int:
    """Return the total input size of a plain file ``scan``, using statistics from Spark's file listing."""
    return int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())


def prefix_bits_for(scan: DataFrame) -> int:
    """Return how many digest prefix bits split a plain file ``scan`` into partitions of about one file each."""
    return min((scanned_bytes(scan) // TARGET_FILE_BYTES).bit_length(), MAX_PREFIX_BITS)


def estimate_sort_tasks(n_bytes: int) -> int:
    """Return the number of tasks needed to sort ``n_bytes`` of uncompressed values."""
    return max(-(-n_bytes // TASK_VALUE_BYTES), 1)


def clustered(
    rows: DataFrame, order: Sequence[Column | str], n_files: int | None = None
) -> DataFrame:
    """Range-partition and sort ``rows`` so that a write produces sorted files with non-overlapping ranges.

    If ``n_files`` is omitted, adaptive query execution sizes the files by its advisory partition size.
    """
    if not order:
        return rows.repartition(n_files) if n_files else rows
    partitioned_df = (
        rows.repartitionByRange(n_files, *order)
        if n_files
        else rows.repartitionByRange(*order)
    )
    return partitioned_df.sortWithinPartitions(*order)


def build_pruning_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate for Parquet file and page pruning that covers every value of ``column`` in ``rows``.

    Integer columns use up to `MAX_RANGES` ranges, so that a single outlier does not widen the filter
    to include everything between it and the other values.
    """
    value = F.col(column)
    data_type = rows.schema[column].dataType
    # Collect TIMESTAMP_NTZ as a string, since a round trip through Python would apply the local time zone.
    collect_type = "string" if isinstance(data_type, TimestampNTZType) else data_type
    bounds = F.min(value).cast(collect_type), F.max(value).cast(collect_type)
    ranges = [rows.agg(*bounds).first()]
    min_value, max_value = ranges[0]
    if isinstance(data_type, IntegralType) and min_value != max_value:
        bucket = F.floor(
            (value.cast("double") - float(min_value))
            * (MAX_RANGES / (max_value - min_value + 1))
        )
        ranges = (
            rows.filter(value.isNotNull())
            .groupBy(bucket.alias("cell"))
            .agg(*bounds)
            .drop("cell")
            .collect()
        )
    predicates = (
        value.between(F.lit(low).cast(data_type), F.lit(high).cast(data_type))
        for low, high in ranges
    )
    return reduce(operator.or_, predicates)


def stream_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, as a glob if it is a single file, since file stream sources require a directory or glob."""
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/{{{name}}}" if Location(spark, path).is_file() else path
