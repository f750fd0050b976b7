"""Jobs that split stored customers into base rows and offloaded values, and read them with various access patterns.

The source table already enforces a unique key, so these jobs skip key validation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import byte_length, fingerprint
from stowage.model import (
    COMMENT,
    CUSTOMERS,
    CUSTOMERS_BY_KEY,
    FINGERPRINTS,
    KEY,
    LOGO,
    MASTER,
    NATION,
    SMALL_COLUMNS,
)
from stowage.operators.placement import place, ref_of
from stowage.scratch import new_scratch_path
from stowage.sources.parquet import prefix_bits_for
from stowage.sources.table import Table
from stowage.spec import OFFLOAD_FORCED, INLINE, OFFLOAD_LARGE_ONLY, Placement

CUSTOMERS_PER_NATION = """
    SELECT c_nationkey, n_name, n_rows, n_logos, n_distinct_logos, logo_bytes, comment_chars
    FROM (
        SELECT c_nationkey,
               count(*) AS n_rows,
               count(c_companylogo) AS n_logos,
               count(DISTINCT sha2(c_companylogo, 256)) AS n_distinct_logos,
               coalesce(sum(octet_length(c_companylogo)), 0) AS logo_bytes,
               coalesce(sum(length(c_comment)), 0) AS comment_chars
        FROM customers
        GROUP BY c_nationkey
    ) LEFT JOIN {nation} ON n_nationkey = c_nationkey"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored customers with the byte length and SHA-256 digest of their comment and logo."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    return customers.select(
        *SMALL_COLUMNS,
        byte_length(COMMENT).alias("comment_bytes"),
        F.sha2(COMMENT, 256).alias("comment_sha256"),
        byte_length(LOGO).alias("logo_bytes"),
        F.sha2(LOGO, 256).alias("logo_sha256"),
    )


def inspect_payloads(
    spark: SparkSession, data_dir: str, head_bytes: int = 16
) -> DataFrame:
    """Return the length, digest and leading bytes of each non-null comment and logo.

    ``text_len`` is a comment's character count, excluding trailing spaces.
    """
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )

    def profile_payload(col_name: str, text_len: Column) -> Column:
        return F.struct(
            byte_length(col_name).alias("value_bytes"),
            F.sha2(col_name, 256).alias("value_sha256"),
            F.lower(
                F.hex(F.substring(F.col(col_name).cast("binary"), 1, head_bytes))
            ).alias("head_hex"),
            text_len.cast("bigint").alias("text_len"),
        ).alias(col_name)

    return (
        customers.select(
            KEY,
            profile_payload(COMMENT, F.length(F.rtrim(COMMENT))),
            profile_payload(LOGO, F.lit(None)),
        )
        .unpivot(KEY, [COMMENT, LOGO], "column_name", "described")
        .select(KEY, "column_name", "described.*")
        .filter(F.isnotnull("value_bytes"))
    )


def offload_oversized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offload only values that do not fit inline, and return their sizes and digests as read from the side table."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    home = new_scratch_path(spark, "offload")
    snapshot = Table.create(
        spark, f"{home}/customers", CUSTOMERS, f"{home}/values"
    ).append(customers, check_key=False)
    placement_df = place(snapshot.base, snapshot.spec)
    offloaded_dfs = [
        snapshot.fetch(
            placement_df.filter(F.isnotnull(ref_of(col_name))),
            [col_name],
            {col_name: fingerprint},
        ).select(
            KEY,
            F.lit(col_name).alias("column_name"),
            F.col(col_name).bytes.alias("value_bytes"),
            F.col(col_name).sha256.alias("value_sha256"),
            "base_bytes",
        )
        for col_name in snapshot.side_folders or [LOGO]
    ]
    return reduce(DataFrame.unionByName, offloaded_dfs)


def offload_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offload all logos and any text that still does not fit; return inline and offloaded bytes per customer."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    home = new_scratch_path(spark, "offload")
    spec = CUSTOMERS.but(placement=OFFLOAD_FORCED)
    snapshot = Table.create(spark, f"{home}/customers", spec, f"{home}/values").append(
        customers, check_key=False
    )
    placement_df = snapshot.fetch(place(snapshot.base, spec), [LOGO], FINGERPRINTS)
    return placement_df.select(
        KEY,
        "n_moved",
        "base_bytes",
        "moved_bytes",
        F.col(LOGO).sha256.alias("logo_sha256"),
    )


def shared_payload_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated logos and report the customer count and bytes saved for each."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    home = new_scratch_path(spark, "shared_logos")
    spec = CUSTOMERS.but(placement=OFFLOAD_LARGE_ONLY)
    snapshot = Table.create(spark, f"{home}/customers", spec, f"{home}/values").append(
        customers, check_key=False
    )
    ref_counts = (
        snapshot.base.filter(F.isnotnull(ref_of(LOGO)))
        .groupBy(f"{ref_of(LOGO)}.stored_in", f"{ref_of(LOGO)}.sha256")
        .agg(F.count("*").alias("n_customers"), F.min(KEY).alias("first_custkey"))
    )
    return (
        snapshot.side(LOGO)
        .select("stored_in", "sha256", byte_length("value").alias("logo_bytes"))
        .join(ref_counts, ["stored_in", "sha256"])
        .select(
            F.col("sha256").alias("logo_sha256"),
            "logo_bytes",
            "n_customers",
            "first_custkey",
        )
        .withColumn("saved_bytes", F.col("logo_bytes") * (F.col("n_customers") - 1))
    )


def rehydrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers as base rows and offloaded values, then reconstruct the full rows from storage."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    home = new_scratch_path(spark, "rehydrate")
    snapshot = Table.create(
        spark, f"{home}/customers", CUSTOMERS, f"{home}/values"
    ).append(customers, check_key=False)
    return snapshot.fetch(snapshot.base, CUSTOMERS.names).select(
        *SMALL_COLUMNS,
        F.sha2(COMMENT, 256).alias("comment_sha256"),
        F.sha2(LOGO, 256).alias("logo_sha256"),
        sum(
            F.isnotnull(ref_of(field.name)).cast("int") for field in CUSTOMERS.movable
        ).alias("n_fetched"),
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers with all logos offloaded, then read the other columns without scanning the logo files."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    home = new_scratch_path(spark, "narrow_read")
    spec = CUSTOMERS.but(placement=OFFLOAD_LARGE_ONLY)
    snapshot = Table.create(spark, f"{home}/customers", spec, f"{home}/values").append(
        customers, check_key=False
    )
    return snapshot.fetch(snapshot.base, MASTER.names).select(
        *MASTER.names, F.isnotnull(ref_of(LOGO)).alias("has_logo")
    )


def point_lookup(spark: SparkSession, data_dir: str, customer: int = 1) -> DataFrame:
    """Write customers with oversized values offloaded, then look up one full row by key."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    home = new_scratch_path(spark, "point_lookup")
    table = Table.create(spark, f"{home}/customers", CUSTOMERS_BY_KEY, f"{home}/values")
    matched_df = table.append(customers, check_key=False).find(customer)
    return matched_df.select(
        *SMALL_COLUMNS,
        F.sha2(COMMENT, 256).alias("comment_sha256"),
        byte_length(LOGO).alias("logo_bytes"),
        F.sha2(LOGO, 256).alias("logo_sha256"),
    )


def key_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customers sorted by key, then read those whose key is at most the table's row count."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    table = Table.create(
        spark,
        new_scratch_path(spark, "key_range"),
        CUSTOMERS_BY_KEY.but(placement=INLINE),
    )
    stored_df = table.append(customers, check_key=False).read()
    # Use a literal bound for predicate pushdown: Parquet cannot skip files based on a subquery result.
    return stored_df.filter(F.col(KEY) <= stored_df.count()).select(
        KEY,
        NATION,
        "c_name",
        "c_acctbal",
        F.sha2(COMMENT, 256).alias("comment_sha256"),
        F.sha2(LOGO, 256).alias("logo_sha256"),
    )


def sql_by_name(spark: SparkSession, data_dir: str, home: str = "") -> DataFrame:
    """Write customers, register them as the ``customers`` view, and return a SQL report grouped by nation.

    The view is permanent, exposes full values to every session, and reflects later commits to the table.
    ``customers_without_logo`` omits the logo column and never scans the offloaded logos. The table persists
    in ``home``. Its side table is partitioned based on data size, so selective queries can prune most partitions.
    """
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    home = home or new_scratch_path(spark, "named_table")
    spec = CUSTOMERS.but(placement=Placement(prefix_bits=prefix_bits_for(customers)))
    table = Table.open_or_create(spark, f"{home}/customers", spec, f"{home}/values")
    table.overwrite(customers, check_key=False)
    table.expose("customers")
    table.expose("customers_without_logo", MASTER.names)
    return spark.sql(
        CUSTOMERS_PER_NATION, nation=spark.read.parquet(f"{data_dir}/nation.parquet")
    )
