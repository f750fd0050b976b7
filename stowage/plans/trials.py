"""Jobs that load the customer master, apply a single update, and report its effect on row layout.

Each job runs in its own temporary namespace. The result remains readable after the namespace is dropped.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.concurrency import run_concurrently
from stowage.model import (
    COMMENT,
    FINGERPRINTS,
    KEY,
    LARGE_PAYLOAD,
    LOGO,
    LOGO_WITH_PLACEHOLDER,
    MASTER,
    MASTER_WIDENED,
    MASTER_WITH_LOGO,
    PAYLOAD_SOURCES,
    SCHEMAS,
    SMALL_PAYLOAD,
    UPDATE_NAME,
)
from stowage.operators.placement import footprint, place
from stowage.operators.updates import (
    diff_snapshots,
    lookup_payload,
    update_from_payload,
    update_where,
)
from stowage.sources.catalog import Namespace
from stowage.sources.snapshot import Snapshot
from stowage.spec import OFFLOAD_LARGE_ONLY, TableSpec

# Reference size for tables that preallocate a reference in every row.
RESERVED_REF_BYTES = 16


def comment_update_in_row(
    spark: SparkSession, data_dir: str, customer_key: int = 1
) -> DataFrame:
    """Set one customer's comment to the lookup table's long text and return each row's size before and after."""
    before, after = _update_customer_from_lookup(
        spark, data_dir, MASTER_WIDENED, COMMENT, customer_key, SMALL_PAYLOAD
    )
    _save_reports(before, after)
    updated_df = after.fetch(
        place(after.base, after.spec), ["c_name", COMMENT], FINGERPRINTS
    )
    return updated_df.join(_get_previous_row_widths(before, after), KEY, "left").select(
        KEY,
        "c_name",
        F.col(COMMENT).sha256.alias("comment_sha256"),
        F.coalesce("old_bytes", "row_bytes").alias("old_bytes"),
        F.col("row_bytes").alias("new_bytes"),
        "tier",
    )


def comment_update_overflow(
    spark: SparkSession, data_dir: str, customer_key: int = 1
) -> DataFrame:
    """Set a maximum-length comment for one customer and return each row's in-row and offloaded bytes."""
    customers_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    max_length_comment = F.repeat(F.lit("b"), MASTER_WIDENED[COMMENT].max_bytes)
    with Namespace.temporary(spark, "trial") as namespace:
        side_path = (namespace.root / "large_values").path
        table = namespace.versioned_table(
            "customers", MASTER_WIDENED, recreate=True, side_path=side_path
        )
        before = table.append(customers_df.drop(COMMENT), check_key=False)
        after = update_where(
            table,
            F.col(KEY) == customer_key,
            {COMMENT: max_length_comment},
            reads=(),
            name=UPDATE_NAME,
        )
    after.find(customer_key).write.parquet(f"{table.path}/reports/updated_customer")
    _save_reports(before, after)
    return after.fetch(
        place(after.base, after.spec), ["c_name", COMMENT], FINGERPRINTS
    ).select(
        KEY,
        "c_name",
        F.col(COMMENT).sha256.alias("comment_sha256"),
        "base_bytes",
        "moved_bytes",
        "tier",
    )


def small_logo_update(
    spark: SparkSession, data_dir: str, customer_key: int = 1
) -> DataFrame:
    """Set the small logo for one customer and return the table's storage footprint before and after."""
    before, after = _update_customer_from_lookup(
        spark, data_dir, MASTER_WITH_LOGO, LOGO, customer_key, SMALL_PAYLOAD
    )
    return (
        _save_reports(before, after)
        .withColumnsRenamed({"n_payloads": "n_logos", "payload_bytes": "logo_bytes"})
        .select(
            "stage",
            "tier",
            "n_rows",
            "n_logos",
            "base_bytes",
            "moved_bytes",
            "logo_bytes",
        )
    )


def large_logo_update(
    spark: SparkSession, data_dir: str, customer_key: int = 1
) -> DataFrame:
    """Set the large logo for one customer and show that it is offloaded and reads back intact."""
    before, after = _update_customer_from_lookup(
        spark, data_dir, MASTER_WITH_LOGO, LOGO, customer_key, LARGE_PAYLOAD
    )
    _save_reports(before, after)
    return after.fetch(
        place(after.base, after.spec), ["c_name", LOGO], FINGERPRINTS
    ).select(
        KEY,
        "c_name",
        "tier",
        "base_bytes",
        F.col(LOGO).bytes.alias("logo_bytes"),
        F.col(LOGO).sha256.alias("logo_sha256"),
    )


def forced_offload_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set a logo for even keys in a table that offloads all logos. Each updated row grows by one reference."""
    return _update_even_key_logos(
        spark, data_dir, MASTER_WITH_LOGO.but(placement=OFFLOAD_LARGE_ONLY)
    )


def placeholder_offload_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the offloaded placeholder logo for even keys. Rows already hold a reference, so none grow."""
    spec = MASTER.with_fields(LOGO_WITH_PLACEHOLDER).but(
        placement=replace(OFFLOAD_LARGE_ONLY, ref_bytes=RESERVED_REF_BYTES)
    )
    return _update_even_key_logos(spark, data_dir, spec)


def _update_customer_from_lookup(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    column: str,
    customer_key: int,
    payload_id: int,
) -> tuple[Snapshot, Snapshot]:
    """Load all customers without ``column``, set it for one customer, and return the before and after snapshots."""
    customers_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    payload = lookup_payload(
        lookup_df, payload_id, PAYLOAD_SOURCES[column], spec, column
    )
    with Namespace.temporary(spark, "trial") as namespace:
        side_path = (namespace.root / "large_values").path
        table = namespace.versioned_table(
            "customers", spec, recreate=True, side_path=side_path
        )
        before = table.append(customers_df.drop(column), check_key=False)
        return before, update_from_payload(
            table, F.col(KEY) == customer_key, payload, reads=(), name=UPDATE_NAME
        )


def _update_even_key_logos(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    customers_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    logo = lookup_payload(lookup_df, SMALL_PAYLOAD, PAYLOAD_SOURCES[LOGO], spec, LOGO)
    with Namespace.temporary(spark, "trial") as namespace:
        side_path = (namespace.root / "large_values").path
        table = namespace.versioned_table(
            "customers", spec, recreate=True, side_path=side_path
        )
        before = table.append(customers_df, check_key=False)
        after, _ = run_concurrently(
            spark,
            lambda: update_from_payload(
                table, F.col(KEY) % 2 == 0, logo, reads=(), name=UPDATE_NAME
            ),
            lambda: footprint(place(before.base, spec)).write.parquet(
                f"{table.path}/reports/footprint"
            ),
        )
    updated_df = after.fetch(place(after.base, spec), [LOGO], FINGERPRINTS)
    return updated_df.join(_get_previous_row_widths(before, after), KEY, "left").select(
        KEY,
        F.coalesce("old_base_bytes", "base_bytes").alias("old_base_bytes"),
        F.col("base_bytes").alias("new_base_bytes"),
        F.col(LOGO).bytes.alias("logo_bytes"),
        F.col(LOGO).sha256.alias("logo_sha256"),
    )


def _get_previous_row_widths(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the pre-update widths of rows in rewritten files. All other rows are unchanged."""
    previous_df = place(before.without(after).base, before.spec)
    return previous_df.select(
        KEY,
        F.col("row_bytes").alias("old_bytes"),
        F.col("base_bytes").alias("old_base_bytes"),
    )


def _save_reports(before: Snapshot, after: Snapshot) -> DataFrame:
    """Write the snapshot diff and the before and after footprints under the table path, and return the footprints."""
    spark = after.spark
    reports_dir = f"{after.path}/reports"
    before_df, after_df = (
        footprint(place(snapshot.base, snapshot.spec)) for snapshot in (before, after)
    )
    footprints_df = before_df.withColumn("stage", F.lit("before")).unionByName(
        after_df.withColumn("stage", F.lit("after"))
    )
    run_concurrently(
        spark,
        lambda: footprints_df.write.parquet(f"{reports_dir}/footprint"),
        lambda: diff_snapshots(before, after).write.parquet(f"{reports_dir}/changes"),
    )
    return spark.read.schema(footprints_df.schema).parquet(f"{reports_dir}/footprint")
