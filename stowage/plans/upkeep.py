"""Maintenance jobs for tables with offloaded values: audit, repair, reorganize, purge and compact."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.concurrency import run_concurrently
from stowage.functions import byte_length, fingerprint
from stowage.model import (
    COMMENT,
    CUSTOMERS,
    FINGERPRINTS,
    KEY,
    LOGO,
    MASTER,
    NATION,
    SCHEMAS,
    CUSTOMERS_WITH_UPDATE_IDS,
)
from stowage.operators.copies import build_covering_copy
from stowage.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_with_size,
)
from stowage.operators.placement import place, ref_of
from stowage.plans.layout import list_files
from stowage.plans.updates import apply_backlog
from stowage.scratch import materialize, new_scratch_path, unique_name
from stowage.sources.location import Location
from stowage.sources.parquet import LARGE_VALUE_OPTIONS, TARGET_FILE_BYTES
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.spec import OFFLOAD_FORCED, OFFLOAD_LARGE_ONLY

# Externally written split tables store each reference in three columns, such as ``logo_value_id``.
REFERENCE_PREFIXES = {COMMENT: "comment", LOGO: "logo"}
REFERENCE_FIELDS = ("value_id", "bytes", "sha256")


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a table's logo references after the logo updates, and again after compaction has reclaimed space."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    backlog_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    scratch_dir = new_scratch_path(spark, "audit")
    table = Table.create(
        spark,
        f"{scratch_dir}/customers",
        CUSTOMERS_WITH_UPDATE_IDS.but(placement=OFFLOAD_LARGE_ONLY),
        f"{scratch_dir}/values",
    )
    table.append(customers_df, check_key=False)
    updated_audit_df = audit_references(
        apply_backlog(table, backlog_df, lookup_df, [LOGO])
    )
    compacted_audit_df = audit_references(table.compact()).withColumn(
        "stage", F.lit("compacted")
    )
    return updated_audit_df.select(F.lit("updated").alias("stage"), "*").unionByName(
        compacted_audit_df
    )


def audit_references(snapshot: Snapshot) -> DataFrame:
    """Check the integrity of every reference and stored value, returning one row per offloadable column.

    ``n_dangling`` counts rows whose value is missing, and ``n_corrupt`` counts values that do not
    match their digest; both should be 0. ``n_unused`` and ``unused_bytes`` give the count and size
    of unreferenced values, which compaction would drop.
    """
    if not snapshot.spec.movable:
        raise ValueError(
            "the table keeps no values apart, so it has no references to check"
        )
    reports = []
    for field in snapshot.spec.movable:
        ref = ref_of(field.name)
        ref_counts_df = (
            snapshot.base.filter(F.isnotnull(ref))
            .groupBy(f"{ref}.stored_in", f"{ref}.sha256")
            .count()
        )
        is_intact = F.sha2("value", 256).eqNullSafe(F.col("sha256")).alias("intact")
        stored_df = snapshot.side(field.name).select(
            "stored_in", "sha256", byte_length("value").alias("length"), is_intact
        )
        report_df = stored_df.join(
            ref_counts_df, ["stored_in", "sha256"], "full"
        ).select(
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum("count")).alias("n_references"),
            F.count("intact").alias("n_values"),
            F.zeroifnull(F.sum("length")).alias("value_bytes"),
            F.zeroifnull(F.sum(F.when(F.isnull("intact"), F.col("count")))).alias(
                "n_dangling"
            ),
            F.count_if(~F.col("intact")).alias("n_corrupt"),
            F.count_if(F.isnull("count")).alias("n_unused"),
            F.zeroifnull(F.sum(F.when(F.isnull("count"), F.col("length")))).alias(
                "unused_bytes"
            ),
        )
        reports.append(report_df)
    return reduce(DataFrame.unionByName, reports)


def change_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorganize an updated table to inline values that fit in-row again, then switch it to offloading every logo."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    backlog_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    scratch_dir = new_scratch_path(spark, "change_placement")
    table = Table.create(
        spark,
        f"{scratch_dir}/customers",
        CUSTOMERS_WITH_UPDATE_IDS,
        f"{scratch_dir}/values",
    )
    table.append(customers_df, check_key=False)
    apply_backlog(table, backlog_df, lookup_df)

    snapshots = {
        "compacted": table.reorganize(),
        "forced": table.reorganize(OFFLOAD_FORCED),
    }
    compacted_df, forced_df = (
        snapshot.fetch(
            place(snapshot.base, snapshot.spec), [COMMENT, LOGO], FINGERPRINTS
        ).select(
            F.lit(stage).alias("stage"),
            KEY,
            "n_moved",
            "base_bytes",
            F.col(COMMENT).sha256.alias("comment_sha256"),
            F.col(LOGO).sha256.alias("logo_sha256"),
        )
        for stage, snapshot in snapshots.items()
    )
    return compacted_df.unionByName(forced_df)


def purge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge customers no longer in the master, and their unshared logos, from a table and its covering copy.

    The files that contained them, all written by this run, are physically deleted. Deleted row counts and
    reclaimed bytes are saved as a report. Returns what remains in storage for each original customer.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    master_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    scratch_dir = new_scratch_path(spark, "purge")
    table = Table.create(
        spark,
        f"{scratch_dir}/customers",
        CUSTOMERS.but(placement=OFFLOAD_LARGE_ONLY),
        f"{scratch_dir}/values",
    )
    initial_snapshot = table.append(customers_df, check_key=False)
    covering_copy = build_covering_copy(
        initial_snapshot, f"{scratch_dir}/by_nation", by=[NATION], include=[LOGO]
    )

    purge_keys_df = broadcast_if_small(
        initial_snapshot.read([KEY]).join(master_df, KEY, "left_anti")
    )
    report_rows = []
    for name, target in (("by_nation", covering_copy), ("customers", table)):
        before, after = target.snapshot(), target.purge(purge_keys_df)
        n_deleted = before.base.count() - after.version.n_written
        target.erase_retired()
        old_bytes, new_bytes = (
            sum(folder.value_bytes for folder in s.version.values)
            for s in (before, after)
        )
        purge_stats = (name, n_deleted, old_bytes - new_bytes)
        report_rows.append(
            F.struct(*map(F.lit, purge_stats)).cast(
                "struct<dataset string, n_deleted long, freed_bytes long>"
            )
        )
    spark.tvf.inline(F.array(*report_rows)).write.parquet(
        f"{table.path}/reports/purged"
    )

    remaining_df = table.read([KEY, LOGO], FINGERPRINTS).withColumn(
        "in_table", F.lit(True)
    )
    stored_logos_df = (
        table.snapshot()
        .side(LOGO)
        .select(F.sha2("value", 256), F.lit(True))
        .toDF("original", "stored")
    )
    return (
        lookup_join(
            customers_df.select(KEY, F.sha2(LOGO, 256).alias("original")),
            stored_logos_df,
            ["original"],
            "left",
        )
        .join(remaining_df, KEY, "left")
        .join(covering_copy.read([KEY]).withColumn("in_copy", F.lit(True)), KEY, "left")
        .select(
            KEY,
            F.isnotnull("in_table").alias("in_table"),
            F.isnotnull("in_copy").alias("in_copy"),
            F.col(LOGO).sha256.alias("logo_sha256"),
            F.when(F.isnotnull("original"), F.isnotnull("stored")).alias("logo_stored"),
        )
    )


def side_store_repair(spark: SparkSession, data_dir: str, home: str = "") -> DataFrame:
    """Repair an externally written split table: relink or null out broken references and drop orphaned values.

    A side value matches a reference if its length and digest equal the recorded ones, where present.
    A reference is *kept* if its value matches, *relinked* to the lowest matching value ID if one can be
    found by digest, and otherwise *lost* and set to null. Payloads are hashed once, and only digests are
    compared. Both repaired tables are published together to the new directory ``home``, along with the lost
    references and a summary of dropped values. Returns every original reference as read back from the output.
    """
    customers_df = spark.read.schema(SCHEMAS["split_customers"]).parquet(
        f"{data_dir}/split_customers.parquet"
    )
    values_df = spark.read.schema(SCHEMAS["side_values"]).parquet(
        f"{data_dir}/side_values.parquet"
    )
    fingerprints = materialize_with_size(
        values_df.select("value_id", fingerprint("payload").alias("actual"))
    )

    length_matches = F.isnull("bytes") | (F.col("bytes") == F.col("actual.bytes"))
    digest_matches = F.isnull("sha256") | (F.col("sha256") == F.col("actual.sha256"))
    checked_refs_df = materialize(
        lookup_join(
            _unpivot_references(customers_df),
            fingerprints.rows,
            ["value_id"],
            "left",
            n_bytes=fingerprints.n_bytes,
        )
        .withColumn(
            "intact", F.isnotnull("actual.bytes") & length_matches & digest_matches
        )
        .drop("actual")
    )
    replacements_df = (
        fingerprints.rows.filter(F.isnotnull("actual.bytes"))
        .groupBy("actual")
        .agg(F.min("value_id").alias("spare_id"))
        .withColumn("sha256", F.col("actual.sha256"))
    )
    broken_refs_df = materialize(
        lookup_join(
            checked_refs_df.filter(~F.col("intact")),
            replacements_df,
            ["sha256"],
            "left",
        ).select(
            KEY,
            "column_name",
            *REFERENCE_FIELDS,
            F.when(length_matches, F.col("spare_id")).alias("new_id"),
        )
    )

    # Only customers with a broken reference get a repair row. Lost references also have their length and digest nulled.
    repairs_df = broken_refs_df.groupBy(KEY).agg(
        *(
            F.max(F.when(F.col("column_name") == column, F.struct("new_id"))).alias(
                f"{prefix}_repair"
            )
            for column, prefix in REFERENCE_PREFIXES.items()
        )
    )
    assignments = {}
    for prefix in REFERENCE_PREFIXES.values():
        repair = F.col(f"{prefix}_repair")
        for name in (f"{prefix}_{field}" for field in REFERENCE_FIELDS):
            relinked = repair.new_id if name.endswith("value_id") else F.col(name)
            assignments[name] = F.when(repair.isNull(), F.col(name)).when(
                repair.new_id.isNotNull(), relinked
            )
    repaired_df = (
        customers_df.join(broadcast_if_small(repairs_df), KEY, "left")
        .withColumns(assignments)
        .select(*customers_df.columns)
    )

    referenced_ids_df = (
        checked_refs_df.filter(F.col("intact"))
        .select("value_id")
        .union(broken_refs_df.select("new_id"))
        .distinct()
    )
    orphans = materialize_with_size(
        fingerprints.rows.join(referenced_ids_df, "value_id", "left_anti").select(
            "value_id", "actual.bytes"
        )
    )
    outputs = {
        "split_customers": repaired_df,
        "side_values": values_df.join(
            broadcast_if_small(orphans.rows, orphans.n_bytes), "value_id", "left_anti"
        ),
        "lost_references": broken_refs_df.filter(F.isnull("new_id")).drop("new_id"),
        "dropped_values": orphans.rows.agg(
            F.count("*").alias("n_values"), F.zeroifnull(F.sum("bytes")).alias("bytes")
        ),
    }
    home = home or new_scratch_path(spark, "repaired")
    staging_dir = f"{home.rstrip('/')}.{unique_name('draft')}"
    writers = {
        name: df.write.options(**LARGE_VALUE_OPTIONS) for name, df in outputs.items()
    }
    run_concurrently(
        spark,
        *(
            partial(writer.parquet, f"{staging_dir}/{name}.parquet")
            for name, writer in writers.items()
        ),
    )
    Location(spark, staging_dir).rename_to(Location(spark, home))

    output_customers_df = spark.read.schema(customers_df.schema).parquet(
        f"{home}/split_customers.parquet"
    )
    output_values_df = spark.read.schema(values_df.schema).parquet(
        f"{home}/side_values.parquet"
    )
    payloads_df = output_values_df.select(
        "value_id", fingerprint("payload").alias("payload")
    )
    outcome = (
        F.when(F.col("intact"), "kept")
        .when(F.isnotnull("value_id"), "relinked")
        .otherwise("lost")
    )
    return (
        checked_refs_df.select(KEY, "column_name", "intact")
        .join(
            lookup_join(
                _unpivot_references(output_customers_df),
                payloads_df,
                ["value_id"],
                "left",
            ),
            [KEY, "column_name"],
            "left",
        )
        .select(
            KEY,
            "column_name",
            outcome.alias("outcome"),
            "value_id",
            F.col("payload.bytes").alias("value_bytes"),
            F.col("payload.sha256").alias("value_sha256"),
        )
    )


def _unpivot_references(customers_df: DataFrame) -> DataFrame:
    """Unpivot a split table to one row per reference, with its ``column_name`` and `REFERENCE_FIELDS`."""
    references = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(F.col(f"{prefix}_{field}").alias(field) for field in REFERENCE_FIELDS),
        )
        for column, prefix in REFERENCE_PREFIXES.items()
    ]
    return customers_df.select(KEY, F.inline(F.array(*references))).filter(
        F.isnotnull("value_id")
    )


def compact_small_files(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the table into sorted files of about ``target_bytes`` without increasing the file count.

    Readers switch to the new files atomically. Returns the count and sizes of the base files before and after.
    """

    def get_file_stats(snapshot: Snapshot, stage: str) -> DataFrame:
        return list_files(table.spark, {"base": snapshot.base_paths}).select(
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_files"),
            F.zeroifnull(F.sum("used_bytes")).alias("total_bytes"),
            F.min("used_bytes").alias("min_bytes"),
            F.max("used_bytes").alias("max_bytes"),
        )

    before_df = get_file_stats(table.snapshot(), "before")
    before_stats = before_df.first()
    n_files = max(
        1, min(before_stats.n_files, math.ceil(before_stats.total_bytes / target_bytes))
    )
    return before_df.unionByName(get_file_stats(table.compact(n_files), "after"))
