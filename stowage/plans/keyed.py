"""Jobs that use partitioning and bucketing for efficient joins, and collations for lenient string matching."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.concurrency import run_concurrently
from stowage.functions import byte_length
from stowage.model import (
    CUSTOMERS,
    CUSTOMERS_BY_KEY,
    INTAKE,
    KEY,
    KEYS_PER_COPY_PARTITION,
    KEYS_PER_PARTITION,
    LOGO,
    MASTER,
    NATION,
    OMITTED_FLAGS,
    PAYLOAD_SOURCES,
    SCHEMAS,
)
from stowage.operators.constraints import apply_defaults, conform_to_spec
from stowage.operators.copies import build_covering_copy, refresh_covering_copy
from stowage.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_with_size,
)
from stowage.operators.offload import is_always_offloaded
from stowage.operators.ordering import get_latest_per_key, top_per_group
from stowage.operators.updates import to_base_cells
from stowage.plans.intake import ARRIVAL_ORDER
from stowage.scratch import materialize, new_scratch_path
from stowage.sources.catalog import Namespace
from stowage.sources.table import Table
from stowage.sources.versions import IdempotencyKey
from stowage.spec import IGNORE_CASE_AND_PADDING, INLINE, Field, TableSpec

# Start timestamps of the second and third batches.
DELIVERY_STARTS = "2025-03-05 00:00:00,2025-03-05 23:00:00"

CUSTOMER_NAMES = TableSpec(
    (
        Field(KEY, "bigint", nullable=False),
        Field("c_name", "varchar(256)", collation=IGNORE_CASE_AND_PADDING),
        Field("c_mktsegment", "char(10)", collation=IGNORE_CASE_AND_PADDING),
    ),
    key=(KEY,),
)


def incremental_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    delivery_starts: str = DELIVERY_STARTS,
    keys_per_partition: int = KEYS_PER_PARTITION,
    keys_per_copy_partition: int = KEYS_PER_COPY_PARTITION,
    home: str = "",
) -> DataFrame:
    """Apply batches of new customers and logo updates to a table and its by-nation copy, and report copy metrics.

    The table is partitioned by key range, and the copy by nation and key range. Each batch reads and rewrites
    only the affected partitions. Both tables are newly created under ``home``, as ``customers`` and ``by_nation``.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    updates_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    blobs_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    home = home or new_scratch_path(spark, "upkeep")
    spec = CUSTOMERS_BY_KEY.but(partition_by=(f"{KEY} DIV {keys_per_partition}",))
    table = Table.create(spark, f"{home}/customers", spec, f"{home}/values")
    snapshot = table.append(customers_df, check_key=False)
    copy_partition_by = [NATION, f"{KEY} DIV {keys_per_copy_partition}"]
    copy_table = build_covering_copy(
        snapshot, f"{home}/by_nation", [NATION], [LOGO], copy_partition_by
    )

    batch_starts = [
        F.lit(start).cast("timestamp_ntz") for start in delivery_starts.split(",")
    ]
    metric_dfs = []

    def get_batch_number(timestamp_column: str) -> Column:
        return sum(
            ((F.col(timestamp_column) >= start).cast("int") for start in batch_starts),
            F.lit(1),
        )

    for batch_no in range(1, len(batch_starts) + 2):
        batch_intake_df = intake_df.filter(get_batch_number("received_at") == batch_no)
        batch_updates_df = updates_df.filter(
            get_batch_number("committed_at") == batch_no
        )
        changes_df = apply_incremental_batch(
            table,
            batch_intake_df,
            batch_updates_df,
            blobs_df,
            IdempotencyKey("delivery", batch_no),
        )
        copy_df = refresh_covering_copy(copy_table, table, changes_df).read(
            [NATION, LOGO], {LOGO: byte_length}
        )
        metric_df = copy_df.unionByName(changes_df.drop(KEY), allowMissingColumns=True)
        metric_dfs.append(metric_df.withColumn("delivery_no", F.lit(batch_no)))
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("delivery_no", NATION)
        .agg(
            F.count_if(F.isnull("inserted")).alias("n_rows"),
            F.zeroifnull(F.sum(LOGO)).alias("logo_bytes"),
            F.count_if("inserted").alias("n_inserted"),
            F.count_if("updated").alias("n_updated"),
        )
    )


def apply_incremental_batch(
    table: Table,
    intake_df: DataFrame,
    updates_df: DataFrame,
    blobs_df: DataFrame,
    idempotency_key: IdempotencyKey,
) -> DataFrame:
    """In one commit, insert the earliest record per new key, then apply the latest logo update per key in the table.

    Returns the key and nation of each affected customer, with ``inserted`` and ``updated`` flags.
    If ``idempotency_key`` has already been committed, nothing changes and the result is empty.
    """
    snapshot = table.snapshot()
    spec = snapshot.spec
    is_pending = F.lit(not snapshot.version.includes(idempotency_key))
    intake_df = intake_df.filter(is_pending).dropna(subset=[KEY, NATION])
    logo = F.col(PAYLOAD_SOURCES[LOGO])
    base_cells = to_base_cells(logo, spec, LOGO)
    payload = F.struct(*(value.alias(name) for name, value in base_cells.items()))
    intake_keys, payloads = run_concurrently(
        table.spark,
        lambda: materialize_with_size(intake_df.select(KEY).distinct()),
        lambda: materialize_with_size(
            blobs_df.select(F.col("id").alias("blob_id"), payload.alias("payload"))
        ),
    )

    existing_keys_df = broadcast_if_small(
        snapshot.join_base(intake_keys, "left_semi").select(KEY), intake_keys.n_bytes
    )
    inserts_df = top_per_group(intake_df, [KEY], ARRIVAL_ORDER, 1).join(
        existing_keys_df, KEY, "left_anti"
    )
    inserts_df = conform_to_spec(
        apply_defaults(inserts_df, spec, OMITTED_FLAGS).select(*spec.stored_names), spec
    )

    logo_updates_df = updates_df.filter(
        is_pending & (F.lower("target_column") == LOGO) & F.isnotnull(KEY)
    )
    logo_updates_df = lookup_join(
        logo_updates_df,
        payloads.rows,
        ["blob_id"],
        "left_semi",
        n_bytes=payloads.n_bytes,
    )
    latest_updates = materialize_with_size(
        get_latest_per_key(
            logo_updates_df, [KEY], ["committed_at", "update_id"]
        ).select(KEY, "blob_id")
    )

    inserts_df = inserts_df.join(
        broadcast_if_small(latest_updates.rows, latest_updates.n_bytes), KEY, "left"
    ).withColumn("inserted", F.lit(True))
    affected_df = (
        snapshot.join_base(latest_updates)
        .withColumn("inserted", F.lit(False))
        .unionByName(inserts_df)
    )
    is_updated = F.isnotnull("blob_id")
    changes_df = materialize(
        lookup_join(
            affected_df, payloads.rows, ["blob_id"], "left", n_bytes=payloads.n_bytes
        )
        .withColumns(
            {
                name: F.when(is_updated, F.col("payload")[name]).otherwise(F.col(name))
                for name in base_cells
            }
        )
        .drop("payload")
    )
    referenced_blobs_df = blobs_df.join(
        changes_df.select(F.col("blob_id").alias("id")).distinct(), "id", "left_semi"
    )
    shared_values = {
        LOGO: referenced_blobs_df.filter(is_always_offloaded(logo, spec, LOGO)).select(
            logo.alias("value")
        )
    }
    table.upsert(
        changes_df.drop("blob_id", "inserted"),
        shared=shared_values,
        step=idempotency_key,
        check_key=False,
        based_on=snapshot,
    )
    return changes_df.select(KEY, NATION, "inserted", is_updated.alias("updated"))


def bucketed_master_sync(
    spark: SparkSession, data_dir: str, buckets: int = 0, compact: bool = True
) -> DataFrame:
    """Insert master customers missing from the stored table, and compare the tables by nation using bucketed joins.

    Both are catalog tables with the same number of ``buckets``, by default one per shuffle partition. They are
    shuffled only once, on write. The anti join for new keys, the key check and the comparison then run per bucket.
    So does ``compact``, which merges the inserted and existing rows into one sorted file per bucket.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    master_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    layout = {
        "placement": INLINE,
        "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
    }
    with Namespace.temporary(spark, "bucketed") as namespace:
        flagged_spec = CUSTOMERS.with_fields(
            Field("added", "boolean", default="false", bookkeeping=True)
        )
        stored_table = namespace.catalog_table("customers", flagged_spec.but(**layout))
        master_table = namespace.catalog_table("master", MASTER.but(**layout))
        stored_table.append(customers_df, check_key=False)
        master_table.append(master_df, check_key=False)

        stored_table.append(
            master_table.join(stored_table.read([KEY]), "left_anti").withColumn(
                "added", F.lit(True)
            )
        )
        if compact:
            stored_table.compact()
        joined_df = stored_table.join(
            master_table.read().select(KEY, F.struct("c_acctbal").alias("master")),
            "left",
        )
        balance_differs = F.isnotnull("master") & ~F.equal_null(
            "c_acctbal", F.col("master").c_acctbal
        )
        return joined_df.groupBy(NATION).agg(
            F.count("*").alias("n_rows"),
            F.count_if("added").alias("n_added"),
            F.count_if(F.isnull("master")).alias("n_not_in_master"),
            F.count_if(balance_differs).alias("n_other_balance"),
            F.zeroifnull(F.sum(byte_length(LOGO))).alias("logo_bytes"),
        )


def customer_name_matching(
    spark: SparkSession, data_dir: str, segment: str = "hardware", prefix: str = "kl"
) -> DataFrame:
    """Flag customers by segment and name prefix, match them to the master by name, and count duplicate names.

    Comparisons ignore case and padding through the collation of both tables' string columns, so no explicit
    normalization is needed and the original strings are preserved.
    """
    with Namespace.temporary(spark, "names") as namespace:
        for name in ("stored_customers", "source_customers"):
            df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
            namespace.catalog_table(name, CUSTOMER_NAMES).append(
                df.select(*CUSTOMER_NAMES.names), check_key=False
            )
        stored_df, source_df = (
            spark.table(f"{namespace.name}.{kind}_customers")
            for kind in ("stored", "source")
        )
        return with_match_counts(stored_df, source_df, "c_name", KEY).select(
            KEY,
            F.collate("c_name", "UTF8_BINARY").alias("c_name"),
            "n_namesakes",
            F.col("n_matches").alias("n_source"),
            F.col("first_match").alias("first_source_key"),
            F.col("c_mktsegment").eqNullSafe(segment).alias("in_segment"),
            F.col("c_name").startswith(prefix).eqNullSafe(True).alias("has_prefix"),
        )


def with_match_counts(
    df: DataFrame, other_df: DataFrame, match_column: str, key_column: str
) -> DataFrame:
    """Add counts of the rows that share each row's ``match_column`` value.

    ``n_namesakes`` counts the other matching rows in ``df``. ``n_matches`` counts the matches in ``other_df``,
    and ``first_match`` is their minimum ``key_column``. Equality follows the column's type and collation, and
    nulls never match. Both sides are aggregated before the join, so common values cause no row explosion.
    """
    counts_df = (
        df.select(match_column, F.lit(True).alias("own"), key_column)
        .union(other_df.select(match_column, F.lit(False), key_column))
        .groupBy(match_column)
        .agg(
            F.count_if("own") - 1,
            F.count_if(~F.col("own")),
            F.min(F.when(~F.col("own"), F.col(key_column))),
        )
        .toDF(match_column, "n_namesakes", "n_matches", "first_match")
        .filter(
            (F.col("n_namesakes") > 0)
            | ((F.col("n_namesakes") == 0) & (F.col("n_matches") > 0))
        )
    )
    return lookup_join(df, counts_df, [match_column], "left").fillna(
        0, ["n_namesakes", "n_matches"]
    )
