"""Jobs that update the stored customers' comments and logos, or report the effect of those updates.

Most process a *backlog* of updates ``(update_id, committed_at, c_custkey, target_column, blob_id)``,
each of which sets one large column of one row from the payload lookup table. An update is valid if it
references such a column (case-insensitive), an existing payload ID and an existing key; invalid updates
are skipped. Updates are ordered by ``committed_at``, then ``update_id``, and duplicates have no effect.
The backlog is resolved using IDs only. Payloads are joined last, to the latest update per key and column.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import byte_length, fingerprint
from stowage.model import (
    COMMENT,
    CUSTOMERS,
    FINGERPRINTS,
    KEY,
    LOGO,
    PAYLOAD_SOURCES,
    SCHEMAS,
    SMALL_PAYLOAD,
    CUSTOMERS_WITH_UPDATE_IDS,
    UPDATE_NAME,
)
from stowage.operators import updates
from stowage.operators.joins import SizedDataFrame, lookup_join, materialize_with_size
from stowage.operators.offload import is_always_offloaded
from stowage.operators.ordering import look_back
from stowage.operators.placement import (
    compute_placement_from_sizes,
    ref_of,
    size_column_name,
)
from stowage.scratch import new_scratch_path
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.spec import OFFLOAD_LARGE_ONLY


def update_where(
    spark: SparkSession, data_dir: str, segment: str = "HARDWARE"
) -> DataFrame:
    """Set a maximum-length comment for every customer in a market segment and return the updated table."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    scratch_dir = new_scratch_path(spark, "update_where")
    table = Table.create(
        spark, f"{scratch_dir}/customers", CUSTOMERS, f"{scratch_dir}/values"
    )
    table.append(customers_df, check_key=False)
    in_segment = F.lower(F.rtrim("c_mktsegment")).eqNullSafe(segment.lower())
    max_length_comment = F.repeat(F.lit("b"), CUSTOMERS[COMMENT].max_bytes)
    updated = updates.update_where(
        table, in_segment, {COMMENT: max_length_comment}, reads=["c_mktsegment"]
    )
    return updated.read([KEY, "c_mktsegment", COMMENT, LOGO], FINGERPRINTS).select(
        KEY,
        "c_mktsegment",
        in_segment.alias("matched"),
        F.col(COMMENT).sha256.alias("comment_sha256"),
        F.col(LOGO).sha256.alias("logo_sha256"),
    )


def fill_missing_logos(
    spark: SparkSession, data_dir: str, payload_id: int = SMALL_PAYLOAD
) -> DataFrame:
    """Backfill null or empty logos with an image from the lookup table and return the changes."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    scratch_dir = new_scratch_path(spark, "missing_logos")
    table = Table.create(
        spark, f"{scratch_dir}/customers", CUSTOMERS, f"{scratch_dir}/values"
    )
    before = table.append(customers_df, check_key=False)
    logo = updates.lookup_payload(
        lookup_df, payload_id, PAYLOAD_SOURCES[LOGO], CUSTOMERS, LOGO
    )
    after = updates.update_from_payload(
        table,
        F.zeroifnull(size_column_name(LOGO)) == 0,
        logo,
        reads=(),
        name="fill missing logos",
    )
    return updates.diff_snapshots(before, after)


def apply_payload_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the backlog of comment and logo updates and return each customer's last applied updates."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    backlog_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    scratch_dir = new_scratch_path(spark, "backlog")
    table = Table.create(
        spark,
        f"{scratch_dir}/customers",
        CUSTOMERS_WITH_UPDATE_IDS,
        f"{scratch_dir}/values",
    )
    table.append(customers_df, check_key=False)
    return get_last_applied_updates(apply_backlog(table, backlog_df, lookup_df))


def get_last_applied_updates(snapshot: Snapshot) -> DataFrame:
    """Return the last update ID and digest of each comment and logo in a `CUSTOMERS_WITH_UPDATE_IDS`-style table."""
    return snapshot.read(
        [KEY, f"{COMMENT}_update_id", f"{LOGO}_update_id", COMMENT, LOGO], FINGERPRINTS
    ).select(
        KEY,
        F.col(f"{COMMENT}_update_id").alias("comment_update_id"),
        F.col(f"{LOGO}_update_id").alias("logo_update_id"),
        F.col(COMMENT).sha256.alias("comment_sha256"),
        F.col(LOGO).sha256.alias("logo_sha256"),
    )


def update_offloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logo updates to a table that offloads all logos, and return each final logo and its origin."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    backlog_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    scratch_dir = new_scratch_path(spark, "backlog")
    table = Table.create(
        spark,
        f"{scratch_dir}/customers",
        CUSTOMERS_WITH_UPDATE_IDS.but(placement=OFFLOAD_LARGE_ONLY),
        f"{scratch_dir}/values",
    )
    before = table.append(customers_df, check_key=False)
    after = apply_backlog(table, backlog_df, lookup_df, [LOGO])
    has_logo = F.isnotnull(ref_of(LOGO))
    origin = (
        F.when(F.isnull(f"{LOGO}_update_id"), "kept")
        .when(F.col("had_logo"), "replaced")
        .otherwise("added")
    )
    return (
        after.fetch(after.base.filter(has_logo), [LOGO], FINGERPRINTS)
        .join(before.base.select(KEY, has_logo.alias("had_logo")), KEY)
        .select(KEY, origin, f"{LOGO}.bytes", f"{LOGO}.sha256")
        .toDF(KEY, "origin", "logo_bytes", "logo_sha256")
    )


def change_feed(
    spark: SparkSession, data_dir: str, transaction_name: str = UPDATE_NAME
) -> DataFrame:
    """Write the net large-value changes for ``transaction_name`` to a change table and return it."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    backlog_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    transaction_updates_df = backlog_df.filter(
        F.col("transaction_name") == transaction_name
    )
    preview_df = preview_backlog(
        customers_df,
        transaction_updates_df,
        lookup_df,
        list(PAYLOAD_SOURCES),
        fingerprint,
    )
    path = new_scratch_path(spark, "changes")
    updates.list_changes(preview_df, [KEY], transaction_name).write.parquet(path)
    return spark.read.parquet(path)


def update_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes the backlog adds to the base and side tables, and the row count per tier transition.

    Placement is recomputed both before and after the updates, as `Table.reorganize` would compute it.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    backlog_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    variable_columns = [field.name for field in CUSTOMERS.variable]
    preview_df = preview_backlog(
        customers_df, backlog_df, lookup_df, variable_columns, byte_length
    )
    for version in ("old", "new"):
        sizes_df = preview_df.select(
            "old",
            "new",
            *(
                F.col(version)[name].alias(size_column_name(name))
                for name in variable_columns
            ),
        )
        preview_df = compute_placement_from_sizes(sizes_df, CUSTOMERS).withColumn(
            version, F.struct("tier", "base_bytes", "moved_bytes")
        )
    old, new = F.col("old"), F.col("new")
    return preview_df.groupBy(
        old.tier.alias("old_tier"), new.tier.alias("new_tier")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(new.base_bytes > old.base_bytes).alias("n_grown"),
        F.sum(new.base_bytes - old.base_bytes).alias("base_delta"),
        F.sum(new.moved_bytes - old.moved_bytes).alias("moved_delta"),
    )


def update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every applied update with the old and new value sizes and whether the value changed."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    backlog_df = spark.read.schema(SCHEMAS["payload_updates"]).parquet(
        f"{data_dir}/payload_updates.parquet"
    )
    lookup_df = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    columns = list(PAYLOAD_SOURCES)
    payloads_df = lookup_df.select(
        F.col("id").alias("blob_id"),
        *(fingerprint(PAYLOAD_SOURCES[c]).alias(c) for c in columns),
    )
    payloads_df = payloads_df.unpivot("blob_id", columns, "column_name", "new")
    stored_df = customers_df.select(
        KEY, *(fingerprint(column).alias(column) for column in columns)
    )
    stored_df = stored_df.unpivot(KEY, columns, "column_name", "stored")
    history_df = look_back(
        lookup_join(
            _filter_valid_updates(backlog_df, columns).distinct(),
            payloads_df,
            ["blob_id", "column_name"],
        ),
        keys=[KEY, "column_name"],
        order=["committed_at", "update_id"],
        sums={"n_earlier": F.lit(1)},
        latest={"previous": F.col("new")},
    )
    old = F.coalesce("previous", "stored")
    new = F.col("new")
    return lookup_join(history_df, stored_df, [KEY, "column_name"]).select(
        "update_id",
        KEY,
        "column_name",
        (F.col("n_earlier") + 1).alias("version_no"),
        old.bytes.alias("old_bytes"),
        new.bytes.alias("new_bytes"),
        (~old.sha256.eqNullSafe(new.sha256)).alias("changed"),
    )


def apply_backlog(
    table: Table,
    backlog_df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str] = tuple(PAYLOAD_SOURCES),
    name: str | None = None,
) -> Snapshot:
    """Commit the backlog's updates for ``columns`` to a `CUSTOMERS_WITH_UPDATE_IDS`-style table.

    An update is written only if it is newer than the one recorded on the row. This makes the operation
    idempotent: a backlog can be replayed, split into batches or applied out of order with the same result.
    """
    snapshot = table.snapshot()
    base_cells = {
        column: updates.to_base_cells(
            F.col(PAYLOAD_SOURCES[column]), snapshot.spec, column
        )
        for column in columns
    }
    payload_structs = (
        F.struct(*(value.alias(cell) for cell, value in base_cells[c].items())).alias(c)
        for c in columns
    )
    payloads = materialize_with_size(lookup_df.select("id", *payload_structs))
    latest_updates = _get_latest_updates(backlog_df, payloads, columns)

    upsert_df = snapshot.join_base(latest_updates)
    for column in columns:
        latest_update, updated_at = F.col(f"{column}_winner"), F.col(
            f"{column}_updated_at"
        )
        is_stale_by_id = (updated_at == latest_update.committed_at) & (
            F.col(f"{column}_update_id") >= latest_update.update_id
        )
        is_stale = (updated_at > latest_update.committed_at) | is_stale_by_id
        upsert_df = upsert_df.withColumn(
            f"{column}_winner", F.when(is_stale, None).otherwise(latest_update)
        )
    upsert_df = upsert_df.dropna(
        "all", subset=[f"{column}_winner" for column in columns]
    )

    shared_values = {}
    for column in columns:
        latest_update = F.col(f"{column}_winner")
        assignments = {cell: F.col("payload")[cell] for cell in base_cells[column]}
        assignments |= {
            f"{column}_update_id": latest_update.update_id,
            f"{column}_updated_at": latest_update.committed_at,
        }
        upsert_df = (
            _with_payload(upsert_df, latest_updates, payloads, column)
            .withColumns(
                {
                    cell: F.when(latest_update.isNull(), F.col(cell)).otherwise(value)
                    for cell, value in assignments.items()
                }
            )
            .drop("payload", f"{column}_winner")
        )
        # Payloads that the latest updates store by reference are written once, not once per row.
        shared_values[column] = (
            lookup_df.join(
                latest_updates.rows.select(
                    latest_update.blob_id.alias("id")
                ).distinct(),
                "id",
                "left_semi",
            )
            .select(F.col(PAYLOAD_SOURCES[column]).alias("value"))
            .filter(is_always_offloaded(F.col("value"), snapshot.spec, column))
        )
    return table.upsert(
        upsert_df, name=name, shared=shared_values, check_key=False, based_on=snapshot
    )


def preview_backlog(
    df: DataFrame,
    backlog_df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    summarize: Callable[[Column], Column],
) -> DataFrame:
    """Dry-run the backlog against ``df`` without writing or shuffling the values themselves.

    Returns the key and the structs ``old`` and ``new``, which hold ``summarize`` applied to each of ``columns``.
    """
    updatable_columns = [column for column in columns if column in PAYLOAD_SOURCES]
    payloads = materialize_with_size(
        lookup_df.select(
            "id",
            *(summarize(F.col(PAYLOAD_SOURCES[c])).alias(c) for c in updatable_columns),
        )
    )
    latest_updates = _get_latest_updates(backlog_df, payloads, updatable_columns)
    updates_df = latest_updates.rows
    new_values = {column: F.col("old")[column] for column in columns}
    for column in updatable_columns:
        updates_df = _with_payload(
            updates_df, latest_updates, payloads, column
        ).withColumnRenamed("payload", column)
        new_values[column] = F.when(
            F.isnull(f"{column}_winner"), new_values[column]
        ).otherwise(F.col(column))
    return (
        df.select(
            KEY,
            F.struct(
                *(summarize(F.col(column)).alias(column) for column in columns)
            ).alias("old"),
        )
        .join(updates_df, KEY, "left")
        .select(
            KEY,
            "old",
            F.struct(
                *(value.alias(column) for column, value in new_values.items())
            ).alias("new"),
        )
    )


def _filter_valid_updates(backlog_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_name = F.lower("target_column").alias("column_name")
    updates_df = backlog_df.select(
        "update_id", "committed_at", KEY, column_name, "blob_id"
    )
    return updates_df.filter(F.col("column_name").isin(*columns) & F.isnotnull(KEY))


def _get_latest_updates(
    backlog_df: DataFrame, payloads: SizedDataFrame, columns: Sequence[str]
) -> SizedDataFrame:
    """Return the latest valid update per key and column. Partial aggregation reduces hot keys before the shuffle."""
    blob_ids_df = payloads.rows.select(F.col("id").alias("blob_id"))
    update = F.struct("committed_at", "update_id", "blob_id")
    return materialize_with_size(
        lookup_join(
            _filter_valid_updates(backlog_df, columns),
            blob_ids_df,
            ["blob_id"],
            "left_semi",
            n_bytes=payloads.n_bytes,
        )
        .groupBy(KEY)
        .agg(
            *(
                F.max(F.when(F.col("column_name") == column, update)).alias(
                    f"{column}_winner"
                )
                for column in columns
            )
        )
    )


def _with_payload(
    df: DataFrame, latest_updates: SizedDataFrame, payloads: SizedDataFrame, column: str
) -> DataFrame:
    """Add the latest update's value for ``column`` as ``payload``. ``df`` must already be joined to ``latest_updates``."""
    blob_id = F.col(f"{column}_winner.blob_id")
    payloads_df = payloads.rows.select(
        F.col("id").alias("blob_id"), F.col(column).alias("payload")
    )
    join_keys_df = latest_updates.rows.select(blob_id)
    joined_df = lookup_join(
        df.select("*", blob_id),
        payloads_df,
        ["blob_id"],
        "left",
        n_bytes=payloads.n_bytes,
        keys=join_keys_df,
    )
    return joined_df.drop("blob_id")
