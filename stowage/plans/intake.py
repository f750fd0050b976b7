"""Jobs that validate customer intake records, load them into the stored table, and reconcile it with the master.

An intake record has the table's columns, an ``intake_id``, a ``batch_id`` and a ``received_at`` timestamp.
Rows with the same ``intake_id`` are redeliveries of one record. ``omitted_flags`` maps a column to the
flag indicating that the sender omitted it, which is different from an explicit null.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.concurrency import run_concurrently
from stowage.functions import byte_length, fingerprint, value_state
from stowage.model import (
    COMMENT,
    CUSTOMERS,
    FINGERPRINTS,
    INTAKE,
    KEY,
    KEYS_PER_COPY_PARTITION,
    LOGO,
    MASTER,
    NATION,
    OMITTED_FLAGS,
    SMALL_COLUMNS,
)
from stowage.operators import constraints
from stowage.operators.constraints import WriteRejectedError, broken_rules, is_valid
from stowage.operators.copies import covering_spec
from stowage.operators.joins import lookup_join, materialize_with_size
from stowage.operators.ordering import get_latest_per_key
from stowage.operators.placement import ref_of
from stowage.scratch import materialize, new_scratch_path
from stowage.sources.parquet import LARGE_VALUE_OPTIONS
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.spec import OFFLOAD_LARGE_ONLY

ARRIVAL_ORDER = ("received_at", "intake_id")


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill omitted logos in the intake records with the placeholder, preserving explicit nulls."""
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    return (
        constraints.apply_defaults(intake_df, CUSTOMERS, OMITTED_FLAGS)
        .select(
            "intake_id",
            KEY,
            F.col(OMITTED_FLAGS[LOGO]).alias("defaulted"),
            value_state(F.col(LOGO)).alias("logo_state"),
            byte_length(LOGO).alias("logo_bytes"),
            F.sha2(LOGO, 256).alias("logo_sha256"),
        )
        .distinct()
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key violations: intake keys that are duplicated in the intake or already stored."""
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    return (
        intake_df.filter(F.isnotnull(KEY))
        .select(KEY, "batch_id", "intake_id")
        .distinct()
        .groupBy(KEY)
        .agg(
            F.count("*").alias("n_offers"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("intake_id").alias("first_intake_id"),
        )
        .join(
            customers_df.select(KEY, F.lit(True).alias("already_stored")), KEY, "left"
        )
        .fillna({"already_stored": False})
        .filter((F.col("n_offers") > 1) | F.col("already_stored"))
    )


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NOT NULL and maximum length violations in the intake records."""
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    return (
        intake_df.filter(~is_valid(CUSTOMERS))
        .select("intake_id", F.inline(broken_rules(CUSTOMERS)))
        .distinct()
    )


def validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append intake records that satisfy the stored table's constraints, and return each record's outcome."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    scratch_dir = new_scratch_path(spark, "validated_append")
    table = Table.create(
        spark, f"{scratch_dir}/customers", CUSTOMERS, f"{scratch_dir}/values"
    )
    table.append(customers_df, check_key=False)
    table.enforce_rules()

    outcomes_df = append_intake_records(
        table, intake_df, OMITTED_FLAGS, quarantine=f"{scratch_dir}/quarantine"
    )
    is_loaded = F.col("outcome") == "loaded"
    return (
        outcomes_df.filter(is_loaded)
        .join(table.read([KEY, LOGO], {LOGO: byte_length}), KEY, "left")
        .unionByName(outcomes_df.filter(~is_loaded), allowMissingColumns=True)
        .select("intake_id", KEY, "outcome", F.col(LOGO).alias("logo_bytes"))
    )


def append_intake_records(
    table: Table,
    intake_df: DataFrame,
    omitted_flags: Mapping[str, str],
    quarantine: str,
) -> DataFrame:
    """Append records that satisfy the table's constraints, and write the rest to the ``quarantine`` directory.

    Returns each record's ID, key and ``outcome``: ``invalid`` if it violates a column constraint, ``key_stored``
    if its key already exists, ``key_repeated`` if a valid record with that key arrived earlier, or ``loaded``.
    """
    snapshot = table.snapshot()
    spec = snapshot.spec
    key_columns = list(snapshot.spec.key)

    # Compute outcomes on a narrow projection, so payloads are shuffled only once, by their unique intake ID.
    narrow_df = materialize(
        intake_df.select(
            *ARRIVAL_ORDER, *key_columns, is_valid(spec).alias("valid")
        ).distinct()
    )
    earliest_df = (
        narrow_df.filter(F.col("valid"))
        .groupBy(*key_columns)
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).intake_id.alias("first_id"))
        .join(
            snapshot.base.select(*key_columns, F.lit(True).alias("stored")),
            key_columns,
            "left",
        )
    )
    outcome = (
        F.when(~F.col("valid") | F.isnull("first_id"), "invalid")
        .when(F.col("stored"), "key_stored")
        .when(F.col("intake_id") != F.col("first_id"), "key_repeated")
        .otherwise("loaded")
    )
    outcomes_df = lookup_join(narrow_df, earliest_df, key_columns, "left").select(
        "intake_id", *key_columns, outcome.alias("outcome")
    )
    classified_df = materialize(
        intake_df.dropDuplicates(["intake_id"]).join(
            outcomes_df.drop(*key_columns), "intake_id", "left"
        )
    )

    is_loaded = F.col("outcome") == "loaded"
    rejected_df = classified_df.filter(~is_loaded).withColumn(
        "broken_rules", broken_rules(spec)
    )
    accepted_df = constraints.apply_defaults(
        classified_df.filter(is_loaded), spec, omitted_flags
    ).select(*spec.stored_names)
    run_concurrently(
        table.spark,
        lambda: rejected_df.write.options(**LARGE_VALUE_OPTIONS).parquet(quarantine),
        lambda: table.append(accepted_df, check_key=False, based_on=snapshot),
    )
    return outcomes_df


def enforced_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt six writes to a table with enforced constraints, showing that invalid writes are rejected atomically.

    First, overwrite the table with the stored customers. Then attempt an overwrite, an append and an
    upsert with all the latest intake records. Finally, attempt an append and an upsert with only the valid ones.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    # Records with a null key do not supersede each other, so each gets its own deduplication group.
    intake_df = intake_df.withColumn(
        "keyless_id", F.when(F.isnull(KEY), F.col("intake_id"))
    )
    latest_df = materialize(
        get_latest_per_key(intake_df, [KEY, "keyless_id"], ARRIVAL_ORDER).select(
            *CUSTOMERS.names
        )
    )
    is_valid_row = is_valid(CUSTOMERS)

    scratch_dir = new_scratch_path(spark, "enforced_writes")
    table = Table.create(
        spark,
        f"{scratch_dir}/customers",
        CUSTOMERS.but(enforced=True),
        f"{scratch_dir}/values",
    )
    attempts = [
        (table.overwrite, customers_df),
        *(
            (write, latest_df)
            for write in (table.overwrite, table.append, table.upsert)
        ),
        *(
            (write, latest_df.filter(is_valid_row))
            for write in (table.append, table.upsert)
        ),
    ]
    metric_dfs = []
    for write_no, (write, batch_df) in enumerate(attempts, start=1):
        collisions_df = batch_df.join(table.read([KEY]), KEY, "left_semi").filter(
            F.lit(write == table.append)
        )
        try:
            write(batch_df)
            committed = True
        except WriteRejectedError:
            committed = False
        attempt_columns = F.lit(write_no).alias("write_no"), F.lit(committed).alias(
            "committed"
        )
        post_write_df = table.read([LOGO], {LOGO: byte_length})
        metric_dfs += [
            batch_df.select(
                *attempt_columns,
                F.count("*").alias("n_offered"),
                F.count_if(~is_valid_row).alias("n_invalid"),
            ),
            collisions_df.select(*attempt_columns, F.count("*").alias("n_collisions")),
            post_write_df.select(
                *attempt_columns,
                F.count("*").alias("n_rows"),
                F.zeroifnull(F.sum(LOGO)).alias("logo_bytes"),
            ),
        ]
    metric_names = (
        "n_offered",
        "n_invalid",
        "n_collisions",
        "committed",
        "n_rows",
        "logo_bytes",
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("write_no")
        .agg(*(F.max(name).alias(name) for name in metric_names))
    )


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert intake records into the stored table and return the result. Omitted logos keep their stored value."""
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    scratch_dir = new_scratch_path(spark, "upsert")
    table = Table.create(
        spark, f"{scratch_dir}/customers", CUSTOMERS, f"{scratch_dir}/values"
    )
    table.append(customers_df, check_key=False)
    actions_df = upsert_intake_records(
        table, intake_df, OMITTED_FLAGS, quarantine=f"{scratch_dir}/quarantine"
    )
    merged_df = table.read(summaries=FINGERPRINTS).join(actions_df, KEY, "left")
    return merged_df.select(
        *SMALL_COLUMNS,
        F.col(COMMENT).sha256.alias("comment_sha256"),
        F.col(LOGO).sha256.alias("logo_sha256"),
        F.coalesce("action", F.lit("kept")).alias("action"),
    )


def upsert_intake_records(
    table: Table,
    intake_df: DataFrame,
    omitted_flags: Mapping[str, str],
    quarantine: str,
) -> DataFrame:
    """Upsert the latest valid record for each key, and write invalid records to ``quarantine``.

    Returns the upserted keys with their ``action``: ``inserted`` or ``updated``.
    """
    snapshot = table.snapshot()
    is_valid_row = is_valid(snapshot.spec)
    invalid_df = (
        intake_df.filter(~is_valid_row)
        .dropDuplicates(["intake_id"])
        .withColumn("broken_rules", broken_rules(snapshot.spec))
    )
    resolved_df, _ = run_concurrently(
        table.spark,
        lambda: resolve_intake_records(
            snapshot, intake_df.filter(is_valid_row), omitted_flags
        ),
        lambda: invalid_df.write.options(**LARGE_VALUE_OPTIONS).parquet(quarantine),
    )
    table.upsert(resolved_df.drop("stored"), check_key=False, based_on=snapshot)
    action = F.when(F.isnull("stored"), "inserted").otherwise("updated")
    return resolved_df.select(*snapshot.spec.key, action.alias("action"))


def covering_copy_refresh(
    spark: SparkSession,
    data_dir: str,
    keys_per_partition: int = KEYS_PER_COPY_PARTITION,
) -> DataFrame:
    """Refresh the by-nation covering copy from intake records, and report each nation's size, inserts and moves.

    The copy is partitioned by nation and key range. A single commit rewrites the partitions that lose or
    gain a customer, in sort order. Offloaded values are written only if they are new.
    """
    customers_df = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    intake_df = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    scratch_dir = new_scratch_path(spark, "by_nation")
    partition_by = [NATION, f"{KEY} DIV {keys_per_partition}"]
    spec = covering_spec(
        CUSTOMERS.but(placement=OFFLOAD_LARGE_ONLY), [NATION], [LOGO], partition_by
    )
    copy_table = Table.create(
        spark, f"{scratch_dir}/by_nation", spec, f"{scratch_dir}/values"
    )
    snapshot = copy_table.append(customers_df.select(*spec.names), check_key=False)

    resolved_df = resolve_intake_records(
        snapshot, intake_df.filter(is_valid(spec)), OMITTED_FLAGS
    )
    refreshed_snapshot = copy_table.upsert(
        resolved_df.drop("stored"), check_key=False, based_on=snapshot
    )

    old_nation = F.col("stored")[NATION]
    nation_changes_df = resolved_df.filter(old_nation != F.col(NATION))
    return (
        refreshed_snapshot.read([NATION, LOGO], {LOGO: byte_length})
        .withColumn("fact", F.lit("row"))
        .union(
            resolved_df.filter(F.isnull("stored")).select(
                NATION, F.lit(0), F.lit("new")
            )
        )
        .union(nation_changes_df.select(NATION, F.lit(0), F.lit("in")))
        .union(nation_changes_df.select(old_nation, F.lit(0), F.lit("out")))
        .groupBy(NATION)
        .agg(
            F.count_if(F.col("fact") == "row").alias("n_rows"),
            F.zeroifnull(F.sum(LOGO)).alias("logo_bytes"),
            F.count_if(F.col("fact") == "new").alias("n_new"),
            F.count_if(F.col("fact") == "in").alias("n_moved_in"),
            F.count_if(F.col("fact") == "out").alias("n_moved_out"),
        )
    )


def resolve_intake_records(
    snapshot: Snapshot, intake_df: DataFrame, omitted_flags: Mapping[str, str]
) -> DataFrame:
    """Build the rows to upsert from the latest intake record for each key.

    An omitted column keeps its stored value, by reference if it was offloaded. For a new key it gets
    the column's default. The ``stored`` struct holds the fixed-width columns of the row being
    replaced, and is null for a new key.
    """
    spec = snapshot.spec
    key_columns = list(snapshot.spec.key)
    latest_df = get_latest_per_key(
        intake_df.select(*spec.stored_names, *ARRIVAL_ORDER, *omitted_flags.values()),
        key_columns,
        ARRIVAL_ORDER,
    )
    matched_df = snapshot.join_base(
        materialize_with_size(intake_df.select(*key_columns).distinct()), "left_semi"
    )
    stored_row = F.col("stored")
    columns = {name: F.col(name) for name in spec.stored_names}
    for name, flag in omitted_flags.items():
        columns[name] = F.when(
            F.col(flag) & stored_row.isNotNull(), stored_row[name]
        ).otherwise(F.col(name))
        if spec[name] in spec.movable:
            columns[ref_of(name)] = F.when(F.col(flag), stored_row[ref_of(name)])
    fixed_width_columns = (
        stored_row[field.name].alias(field.name)
        for field in spec.stored
        if field not in spec.variable
    )
    columns["stored"] = F.when(stored_row.isNotNull(), F.struct(*fixed_width_columns))
    return materialize(
        constraints.apply_defaults(latest_df, spec, omitted_flags)
        .join(
            matched_df.select(*key_columns, F.struct("*").alias("stored")).hint(
                "merge"
            ),
            key_columns,
            "left",
        )
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that are missing from the master or stored table, or differ under null-safe comparison."""
    master_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    customers_df = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    compared_columns = [name for name in MASTER.names if name != KEY]
    values = F.struct(
        *(
            fingerprint(name).alias(name) if name == COMMENT else name
            for name in compared_columns
        )
    )
    source_row = F.col("source")
    stored_row = F.col("stored")
    status = (
        F.when(stored_row.isNull(), "source_only")
        .when(source_row.isNull(), "stored_only")
        .otherwise("changed")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~source_row[name].eqNullSafe(stored_row[name]), name)
            for name in compared_columns
        ),
    )
    return (
        master_df.select(KEY, values.alias("source"))
        .join(customers_df.select(KEY, values.alias("stored")), KEY, "full")
        .filter(~source_row.eqNullSafe(stored_row))
        .select(
            KEY,
            status.alias("status"),
            F.when(status == "changed", changed_columns).alias("changed_columns"),
            (
                F.zeroifnull(stored_row[COMMENT].bytes)
                - F.zeroifnull(source_row[COMMENT].bytes)
            ).alias("comment_delta"),
        )
    )
