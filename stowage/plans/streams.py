"""Structured Streaming jobs that each run in a named session and incrementally update an output table.

A session stores its checkpoint and tables in ``home``. Rerunning a job with the same home, input and
options resumes from the checkpoint. With a different input or options, with ``replace``, or without a
home, it starts from scratch. In both cases, a running session with the same name is stopped first.

By default, a job processes all available input and returns its table. With ``live_seconds``, which may
be ``inf``, it runs for that long and triggers a micro-batch every five seconds. While it runs, its table
can be read under `stowage.streaming.get_session_dir`. Results are independent of micro-batch
boundaries, late data and restarts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stowage.concurrency import run_concurrently
from stowage.functions import byte_length, epoch_micros, hour_start, millis_between
from stowage.model import (
    CUSTOMERS,
    INTAKE,
    KEY,
    LOAD_DATABASE,
    LOCK_DATABASE,
    OMITTED_FLAGS,
    SCHEMAS,
    CUSTOMERS_WITH_UPDATE_IDS,
)
from stowage.operators.constraints import apply_defaults, broken_rules, is_valid
from stowage.operators.joins import lookup_join
from stowage.operators.ordering import look_back
from stowage.operators.placement import place
from stowage.operators.updates import exclude_already_loaded
from stowage.plans.chunks import UPLOAD_STATUS_COLUMNS, UploadTracker
from stowage.plans.traces import (
    BATCH_STARTING,
    LOCK_KEY_COLUMNS,
    LOCK_ACQUIRED,
    PAGE_SPLIT,
    PAGE_WRITE,
    is_database_event,
    is_page_lock_event,
    is_user_batch_event,
)
from stowage.plans.updates import apply_backlog, get_last_applied_updates
from stowage.scratch import materialize
from stowage.sources.parquet import STREAM_OPTIONS, build_pruning_filter, stream_path
from stowage.sources.table import Table
from stowage.sources.versions import IdempotencyKey
from stowage.spec import INLINE, OFFLOAD_OVERSIZED, Field, TableSpec
from stowage.streaming import (
    DELIVERIES_PER_MERGE,
    ROCKSDB_STATE_SETTINGS,
    StreamSession,
)

# Transaction log codes: operations that end a transaction, and contexts of large object (LOB) changes.
ENDINGS = {"LOP_COMMIT_XACT": "committed", "LOP_ABORT_XACT": "aborted"}
LARGE_VALUE_CONTEXTS = ("LCX_TEXT_MIX", "LCX_TEXT_TREE")

# Maximum number of files to filter by name; above this, pruning relies on Parquet statistics alone.
MAX_NAMED_FILES = 20_000

HOURLY_COUNTS = TableSpec(
    (
        Field("hour_start", "timestamp_ntz"),
        Field("file_id", "int"),
        Field("n_writes", "bigint"),
        Field("n_splits", "bigint"),
        Field("splits_per_write", "double", computed="try_divide(n_splits, n_writes)"),
    ),
    key=("hour_start", "file_id"),
)

# SQL batch start and completion events (markers), each linked to the next known marker in its session.
# Sorting by next_ts lets a micro-batch skip markers whose successor precedes all of its events.
MARKERS = TableSpec(
    (
        Field("event_id", "bigint"),
        Field("session_id", "bigint"),
        Field("ts", "timestamp_ntz"),
        Field("is_start", "boolean"),
        Field("next_id", "bigint"),
        Field("next_ts", "timestamp_ntz"),
        Field("next_is_start", "boolean"),
    ),
    key=("event_id",),
    order=("next_ts", "event_id"),
)


def stream_write_histogram(
    spark: SparkSession,
    data_dir: str,
    database: str = LOAD_DATABASE,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
    state_partitions: int = 4,
) -> DataFrame:
    """Maintain a running count of a database's page writes per file, including duplicate and late rows.

    Every state partition is checkpointed in every micro-batch, so this small state uses few partitions.
    """
    path = stream_path(spark, f"{data_dir}/trace_events.parquet")
    definition = {"input": path, "database": database.lower()}
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    session = StreamSession(
        spark, "page_writes", home, definition, replace=replace, settings=settings
    )
    events = (
        session.spark.readStream.schema(SCHEMAS["trace_events"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    session.run(
        histogram_writer(
            session, events.filter(is_database_event(database, PAGE_WRITE)), ["file_id"]
        ),
        live_seconds,
    )
    return Table(spark, f"{session.folder}/counts").read()


def stream_split_histogram(
    spark: SparkSession,
    data_dir: str,
    database: str = LOAD_DATABASE,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
    state_partitions: int = 4,
) -> DataFrame:
    """Maintain a running count of a database's page splits per file, including duplicate and late rows."""
    path = stream_path(spark, f"{data_dir}/trace_events.parquet")
    definition = {"input": path, "database": database.lower()}
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    session = StreamSession(
        spark, "page_splits", home, definition, replace=replace, settings=settings
    )
    events = (
        session.spark.readStream.schema(SCHEMAS["trace_events"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    session.run(
        histogram_writer(
            session, events.filter(is_database_event(database, PAGE_SPLIT)), ["file_id"]
        ),
        live_seconds,
    )
    return Table(spark, f"{session.folder}/counts").read()


def foreach_batch_writer(
    stream: DataFrame, write_batch: Callable[[DataFrame, int], object], *tables: Table
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and its ID, and periodically compacts ``tables``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if (batch_id + 1) % DELIVERIES_PER_MERGE == 0:
            for table in tables:
                table.merge_small_files()

    return stream.writeStream.foreachBatch(process_batch)


def histogram_writer(
    session: StreamSession, events: DataFrame, by: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that counts ``events`` per group into the session's ``counts`` table.

    Each micro-batch rewrites all groups, so ``by`` should have low cardinality.
    """
    counts = events.groupBy(*by).agg(F.count("*").alias("n_events"))
    target = Table.open_or_create(
        session.spark, f"{session.folder}/counts", TableSpec.like(counts)
    )
    return counts.writeStream.outputMode("complete").foreachBatch(
        lambda all_counts, _: target.overwrite(all_counts)
    )


def stream_capture(
    spark: SparkSession,
    data_dir: str,
    database: str = LOCK_DATABASE,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
) -> DataFrame:
    """Capture a database's page lock and user batch events in one table, writing each micro-batch exactly once."""
    path = stream_path(spark, f"{data_dir}/trace_events.parquet")
    definition = {"input": path, "database": database.lower()}
    session = StreamSession(
        spark, "locks_and_batches", home, definition, replace=replace
    )
    events = (
        spark.readStream.schema(SCHEMAS["trace_events"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    session.run(capture_writer(session, events, database), live_seconds)
    return Table(spark, f"{session.folder}/events").read()


def capture_writer(
    session: StreamSession, events: DataFrame, database: str
) -> DataStreamWriter:
    """Build a writer that appends a database's page lock and user batch events to the session's ``events`` table."""
    captured = events.filter(
        is_page_lock_event(database) | is_user_batch_event(database)
    ).select(
        "event_id", "ts", "event_name", "database_name", *LOCK_KEY_COLUMNS, "lock_mode"
    )
    target = Table.open_or_create(
        session.spark, f"{session.folder}/events", TableSpec.like(captured)
    )
    return foreach_batch_writer(
        captured,
        lambda batch_df, batch_id: target.append(
            batch_df, step=IdempotencyKey(session.name, batch_id)
        ),
        target,
    )


def stream_hourly_histogram(
    spark: SparkSession,
    data_dir: str,
    database: str = LOAD_DATABASE,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
    max_lateness: str = "",
) -> DataFrame:
    """Count deduplicated page writes and splits per file and hour to reveal spikes in splits.

    By default, events and duplicates may arrive arbitrarily late, so every event ID is kept in state.
    If the feed has a known ``max_lateness``, such as ``"2 days"``, a watermark evicts older state.
    """
    path = stream_path(spark, f"{data_dir}/trace_events.parquet")
    definition = {
        "input": path,
        "database": database.lower(),
        "max_lateness": max_lateness,
    }
    settings = ROCKSDB_STATE_SETTINGS | spark.conf.getAll
    session = StreamSession(
        spark,
        "hourly_page_activity",
        home,
        definition,
        replace=replace,
        settings=settings,
    )
    events = (
        session.spark.readStream.schema(SCHEMAS["trace_events"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    events = events.filter(is_database_event(database, PAGE_WRITE, PAGE_SPLIT)).select(
        "event_id",
        "file_id",
        (F.col("event_name") == PAGE_SPLIT).alias("is_split"),
        hour_start(F.col("ts")).alias("hour_start"),
        F.timestamp_micros(epoch_micros(F.col("ts"))).alias("instant"),
        F.current_timestamp().alias("delivered_at"),
    )
    if max_lateness:
        events = events.withWatermark("instant", max_lateness)
    # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
    deduplicated = (
        events.groupBy("event_id", "instant", "hour_start", "file_id", "is_split")
        .agg((F.min("delivered_at") == F.max("delivered_at")).alias("is_new"))
        .filter(F.col("is_new"))
    )
    target = Table.open_or_create(spark, f"{session.folder}/counts", HOURLY_COUNTS)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = F.count_if(~F.col("is_split")).alias("n_writes"), F.count_if(
            "is_split"
        ).alias("n_splits")
        # Materialize even if this step is already committed: state is only saved once the micro-batch is consumed.
        increments = materialize(
            batch_df.groupBy(*HOURLY_COUNTS.key).agg(*count_exprs)
        ).withColumn("changed", F.lit(True))
        totals = (
            increments.unionByName(
                target.read(HOURLY_COUNTS.stored_names), allowMissingColumns=True
            )
            .groupBy(*HOURLY_COUNTS.key)
            .agg(
                *(F.sum(name).alias(name) for name in ("n_writes", "n_splits")),
                F.bool_or("changed").alias("changed"),
            )
        )
        changed = totals.filter(F.col("changed")).drop("changed")
        target.upsert(
            changed, step=IdempotencyKey(session.name, batch_id), check_key=False
        )

    session.run(
        foreach_batch_writer(deduplicated, upsert_counts, target).outputMode("update"),
        live_seconds,
    )
    return target.read()


def stream_open_locks(
    spark: SparkSession,
    data_dir: str,
    database: str = LOCK_DATABASE,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
) -> DataFrame:
    """Track the page locks whose latest event, by event time, is an acquisition.

    The latest event of each released lock also stays in state, so a late duplicate of an earlier
    event cannot reopen it. The output table contains only open locks.
    """
    path = stream_path(spark, f"{data_dir}/trace_events.parquet")
    definition = {"input": path, "database": database.lower()}
    settings = ROCKSDB_STATE_SETTINGS | spark.conf.getAll
    session = StreamSession(
        spark, "open_locks", home, definition, replace=replace, settings=settings
    )
    events = (
        session.spark.readStream.schema(SCHEMAS["trace_events"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    acquired_at = F.when(F.col("event_name") == LOCK_ACQUIRED, F.col("ts")).alias(
        "acquired_at"
    )
    locks = (
        events.filter(is_page_lock_event(database))
        .dropna(subset=list(LOCK_KEY_COLUMNS))
        .groupBy(*LOCK_KEY_COLUMNS)
        .agg(F.max(F.struct("ts", "event_id", "lock_mode", acquired_at)).alias("last"))
        .select(
            *LOCK_KEY_COLUMNS, "last.event_id", "last.lock_mode", "last.acquired_at"
        )
    )
    target = Table.open_or_create(
        spark,
        f"{session.folder}/open_locks",
        TableSpec.like(locks, key=LOCK_KEY_COLUMNS),
    )

    def upsert_locks(batch_df: DataFrame, _: int) -> None:
        target.upsert(batch_df, delete=F.isnull("acquired_at"), check_key=False)

    session.run(
        foreach_batch_writer(locks, upsert_locks, target).outputMode("update"),
        live_seconds,
    )
    return target.read()


def stream_batch_durations(
    spark: SparkSession,
    data_dir: str,
    database: str = LOCK_DATABASE,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
) -> DataFrame:
    """Pair each user batch start with its completion, if that is the session's next marker, correcting for late events.

    A late marker can fall between any two existing ones, so all markers must be retained. They are
    stored in a table because a busy session's markers would not fit in per-session state.
    """
    path = stream_path(spark, f"{data_dir}/trace_events.parquet")
    definition = {"input": path, "database": database.lower()}
    session = StreamSession(spark, "batch_durations", home, definition, replace=replace)
    events = (
        spark.readStream.schema(SCHEMAS["trace_events"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    markers = events.filter(
        is_user_batch_event(database) & F.isnotnull("session_id")
    ).select(
        "event_id",
        "session_id",
        "ts",
        (F.col("event_name") == BATCH_STARTING).alias("is_start"),
    )
    target = Table.open_or_create(spark, f"{session.folder}/markers", MARKERS)
    session.run(
        foreach_batch_writer(
            markers, lambda batch_df, _: upsert_linked_markers(target, batch_df), target
        ),
        live_seconds,
    )

    is_completed = ~F.col("next_is_start")
    starts = target.read().filter(F.col("is_start"))
    return starts.select(
        F.col("event_id").alias("start_id"),
        "session_id",
        F.col("ts").alias("started_at"),
        F.when(is_completed, F.col("next_id")).alias("end_id"),
        F.when(is_completed, millis_between("ts", "next_ts")).alias("duration_ms"),
    )


def upsert_linked_markers(target: Table, new_markers: DataFrame) -> None:
    """Upsert ``new_markers`` and update any stored markers whose successor changes as a result."""
    snapshot = target.snapshot()
    next_ts = F.col("next_ts")
    markers = new_markers.withColumns(
        {"stored": F.lit(False), "next_id": F.lit(None).cast("bigint")}
    )
    if snapshot.version.parts:
        markers = materialize(markers)
        min_ts = markers.agg(F.min("ts").cast("string")).first()[0]
        if min_ts is None:
            return
        session_min_ts = markers.groupBy("session_id").agg(F.min("ts").alias("since"))
        candidates = snapshot.read_where(
            next_ts.isNull() | (next_ts >= F.lit(min_ts).cast("timestamp_ntz"))
        )
        affected = lookup_join(candidates, session_min_ts, ["session_id"]).filter(
            next_ts.isNull() | (next_ts >= F.col("since"))
        )
        markers = markers.unionByName(
            affected.withColumn("stored", F.lit(True)).select(*markers.columns)
        )

    deduplicated = markers.groupBy(*new_markers.columns).agg(
        F.max("stored").alias("stored"), F.max("next_id").alias("known_id")
    )
    successor = F.struct("event_id", "ts", "is_start")
    changed = (
        look_back(
            deduplicated,
            ["session_id"],
            [F.desc("ts"), F.desc("event_id")],
            latest={"next": successor},
        )
        .filter(~F.col("stored") | ~F.equal_null("known_id", "next.event_id"))
        .select(*new_markers.columns, "next.*")
    )
    target.upsert(changed.toDF(*MARKERS.names), check_key=False)


def stream_transaction_status(
    spark: SparkSession,
    data_dir: str,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
) -> DataFrame:
    """Stream the transaction log to track each transaction's status and the log bytes it writes for LOBs.

    The session always runs live and stops ``live_seconds`` after catching up with the log. Records
    that arrive after their transaction has ended still count, so state is never evicted.
    """
    path = stream_path(spark, f"{data_dir}/log_records.parquet")
    settings = ROCKSDB_STATE_SETTINGS | spark.conf.getAll
    session = StreamSession(
        spark,
        "transaction_status",
        home,
        {"input": path},
        replace=replace,
        settings=settings,
    )
    log_records = (
        session.spark.readStream.schema(SCHEMAS["log_records"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )

    first_named_record = F.min(
        F.when(
            F.isnotnull("transaction_name"), F.struct("current_lsn", "transaction_name")
        )
    )
    end_record = F.max(
        F.when(F.col("operation").isin(*ENDINGS), F.struct("current_lsn", "operation"))
    )
    status_exprs = (
        F.when(end_record.operation == operation, status)
        for operation, status in ENDINGS.items()
    )
    lob_bytes = F.when(
        F.col("context").isin(*LARGE_VALUE_CONTEXTS), F.col("log_record_length")
    ).otherwise(0)
    transactions = (
        log_records.filter(F.isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            first_named_record.transaction_name.alias("transaction_name"),
            F.coalesce(*status_exprs, F.lit("open")).alias("status"),
            F.min("current_lsn").alias("first_lsn"),
            F.max("current_lsn").alias("last_lsn"),
            F.count("*").alias("n_records"),
            F.sum("log_record_length").alias("log_bytes"),
            F.sum(lob_bytes).alias("lob_bytes"),
        )
    )
    spec = TableSpec.like(transactions, key=("transaction_id",))
    target = Table.open_or_create(spark, f"{session.folder}/transactions", spec)

    def upsert_transactions(batch_df: DataFrame, _: int) -> None:
        target.upsert(batch_df, check_key=False)

    query = session.start(
        foreach_batch_writer(transactions, upsert_transactions, target).outputMode(
            "update"
        )
    )
    query.processAllAvailable()
    session.stop_after(query, live_seconds)
    return target.read()


def stream_apply_updates(
    spark: SparkSession,
    data_dir: str,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
) -> DataFrame:
    """Apply the stream of comment and logo updates to a copy of the customer table.

    Each row stores the IDs of the last updates applied to it, so the query is stateless and neither
    a late update nor a replayed micro-batch can overwrite a newer value.
    """
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    blob_lookup = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    path = stream_path(spark, f"{data_dir}/payload_updates.parquet")
    session = StreamSession(
        spark, "payload_updates", home, {"input": path}, replace=replace
    )
    updates = (
        spark.readStream.schema(SCHEMAS["payload_updates"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    table = Table.open_or_create(
        spark, f"{session.folder}/customers", CUSTOMERS_WITH_UPDATE_IDS
    )
    table.append(customers, step=IdempotencyKey("first load", 1), check_key=False)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        apply_backlog(table, batch_df, blob_lookup, name=session.name)

    session.run(foreach_batch_writer(updates, apply_batch, table), live_seconds)
    return get_last_applied_updates(table.snapshot())


def stream_offload_ingest(
    spark: SparkSession,
    data_dir: str,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
) -> DataFrame:
    """Stage valid customer intake records with defaults applied and oversized values offloaded; quarantine the rest.

    Each append skips records already in its target table. This makes ingestion idempotent for both
    redelivered records and replayed micro-batches, even if the job stops between the two commits.
    """
    path = stream_path(spark, f"{data_dir}/customer_intake.parquet")
    session = StreamSession(
        spark, "customer_intake", home, {"input": path}, replace=replace
    )
    intake = spark.readStream.schema(INTAKE.ddl).options(**STREAM_OPTIONS).parquet(path)
    spec = INTAKE.but(key=("intake_id",), placement=OFFLOAD_OVERSIZED)
    quarantine_spec = spec.but(placement=INLINE).with_fields(
        Field("broken_rules", "string", bookkeeping=True)
    )
    staged = Table.open_or_create(
        spark, f"{session.folder}/staged", spec, f"{session.folder}/staged_values"
    )
    quarantine = Table.open_or_create(
        spark, f"{session.folder}/quarantine", quarantine_spec
    )
    is_valid_record = is_valid(spec)
    violations = F.to_json(broken_rules(spec))

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        records = materialize(batch_df.dropDuplicates(["intake_id"]))
        valid_records = apply_defaults(
            records.filter(is_valid_record), spec, OMITTED_FLAGS
        )
        invalid_records = records.filter(~is_valid_record).withColumn(
            "broken_rules", violations
        )
        run_concurrently(
            spark,
            lambda: staged.append(
                exclude_already_loaded(valid_records, staged, "intake_id"),
                check_key=False,
            ),
            lambda: quarantine.append(
                exclude_already_loaded(invalid_records, quarantine, "intake_id"),
                check_key=False,
            ),
        )

    session.run(
        foreach_batch_writer(intake, ingest_batch, staged, quarantine), live_seconds
    )
    placements = place(staged.snapshot().base, spec).select(
        "intake_id", "tier", "base_bytes", "moved_bytes"
    )
    rejected = quarantine.read(["intake_id"]).withColumn("tier", F.lit("REJECTED"))
    return placements.unionByName(rejected, allowMissingColumns=True)


def stream_assemble_chunks(
    spark: SparkSession,
    data_dir: str,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
) -> DataFrame:
    """Reassemble uploads from chunks that may arrive late, out of order or as corrections.

    A later chunk can correct any upload, so all chunks are retained in a table sorted by upload rather
    than in streaming state. Each micro-batch reassembles only the uploads it contains chunks for.
    """
    path = stream_path(spark, f"{data_dir}/logo_chunks.parquet")
    session = StreamSession(
        spark, "logo_uploads", home, {"input": path}, replace=replace
    )
    chunk_stream = (
        spark.readStream.schema(SCHEMAS["logo_chunks"])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )
    chunk_stream = chunk_stream.withColumn("filled", F.isnotnull("chunk"))
    chunk_spec = TableSpec.like(chunk_stream, order=("upload_id", "piece_id"))
    upload_spec = TableSpec.like(
        chunk_stream.select("upload_id", KEY, "chunk_count"), key=("upload_id",)
    ).with_fields(
        Field("n_present", "bigint"),
        Field("complete", "boolean"),
        Field("value", "binary"),
    )
    chunk_table = Table.open_or_create(spark, f"{session.folder}/pieces", chunk_spec)
    upload_table = Table.open_or_create(spark, f"{session.folder}/uploads", upload_spec)

    def assemble_uploads(batch_df: DataFrame, batch_id: int) -> None:
        headers = chunks = chunk_table.append(
            batch_df, step=IdempotencyKey(session.name, batch_id)
        ).read()
        if batch_id:
            headers, chunks = read_upload_chunks(
                chunks, materialize(batch_df.select("upload_id").distinct())
            )
        upload_table.upsert(
            UploadTracker(headers).with_values(chunks).select(*upload_spec.names),
            check_key=False,
        )

    session.run(
        foreach_batch_writer(chunk_stream, assemble_uploads, chunk_table, upload_table),
        live_seconds,
    )
    return upload_table.read().select(
        *UPLOAD_STATUS_COLUMNS,
        byte_length("value").alias("logo_bytes"),
        F.sha2("value", 256).alias("logo_sha256"),
    )


def read_upload_chunks(
    stored: DataFrame, upload_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the chunk headers (no payloads) for ``upload_ids``, and a scan pruned to the files containing those chunks."""
    candidates = stored.filter(build_pruning_filter(upload_ids, "upload_id"))
    headers = candidates.select("*", "_metadata.file_name").drop("chunk")
    headers = materialize(lookup_join(headers, upload_ids, ["upload_id"], "left_semi"))
    files = [
        name
        for (name,) in headers.select("file_name").distinct().take(MAX_NAMED_FILES + 1)
    ]
    return headers, (
        candidates
        if len(files) > MAX_NAMED_FILES
        else candidates.filter(F.col("_metadata.file_name").isin(files))
    )
