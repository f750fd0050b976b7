"""Health check that runs the three event sessions concurrently and reports latency and checkpoint consistency."""

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.model import LOAD_DATABASE, LOCK_DATABASE, SCHEMAS
from stowage.monitoring import Monitor, read_checkpoint_state
from stowage.plans.streams import capture_writer, histogram_writer
from stowage.plans.traces import PAGE_SPLIT, PAGE_WRITE, is_database_event
from stowage.scratch import materialize, new_scratch_path
from stowage.sources.parquet import STREAM_OPTIONS, stream_path
from stowage.sources.table import Table
from stowage.streaming import (
    TRIGGER_INTERVAL,
    TRIGGER_SECONDS,
    StreamSession,
    list_sessions,
)

# Session names: two sessions each count one event type per file, and one captures lock and batch events.
COUNTING_SESSIONS = {"Multiple_File_Load": PAGE_WRITE, "db_page_splits": PAGE_SPLIT}
CAPTURING_SESSION = "dbLockings"


def stream_session_monitor(
    spark: SparkSession,
    data_dir: str,
    home: str = "",
    replace: bool = False,
    live_seconds: float = 0,
    files_per_delivery: int = 0,
    state_partitions: int = 4,
) -> DataFrame:
    """Run the three event sessions concurrently, report their latency and validate their checkpointed counts.

    Sessions resume, reset and keep running as in `stowage.plans.streams`. Under ``home``, the ``deliveries`` table
    records each micro-batch's latency, and ``running`` records the list of sessions at each start.
    ``n_overdue`` counts micro-batches with latency over five seconds. ``state_matches`` is true if the checkpointed
    counts that a restart would load match the target table in every bucket; a capture-only session has no such state.
    """
    home = home or new_scratch_path(spark, "sessions")
    path = stream_path(spark, f"{data_dir}/trace_events.parquet")
    options = dict(STREAM_OPTIONS)
    if files_per_delivery:
        options |= {
            "maxBytesPerTrigger": None,
            "maxFilesPerTrigger": files_per_delivery,
        }
    options = {name: value for name, value in options.items() if value}
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
    session_dirs = {}
    queries = []

    with Monitor(spark, f"{home}/deliveries") as monitor:
        for name in (*COUNTING_SESSIONS, CAPTURING_SESSION):
            session = StreamSession(
                spark, name, home, {"input": path}, replace=replace, settings=settings
            )
            events_df = (
                session.spark.readStream.schema(SCHEMAS["trace_events"])
                .options(**options)
                .parquet(path)
            )
            if name in COUNTING_SESSIONS:
                filtered_df = events_df.filter(
                    is_database_event(LOAD_DATABASE, COUNTING_SESSIONS[name])
                )
                writer = histogram_writer(session, filtered_df, ["file_id"])
            else:
                writer = capture_writer(session, events_df, LOCK_DATABASE)
            session_dirs[name] = session.folder
            queries.append(
                monitor.start(
                    session,
                    writer,
                    TRIGGER_INTERVAL if live_seconds else "100 milliseconds",
                )
            )
        list_sessions(spark).write.mode("append").parquet(f"{home}/running")

        deadline = time.monotonic() + live_seconds
        while (remaining := deadline - time.monotonic()) > 0 and all(
            query.isActive for query in queries
        ):
            time.sleep(min(remaining, TRIGGER_SECONDS))
            monitor.flush()
        for query in queries:
            query.processAllAvailable()

    delay_ms = F.col("delay_ms")
    latency_df = (
        monitor.deliveries()
        .groupBy(F.col("session_name").alias("query_name"))
        .agg(
            F.count("*"), F.max(delay_ms), F.count_if(delay_ms > 1000 * TRIGGER_SECONDS)
        )
        .toDF("query_name", "n_deliveries", "max_delay_ms", "n_overdue")
    )
    reports = {
        name: compare_saved_counts(spark, session_dirs[name])
        for name in COUNTING_SESSIONS
    }
    captured_df = Table(spark, f"{session_dirs[CAPTURING_SESSION]}/events").read()
    reports[CAPTURING_SESSION] = captured_df.agg(F.count("*").alias("n_events"))
    report_dfs = (
        df.select(F.lit(name).alias("session_name"), "*")
        for name, df in reports.items()
    )
    sessions_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    health_df = sessions_df.join(
        latency_df, F.lower("session_name") == F.col("query_name"), "left"
    ).drop("query_name")
    # Materialize now, since a later run may delete the state this report reads.
    return materialize(health_df.fillna(0, latency_df.columns[1:]))


def compare_saved_counts(spark: SparkSession, session_dir: str) -> DataFrame:
    """Return one row with a counting session's target total, checkpointed totals, and whether all buckets match."""
    target_df = Table(spark, f"{session_dir}/counts").read()
    bucket = F.struct(*target_df.columns[:-1]).alias("bucket")
    state_df = read_checkpoint_state(spark, session_dir)
    checkpoint_df = (target_df.limit(0) if state_df is None else state_df).toDF(
        *target_df.columns[:-1], "n_saved"
    )
    return (
        target_df.select(bucket, "n_events")
        .join(checkpoint_df.select(bucket, "n_saved"), "bucket", "full")
        .agg(
            F.zeroifnull(F.sum("n_events")).alias("n_events"),
            F.count("n_saved").alias("saved_buckets"),
            F.zeroifnull(F.sum("n_saved")).alias("saved_events"),
            (F.count_if(~F.equal_null("n_events", "n_saved")) == 0).alias(
                "state_matches"
            ),
        )
    )
