"""Streaming results match batch results regardless of input batching, restarts or failed micro-batches."""

import math
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stowage import Table
from stowage.model import SCHEMAS
from stowage.monitoring import Monitor
from stowage.plans import health, health_sql, streams, streams_sql
from stowage.sources.parquet import STREAM_OPTIONS
from stowage.streaming import (
    ROCKSDB_STATE_SETTINGS,
    StreamSession,
    list_sessions,
    get_active_query,
    get_session_dir,
    stop_session,
)
from tests.datasets import make_edge_case_tables, write_table
from tests.support import assert_matches_sql, collect_sorted_rows

INPUTS = {
    "stream_write_histogram": "trace_events",
    "stream_capture": "trace_events",
    "stream_hourly_histogram": "trace_events",
    "stream_open_locks": "trace_events",
    "stream_batch_durations": "trace_events",
    "stream_transaction_status": "log_records",
    "stream_apply_updates": "payload_updates",
    "stream_offload_ingest": "customer_intake",
    "stream_assemble_chunks": "logo_chunks",
}


class IncrementalSource:
    """A file source that writes an edge-case table in batches, each file with an older mtime than the previous one."""

    def __init__(self, folder: Path, name: str, in_time_order: bool = False):
        self._folder, self._name = folder, name
        self.data_dir = str(folder)
        self.home = str(folder / "sessions")
        tables = make_edge_case_tables()
        for static_table in ("stored_customers", "blob_data"):
            write_table(
                folder / f"{static_table}.parquet", static_table, tables[static_table]
            )
        (folder / f"{name}.parquet").mkdir()
        rows = tables[name]
        rows = (
            sorted(rows, key=lambda row: row[1])
            if in_time_order
            else random.Random(3).sample(rows, len(rows))
        )
        self.portions = [
            rows[len(rows) * n // 3 : len(rows) * (n + 1) // 3] for n in range(3)
        ]

    def deliver(self) -> int:
        batch = self.portions.pop(0)
        staging_path = self._folder / "draft"
        write_table(staging_path, self._name, batch)
        mtime = datetime(2020 + len(self.portions), 1, 1).timestamp()
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(
            self._folder / f"{self._name}.parquet" / f"{len(self.portions)}.parquet"
        )
        return len(batch)


@pytest.fixture
def live(spark):
    """Yield a function that starts a long-running job and returns its query once all available input is processed."""
    session_names = []

    def start(job, name: str, *args, **kwargs):
        session_names.append(name)
        future = pool.submit(job, spark, *args, live_seconds=math.inf, **kwargs)
        while not (query := get_active_query(spark, name)):
            assert not future.done(), future.result()
            time.sleep(0.05)
        query.processAllAvailable()
        return query

    with ThreadPoolExecutor(1) as pool:
        yield start
        for name in session_names:
            stop_session(spark, name)


@pytest.mark.parametrize("name", INPUTS)
def test_job_resumes_incrementally_and_recovers_from_crash(
    spark, awkward_dir, tmp_path, monkeypatch, like_a_cluster, name
):
    """The second run fails after its first commit, and the third compacts small files."""
    monkeypatch.setattr(streams, "DELIVERIES_PER_MERGE", 2)
    source = IncrementalSource(tmp_path, INPUTS[name])
    job = getattr(streams, name)
    original_commit = Table._commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("made-up crash")

    source.deliver()
    job(spark, source.data_dir, home=source.home)
    source.deliver()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Table, "_commit", commit_then_fail)
        job(spark, source.data_dir, home=source.home)
    source.deliver()
    job(spark, source.data_dir, home=source.home)
    assert_matches_sql(
        job(spark, source.data_dir, home=source.home),
        awkward_dir,
        getattr(streams_sql, name.upper()),
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_watermark_drops_no_events_from_time_ordered_source(
    spark, awkward_dir, tmp_path
):
    source = IncrementalSource(tmp_path, "trace_events", in_time_order=True)
    while source.portions:
        source.deliver()
        counts = streams.stream_hourly_histogram(
            spark, source.data_dir, home=source.home, max_lateness="1 hour"
        )
    assert_matches_sql(counts, awkward_dir, streams_sql.STREAM_HOURLY_HISTOGRAM)


@pytest.mark.parametrize("is_running", [False, True], ids=["stopped", "running"])
@pytest.mark.parametrize(
    ("job", "name"),
    [
        (streams.stream_write_histogram, "page_writes"),
        (streams.stream_split_histogram, "page_splits"),
        (streams.stream_capture, "locks_and_batches"),
    ],
)
def test_changed_definition_replaces_session_with_same_name(
    spark, awkward_dir, tmp_path, live, job, name, is_running
):
    if is_running:
        live(job, name, awkward_dir, database="Büro", home=str(tmp_path))
    else:
        assert job(spark, awkward_dir, database="Büro", home=str(tmp_path)).count() > 0
    result = job(spark, awkward_dir, home=str(tmp_path))
    assert_matches_sql(result, awkward_dir, getattr(streams_sql, job.__name__.upper()))
    assert get_active_query(spark, name) is None


def test_unchanged_definition_resumes_unless_replace_is_set(
    spark, awkward_dir, tmp_path
):
    session_dirs = []
    for options in ({}, {"database": "erp_DEMO"}, {"replace": True}):
        counts = streams.stream_write_histogram(
            spark, awkward_dir, home=str(tmp_path), **options
        )
        assert_matches_sql(counts, awkward_dir, streams_sql.STREAM_WRITE_HISTOGRAM)
        session_dirs.append(get_session_dir(spark, "page_writes", str(tmp_path)))
    assert session_dirs[0] == session_dirs[1] != session_dirs[2]


def test_live_job_triggers_every_five_seconds_and_sink_stays_readable(
    spark, awkward_dir, tmp_path, live
):
    source = IncrementalSource(tmp_path, "log_records")
    source.deliver()
    query = live(
        streams.stream_transaction_status,
        "transaction_status",
        source.data_dir,
        home=source.home,
    )
    assert query._jsq.streamingQuery().trigger().intervalMs() == 5000
    table = Table(
        spark,
        f"{get_session_dir(spark, 'transaction_status', source.home)}/transactions",
    )
    assert table.read().count() > 0
    source.deliver()
    source.deliver()
    query.processAllAvailable()
    assert query.isActive
    assert_matches_sql(table.read(), awkward_dir, streams_sql.STREAM_TRANSACTION_STATUS)


def test_start_resumes_and_replace_resets_with_one_active_query_per_name(
    spark, tmp_path
):
    source = IncrementalSource(tmp_path, "trace_events")
    reader = spark.readStream.schema(SCHEMAS["trace_events"]).options(**STREAM_OPTIONS)
    events = reader.parquet(f"{source.data_dir}/trace_events.parquet")

    def run_and_collect_counts(session):
        session.run(streams.histogram_writer(session, events, by=[]))
        return collect_sorted_rows(Table(spark, f"{session.folder}/counts").read())

    try:
        first_count = source.deliver()
        session = StreamSession(spark, "counter", source.home, {})
        old_query = session.start(
            streams.histogram_writer(session, events, by=[]), every="100 milliseconds"
        )
        old_query.processAllAvailable()
        assert collect_sorted_rows(Table(spark, f"{session.folder}/counts").read()) == [
            (first_count,)
        ]

        session = StreamSession(spark, "Counter", source.home, {})
        resumed_query = session.start(streams.histogram_writer(session, events, by=[]))
        assert not old_query.isActive and [
            query.id for query in spark.streams.active
        ] == [resumed_query.id] == [old_query.id]

        session = StreamSession(spark, "counter", source.home, {}, replace=True)
        session.skip_backlog(
            events, lambda df: streams.histogram_writer(session, df, by=[])
        )
        assert spark.streams.active == []
        second_count = source.deliver()
        assert run_and_collect_counts(session) == [(second_count,)]

        session = StreamSession(spark, "counter", source.home, {}, replace=True)
        assert run_and_collect_counts(session) == [(first_count + second_count,)]
    finally:
        stop_session(spark, "counter")


def test_monitor_records_every_micro_batch_across_restarts_and_detects_sink_mismatch(
    spark, awkward_dir, tmp_path
):
    source = IncrementalSource(tmp_path, "trace_events")
    names = ["db_page_splits", "dblockings", "multiple_file_load"]
    idle_report = health.stream_session_monitor(
        spark, source.data_dir, home=source.home
    )
    assert collect_sorted_rows(idle_report)[0] == (
        "Multiple_File_Load",
        0,
        0,
        0,
        True,
        0,
        0,
        0,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{source.home}/running").select("session_name")
    ) == [(name,) for name in names]

    for n_batches in (2, 1):
        for _ in range(n_batches):
            source.deliver()
        report = health.stream_session_monitor(
            spark, source.data_dir, home=source.home, files_per_delivery=1
        )
    assert_matches_sql(
        report.select(report.columns[:5]), awkward_dir, health_sql.SESSION_COUNTS
    )
    batch_metrics = Table(spark, f"{source.home}/deliveries").read()
    assert collect_sorted_rows(batch_metrics.select("session_name", "delivery")) == [
        (name, n) for name in names for n in range(3)
    ]
    for row in report.collect():
        delays = [
            batch.delay_ms
            for batch in batch_metrics.collect()
            if batch.session_name == row.session_name.lower()
        ]
        assert min(delays) > 0 and row[5:] == (
            3,
            max(delays),
            sum(delay > 5000 for delay in delays),
        )
    assert list_sessions(spark).isEmpty()

    # Simulate corruption: shift the counts to other buckets without changing the total.
    session_dir = get_session_dir(spark, "db_page_splits", source.home)
    counts = Table(spark, f"{session_dir}/counts")
    counts.overwrite(counts.read().selectExpr("file_id + 1 AS file_id", "n_events"))
    comparison = health.compare_saved_counts(spark, session_dir).first()
    assert (
        comparison.n_events == comparison.saved_events and not comparison.state_matches
    )


def test_monitor_includes_sink_write_in_latency_and_propagates_failures(
    spark, tmp_path
):
    source = IncrementalSource(tmp_path, "trace_events")
    source.deliver()
    session = StreamSession(spark, "slow", source.home, {})
    events = spark.readStream.schema(SCHEMAS["trace_events"]).parquet(
        f"{source.data_dir}/trace_events.parquet"
    )
    with Monitor(spark, f"{source.home}/deliveries") as monitor:
        monitor.start(
            session, events.writeStream.foreachBatch(lambda *_: time.sleep(1.5))
        ).processAllAvailable()
    [batch] = monitor.deliveries().collect()
    assert batch.delay_ms >= 1500

    failing_session = StreamSession(spark, "failing", source.home, {})
    with pytest.raises(StreamingQueryException, match="division"), Monitor(
        spark, f"{source.home}/deliveries"
    ) as monitor:
        query = monitor.start(
            failing_session, events.writeStream.foreachBatch(lambda *_: 1 / 0)
        )
        while query.isActive:
            time.sleep(0.05)
