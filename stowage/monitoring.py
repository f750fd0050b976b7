"""Monitor streaming sessions: micro-batch latency and the checkpoint state that a restart would resume from."""

from __future__ import annotations

import threading
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from stowage.sources.location import Location
from stowage.sources.table import Table
from stowage.spec import Field, TableSpec
from stowage.streaming import DELIVERIES_PER_MERGE, TRIGGER_INTERVAL, StreamSession

# ``delay_ms`` is the time from the start of a micro-batch (``taken_up_at``, UTC) until it is visible in the sink.
MICRO_BATCH_LOG = TableSpec(
    (
        Field("session_name", "string"),
        Field("query_id", "string"),
        Field("delivery", "bigint"),
        Field("taken_up_at", "timestamp_ntz"),
        Field("n_rows", "bigint"),
        Field("delay_ms", "bigint"),
    )
)

# How long to wait for Spark's final listener events after a query stops.
EVENT_TIMEOUT_SECONDS = 60


class Monitor(StreamingQueryListener):
    """Start streaming sessions and log each micro-batch to the table at ``path``.

    Exiting the ``with`` block stops the sessions and flushes the remaining records. Spark calls listeners on a
    thread shared by all streams, so records are buffered in memory until `flush`. A crash loses the buffered
    records, but no stream data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table.open_or_create(spark, path, MICRO_BATCH_LOG)
        self._queries: list[StreamingQuery] = []
        self._listening_to: set[SparkSession] = set()
        self._unsaved = deque()
        self._ended = set()
        self._ending = threading.Condition()

    def __enter__(self) -> Monitor:
        return self

    def __exit__(self, *exc_info) -> None:
        for query in self._queries:
            query.stop()
        with self._ending:
            run_ids = {query.runId for query in self._queries}
            self._ending.wait_for(lambda: run_ids <= self._ended, EVENT_TIMEOUT_SECONDS)
        for spark in self._listening_to:
            spark.streams.removeListener(self)
        self.flush()

    def start(
        self,
        session: StreamSession,
        writer: DataStreamWriter,
        every: str = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start a query with `StreamSession.start` and log each of its micro-batches."""
        if session.spark not in self._listening_to:
            session.spark.streams.addListener(self)
            self._listening_to.add(session.spark)
        self._queries.append(session.start(writer, every))
        return self._queries[-1]

    def flush(self) -> None:
        """Write the buffered records, then raise the exception of any failed query."""
        ids = {query.id for query in self._queries}
        records = [self._unsaved.popleft() for _ in range(len(self._unsaved))]
        if records := [
            dict(zip(MICRO_BATCH_LOG.names, record, strict=True))
            for record in records
            if record[1] in ids
        ]:
            log_df = self._table.spark.createDataFrame(
                pa.Table.from_pylist(records)
            ).coalesce(1)
            if len(self._table.append(log_df).version.parts) > DELIVERIES_PER_MERGE:
                self._table.merge_small_files()
        for query in self._queries:
            if error := query.exception():
                raise error

    def deliveries(self) -> DataFrame:
        """Return the logged micro-batches of the monitored sessions, including earlier runs that they resumed."""
        return self._table.read().filter(
            F.col("query_id").isin([query.id for query in self._queries])
        )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        durations_ms = event.progress.durationMs
        if "addBatch" in durations_ms:
            batch_info = (
                progress.name,
                str(progress.id),
                progress.batchId,
                progress.timestamp.removesuffix("Z"),
            )
            latency_ms = durations_ms["triggerExecution"] - durations_ms.get(
                "commitOffsets", 0
            )
            self._unsaved.append(
                (*batch_info, progress.numInputRows, max(latency_ms, 0))
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._ending:
            self._ended.add(str(event.runId))
            self._ending.notify_all()


def read_checkpoint_state(spark: SparkSession, session_dir: str) -> DataFrame | None:
    """Read the state keys and values that the session in ``session_dir`` would resume from.

    Return None if no micro-batch has been committed. Executors read the checkpoint's state store directly,
    which is safe while the session is running.
    """
    checkpoint = Location(spark, session_dir) / "checkpoint"
    committed_batch_ids = [
        int(name) for name in (checkpoint / "commits").names() if name.isdigit()
    ]
    if not committed_batch_ids:
        return None
    state_df = (
        spark.read.format("statestore")
        .option("batchId", max(committed_batch_ids))
        .load(checkpoint.path)
    )
    return state_df.select("key.*", "value.*")
