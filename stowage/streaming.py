"""Named streaming sessions that can be stopped, resumed and replaced."""

import math
import threading
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stowage.scratch import new_scratch_path, unique_name
from stowage.sources.location import Location
from stowage.sources.versions import SequentialJsonLog
from stowage.spec import identifier

TRIGGER_SECONDS = 5
TRIGGER_INTERVAL = f"{TRIGGER_SECONDS} seconds"

# Micro-batches between compactions. Each adds small files, and tables are single-writer, so the stream compacts them.
DELIVERIES_PER_MERGE = 32

# For state that grows with the input: store it on disk and checkpoint only the changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark lists queries per SparkSession, and a query with custom settings runs outside the caller's, so track them here.
_STARTED_QUERIES: dict[str, StreamingQuery] = {}
_START_LOCK = threading.Lock()


class StreamSession:
    """A named stream whose checkpoint, state and output are stored in ``folder``, under ``<home>/<name>``.

    Creating a session stops any active query with the same name (case-insensitive). If ``home`` contains a session
    with the same ``definition`` (the parameters that determine the output), this one resumes from its checkpoint.
    A different definition, ``replace`` or an empty ``home`` starts a new generation with no checkpoint
    or output.

    Build the stream from the ``spark`` attribute. Spark has no per-query configuration, so passing ``settings``
    creates a separate SparkSession and leaves the caller's unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        home: str,
        definition: Mapping[str, str],
        *,
        replace: bool = False,
        settings: Mapping[str, str] | None = None,
    ):
        self.name = identifier(name)
        stop_session(spark, self.name)

        root = Location(spark, home or new_scratch_path(spark, "sessions")) / self.name
        generation_log = SequentialJsonLog(root / "generations")
        generation = generation_log.newest()
        if (
            replace
            or not generation
            or generation_log.load(generation).get("definition") != definition
        ):
            generation += 1
            generation_log.add(
                generation,
                {"folder": unique_name("generation"), "definition": dict(definition)},
            )
        self.folder = (root / generation_log.load(generation)["folder"]).path

        self.spark = spark
        if settings:
            self.spark = spark.newSession()
            for key, value in (
                spark.conf.getAll | dict(settings)
            ).items() - self.spark.conf.getAll.items():
                self.spark.conf.set(key, value)

    def run(
        self,
        writer: DataStreamWriter,
        duration_seconds: float = 0,
        every: str = TRIGGER_INTERVAL,
    ) -> None:
        """Run the query for ``duration_seconds``, which may be infinite, or until `stop_session` is called.

        With a duration of 0, process all currently available data and stop.
        """
        self.stop_after(
            self.start(writer, every if duration_seconds else None),
            duration_seconds or math.inf,
        )

    @staticmethod
    def stop_after(query: StreamingQuery, timeout_seconds: float) -> None:
        """Wait until ``query`` terminates or the timeout expires, then stop it. Query failures propagate."""
        try:
            if timeout_seconds:
                query.awaitTermination(
                    timeout_seconds if timeout_seconds < math.inf else None
                )
        finally:
            query.stop()

    def skip_backlog(
        self,
        source_df: DataFrame,
        build_writer: Callable[[DataFrame], DataStreamWriter],
    ) -> None:
        """Mark the existing files of the stream ``source_df`` as processed without reading them."""
        self.run(build_writer(source_df.filter(F.col("_metadata.file_size") < 0)))

    def start(
        self, writer: DataStreamWriter, every: str | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query in the background with trigger interval ``every``, or an available-now trigger if None.

        The last micro-batch is replayed after a failure, so ``writer`` must be idempotent.
        """
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _START_LOCK:
            stop_session(self.spark, self.name)
            query = (
                writer.queryName(self.name)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .start()
            )
            _STARTED_QUERIES[self.name] = query
        return query


def get_active_query(spark: SparkSession, name: str) -> StreamingQuery | None:
    """Return the active query with the given name, or None."""
    return next(
        (
            query
            for query in _list_active_queries(spark)
            if (query.name or "").lower() == name.lower()
        ),
        None,
    )


def list_sessions(spark: SparkSession) -> DataFrame:
    """Return the ``session_name``, ``run_id`` and ``status`` of each active query, with a ``listed_at`` timestamp."""
    now = F.lit(datetime.now(UTC))
    rows = (
        F.struct(*map(F.lit, (query.name, query.runId, query.status["message"])), now)
        for query in _list_active_queries(spark)
    )
    row_type = (
        "struct<session_name string, run_id string, status string, listed_at timestamp>"
    )
    return spark.tvf.inline(F.array(*rows).cast(f"array<{row_type}>"))


def _list_active_queries(spark: SparkSession) -> list[StreamingQuery]:
    queries = (*_STARTED_QUERIES.values(), *spark.streams.active)
    return list({query.runId: query for query in queries if query.isActive}.values())


def stop_session(spark: SparkSession, name: str) -> None:
    """Stop the named session if it is running, preserving its checkpoint and output."""
    while query := get_active_query(spark, name):
        query.stop()


def get_session_dir(spark: SparkSession, name: str, home: str) -> str:
    """Return the directory of a session's current generation. Its tables are readable while the session runs."""
    root = Location(spark, home) / identifier(name)
    generation_log = SequentialJsonLog(root / "generations")
    if not generation_log.newest():
        raise FileNotFoundError(f"there is no session at {root.path}")
    return (root / generation_log.load(generation_log.newest())["folder"]).path
