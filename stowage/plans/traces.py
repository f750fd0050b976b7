"""Batch jobs that analyze a server's trace events: locks, SQL batches, page splits and read costs.

Events are ordered by ``ts``, then ``event_id``. Rows with the same ``event_id`` are duplicates.
The filter predicates in this module work on both batch and streaming DataFrames.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import micros_between
from stowage.model import LOAD_DATABASE, LOCK_DATABASE, SCHEMAS
from stowage.operators.joins import lookup_join
from stowage.operators.ordering import climb, look_back
from stowage.scratch import new_scratch_path

# Trace event names.
PAGE_WRITE = "physical_page_write"
PAGE_SPLIT = "page_split"
LOCK_ACQUIRED = "lock_acquired"
LOCK_RELEASED = "lock_released"
BATCH_STARTING = "sql_batch_starting"
BATCH_COMPLETED = "sql_batch_completed"

# A page lock is identified by its session and page.
LOCK_KEY_COLUMNS = ("session_id", "file_id", "page_id")

# Read counts reported by a completed batch: row pages and large object (LOB) pages.
READ_COUNT_COLUMNS = ("logical_reads", "lob_reads")

# Relative singular value cutoff below which nearly collinear features are treated as redundant.
COLLINEARITY_THRESHOLD = 1e-13


def is_database_event(database: str, *event_names: str) -> Column:
    """Match events of the given types in ``database``, comparing the database name case-insensitively."""
    return F.col("event_name").isin(*event_names) & (
        F.lower("database_name") == database.lower()
    )


def is_page_lock_event(database: str, *event_names: str) -> Column:
    """Match page lock acquisitions and releases, or only the types in ``event_names`` if given."""
    return is_database_event(
        database, *event_names or (LOCK_ACQUIRED, LOCK_RELEASED)
    ) & (F.col("resource_type") == "PAGE")


def is_user_batch_event(database: str) -> Column:
    """Match batch start and completion events from user sessions. A null ``is_system`` does not match."""
    return is_database_event(database, BATCH_STARTING, BATCH_COMPLETED) & ~F.col(
        "is_system"
    )


def lock_hold_times(
    spark: SparkSession, data_dir: str, database: str = LOCK_DATABASE
) -> DataFrame:
    """Return each page lock acquisition, with its release and hold time if the lock's next event is a release."""
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    locks = (
        events.filter(is_page_lock_event(database))
        .dropna(subset=list(LOCK_KEY_COLUMNS))
        .select(
            *LOCK_KEY_COLUMNS,
            "ts",
            "event_id",
            "lock_mode",
            (F.col("event_name") == LOCK_ACQUIRED).alias("acquired"),
        )
    )
    event = F.struct("event_id", "ts", "acquired")
    release = F.when(~F.col("next.acquired"), F.col("next"))
    # Duplicates are adjacent in this sort order, so deduplication needs no extra shuffle.
    is_duplicate = F.col("next.event_id").eqNullSafe(F.col("event_id"))
    return (
        look_back(
            locks,
            LOCK_KEY_COLUMNS,
            [F.desc("ts"), F.desc("event_id")],
            latest={"next": event},
        )
        .filter(F.col("acquired") & ~is_duplicate)
        .select(
            "event_id",
            *LOCK_KEY_COLUMNS,
            "lock_mode",
            release.event_id.alias("release_id"),
            micros_between(F.col("ts"), release.ts).alias("held_us"),
        )
    )


def batch_page_access(
    spark: SparkSession, data_dir: str, database: str = LOCK_DATABASE
) -> DataFrame:
    """Count the pages and files locked by each user batch, and report whether the batch completed.

    A batch spans from its start event to the next start or completion in the same session.
    """
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    is_start = F.col("event_name") == BATCH_STARTING
    is_lock = F.col("event_name") == LOCK_ACQUIRED
    session_events = (
        events.filter(
            is_user_batch_event(database) | is_page_lock_event(database, LOCK_ACQUIRED)
        )
        .filter(F.isnotnull("session_id"))
        .withColumns(
            {name: F.when(is_lock, F.col(name)) for name in ("file_id", "page_id")}
        )
        .select(*LOCK_KEY_COLUMNS, "ts", "event_id", "event_name")
        .distinct()
    )
    marker = F.when(~is_lock, F.struct("event_id", is_start.alias("is_start")))
    batch_id = F.when(is_start, F.col("event_id")).otherwise(F.col("marker.event_id"))
    return (
        look_back(
            session_events,
            ["session_id"],
            ["ts", "event_id"],
            latest={"marker": marker},
        )
        .filter(is_start | F.col("marker.is_start"))
        .groupBy(batch_id.alias("event_id"), "session_id")
        .agg(
            F.count_if(is_lock).alias("n_locks"),
            F.count_distinct("file_id", "page_id").alias("n_pages"),
            F.count_distinct("file_id").alias("n_files"),
            F.bool_or(F.col("event_name") == BATCH_COMPLETED).alias("completed"),
        )
    )


def split_lineage(
    spark: SparkSession, data_dir: str, database: str = LOAD_DATABASE
) -> DataFrame:
    """Trace each page created by a split back to the root page of its split chain.

    A page's creation event is the earliest split that produces it. Lineage only follows parents
    created before their child, so a reused page ID cannot introduce a cycle.
    """
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    path = new_scratch_path(spark, "births")
    (
        events.filter(is_database_event(database, PAGE_SPLIT))
        .dropna(subset=["file_id", "page_id", "new_page_id"])
        .groupBy("file_id", "new_page_id")
        .agg(F.min(F.struct("ts", "event_id", "page_id")).alias("birth"))
        .write.parquet(path)
    )
    creation_events = spark.read.parquet(path)

    pages = creation_events.select(
        "*", "birth.page_id", F.col("birth.event_id").alias("node")
    )
    node_roots = climb(
        lookup_join(
            pages,
            creation_events.toDF("file_id", "page_id", "parent_birth"),
            ["file_id", "page_id"],
        )
        .filter(F.col("parent_birth") < F.col("birth"))
        .select("node", F.col("parent_birth.event_id").alias("parent"))
    )
    origins = creation_events.select("birth.event_id", "birth.page_id").toDF(
        "first_birth", "origin_page_id"
    )
    lineage = pages.join(node_roots, "node", "left").withColumn(
        "first_birth", F.coalesce("root", "node")
    )
    return lookup_join(lineage, origins, ["first_birth"]).select(
        "file_id",
        "new_page_id",
        F.col("page_id").alias("parent_page_id"),
        "origin_page_id",
        (F.zeroifnull("depth") + 1).cast("int").alias("generation"),
    )


def read_io_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page reads and CPU time per database for batches with and without LOB reads."""
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    return (
        events.filter(F.col("event_name") == BATCH_COMPLETED)
        .dropna(subset=list(READ_COUNT_COLUMNS))
        .select(
            "event_id",
            F.lower("database_name").alias("database_name"),
            *READ_COUNT_COLUMNS,
            "cpu_us",
        )
        .distinct()
        .groupBy("database_name", (F.col("lob_reads") > 0).alias("reads_large_values"))
        .agg(
            F.count("*").alias("n_batches"),
            *(F.sum(name).alias(name) for name in READ_COUNT_COLUMNS),
            F.avg(F.col("logical_reads") + F.col("lob_reads")).alias("reads_per_batch"),
            F.avg("cpu_us").alias("cpu_us_per_batch"),
        )
    )


def read_cost_model(
    spark: SparkSession, data_dir: str, train_until: str = "2025-03-05"
) -> DataFrame:
    """Regress CPU time on row-page and LOB reads before ``train_until``, and predict it for the remaining batches."""
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    batches = (
        events.filter(F.col("event_name") == BATCH_COMPLETED)
        .dropna(subset=list(READ_COUNT_COLUMNS))
        .select("event_id", "ts", *READ_COUNT_COLUMNS, "cpu_us")
        .distinct()
    )
    is_training = F.col("ts") < F.lit(train_until).cast("timestamp_ntz")
    prediction = fit_linear(batches.filter(is_training), READ_COUNT_COLUMNS, "cpu_us")
    return (
        batches.filter(~is_training).drop("ts").withColumn("predicted_us", prediction)
    )


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a least-squares regression of ``label`` on ``features`` and return the prediction expression.

    The prediction is null if there are no complete rows. Moments are computed in a single aggregation.
    Constant or collinear features do not fail the fit: the minimum-norm solution is used.
    """
    columns = [*features, label]
    moments = (
        df.dropna(subset=columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*(F.avg(name) for name in columns)).alias("means"),
            F.array(*(F.covar_pop(a, b) for a in features for b in columns)).alias(
                "covariances"
            ),
        )
        .first()
    )
    if not moments.n_rows:
        return F.lit(None).cast("double")
    means = np.array(moments.means)
    covariances = np.array(moments.covariances).reshape(len(features), len(columns))
    stddevs = np.sqrt(np.diag(covariances))
    scale = np.where(stddevs > 0, stddevs, 1.0)
    correlations = covariances[:, :-1] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(
            correlations, covariances[:, -1] / scale, rcond=COLLINEARITY_THRESHOLD
        )[0]
        / scale
    )
    intercept = F.lit(float(means[-1] - weights @ means[:-1]))
    return sum(
        (
            F.col(name) * weight
            for name, weight in zip(features, weights.tolist(), strict=True)
        ),
        intercept,
    )


def approx_distinct_pages(
    spark: SparkSession, data_dir: str, log2_buckets: int = 15
) -> DataFrame:
    """Estimate the number of distinct pages per database and event type using HyperLogLog.

    The standard error is about 1.04 / sqrt(number of buckets), or 0.6% by default.
    Per-task sketches are merged in two stages to avoid merging them all in a single task.
    """
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    return (
        events.dropna(subset=["database_name", "file_id", "page_id"])
        .withColumn(
            "merge_group",
            F.spark_partition_id()
            % int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        .groupBy(
            "merge_group", F.lower("database_name").alias("database_name"), "event_name"
        )
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg(F.xxhash64("file_id", "page_id"), log2_buckets).alias(
                "sketch"
            ),
        )
        .groupBy("database_name", "event_name")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_pages"),
        )
    )


def approx_hot_pages(
    spark: SparkSession,
    data_dir: str,
    database: str = LOCK_DATABASE,
    min_share: float = 0.002,
) -> DataFrame:
    """Find pages that account for at least ``min_share`` of a database's page locks, using a frequent-items sketch.

    The count error is less than ``min_share / 4`` of all locks, so every page at or above ``min_share``
    is reported, and none below half of it. Sketches are merged in two stages.
    """
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(16 / min_share))
    page_key = F.concat_ws(":", "file_id", "page_id")
    sketch = F.col("sketch")
    return (
        events.filter(is_page_lock_event(database, LOCK_ACQUIRED))
        .dropna(subset=["file_id", "page_id"])
        .withColumn(
            "merge_group",
            F.spark_partition_id()
            % int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n_locks"),
            F.call_function(
                "approx_top_k_accumulate", page_key, max_items_tracked
            ).alias("sketch"),
        )
        # Group by a constant so that empty input yields no rows, rather than a row with no sketch to read.
        .groupBy(F.lit(True))
        .agg(
            F.sum("n_locks").alias("total_locks"),
            F.call_function("approx_top_k_combine", sketch, max_items_tracked).alias(
                "sketch"
            ),
        )
        .select(
            F.inline(F.call_function("approx_top_k_estimate", sketch, top_k)),
            "total_locks",
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("total_locks"))
        .select(
            F.substring_index("item", ":", 1).cast("int").alias("file_id"),
            F.substring_index("item", ":", -1).cast("bigint").alias("page_id"),
            F.col("count").alias("approx_locks"),
            "total_locks",
        )
    )
