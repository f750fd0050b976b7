"""Tests for the query plan properties that let jobs scale to large, skewed input."""

from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stowage import Field, Table, TableSpec, scratch
from stowage.functions import byte_length
from stowage.model import KEY, LOGO, SCHEMAS, CUSTOMERS_WITH_UPDATE_IDS
from stowage.operators import joins
from stowage.plans import intake, reads, space, streams, traces
from stowage.plans.chunks import UploadTracker
from stowage.plans.updates import apply_backlog
from stowage.spec import INLINE, OFFLOAD_LARGE_ONLY
from tests.support import (
    counting_rows,
    create_df,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

PICTURES_SPEC = TableSpec(
    (Field("id", "bigint"), Field("picture", "binary")),
    key=("id",),
    placement=OFFLOAD_LARGE_ONLY,
)
MANY_PARTITIONS = {"spark.sql.shuffle.partitions": "64"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, like_a_cluster, how
):
    key_expr = "CASE id % 10 WHEN 0 THEN id % 5000 WHEN 1 THEN NULL WHEN 2 THEN NULL ELSE -id % 2 END AS key"
    facts_df = spark.range(20_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 5000, 4).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, MANY_PARTITIONS):
        joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", how)
        )
        assert (
            "SortMergeJoin" in get_physical_plan(joined_df)
            and largest_partition_share(joined_df) < 0.2
        )


@pytest.mark.parametrize(
    ("n_rows", "strategy"), [(10, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcast_decision_uses_uncompressed_size(spark, tmp_path, n_rows, strategy):
    lookup_df = spark.range(n_rows).selectExpr(
        "id", "struct(repeat('x', 500000) AS text) AS nested"
    )
    lookup_df.write.parquet(f"{tmp_path}/side")
    lookup_df = joins.broadcast_if_small(spark.read.parquet(f"{tmp_path}/side"))
    assert strategy in get_physical_plan(spark.range(10**9).join(lookup_df, "id"))


@pytest.mark.parametrize(
    "summaries", [{}, {"picture": byte_length}], ids=["whole", "summarized"]
)
def test_shared_and_null_values_do_not_skew_reads(
    spark, tmp_path, like_a_cluster, summaries
):
    picture_expr = "binary(CASE id % 5 WHEN 0 THEN string(id) WHEN 1 THEN 'stock' WHEN 2 THEN 'stock' END) AS picture"
    df = spark.range(20_000).selectExpr("id", picture_expr)
    snapshot = Table.create(spark, str(tmp_path), PICTURES_SPEC).append(
        df, check_key=False
    )
    with settings(spark, MANY_PARTITIONS):
        assert largest_partition_share(snapshot.read(summaries=summaries)) < 0.1


def test_rows_without_offloaded_values_are_not_shuffled(
    spark, tmp_path, like_a_cluster
):
    picture_expr = F.when(F.col("id") < 50, F.col("id").cast("string").cast("binary"))
    df = spark.range(20_000).withColumn("picture", picture_expr)
    snapshot = Table.create(spark, str(tmp_path), PICTURES_SPEC).append(
        df, check_key=False
    )
    with counting_rows(spark) as counts:
        actual = collect_sorted_rows(snapshot.read())
    assert actual == collect_sorted_rows(df) and 100 <= counts["shuffled"] < 500


def test_read_after_upserts_is_single_scan_with_filter_pushdown(spark, tmp_path):
    table = Table.create(
        spark,
        str(tmp_path),
        PICTURES_SPEC.with_fields(Field("mark", "int")).but(placement=INLINE),
    )
    writes = [
        (table.append, 0),
        (table.upsert, 3),
        (table.append, 10),
        (table.upsert, 12),
    ]
    for mark, (write, start) in enumerate(writes):
        write(spark.range(start, start + 5).withColumn("mark", F.lit(mark)))
    filtered_df = table.read(["id", "mark"]).filter(F.col("mark") < 3)
    plan = get_physical_plan(filtered_df)
    row_scans = [
        line for line in plan.splitlines() if "FileScan" in line and "mark:int" in line
    ]
    assert len(row_scans) == 1 and all("LessThan(mark,3)" in scan for scan in row_scans)
    assert "Join" not in plan and "Exchange" not in plan and plan.count("FileScan") == 1
    assert collect_sorted_rows(filtered_df) == [
        (0, 0),
        (1, 0),
        (2, 0),
        *((key, 1) for key in range(3, 8)),
        (10, 2),
        (11, 2),
    ]
    assert all(
        "EqualTo(id,4)" in line
        for line in get_physical_plan(table.snapshot().find(4)).splitlines()
        if "FileScan" in line
    )


def assert_shuffles_bounded(spark, process_batch) -> None:
    """Assert that the shuffled row count stays bounded over 20 equal-sized batches processed in time order."""
    shuffle_counts = []
    for batch_id in range(20):
        timestamp = F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(
            secs="id"
        )
        with counting_rows(spark) as counts:
            process_batch(
                spark.range(
                    200 * batch_id, 200 * (batch_id + 1), numPartitions=1
                ).withColumn("ts", timestamp)
            )
        shuffle_counts.append(counts["shuffled"])
    assert median(shuffle_counts[-7:]) <= 1.1 * median(shuffle_counts[1:4])


def test_marker_linking_shuffle_stays_bounded_as_history_grows(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), streams.MARKERS)

    def process_batch(batch_df):
        markers_df = batch_df.select("id", F.col("id") % 5, "ts", F.col("id") % 2 == 0)
        streams.upsert_linked_markers(
            table, markers_df.toDF("event_id", "session_id", "ts", "is_start")
        )

    assert_shuffles_bounded(spark, process_batch)
    assert (
        table.read().filter(F.col("next_id") == F.col("event_id") + 5).count() == 3995
    )


def test_apply_backlog_shuffle_stays_bounded_as_history_grows(spark, tmp_path):
    table = Table.create(
        spark, str(tmp_path), CUSTOMERS_WITH_UPDATE_IDS.but(placement=INLINE)
    )
    table.append(spark.range(3000).toDF(KEY))
    lookup_df = create_df(spark, SCHEMAS["blob_data"], [(1, b"logo", None)])

    def process_batch(batch_df):
        backlog_df = batch_df.select(
            "id", "ts", F.col("id") % 3000, F.lit(LOGO), F.lit(1)
        )
        apply_backlog(
            table,
            backlog_df.toDF(
                "update_id", "committed_at", KEY, "target_column", "blob_id"
            ),
            lookup_df,
            [LOGO],
        )

    assert_shuffles_bounded(spark, process_batch)
    assert collect_sorted_rows(table.read([f"{LOGO}_update_id"])) == [
        (update_id,) for update_id in range(1000, 4000)
    ]


def test_late_arriving_chunk_rescans_only_its_upload_files(spark, tmp_path):
    def create_batch(batch_id: int):
        upload_id = F.when(F.col("id") % 100 == 0, batch_id).otherwise(F.col("id"))
        columns = {
            "upload_id": upload_id,
            "chunk": F.lit(b"piece"),
            "filled": F.lit(True),
            "sent_at": F.col("id"),
        }
        columns |= {
            "piece_id": F.col("id"),
            KEY: F.lit(1),
            "chunk_no": F.lit(0),
            "chunk_count": F.lit(1),
        }
        return spark.range(
            100 * batch_id, 100 * (batch_id + 1), numPartitions=1
        ).withColumns(columns)

    chunks_table = Table.create(
        spark, str(tmp_path), TableSpec.like(create_batch(0), order=("upload_id",))
    )
    for batch_id in range(8):
        snapshot = chunks_table.append(create_batch(batch_id))
    headers_df, chunks_df = streams.read_upload_chunks(
        snapshot.read(), create_batch(7).select("upload_id")
    )
    with counting_rows(spark) as scan_counts:
        chunks_df.collect()
    assert headers_df.count() == 101 and scan_counts["read"] == 200

    tracker = UploadTracker(headers_df)
    assembled_df = tracker.assemble(tracker.status, snapshot.read())
    with counting_rows(spark) as assembly_counts:
        assert len(assembled_df.collect()) == 100
    assert assembly_counts["shuffled"] == 100


def test_size_quantiles_shuffle_on_both_column_and_size(spark, monkeypatch):
    captured_dfs, look_back = [], space.look_back
    monkeypatch.setattr(
        space,
        "look_back",
        lambda df, *args, **kwargs: captured_dfs.append(df)
        or look_back(df, *args, **kwargs),
    )
    text_df = spark.range(1, 1001).select(
        F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text")
    )
    assert collect_sorted_rows(
        space.compute_size_quantiles(text_df, ["text"], [50])
    ) == [("text", 50, 1000, 500)]
    [exchange] = [
        line
        for line in get_physical_plan(captured_dfs[0]).splitlines()
        if "Exchange" in line
    ]
    assert "column_name" in exchange and "size_bytes" in exchange


@pytest.mark.parametrize(
    "job",
    [intake.key_violations, intake.column_violations, intake.source_reconciliation],
)
def test_validation_jobs_prune_unused_logo_column(spark, sample_dir, job):
    assert "c_companylogo" not in get_physical_plan(job(spark, sample_dir))


def test_projection_without_logo_reads_only_base_files(spark, sample_dir):
    projected_df = reads.project_columns(spark, sample_dir)
    assert "c_companylogo:binary" not in get_physical_plan(projected_df) and all(
        "/base/" in file for file in projected_df.inputFiles()
    )


def test_key_range_filter_is_pushed_down(spark, sample_dir):
    assert "LessThanOrEqual(c_custkey," in get_physical_plan(
        reads.key_range_read(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [space.placement_policy_comparison, space.projection_cost, space.footprint]
)
def test_space_reports_scan_once_and_shuffle_only_partial_aggregates(
    spark, sample_dir, job
):
    plan = get_physical_plan(job(spark, sample_dir))
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1 and "partial_sum" in plan
    )


def test_footprint_function_scans_only_requested_copy_and_supports_lateral_join(
    spark, sample_dir
):
    all_copies_df = space.footprint_all_copies(spark, sample_dir).filter(
        "report_call = 'all'"
    )
    assert (
        get_physical_plan(spark.sql("SELECT * FROM customer_footprint(2)")).count(
            "FileScan"
        )
        == 1
    )
    lateral_df = spark.sql(
        "SELECT f.copy_id, tier, n_rows FROM VALUES (1), (2) ids(id), LATERAL customer_footprint(id) f"
    )
    assert collect_sorted_rows(lateral_df) == collect_sorted_rows(
        all_copies_df.select("copy_id", "tier", "n_rows")
    )


def test_lock_events_are_deduplicated_without_extra_shuffle(
    spark, tmp_path, like_a_cluster
):
    # Event 0 occurs 1000 times, which exceeds a single range partition's share of the rows.
    event_id = F.greatest(F.col("id") - 999, F.lit(0))
    columns = {
        "event_id": event_id,
        "ts": F.lit("2025-01-01").cast("timestamp_ntz")
        + F.make_dt_interval(secs=event_id),
        "event_name": F.when(event_id % 2 == 0, traces.LOCK_ACQUIRED).otherwise(
            traces.LOCK_RELEASED
        ),
        "database_name": F.lit("db"),
        "resource_type": F.lit("PAGE"),
        "session_id": F.lit(1).cast("bigint"),
        "file_id": F.lit(1),
        "page_id": F.lit(1).cast("bigint"),
    }
    spark.range(4999).withColumns(columns).write.parquet(
        f"{tmp_path}/trace_events.parquet"
    )
    with counting_rows(spark) as counts:
        hold_times = collect_sorted_rows(
            traces.lock_hold_times(spark, str(tmp_path), "db").select(
                "event_id", "release_id", "held_us"
            )
        )
    assert hold_times == [
        (event_id, event_id + 1, 1_000_000) for event_id in range(0, 4000, 2)
    ]
    assert counts["shuffled"] < 2.05 * 4999


def test_finds_hot_pages_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    page_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 ELSE id END AS page_id"
    columns = [
        "'Db' AS database_name",
        "'lock_acquired' AS event_name",
        "'PAGE' AS resource_type",
        "1 AS file_id",
        page_expr,
    ]
    spark.range(600_000).selectExpr(*columns).write.parquet(
        f"{tmp_path}/trace_events.parquet"
    )
    hot_pages = collect_sorted_rows(
        traces.approx_hot_pages(spark, str(tmp_path), "db", min_share=0.002)
    )
    assert [row[1] for row in hot_pages] == [-2, -1]
    assert [row[2] for row in hot_pages] == pytest.approx([2000, 200_000], abs=300)


def test_merged_sketches_estimate_distinct_pages_within_five_percent(spark, tmp_path):
    columns = [
        "'Db' AS database_name",
        "'read' AS event_name",
        "1 AS file_id",
        "id % 200000 AS page_id",
    ]
    spark.range(0, 600_000, numPartitions=20).selectExpr(*columns).write.parquet(
        f"{tmp_path}/trace_events.parquet"
    )
    [estimate] = collect_sorted_rows(traces.approx_distinct_pages(spark, str(tmp_path)))
    assert estimate == ("db", "read", 600_000, pytest.approx(200_000, rel=0.05))


def test_linear_fit_handles_constant_and_collinear_features(spark):
    df = spark.range(100).selectExpr(
        "id AS a", "2 * id AS twice", "5 AS constant", "7 + 3 * id AS label"
    )
    prediction = traces.fit_linear(df, ["a", "twice", "constant"], "label")
    assert df.agg(F.max(F.abs(prediction - F.col("label")))).first()[0] < 1e-9


def test_scratch_paths_are_under_checkpoint_dir(spark):
    checkpoint_dir = scratch.ensure_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert scratch.new_scratch_path(spark, "a").startswith(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
