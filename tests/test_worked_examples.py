"""Tests with hand-computed expected results for 1000 synthetic customer rows of 145 bytes each."""

from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stowage.plans import chunks, loads, logs, runs, streams, streams_sql, trials
from stowage.plans.chunks_sql import ASSEMBLE_CHUNKS
from tests.datasets import write_tables
from tests.support import assert_matches_sql, collect_sorted_rows

SMALL, LARGE, TEXT = 4582, 475_993, 5714


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    customers = [
        (key, "HARDWARE  ", 1, "n" * 20, "a" * 30, "p", Decimal(0), "c" * 50)
        for key in range(1, 1001)
    ]
    lookup_rows = [(1, b"s" * SMALL, "t" * TEXT), (2, b"L" * LARGE, None)]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        {"source_customers": customers, "blob_data": lookup_rows},
    )


def read_saved_report(result_df, name: str):
    """Read the named report from the ``reports`` directory of the table backing ``result_df``."""
    table_path = next(
        file for file in result_df.inputFiles() if "/base/" in file
    ).split("/base/")[0]
    return result_df.sparkSession.read.parquet(f"{table_path}/reports/{name}")


def test_default_placement_inlines_small_logo_and_offloads_large_logo(spark, data_dir):
    assert collect_sorted_rows(loads.default_placement_load(spark, data_dir)) == [
        (1, "IN_ROW", 1000, 4_727_000, 0, 4_582_000, 145_000),
        (2, "LOB", 1000, 169_000, 475_993_000, 475_993_000, 145_000),
    ]


def test_separate_location_is_empty_when_logos_fit_inline(spark, data_dir):
    side_store_df = loads.separate_location_load(spark, data_dir).filter(
        "location = 'side'"
    )
    assert collect_sorted_rows(side_store_df) == [
        (1, "side", 0, 0),
        (2, "side", 1000, 475_993_000),
    ]


def test_forced_offload_moves_small_logo_and_covering_copy_duplicates_it(
    spark, data_dir
):
    assert collect_sorted_rows(loads.covering_copy_load(spark, data_dir)) == [
        (1, "base", 1000, 169_000),
        (1, "side", 1000, 4_582_000),
        (2, "base", 1000, 36_000),
        (2, "side", 1000, 4_582_000),
    ]


def test_long_comment_stays_inline(spark, data_dir):
    updated_df = trials.comment_update_in_row(spark, data_dir)
    resized_df = updated_df.filter("old_bytes != new_bytes").drop(
        "c_name", "comment_sha256"
    )
    assert collect_sorted_rows(resized_df) == [(1, 95, 5809, "IN_ROW")]
    assert collect_sorted_rows(read_saved_report(updated_df, "changes")) == [
        (1, "c_comment", "UpdateRecord", "SET", None, TEXT)
    ]


def test_max_length_comment_overflows_and_round_trips(spark, data_dir):
    updated_df = trials.comment_update_overflow(spark, data_dir)
    assert (
        read_saved_report(updated_df, "updated_customer").first().c_comment
        == "b" * 8000
    )
    footprint_df = read_saved_report(updated_df, "footprint")
    assert collect_sorted_rows(
        footprint_df.select("stage", "tier", "n_rows", "base_bytes", "moved_bytes")
    ) == [
        ("after", "IN_ROW", 999, 999 * 95, 0),
        ("after", "ROW_OVERFLOW", 1, 95 + 24, 8000),
        ("before", "IN_ROW", 1000, 95_000, 0),
    ]


@pytest.mark.parametrize(
    ("job", "growth"),
    [
        (trials.forced_offload_update, [(0, 500), (24, 500)]),
        (trials.placeholder_offload_update, [(0, 1000)]),
    ],
    ids=["from null", "from a placeholder"],
)
def test_placeholder_prevents_row_growth(spark, data_dir, job, growth):
    growth_df = job(spark, data_dir).selectExpr(
        "new_base_bytes - old_base_bytes AS growth"
    )
    assert collect_sorted_rows(growth_df.groupBy("growth").count()) == growth


def test_loader_saves_run_log(spark, data_dir):
    run_log_df = read_saved_report(loads.load_with_payload(spark, data_dir), "run_log")
    assert collect_sorted_rows(
        run_log_df.selectExpr("id", "num_of_rows", "rows_written", "diff_ms > 0")
    ) == [(1, 1000, 1000, True)]


def test_reports_incomplete_or_unmatched_uploads(spark, awkward_dir):
    expected_sql = f"""
        SELECT upload_id, c_custkey, complete, c_nationkey IS NOT NULL AS key_stored
        FROM ({ASSEMBLE_CHUNKS}) LEFT JOIN stored_customers USING (c_custkey) WHERE NOT (complete AND key_stored)"""
    report_df = read_saved_report(
        chunks.attach_uploaded_logos(spark, awkward_dir), "unusable_uploads"
    )
    assert_matches_sql(report_df, awkward_dir, expected_sql)


def test_log_listing_is_sorted_across_output_files(spark, awkward_dir, like_a_cluster):
    files = sorted(
        Path(urlparse(file).path)
        for file in logs.sort_mixed(spark, awkward_dir).inputFiles()
    )
    row_numbers = [
        row_number
        for file in files
        for row_number in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))


@pytest.mark.parametrize("job", [runs.load_run_report, logs.transaction_records])
def test_reports_are_sorted_by_row_number(spark, awkward_dir, like_a_cluster, job):
    row_numbers = [row.row_no for row in job(spark, awkward_dir).collect()]
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_streaming_job_rerun_in_same_directory_is_idempotent(
    spark, sample_dir, tmp_path
):
    streams.stream_apply_updates(spark, sample_dir, home=str(tmp_path))
    first_run_files = set(tmp_path.rglob("*.parquet"))
    rerun_df = streams.stream_apply_updates(spark, sample_dir, home=str(tmp_path))
    assert set(tmp_path.rglob("*.parquet")) == first_run_files
    assert_matches_sql(rerun_df, sample_dir, streams_sql.STREAM_APPLY_UPDATES)
