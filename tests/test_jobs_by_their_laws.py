"""Invariant and brute-force checks for jobs whose output depends on file boundaries, timing, sampling or sketches."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from stowage.plans import layout, loads, space, traces, upkeep
from stowage.plans.common_sql import DIGESTS, row_placement_sql
from stowage.plans.updates_sql import UPDATE_OFFLOADED_SQL
from tests.support import assert_matches_sql, run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "larger_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_clustered_write_stores_rows_in_key_order(spark, awkward_dir, like_a_cluster):
    written_df = layout.clustered_write(spark, awkward_dir)
    expected_sql = f"SELECT c_custkey, row_number() OVER (ORDER BY c_custkey) AS row_no, {DIGESTS} FROM stored_customers"
    assert_matches_sql(written_df.drop("file_no"), awkward_dir, expected_sql)
    file_numbers = [
        file_no
        for _, file_no in collect_sorted_rows(written_df.select("c_custkey", "file_no"))
    ]
    assert file_numbers == sorted(file_numbers) and set(file_numbers) == set(
        range(1, 9)
    )


def test_row_locator_numbers_slots_within_each_file(spark, awkward_dir, like_a_cluster):
    locations = collect_sorted_rows(layout.row_locator(spark, awkward_dir))
    assert [row[:2] for row in locations] == run_duckdb_query(
        awkward_dir, "SELECT c_custkey, c_name FROM source_customers"
    )[1]
    row_counts = Counter()
    for rank, (_, _, file_no, slot_no, address, row_no) in enumerate(
        locations, start=1
    ):
        assert (slot_no, address, row_no) == (
            row_counts[file_no],
            f"({file_no}:{slot_no})",
            rank,
        )
        row_counts[file_no] += 1
    assert list(row_counts) == list(range(1, 9))


def test_rows_per_file_reports_disjoint_ranges_covering_all_keys(
    spark, data_dir, like_a_cluster
):
    keys = [
        key
        for (key,) in run_duckdb_query(
            data_dir, "SELECT c_custkey FROM source_customers"
        )[1]
    ]
    for expected_no, (file_no, n_rows, min_key, max_key) in enumerate(
        collect_sorted_rows(layout.rows_per_file(spark, data_dir)), 1
    ):
        assert (file_no, min_key, max_key) == (expected_no, keys[0], keys[n_rows - 1])
        keys = keys[n_rows:]
    assert keys == []


def test_file_fill_compares_each_file_to_target_size(spark, awkward_dir):
    files = layout.file_fill(spark, awkward_dir, target_bytes=200_000).collect()
    assert {"base", "side/c_companylogo", "side/c_comment"} <= {
        file.dataset for file in files
    }
    assert {file.is_small for file in files} == {True, False}
    for file in files:
        assert file.free_bytes == max(200_000 - file.used_bytes, 0)
        assert file.is_small == (file.used_bytes < 50_000)


def test_storage_inventory_counts_all_rows_and_distinct_offloaded_logos(
    spark, awkward_dir, like_a_cluster
):
    inventory = layout.storage_inventory(spark, awkward_dir).collect()
    assert [row[:4] for row in inventory] == sorted(row[:4] for row in inventory)
    value_counts = Counter()
    for row in inventory:
        value_counts[row.dataset, row.column_name] += row.n_values
    counts_sql = "count(*), count(DISTINCT c_companylogo) FILTER (tier = 'LOB')"
    join_sql = f"stored_customers JOIN {row_placement_sql('stored_customers')} USING (c_custkey)"
    [(n_customers, n_offloaded_logos)] = run_duckdb_query(
        awkward_dir, f"SELECT {counts_sql} FROM {join_sql}"
    )[1]
    assert {n for (dataset, _), n in value_counts.items() if dataset == "base"} == {
        n_customers
    }
    assert value_counts["side/c_companylogo", "value"] == n_offloaded_logos


def test_layout_stored_sizes_reflect_logo_placement(spark, awkward_dir):
    sizes = {
        row.layout: row
        for row in layout.layout_stored_sizes(spark, awkward_dir).collect()
    }
    assert set(sizes) == {"inline", "offloaded", "chunked"}
    assert sizes["inline"].side_bytes == 0
    for out_of_row in (sizes["offloaded"], sizes["chunked"]):
        assert (
            out_of_row.base_bytes
            < sizes["inline"].base_bytes / 5
            < out_of_row.side_bytes
        )
    for row in sizes.values():
        assert 0 < row.narrow_read_bytes <= row.base_bytes
        assert row.full_read_bytes == row.base_bytes + row.side_bytes


@pytest.mark.parametrize(
    "job",
    [layout.clustered_write, layout.file_fill, layout.storage_inventory],
    ids=lambda job: job.__name__,
)
def test_empty_table_reports_no_files(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_layout_timings_cover_every_step_of_all_four_loads(spark, sample_dir):
    timings = loads.layout_timings(spark, sample_dir).collect()
    [(n_customers,)] = run_duckdb_query(
        sample_dir, "SELECT count(*) FROM source_customers"
    )[1]
    logo_bytes = dict(
        run_duckdb_query(
            sample_dir, "SELECT id, octet_length(blob_binary) FROM blob_data"
        )[1]
    )
    assert len({row[:3] for row in timings}) == len(timings) == 16
    for row in timings:
        assert row.seconds > 0 and row.n_rows == (
            1 if row.step == "point_read" else n_customers
        )
        total_logo_bytes = row.n_rows * logo_bytes[row.payload_id]
        assert row.logo_bytes == {"load": None, "scan_without_logo": 0}.get(
            row.step, total_logo_bytes
        )


def test_reference_audit_finds_orphaned_logos_that_compaction_removes(
    spark, awkward_dir
):
    audits = {
        row.stage: row for row in upkeep.reference_audit(spark, awkward_dir).collect()
    }
    logos = [
        (digest, length)
        for _, _, length, digest in run_duckdb_query(awkward_dir, UPDATE_OFFLOADED_SQL)[
            1
        ]
    ]
    for audit in audits.values():
        assert (audit.n_references, audit.n_dangling, audit.n_corrupt) == (
            len(logos),
            0,
            0,
        )
    assert audits["updated"].n_unused > 0 == audits["compacted"].n_unused
    assert audits["compacted"].value_bytes == sum(dict(logos).values())


def test_approx_size_quantiles_are_observed_lengths_within_rank_tolerance(
    spark, data_dir
):
    lengths = defaultdict(list)
    lengths_sql = """SELECT 'c_comment', strlen(c_comment) FROM stored_customers
              UNION ALL SELECT 'c_companylogo', octet_length(c_companylogo) FROM stored_customers"""
    for column, length in run_duckdb_query(data_dir, lengths_sql)[1]:
        if length is not None:
            lengths[column].append(length)
    quantiles = collect_sorted_rows(space.approx_value_size_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (column, p) for column in lengths for p in (25, 50, 75, 90, 99)
    ]
    for column, percentile, n_values, size in quantiles:
        assert n_values == len(lengths[column])
        ranks = [
            rank
            for rank, length in enumerate(lengths[column], start=1)
            if length == size
        ]
        assert (
            min(abs(rank - percentile * n_values / 100) for rank in ranks)
            <= 0.002 * n_values + 1
        )


def test_sampled_footprint_is_deterministic_and_within_tolerance(spark, data_dir):
    exact_counts = dict(
        run_duckdb_query(
            data_dir,
            f"SELECT tier, count(*) FROM {row_placement_sql('stored_customers')} GROUP BY tier",
        )[1]
    )
    estimates = collect_sorted_rows(space.sampled_footprint(spark, data_dir))
    assert estimates == collect_sorted_rows(space.sampled_footprint(spark, data_dir))
    assert [tier for tier, _, _ in estimates] == ["IN_ROW", "LOB", "ROW_OVERFLOW"]
    for tier, n_sampled, estimate in estimates:
        exact_count = exact_counts.get(tier, 0)
        assert estimate == 10 * n_sampled and n_sampled <= exact_count
        assert abs(estimate - exact_count) <= 10 + 15 * math.sqrt(exact_count)


def test_approx_distinct_pages_is_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT lower(database_name), event_name, count(*), count(DISTINCT (file_id, page_id)) FROM trace_events
        WHERE database_name IS NOT NULL AND file_id IS NOT NULL AND page_id IS NOT NULL GROUP BY ALL"""
    estimates = collect_sorted_rows(traces.approx_distinct_pages(spark, data_dir))
    for estimate, expected in zip(
        estimates, run_duckdb_query(data_dir, exact_sql)[1], strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert abs(estimate[3] - expected[3]) <= max(2, 0.05 * expected[3])


def test_approx_hot_pages_finds_all_heavy_hitters_and_excludes_infrequent_pages(
    spark, data_dir
):
    locks_sql = """
        SELECT file_id, page_id FROM trace_events WHERE event_name = 'lock_acquired' AND resource_type = 'PAGE'
        AND lower(database_name) = 'demo_db' AND file_id IS NOT NULL AND page_id IS NOT NULL"""
    lock_counts = Counter(run_duckdb_query(data_dir, locks_sql)[1])
    total = lock_counts.total()
    hot_pages = collect_sorted_rows(traces.approx_hot_pages(spark, data_dir))
    assert {page for page, n in lock_counts.items() if n >= 0.002 * total} <= {
        row[:2] for row in hot_pages
    }
    for file_id, page_id, estimate, n_locks in hot_pages:
        assert n_locks == total and lock_counts[file_id, page_id] >= 0.001 * total
        assert abs(estimate - lock_counts[file_id, page_id]) <= 0.001 * total


def test_read_cost_model_matches_least_squares_on_held_out_batches(spark, data_dir):
    batches_sql = """
        SELECT DISTINCT event_id, logical_reads, lob_reads, cpu_us FROM trace_events
        WHERE event_name = 'sql_batch_completed' AND logical_reads IS NOT NULL AND lob_reads IS NOT NULL"""
    training_rows = run_duckdb_query(
        data_dir, f"{batches_sql} AND ts < '2025-03-05' AND cpu_us IS NOT NULL"
    )[1]
    predictions = collect_sorted_rows(traces.read_cost_model(spark, data_dir))
    assert [row[:4] for row in predictions] == run_duckdb_query(
        data_dir, f"{batches_sql} AND ts >= '2025-03-05'"
    )[1]
    if training_rows:
        coefs = np.linalg.lstsq(
            [(1, *row[1:3]) for row in training_rows], [row[3] for row in training_rows]
        )[0]
        assert [row[4] for row in predictions] == pytest.approx(
            [coefs @ (1, *row[1:3]) for row in predictions]
        )


def test_read_cost_model_predicts_null_without_training_rows(spark, awkward_dir):
    predictions_df = traces.read_cost_model(
        spark, awkward_dir, train_until="2000-01-01"
    )
    assert {row.predicted_us for row in predictions_df.collect()} == {None}
