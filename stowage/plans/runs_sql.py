"""DuckDB SQL reference queries for the run log jobs."""

from stowage.plans.common_sql import millis_between_sql, total

_VARIANTS_SQL = f"""(
    SELECT id, num_of_rows, lower(rtrim(name, ' ')) AS variant, {millis_between_sql("start_date", "end_date")} AS actual_ms,
           if(actual_ms >= 0, actual_ms, NULL) AS timed_ms, if(actual_ms >= 0, num_of_rows, NULL) AS timed_rows
    FROM load_runs)"""

LOAD_RUN_REPORT_SQL = f"""
    SELECT id, row_number() OVER (ORDER BY id) AS row_no, name, num_of_rows, start_date, end_date,
           {millis_between_sql("start_date", "end_date")} AS diff_ms,
           replace(format('{{:,}}', diff_ms), ',', '.') || ' ms' AS diff_text
    FROM load_runs"""

LOAD_THROUGHPUT_SQL = f"""
    SELECT variant, count(*) AS n_runs, count(timed_ms) AS n_timed, {total("timed_rows", "total_rows")},
           {total("timed_ms", "total_ms")}, median(timed_ms::DOUBLE) AS median_ms,
           1000 * total_rows / nullif(total_ms, 0) AS rows_per_second
    FROM {_VARIANTS_SQL} GROUP BY variant"""

LOAD_DURATION_MODEL_SQL = f"""
    WITH lines AS (
        SELECT variant, count(timed_ms) AS n_train, regr_intercept(timed_ms, timed_rows) AS intercept,
               if(count(DISTINCT timed_rows) > 1, regr_slope(timed_ms, timed_rows), NULL) AS ms_per_row
        FROM {_VARIANTS_SQL} GROUP BY variant)
    SELECT id, variant, n_train, actual_ms, ms_per_row, intercept + ms_per_row * num_of_rows AS expected_ms
    FROM {_VARIANTS_SQL} JOIN lines USING (variant)"""

LOAD_RUN_TRACE_ACTIVITY_SQL = """
    WITH page_events AS (
        SELECT DISTINCT event_id, ts, event_name FROM trace_events
        WHERE lower(database_name) = 'erp_demo' AND event_name IN ('physical_page_write', 'page_split'))
    SELECT id, name, count(*) FILTER (event_name = 'physical_page_write') AS n_writes,
           count(*) FILTER (event_name = 'page_split') AS n_splits
    FROM load_runs LEFT JOIN page_events ON ts >= start_date AND ts < end_date
    WHERE end_date IS NOT NULL GROUP BY id, name"""
