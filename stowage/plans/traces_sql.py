"""DuckDB SQL queries that reproduce the results of the exact (non-approximate) trace event jobs."""

PAGE_LOCKS_SQL = """(
    SELECT DISTINCT * FROM trace_events
    WHERE event_name IN ('lock_acquired', 'lock_released') AND resource_type = 'PAGE'
      AND lower(database_name) = 'demo_db'
      AND session_id IS NOT NULL AND file_id IS NOT NULL AND page_id IS NOT NULL)"""

USER_BATCHES_SQL = """(
    SELECT event_id, session_id, ts, lead(ts) OVER session AS next_ts, lead(event_id) OVER session AS next_id,
           coalesce(lead(event_name) OVER session = 'sql_batch_completed', false) AS completed
    FROM (SELECT DISTINCT * FROM trace_events
          WHERE event_name IN ('sql_batch_starting', 'sql_batch_completed') AND NOT is_system
            AND lower(database_name) = 'demo_db' AND session_id IS NOT NULL)
    WINDOW session AS (PARTITION BY session_id ORDER BY ts, event_id)
    QUALIFY event_name = 'sql_batch_starting')"""

LOCK_HOLD_TIMES_SQL = f"""
    SELECT event_id, session_id, file_id, page_id, lock_mode,
           if(lead(event_name) OVER lock = 'lock_released', lead(event_id) OVER lock, NULL) AS release_id,
           if(release_id IS NULL, NULL, epoch_us(lead(ts) OVER lock) - epoch_us(ts)) AS held_us
    FROM {PAGE_LOCKS_SQL}
    WINDOW lock AS (PARTITION BY session_id, file_id, page_id ORDER BY ts, event_id)
    QUALIFY event_name = 'lock_acquired'"""

BATCH_PAGE_ACCESS_SQL = f"""
    WITH locks AS (
        SELECT DISTINCT * FROM trace_events
        WHERE event_name = 'lock_acquired' AND resource_type = 'PAGE' AND lower(database_name) = 'demo_db')
    SELECT b.event_id, b.session_id, count(l.event_id) AS n_locks,
           count(DISTINCT file_id || ':' || page_id) AS n_pages, count(DISTINCT file_id) AS n_files, completed
    FROM {USER_BATCHES_SQL} b LEFT JOIN locks l
         ON l.session_id = b.session_id AND (l.ts, l.event_id) > (b.ts, b.event_id)
        AND (l.ts, l.event_id) < (coalesce(next_ts, 'infinity'), coalesce(next_id, 0))
    GROUP BY ALL"""

READ_IO_SUMMARY_SQL = """
    SELECT lower(database_name) AS database_name, e.lob_reads > 0 AS reads_large_values, count(*) AS n_batches,
           sum(e.logical_reads)::BIGINT AS logical_reads, sum(e.lob_reads)::BIGINT AS lob_reads,
           avg(e.logical_reads + e.lob_reads) AS reads_per_batch, avg(cpu_us) AS cpu_us_per_batch
    FROM (SELECT DISTINCT * FROM trace_events) e
    WHERE event_name = 'sql_batch_completed' AND e.logical_reads IS NOT NULL AND e.lob_reads IS NOT NULL
    GROUP BY 1, 2"""

SPLIT_LINEAGE_SQL = """
    WITH RECURSIVE births AS (
        SELECT file_id, new_page_id, page_id, ts, event_id FROM trace_events
        WHERE event_name = 'page_split' AND lower(database_name) = 'erp_demo'
          AND file_id IS NOT NULL AND page_id IS NOT NULL AND new_page_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY file_id, new_page_id ORDER BY ts, event_id) = 1
    ), walks AS (
        SELECT file_id, new_page_id, page_id AS parent_page_id, page_id AS reached, ts, event_id, 1 AS steps FROM births
        UNION ALL
        SELECT w.file_id, w.new_page_id, w.parent_page_id, b.page_id, b.ts, b.event_id, steps + 1
        FROM walks w JOIN births b
             ON b.file_id = w.file_id AND b.new_page_id = w.reached AND (b.ts, b.event_id) < (w.ts, w.event_id))
    SELECT file_id, new_page_id, parent_page_id, arg_max(reached, steps) AS origin_page_id, max(steps) AS generation
    FROM walks GROUP BY ALL"""
