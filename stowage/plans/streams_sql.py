"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs."""

from stowage.plans.chunks_sql import ASSEMBLE_CHUNKS
from stowage.plans.common_sql import (
    INTAKE_RECORDS,
    IS_VALID_INTAKE,
    millis_between_sql,
    row_placement_sql,
)
from stowage.plans.traces_sql import PAGE_LOCKS_SQL, USER_BATCHES_SQL
from stowage.plans.updates_sql import APPLY_PAYLOAD_UPDATES_SQL


def _events_per_file_sql(event_name: str) -> str:
    return f"""
    SELECT file_id, count(*) AS n_events FROM trace_events
    WHERE event_name = '{event_name}' AND lower(database_name) = 'erp_demo' GROUP BY file_id"""


STREAM_WRITE_HISTOGRAM = _events_per_file_sql("physical_page_write")

STREAM_SPLIT_HISTOGRAM = _events_per_file_sql("page_split")

STREAM_CAPTURE = """
    SELECT event_id, ts, event_name, database_name, session_id, file_id, page_id, lock_mode FROM trace_events
    WHERE lower(database_name) = 'demo_db'
      AND (event_name IN ('lock_acquired', 'lock_released') AND resource_type = 'PAGE'
           OR event_name IN ('sql_batch_starting', 'sql_batch_completed') AND NOT is_system)"""

STREAM_HOURLY_HISTOGRAM = """
    SELECT date_trunc('hour', ts) AS hour_start, file_id,
           count(DISTINCT event_id) FILTER (event_name = 'physical_page_write') AS n_writes,
           count(DISTINCT event_id) FILTER (event_name = 'page_split') AS n_splits,
           n_splits / nullif(n_writes, 0) AS splits_per_write
    FROM trace_events WHERE event_name IN ('physical_page_write', 'page_split') AND lower(database_name) = 'erp_demo'
    GROUP BY hour_start, file_id"""

STREAM_OPEN_LOCKS = f"""
    SELECT session_id, file_id, page_id, event_id, lock_mode, ts AS acquired_at FROM {PAGE_LOCKS_SQL}
    QUALIFY row_number() OVER (PARTITION BY session_id, file_id, page_id ORDER BY ts DESC, event_id DESC) = 1
        AND event_name = 'lock_acquired'"""

STREAM_BATCH_DURATIONS = f"""
    SELECT event_id AS start_id, session_id, ts AS started_at, if(completed, next_id, NULL) AS end_id,
           if(completed, {millis_between_sql("ts", "next_ts")}, NULL) AS duration_ms
    FROM {USER_BATCHES_SQL}"""

STREAM_APPLY_UPDATES = APPLY_PAYLOAD_UPDATES_SQL

STREAM_OFFLOAD_INGEST = f"""
    SELECT intake_id, tier, base_bytes, moved_bytes
    FROM {row_placement_sql(f"(SELECT * FROM {INTAKE_RECORDS} WHERE {IS_VALID_INTAKE})", "intake_id")}
    UNION ALL SELECT intake_id, 'REJECTED', NULL, NULL FROM {INTAKE_RECORDS} WHERE NOT {IS_VALID_INTAKE}"""

STREAM_ASSEMBLE_CHUNKS = ASSEMBLE_CHUNKS

STREAM_TRANSACTION_STATUS = """
    SELECT transaction_id,
           arg_min(transaction_name, current_lsn) FILTER (transaction_name IS NOT NULL) AS transaction_name,
           CASE arg_max(operation, current_lsn) FILTER (operation IN ('LOP_COMMIT_XACT', 'LOP_ABORT_XACT'))
                WHEN 'LOP_COMMIT_XACT' THEN 'committed' WHEN 'LOP_ABORT_XACT' THEN 'aborted' ELSE 'open' END AS status,
           min(current_lsn) AS first_lsn, max(current_lsn) AS last_lsn, count(*) AS n_records,
           sum(log_record_length)::BIGINT AS log_bytes,
           sum(if(context IN ('LCX_TEXT_MIX', 'LCX_TEXT_TREE'), log_record_length, 0))::BIGINT AS lob_bytes
    FROM log_records WHERE transaction_id IS NOT NULL GROUP BY transaction_id"""
