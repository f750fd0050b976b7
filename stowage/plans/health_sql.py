"""DuckDB reference query for the session health metrics that do not depend on timing."""

from stowage.plans.common_sql import total
from stowage.plans.streams_sql import (
    STREAM_CAPTURE,
    STREAM_SPLIT_HISTOGRAM,
    STREAM_WRITE_HISTOGRAM,
)

_COUNTS = f"{total('n_events')}, count(*) AS saved_buckets, {total('n_events', 'saved_events')}, true AS state_matches"

SESSION_COUNTS = f"""
    SELECT 'Multiple_File_Load' AS session_name, {_COUNTS} FROM ({STREAM_WRITE_HISTOGRAM})
    UNION ALL SELECT 'db_page_splits', {_COUNTS} FROM ({STREAM_SPLIT_HISTOGRAM})
    UNION ALL SELECT 'dbLockings', count(*), NULL, NULL, NULL FROM ({STREAM_CAPTURE})"""
