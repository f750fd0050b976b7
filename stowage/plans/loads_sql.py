"""DuckDB reference queries for the expected results of the load jobs."""

from stowage.plans.common_sql import CUTOVER, TEXT_BYTES, row_placement_sql, total

_CUSTOMERS_WITH_EACH_LOGO = """
    source_customers,
    (SELECT id AS payload_id, octet_length(blob_binary) AS picture FROM blob_data WHERE id IN (1, 2))"""

_PLACEMENT_PER_LOGO = row_placement_sql(
    _CUSTOMERS_WITH_EACH_LOGO, "payload_id, c_custkey", logo="picture"
)

LOAD_WITH_PAYLOAD = """
    SELECT s.*, b.logo_bytes
    FROM source_customers s, (SELECT octet_length(blob_binary) AS logo_bytes FROM blob_data WHERE id = 2) b
    WHERE c_custkey BETWEEN 1 AND (SELECT count(*) FROM source_customers)"""

LOGGED_RELOADS = """
    WITH calls AS (
        SELECT call, name, payload_id, if(asked = 0, (SELECT count(*) FROM source_customers), asked) AS n
        FROM (VALUES (1, 'first', 0, 1), (2, 'second', 1000, 2), (3, 'third', 0, 1)) v(call, name, asked, payload_id))
    SELECT id, name, num_of_rows, NULL::BIGINT AS rows_written, coalesce(end_date >= start_date, false) AS finished
    FROM load_runs
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM load_runs) + call, name, n,
           (SELECT count(*) FROM source_customers, blob_data WHERE id = payload_id AND c_custkey BETWEEN 1 AND n), true
    FROM calls"""

DEFAULT_PLACEMENT_LOAD = f"""
    SELECT payload_id, tier, count(*) AS n_rows, {total("base_bytes")}, {total("moved_bytes")},
           {total("logo_size", "logo_bytes")}, {total("row_bytes - coalesce(logo_size, 0)", "narrow_read_bytes")}
    FROM {_PLACEMENT_PER_LOGO} GROUP BY ALL"""

SEPARATE_LOCATION_LOAD = f"""
    WITH loads AS (SELECT * FROM range(1, 3) ids(payload_id) LEFT JOIN {_PLACEMENT_PER_LOGO} USING (payload_id))
    SELECT payload_id, 'base' AS location, count(c_custkey) AS n_rows, {total("base_bytes", "total_bytes")}
    FROM loads GROUP BY payload_id
    UNION ALL
    SELECT payload_id, 'side', {total("n_moved")}, {total("moved_bytes")} FROM loads GROUP BY payload_id"""

COVERING_COPY_LOAD = f"""
    WITH loaded AS (
        SELECT {TEXT_BYTES} AS texts, octet_length(blob_binary) AS logo, if(blob_binary IS NULL, 0, 24) AS ref
        FROM source_customers, blob_data WHERE id = 1)
    SELECT 1 AS copy_id, 'base' AS location, count(*) AS n_rows, {total("45 + texts + ref", "total_bytes")} FROM loaded
    UNION ALL SELECT 1, 'side', count(logo), {total("logo")} FROM loaded
    UNION ALL SELECT 2, 'base', count(*), {total("12 + ref", "total_bytes")} FROM loaded
    UNION ALL SELECT 2, 'side', count(logo), {total("logo")} FROM loaded"""

TOP_N_LOAD = "SELECT *, row_number() OVER (ORDER BY c_custkey) AS row_no FROM source_customers QUALIFY row_no <= 1000"

ASSIGN_IDENTITY = """
    SELECT *, row_number() OVER (ORDER BY ts, event_id) AS id FROM (SELECT DISTINCT event_id, ts FROM trace_events)"""

GUARDED_BATCH_LOAD = f"""
    SELECT batch_id, if(min(received_at) < {CUTOVER}, 1, 2) AS loaded_in, count(*) AS n_rows,
           {total("octet_length(c_companylogo)", "logo_bytes")}
    FROM (SELECT DISTINCT * FROM customer_intake) GROUP BY batch_id"""

_WITH_SMALL_LOGO = """(
    SELECT s.*, blob_binary AS c_companylogo FROM source_customers s, blob_data
    WHERE id = 1 AND c_custkey BETWEEN 1 AND (SELECT count(*) FROM source_customers))"""

LASTING_LOADER = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS name, {n_logged}::BIGINT AS n_logged, count(*) AS n_rows,
           count(*) FILTER (tier = 'LOB') AS n_logos_apart, {total("base_bytes")}
    FROM {row_placement_sql(_WITH_SMALL_LOGO, force=name == "kept")}"""
    for n_logged, name in ((1, "kept"), (2, "rebuilt"))
)

LOAD_UNLESS_LOGGED = f"""
    WITH attempts AS (
        SELECT *, attempt_no = 3 OR name IN (SELECT name FROM load_runs WHERE end_date >= start_date) AS skipped
        FROM (VALUES (1, 'inline, small logo'), (2, 'initial fill'), (3, 'initial fill')) AS loads(attempt_no, name)
    ), one_load AS (
        SELECT count(*) AS n, {total("octet_length(blob_binary)", "bytes")}
        FROM source_customers, blob_data WHERE id = 1
    )
    SELECT attempt_no, name, skipped, n_runs * n AS n_rows, n_runs * bytes AS logo_bytes,
           n_runs + (SELECT count(*) FROM load_runs) AS n_logged
    FROM (SELECT *, count(*) FILTER (NOT skipped) OVER (ORDER BY attempt_no) AS n_runs FROM attempts), one_load"""
