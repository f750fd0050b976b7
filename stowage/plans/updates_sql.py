"""DuckDB SQL equivalents of the update jobs."""

from stowage.plans.common_sql import DIGESTS, LOGO, row_placement_sql, total

_APPLICABLE_UPDATES_SQL = """(
    SELECT u.*, lower(target_column) AS column_name
    FROM (SELECT DISTINCT * FROM payload_updates) u
    WHERE column_name IN ('c_comment', 'c_companylogo') AND blob_id IN (SELECT id FROM blob_data)
      AND c_custkey IN (SELECT c_custkey FROM stored_customers))"""


def updated_customers_sql(predicate: str = "true") -> str:
    """Return a subquery for the stored customers after applying the backlog updates that match ``predicate``."""
    return f"""(
    WITH winners AS (
        SELECT * FROM (
            SELECT * FROM {_APPLICABLE_UPDATES_SQL} WHERE {predicate}
            QUALIFY 1 = row_number() OVER (PARTITION BY c_custkey, column_name
                                           ORDER BY committed_at DESC, update_id DESC)
        ) JOIN blob_data ON id = blob_id)
    SELECT s.* REPLACE (if(c.update_id IS NULL, c_comment, c.blob_string) AS c_comment,
                        if(l.update_id IS NULL, c_companylogo, l.blob_binary) AS c_companylogo),
           s.c_comment AS old_comment, s.c_companylogo AS old_logo,
           c.update_id AS comment_update_id, l.update_id AS logo_update_id
    FROM stored_customers s
         LEFT JOIN winners c ON c.c_custkey = s.c_custkey AND c.column_name = 'c_comment'
         LEFT JOIN winners l ON l.c_custkey = s.c_custkey AND l.column_name = 'c_companylogo')"""


UPDATE_WHERE_SQL = """
    SELECT c_custkey, c_mktsegment, coalesce(lower(rtrim(c_mktsegment, ' ')) = 'hardware', false) AS matched,
           sha256(if(matched, repeat('b', 8000), c_comment)) AS comment_sha256, sha256(c_companylogo) AS logo_sha256
    FROM stored_customers"""

FILL_MISSING_LOGOS_SQL = """
    SELECT c_custkey, 'c_companylogo' AS column_name, 'fill missing logos' AS transaction_name,
           if(c_companylogo IS NULL, 'SET', if(blob_binary IS NULL, 'CLEAR', 'REPLACE')) AS operation,
           octet_length(c_companylogo) AS old_bytes, octet_length(blob_binary) AS new_bytes
    FROM stored_customers, blob_data
    WHERE id = 1 AND coalesce(c_companylogo, ''::BLOB) = ''::BLOB AND c_companylogo IS DISTINCT FROM blob_binary"""

APPLY_PAYLOAD_UPDATES_SQL = f"SELECT c_custkey, comment_update_id, logo_update_id, {DIGESTS} FROM {updated_customers_sql()}"

UPDATE_OFFLOADED_SQL = f"""
    SELECT c_custkey,
           if(logo_update_id IS NULL, 'kept', if(old_logo IS NULL, 'added', 'replaced')) AS origin, {LOGO}
    FROM {updated_customers_sql()} WHERE c_companylogo IS NOT NULL"""

CHANGE_FEED_SQL = f"""
    WITH updated AS {updated_customers_sql("transaction_name = 'UpdateRecord'")}
    SELECT c_custkey, column_name, 'UpdateRecord' AS transaction_name,
           CASE WHEN was IS NULL THEN 'SET' WHEN now IS NULL THEN 'CLEAR' ELSE 'REPLACE' END AS operation,
           octet_length(was) AS old_bytes, octet_length(now) AS new_bytes
    FROM (SELECT c_custkey, 'c_comment' AS column_name, encode(old_comment) AS was, encode(c_comment) AS now
          FROM updated
          UNION ALL SELECT c_custkey, 'c_companylogo', old_logo, c_companylogo FROM updated)
    WHERE was IS DISTINCT FROM now"""

UPDATE_GROWTH_SQL = f"""
    SELECT a.tier AS old_tier, b.tier AS new_tier, count(*) AS n_rows,
           count(*) FILTER (b.base_bytes > a.base_bytes) AS n_grown,
           {total("b.base_bytes - a.base_bytes", "base_delta")}, {total("b.moved_bytes - a.moved_bytes", "moved_delta")}
    FROM {row_placement_sql("stored_customers")} a JOIN {row_placement_sql(updated_customers_sql())} b USING (c_custkey)
    GROUP BY ALL"""

UPDATE_HISTORY_SQL = f"""
    WITH steps AS (
        SELECT update_id, c_custkey, column_name, committed_at,
               if(column_name = 'c_comment', encode(c_comment), c_companylogo) AS stored,
               if(column_name = 'c_comment', encode(blob_string), blob_binary) AS now
        FROM {_APPLICABLE_UPDATES_SQL} JOIN stored_customers USING (c_custkey) JOIN blob_data ON id = blob_id
    ), replayed AS (
        SELECT *, row_number() OVER cell AS version_no, lag(now, 1, stored) OVER cell AS was
        FROM steps WINDOW cell AS (PARTITION BY c_custkey, column_name ORDER BY committed_at, update_id))
    SELECT update_id, c_custkey, column_name, version_no, octet_length(was) AS old_bytes,
           octet_length(now) AS new_bytes, was IS DISTINCT FROM now AS changed
    FROM replayed"""
