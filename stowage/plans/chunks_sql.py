"""DuckDB reference queries for the chunk jobs."""

from stowage.plans.common_sql import LOGO

_UPLOADS = """(
    WITH headers AS (
        SELECT upload_id, c_custkey, chunk_count, sent_at, piece_id FROM logo_chunks
        QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY sent_at DESC, piece_id DESC) = 1
    ), used AS (
        SELECT upload_id, chunk_no, chunk FROM logo_chunks
        QUALIFY row_number() OVER (PARTITION BY upload_id, chunk_no ORDER BY sent_at DESC, piece_id DESC) = 1)
    SELECT h.*, count(chunk) AS n_present, chunk_count > 0 AND chunk_count = count(chunk) AS complete,
           if(complete, unhex(string_agg(hex(chunk), '' ORDER BY chunk_no)), NULL) AS c_companylogo
    FROM headers h LEFT JOIN used u ON h.upload_id = u.upload_id AND chunk_no >= 0 AND chunk_no < chunk_count
    GROUP BY h.upload_id, c_custkey, chunk_count, sent_at, piece_id)"""

CHUNK_PAYLOADS = """
    WITH numbered AS (
        SELECT c_custkey, c_companylogo, greatest(1, (octet_length(c_companylogo) + 7999) // 8000)::INT AS chunk_count,
               unnest(range(chunk_count))::INT AS chunk_no
        FROM stored_customers WHERE c_companylogo IS NOT NULL)
    SELECT c_custkey, chunk_no, chunk_count, octet_length(chunk) AS chunk_bytes, sha256(chunk) AS chunk_sha256
    FROM (SELECT *, c_companylogo[chunk_no * 8000 + 1 : chunk_no * 8000 + 8000] AS chunk FROM numbered)"""

TEXT_CHUNK_ROUND_TRIP = """
    SELECT doc_id, if(text IS NULL, 0, greatest(1, (strlen(text) + 7999) // 8000))::INT AS n_chunks,
           strlen(text) AS text_bytes, length(text) AS text_chars, sha256(text) AS text_sha256
    FROM documents"""

ASSEMBLE_CHUNKS = f"SELECT upload_id, c_custkey, chunk_count, n_present, complete, {LOGO} FROM {_UPLOADS}"

ATTACH_UPLOADED_LOGOS = f"""
    WITH newest AS (
        SELECT * FROM {_UPLOADS} WHERE complete
        QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY sent_at DESC, piece_id DESC) = 1)
    SELECT c_custkey, upload_id, {LOGO}
    FROM (SELECT c_custkey, upload_id, coalesce(newest.c_companylogo, s.c_companylogo) AS c_companylogo
          FROM stored_customers s LEFT JOIN newest USING (c_custkey))"""
