"""DuckDB reference queries for the expected results of the transaction log jobs."""

_IS_CHANGE = "context != 'LCX_NULL' AND operation != 'LOP_INSYSXACT'"


def _marked_block_records_sql(predicate: str) -> str:
    return f"""
    WITH log AS (SELECT *, left(rtrim(current_lsn, ' '), -5) AS block FROM log_records)
    SELECT current_lsn, row_number() OVER (ORDER BY current_lsn) AS row_no, operation, context, log_record_length,
           alloc_unit_name, page_id, slot_id
    FROM log
    WHERE {_IS_CHANGE} AND {predicate} AND block IN (SELECT block FROM log WHERE transaction_name = 'UpdateRecord')"""


TRANSACTION_RECORDS = _marked_block_records_sql("true")

TRANSACTION_RECORDS_FOR_TABLE = _marked_block_records_sql(
    "alloc_unit_name ILIKE 'demo.customers%'"
)

SORT_MIXED = """
    SELECT current_lsn, alloc_unit_name, log_record_length,
           row_number() OVER (ORDER BY alloc_unit_name NULLS FIRST, log_record_length DESC, current_lsn) AS row_no
    FROM log_records"""

TRANSACTION_LOG_VOLUME = f"""
    WITH names AS (
        SELECT transaction_id, first(transaction_name ORDER BY current_lsn) AS name
        FROM log_records WHERE transaction_name IS NOT NULL GROUP BY transaction_id)
    SELECT name AS transaction_name, operation, context, count(*) AS n_records,
           count(DISTINCT transaction_id) AS n_transactions, sum(log_record_length)::BIGINT AS log_bytes,
           max(log_record_length)::BIGINT AS max_record_bytes
    FROM log_records LEFT JOIN names USING (transaction_id)
    WHERE {_IS_CHANGE} GROUP BY name, operation, context"""

CHANGES_PER_PAGE = f"""
    SELECT alloc_unit_name, page_id, count(*) AS n_records, sum(log_record_length)::BIGINT AS log_bytes,
           count(DISTINCT slot_id) FILTER (slot_id != -1) AS n_slots
    FROM log_records WHERE {_IS_CHANGE} AND page_id IS NOT NULL GROUP BY alloc_unit_name, page_id"""

NESTED_TRANSACTION_ROLLUP = """
    WITH RECURSIVE sizes AS (
        SELECT transaction_id, sum(log_record_length)::BIGINT AS own_bytes
        FROM log_records WHERE transaction_id IS NOT NULL GROUP BY transaction_id
    ), begins AS (
        SELECT * FROM log_records WHERE operation = 'LOP_BEGIN_XACT'
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY current_lsn) = 1
    ), links AS (
        SELECT c.transaction_id AS child, p.transaction_id AS parent
        FROM begins c JOIN begins p ON c.parent_transaction_id = p.transaction_id AND p.current_lsn < c.current_lsn
    ), ancestry AS (
        SELECT transaction_id, own_bytes, transaction_id AS ancestor, 0 AS depth FROM sizes
        UNION ALL
        SELECT transaction_id, own_bytes, parent, depth + 1 FROM ancestry JOIN links ON child = ancestor
    ), roots AS (
        SELECT transaction_id, own_bytes, arg_max(ancestor, depth) AS root_id, max(depth) AS depth
        FROM ancestry GROUP BY ALL
    ), totals AS (SELECT ancestor, sum(own_bytes)::BIGINT AS total_bytes FROM ancestry GROUP BY ancestor)
    SELECT roots.transaction_id, root_id, depth, transaction_name AS root_name, own_bytes, total_bytes
    FROM roots JOIN totals ON ancestor = roots.transaction_id LEFT JOIN begins ON begins.transaction_id = root_id"""

LOG_BLOCK_AUDIT = """
    WITH decoded AS (
        SELECT *, regexp_extract(current_lsn, '^([0-9a-f]{8}:[0-9a-f]{8}:[0-9a-f]{4}) *$', 1, 'i') AS digits,
               [('0x' || part)::BIGINT FOR part IN string_split(nullif(digits, ''), ':')] AS address
        FROM log_records
    )
    SELECT address[1] AS log_file, address[2] AS block_no, count(*) AS n_records,
           sum(log_record_length)::BIGINT AS log_bytes, count(DISTINCT transaction_id) AS n_transactions,
           max(address[3])::INT AS last_position, last_position - count(DISTINCT nullif(address[3], 0)) AS n_missing
    FROM decoded GROUP BY 1, 2"""
