"""DuckDB SQL reference queries for the read jobs."""

from stowage.plans.common_sql import (
    DIGESTS,
    LOGO,
    SMALL_COLUMNS,
    row_placement_sql,
    value_placement_sql,
    total,
)

TABLE_SCAN = f"""
    SELECT {SMALL_COLUMNS}, strlen(c_comment) AS comment_bytes, sha256(c_comment) AS comment_sha256, {LOGO}
    FROM stored_customers"""

INSPECT_PAYLOADS = """
    SELECT c_custkey, column_name, octet_length(value) AS value_bytes, sha256(value) AS value_sha256,
           lower(left(hex(value), 32)) AS head_hex, text_len
    FROM (SELECT c_custkey, 'c_comment' AS column_name, encode(c_comment) AS value,
                 length(rtrim(c_comment, ' ')) AS text_len FROM stored_customers
          UNION ALL SELECT c_custkey, 'c_companylogo', c_companylogo, NULL FROM stored_customers)
    WHERE value IS NOT NULL"""

PROJECT_COLUMNS = f"SELECT {SMALL_COLUMNS}, c_comment, c_companylogo IS NOT NULL AS has_logo FROM stored_customers"

POINT_LOOKUP = f"""
    SELECT {SMALL_COLUMNS}, sha256(c_comment) AS comment_sha256, {LOGO} FROM stored_customers WHERE c_custkey = 1"""

KEY_RANGE_READ_SQL = f"""
    SELECT c_custkey, c_nationkey, c_name, c_acctbal, {DIGESTS}
    FROM stored_customers WHERE c_custkey <= (SELECT count(*) FROM stored_customers)"""

REHYDRATE_SQL = f"""
    SELECT {SMALL_COLUMNS}, {DIGESTS}, n_moved AS n_fetched
    FROM stored_customers JOIN {row_placement_sql("stored_customers")} USING (c_custkey)"""

OFFLOAD_OVERSIZED_SQL = f"""
    SELECT c_custkey, column_name, value_bytes,
           [sha256(c_name), sha256(c_address), sha256(c_comment), sha256(c_companylogo)][position] AS value_sha256,
           base_bytes
    FROM {value_placement_sql("stored_customers")} JOIN {row_placement_sql("stored_customers")} USING (c_custkey)
         JOIN stored_customers USING (c_custkey)
    WHERE moved"""

OFFLOAD_ALL_SQL = f"""
    SELECT c_custkey, n_moved, base_bytes, moved_bytes, sha256(c_companylogo) AS logo_sha256
    FROM stored_customers JOIN {row_placement_sql("stored_customers", force=True)} USING (c_custkey)"""

SHARED_PAYLOAD_STORE_SQL = """
    SELECT sha256(c_companylogo) AS logo_sha256, octet_length(c_companylogo) AS logo_bytes, count(*) AS n_customers,
           min(c_custkey) AS first_custkey, octet_length(c_companylogo) * (count(*) - 1) AS saved_bytes
    FROM stored_customers WHERE c_companylogo IS NOT NULL GROUP BY c_companylogo"""

QUERY_BY_NAME_SQL = f"""
    SELECT c_nationkey, n_name, count(*) AS n_rows, count(c_companylogo) AS n_logos,
           count(DISTINCT c_companylogo) AS n_distinct_logos, {total("octet_length(c_companylogo)", "logo_bytes")},
           {total("length(c_comment)", "comment_chars")}
    FROM stored_customers LEFT JOIN nation ON n_nationkey = c_nationkey GROUP BY ALL"""
