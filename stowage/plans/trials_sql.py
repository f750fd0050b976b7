"""DuckDB SQL equivalents of the trial update jobs."""

from stowage.plans.common_sql import (
    LOGO,
    PLACEHOLDER,
    TEXT_BYTES,
    row_placement_sql,
    total,
)


def _update_first_customer_sql(
    new_comment: str = "c_comment",
    default_comment: str = "c_comment",
    payload_id: str = "NULL",
) -> str:
    return f"""(
    SELECT * REPLACE (if(c_custkey = 1, {new_comment}, {default_comment}) AS c_comment),
           if(c_custkey = 1, (SELECT blob_binary FROM blob_data WHERE id = {payload_id}), NULL) AS c_companylogo
    FROM source_customers)"""


def _with_placement_sql(customers_sql: str) -> str:
    return f"{customers_sql} JOIN {row_placement_sql(customers_sql)} USING (c_custkey)"


def _update_even_key_logos_sql(initial_logo: str, ref_bytes: int) -> str:
    return f"""
    SELECT c_custkey, width + if({initial_logo} IS NULL, 0, {ref_bytes}) AS old_base_bytes,
           width + if(c_companylogo IS NULL, 0, {ref_bytes}) AS new_base_bytes, {LOGO}
    FROM (SELECT c_custkey, 45 + {TEXT_BYTES} AS width, if(id IS NULL, {initial_logo}, blob_binary) AS c_companylogo
          FROM source_customers LEFT JOIN blob_data ON id = 1 AND c_custkey % 2 = 0)"""


COMMENT_UPDATE_IN_ROW_SQL = f"""
    SELECT c_custkey, c_name, sha256(c_comment) AS comment_sha256,
           row_bytes - coalesce(strlen(c_comment), 0) AS old_bytes, row_bytes AS new_bytes, tier
    FROM {_with_placement_sql(_update_first_customer_sql("(SELECT blob_string FROM blob_data WHERE id = 1)", "NULL"))}"""

COMMENT_UPDATE_OVERFLOW_SQL = f"""
    SELECT c_custkey, c_name, sha256(c_comment) AS comment_sha256, base_bytes, moved_bytes, tier
    FROM {_with_placement_sql(_update_first_customer_sql("repeat('b', 8000)", "NULL"))}"""

SMALL_LOGO_UPDATE_SQL = f"""
    SELECT stage, tier, count(*) AS n_rows, count(logo_size) AS n_logos,
           {total("base_bytes")}, {total("moved_bytes")}, {total("logo_size", "logo_bytes")}
    FROM (SELECT 'before' AS stage, * FROM {row_placement_sql(_update_first_customer_sql())}
          UNION ALL SELECT 'after', * FROM {row_placement_sql(_update_first_customer_sql(payload_id="1"))})
    GROUP BY ALL"""

LARGE_LOGO_UPDATE_SQL = f"""
    SELECT c_custkey, c_name, tier, base_bytes, {LOGO} FROM {_with_placement_sql(_update_first_customer_sql(payload_id="2"))}"""

FORCED_OFFLOAD_UPDATE_SQL = _update_even_key_logos_sql("NULL::BLOB", 24)

PLACEHOLDER_OFFLOAD_UPDATE_SQL = _update_even_key_logos_sql(PLACEHOLDER, 16)
