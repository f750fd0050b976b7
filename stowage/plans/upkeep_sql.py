"""DuckDB SQL equivalents of the maintenance jobs."""

from stowage.plans.common_sql import DIGESTS, row_placement_sql
from stowage.plans.updates_sql import updated_customers_sql

CHANGE_PLACEMENT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, c_custkey, n_moved, base_bytes, {DIGESTS}
    FROM {updated_customers_sql()} JOIN {row_placement_sql(updated_customers_sql(), force=stage == "forced")} USING (c_custkey)"""
    for stage in ("compacted", "forced")
)

PURGE_CUSTOMERS_SQL = """
    SELECT c_custkey, stays AS in_table, stays AS in_copy, if(stays, sha256(c_companylogo), NULL) AS logo_sha256,
           if(c_companylogo IS NULL, NULL, bool_or(stays) OVER (PARTITION BY c_companylogo)) AS logo_stored
    FROM (SELECT *, c_custkey IN (SELECT c_custkey FROM source_customers) AS stays FROM stored_customers)"""

SIDE_STORE_REPAIR_SQL = """
    WITH recorded(c_custkey, column_name, named_id, length, digest) AS (
        SELECT c_custkey, 'c_comment', comment_value_id, comment_bytes, comment_sha256 FROM split_customers
        UNION ALL SELECT c_custkey, 'c_companylogo', logo_value_id, logo_bytes, logo_sha256 FROM split_customers),
    actual AS (
        SELECT value_id, octet_length(payload) AS value_bytes, sha256(payload) AS value_sha256
        FROM side_values WHERE payload IS NOT NULL),
    judged AS (
        SELECT *,
               (SELECT min(value_id) FROM actual WHERE value_id = named_id
                AND coalesce(value_bytes = length, true) AND coalesce(value_sha256 = digest, true)) AS kept_id,
               (SELECT min(value_id) FROM actual WHERE value_sha256 = digest
                AND coalesce(value_bytes = length, true)) AS spare_id
        FROM recorded WHERE named_id IS NOT NULL)
    SELECT c_custkey, column_name,
           if(kept_id IS NOT NULL, 'kept', if(spare_id IS NOT NULL, 'relinked', 'lost')) AS outcome,
           actual.*
    FROM judged LEFT JOIN actual ON value_id = coalesce(kept_id, spare_id)"""
