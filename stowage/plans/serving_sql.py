"""DuckDB SQL reference queries for the serving jobs."""

from stowage.plans.common_sql import LOGO

FETCH_REQUESTED_CUSTOMERS_SQL = """
    SELECT c_custkey, c_name,
           (comments.payload IS NOT NULL)::INT + (logos.payload IS NOT NULL)::INT AS n_fetched,
           (comment_value_id IS NOT NULL)::INT + (logo_value_id IS NOT NULL)::INT - n_fetched AS n_unresolved,
           coalesce(octet_length(comments.payload), 0) + coalesce(octet_length(logos.payload), 0) AS fetched_bytes,
           sha256(if(comment_value_id IS NULL, encode(c_comment), comments.payload)) AS read_comment_sha256,
           sha256(logos.payload) AS read_logo_sha256
    FROM split_customers
    LEFT JOIN side_values comments ON comments.value_id = comment_value_id
    LEFT JOIN side_values logos ON logos.value_id = logo_value_id
    WHERE c_custkey IN (SELECT c_custkey FROM payload_updates WHERE transaction_name = 'RefreshLogo')"""

# Expected result of an export/import round trip, regardless of which archive holds each file.
EXCHANGED_LOGOS_SQL = f"""
    SELECT c_custkey, c_custkey || '.bin' AS file_name, {LOGO} FROM stored_customers WHERE c_companylogo IS NOT NULL"""
