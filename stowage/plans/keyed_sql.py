"""DuckDB reference queries for the jobs on partitioned, bucketed and collated tables."""

from stowage.plans.common_sql import INTAKE_RECORDS, total


def _batch_number_sql(timestamp_column: str) -> str:
    return f"1 + ({timestamp_column} >= '2025-03-05')::INT + ({timestamp_column} >= '2025-03-05 23:00:00')::INT"


def _collation_key_sql(column: str) -> str:
    return (
        f"replace(lower(replace(rtrim({column}, ' '), 'İ', 'i' || chr(775))), 'ς', 'σ')"
    )


INCREMENTAL_TABLE_UPKEEP = f"""
    WITH held AS (
        SELECT c_custkey, c_nationkey, c_companylogo, 0 AS since FROM stored_customers
        UNION ALL
        (SELECT c_custkey, c_nationkey, c_companylogo, {_batch_number_sql("received_at")}
         FROM {INTAKE_RECORDS} ANTI JOIN stored_customers USING (c_custkey)
         WHERE c_custkey IS NOT NULL AND c_nationkey IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY received_at, intake_id) = 1)
    ), statements AS (
        SELECT c_custkey AS customer, committed_at, update_id, blob_binary, {_batch_number_sql("committed_at")} AS sent_in
        FROM payload_updates JOIN blob_data ON id = blob_id WHERE lower(target_column) = 'c_companylogo'
    ), states AS (
        SELECT delivery_no, c_nationkey, since, sent_in,
               octet_length(if(sent_in IS NULL, c_companylogo, blob_binary)) AS logo_bytes
        FROM held JOIN unnest([1, 2, 3]) AS deliveries(delivery_no) ON since <= delivery_no
        LEFT JOIN statements ON customer = c_custkey AND sent_in BETWEEN since AND delivery_no
        QUALIFY row_number() OVER (PARTITION BY delivery_no, c_custkey ORDER BY committed_at DESC, update_id DESC) = 1
    )
    SELECT delivery_no, c_nationkey, count(*) AS n_rows, {total("logo_bytes")},
           count(*) FILTER (since = delivery_no) AS n_inserted, count(*) FILTER (sent_in = delivery_no) AS n_updated
    FROM states GROUP BY ALL"""

BUCKETED_MASTER_SYNC = f"""
    SELECT coalesce(stored.c_nationkey, master.c_nationkey) AS c_nationkey, count(*) AS n_rows,
           count(*) FILTER (stored.c_custkey IS NULL) AS n_added,
           count(*) FILTER (master.c_custkey IS NULL) AS n_not_in_master,
           count(*) FILTER (stored.c_custkey = master.c_custkey AND stored.c_acctbal IS DISTINCT FROM master.c_acctbal)
               AS n_other_balance,
           {total("if(stored.c_custkey IS NULL, 1, octet_length(c_companylogo))", "logo_bytes")}
    FROM stored_customers AS stored FULL JOIN source_customers AS master ON stored.c_custkey = master.c_custkey
    GROUP BY 1"""

CUSTOMER_NAME_MATCHING = f"""
    WITH customers AS (SELECT *, {_collation_key_sql("c_name")} AS folded FROM stored_customers),
         matches AS (
             SELECT {_collation_key_sql("c_name")} AS folded, count(*) AS n, min(c_custkey) AS first_source_key
             FROM source_customers GROUP BY 1)
    SELECT c_custkey, c_name, greatest(count(folded) OVER (PARTITION BY folded) - 1, 0) AS n_namesakes,
           coalesce(n, 0) AS n_source, first_source_key,
           coalesce({_collation_key_sql("c_mktsegment")} = 'hardware', false) AS in_segment,
           coalesce(starts_with(folded, 'kl'), false) AS has_prefix
    FROM customers LEFT JOIN matches USING (folded)"""
