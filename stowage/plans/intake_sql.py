"""DuckDB reference queries for the intake jobs."""

from stowage.plans.common_sql import (
    DIGESTS,
    LOGO,
    INTAKE_RECORDS,
    PLACEHOLDER,
    SMALL_COLUMNS,
    IS_VALID_INTAKE,
    total,
)

_COMPARED_COLUMNS = (
    "c_mktsegment",
    "c_nationkey",
    "c_name",
    "c_address",
    "c_phone",
    "c_acctbal",
    "c_comment",
)
_COLUMN_WIDTHS = {
    "c_mktsegment": 10,
    "c_name": 256,
    "c_address": 40,
    "c_phone": 15,
    "c_comment": 8000,
}


def _upsert_sql(predicate: str) -> str:
    return f"""(
    WITH latest AS (
        SELECT * FROM {INTAKE_RECORDS} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY received_at DESC, intake_id DESC) = 1)
    SELECT o.* REPLACE (if(logo_omitted AND s.c_custkey IS NOT NULL, s.c_companylogo, o.c_companylogo)
                        AS c_companylogo),
           if(s.c_custkey IS NULL, 'inserted', 'updated') AS action, s.c_nationkey AS old_nation
    FROM latest o LEFT JOIN stored_customers s ON o.c_custkey = s.c_custkey
    UNION ALL BY NAME
    SELECT *, 'kept' AS action, c_nationkey AS old_nation FROM stored_customers ANTI JOIN latest USING (c_custkey))"""


APPLY_DEFAULTS = f"""
    SELECT intake_id, c_custkey, logo_omitted AS defaulted,
           CASE WHEN c_companylogo IS NULL THEN 'null' WHEN c_companylogo = ''::BLOB THEN 'empty'
                WHEN c_companylogo = {PLACEHOLDER} THEN 'placeholder' ELSE 'value' END AS logo_state, {LOGO}
    FROM {INTAKE_RECORDS}"""

KEY_VIOLATIONS = """
    SELECT c_custkey, count(DISTINCT intake_id) AS n_offers, count(DISTINCT batch_id) AS n_batches,
           min(intake_id) AS first_intake_id, bool_or(stored) AS already_stored
    FROM (SELECT *, c_custkey IN (SELECT c_custkey FROM stored_customers) AS stored FROM customer_intake)
    WHERE c_custkey IS NOT NULL GROUP BY c_custkey HAVING n_offers > 1 OR already_stored"""

COLUMN_VIOLATIONS = " UNION ".join(
    [
        f"""SELECT intake_id, '{name}' AS column_name, 'max_bytes' AS rule, strlen({name}) AS value_bytes,
                   {width}::BIGINT AS limit_bytes FROM customer_intake WHERE strlen({name}) > {width}"""
        for name, width in _COLUMN_WIDTHS.items()
    ]
    + [
        f"SELECT intake_id, '{name}', 'not_null', NULL, NULL FROM customer_intake WHERE {name} IS NULL"
        for name in ("c_custkey", "c_nationkey")
    ]
)

VALIDATED_APPEND = f"""
    SELECT intake_id, c_custkey, outcome, if(outcome = 'loaded', octet_length(c_companylogo), NULL) AS logo_bytes
    FROM (SELECT *, CASE WHEN NOT {IS_VALID_INTAKE} THEN 'invalid'
                         WHEN c_custkey IN (SELECT c_custkey FROM stored_customers) THEN 'key_stored'
                         WHEN row_number() OVER same_key > 1 THEN 'key_repeated' ELSE 'loaded' END AS outcome
          FROM {INTAKE_RECORDS} WINDOW same_key AS (PARTITION BY c_custkey, {IS_VALID_INTAKE} ORDER BY received_at, intake_id))"""

CUSTOMER_UPSERT = (
    f"SELECT {SMALL_COLUMNS}, {DIGESTS}, action FROM {_upsert_sql(IS_VALID_INTAKE)}"
)

COVERING_COPY_REFRESH = f"""
    WITH copy AS {_upsert_sql("c_custkey IS NOT NULL AND c_nationkey IS NOT NULL")}
    SELECT nation AS c_nationkey, count(c_custkey) AS n_rows, {total("octet_length(c_companylogo)", "logo_bytes")},
           count(*) FILTER (action = 'inserted') AS n_new, count(*) FILTER (old_nation != nation) AS n_moved_in,
           (SELECT count(*) FROM copy gone WHERE gone.old_nation = nation AND gone.c_nationkey != nation) AS n_moved_out
    FROM (SELECT c_nationkey AS nation FROM copy UNION SELECT c_nationkey FROM stored_customers)
         LEFT JOIN copy ON c_nationkey = nation
    GROUP BY nation"""

SOURCE_RECONCILIATION = f"""
    SELECT * FROM (
        SELECT coalesce(a.c_custkey, b.c_custkey) AS c_custkey,
               CASE WHEN b.c_custkey IS NULL THEN 'source_only' WHEN a.c_custkey IS NULL THEN 'stored_only'
                    ELSE 'changed' END AS status,
               if(status = 'changed',
                  concat_ws(',', {", ".join(f"if(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS)}),
                  NULL) AS changed_columns,
               coalesce(strlen(b.c_comment), 0) - coalesce(strlen(a.c_comment), 0) AS comment_delta
        FROM source_customers a FULL JOIN stored_customers b ON a.c_custkey = b.c_custkey)
    WHERE changed_columns IS DISTINCT FROM ''"""


def _attempt(write_no: int, mode: str, source_table: str) -> str:
    """Build CTEs for the outcome of write ``write_no`` and the resulting table state."""
    previous_table = f"table_{write_no - 1}"
    retain_predicate = {
        "overwrite": "false",
        "append": "true",
        "upsert": f"c_custkey NOT IN (SELECT c_custkey FROM {source_table})",
    }[mode]
    return f"""
    verdict_{write_no} AS MATERIALIZED (
        SELECT {write_no} AS write_no, count(*) AS n_offered, count(*) FILTER (NOT offered.valid) AS n_invalid,
               count({previous_table}.c_custkey) FILTER ({mode == "append"}) AS n_collisions,
               n_invalid + n_collisions = 0 AS committed
        FROM {source_table} offered LEFT JOIN {previous_table} ON offered.c_custkey = {previous_table}.c_custkey),
    table_{write_no} AS MATERIALIZED (
        SELECT * FROM {previous_table} WHERE NOT (SELECT committed FROM verdict_{write_no}) OR {retain_predicate}
        UNION ALL SELECT * FROM {source_table} WHERE (SELECT committed FROM verdict_{write_no}))"""


_WRITES = [
    (1, "overwrite", "stored"),
    (2, "overwrite", "offers"),
    (3, "append", "offers"),
    (4, "upsert", "offers"),
    (5, "append", "valid_offers"),
    (6, "upsert", "valid_offers"),
]
_SIZE_AGGREGATES = f"count(*) AS n_rows, {total('logo_bytes')}"
_OUTCOMES = [
    f"FROM verdict_{n}, (SELECT {_SIZE_AGGREGATES} FROM table_{n})"
    for n, _, _ in _WRITES
]
_SUMMARY_COLUMNS = (
    f"c_custkey, {IS_VALID_INTAKE} AS valid, octet_length(c_companylogo) AS logo_bytes"
)

ENFORCED_WRITES = f"""
    WITH stored AS (SELECT {_SUMMARY_COLUMNS} FROM stored_customers),
    offers AS (
        SELECT {_SUMMARY_COLUMNS} FROM (SELECT DISTINCT * FROM customer_intake)
        QUALIFY c_custkey IS NULL
             OR row_number() OVER (PARTITION BY c_custkey ORDER BY received_at DESC, intake_id DESC) = 1),
    valid_offers AS (SELECT * FROM offers WHERE valid),
    table_0 AS (SELECT * FROM stored WHERE false),
    {",".join(_attempt(*write) for write in _WRITES)}
    {" UNION ALL ".join(_OUTCOMES)}"""
