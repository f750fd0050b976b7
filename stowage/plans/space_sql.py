"""DuckDB SQL reference queries for the exact space reports."""

from stowage.plans.common_sql import row_placement_sql, value_placement_sql, total

_TOTALS_SQL = f"""
    count(*) AS n_rows, {total("base_bytes")}, {total("moved_bytes")}, {total("logo_size", "payload_bytes")}"""
_BY_NATION_COPY_SQL = "(SELECT * REPLACE ('' AS c_name, '' AS c_address, '' AS c_comment) FROM stored_customers)"

FOOTPRINT_SQL = f"""
    SELECT c_nationkey, tier, {_TOTALS_SQL}, sum(base_bytes + moved_bytes) / 1048576 AS space_mb
    FROM {row_placement_sql("stored_customers", "c_custkey, c_nationkey")} GROUP BY ALL"""

FOOTPRINT_ALL_COPIES_SQL = f"""
    WITH report AS (
        SELECT 1 AS copy_id, tier, {_TOTALS_SQL} FROM {row_placement_sql("stored_customers")} GROUP BY tier
        UNION ALL SELECT 2, tier, {_TOTALS_SQL} FROM {row_placement_sql(_BY_NATION_COPY_SQL, fixed=12)} GROUP BY tier)
    SELECT 'one' AS report_call, * FROM report WHERE copy_id = 1 UNION ALL SELECT 'all', * FROM report"""

PROJECTION_COST_SQL = f"""
    WITH sums AS (
        SELECT count(*) AS n_rows, {total("strlen(c_name)", "names")}, {total("strlen(c_address)", "addresses")},
               {total("strlen(c_comment)", "comments")}, {total("octet_length(c_companylogo)", "logos")}
        FROM stored_customers
    ), costs AS (
        SELECT n_rows, 45 * n_rows + names + addresses AS small, small + comments + logos AS whole,
               unnest(['all', 'no_logo', 'no_large', 'key_only']) AS projection,
               unnest([whole, whole - logos, small, 8 * n_rows]) AS logical_bytes
        FROM sums)
    SELECT projection, n_rows, logical_bytes, logical_bytes / nullif(whole, 0) AS share FROM costs"""

PLACEMENT_POLICY_COMPARISON_SQL = f"""
    SELECT policy, tier, count(*) AS n_rows, {total("n_moved")}, {total("base_bytes")},
           max(base_bytes) AS max_base_bytes, {total("moved_bytes")}
    FROM (SELECT 'oversized' AS policy, * FROM {row_placement_sql("stored_customers")}
          UNION ALL SELECT 'forced', * FROM {row_placement_sql("stored_customers", force=True)}
          UNION ALL SELECT 'placeholder', *
          FROM {row_placement_sql("stored_customers", logo="coalesce(octet_length(c_companylogo), 1)", force=True)})
    GROUP BY ALL"""

ROW_BUDGET_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {budget} AS budget, tier, count(*) AS n_rows,
               {total("n_moved")}, {total("base_bytes")}, {total("moved_bytes")}
        FROM {row_placement_sql("stored_customers", budget=budget)} GROUP BY tier"""
    for budget in (512, 2048, 8060, 32_768)
)

WIDEST_ROWS_SQL = f"""
    SELECT c_nationkey,
           (row_number() OVER (PARTITION BY c_nationkey ORDER BY row_bytes DESC, c_custkey))::INT AS rank_no,
           c_custkey, row_bytes, widest_column, widest_bytes
    FROM (SELECT c_nationkey, c_custkey, (45 + sum(held))::BIGINT AS row_bytes,
                 first(column_name ORDER BY held DESC, position) AS widest_column, max(held) AS widest_bytes
          FROM {value_placement_sql("stored_customers", "c_custkey, c_nationkey")} GROUP BY ALL)
    QUALIFY rank_no <= 10"""

ROW_WIDTH_SQL = """
    SELECT id, 4 + strlen(c1) + strlen(c2) AS row_bytes, row_bytes > 8060 AS over_budget,
           8060 - row_bytes AS spare_bytes
    FROM wide_notes"""

CLASSIFY_TIER_SQL = f"""
    SELECT c_custkey, column_name, value_bytes,
           CASE WHEN NOT moved THEN 'IN_ROW' WHEN position = 4 THEN 'LOB' ELSE 'ROW_OVERFLOW' END AS tier
    FROM {value_placement_sql("stored_customers")}"""


def _units(relation: str, fixed_bytes: int) -> str:
    return f"""(
    SELECT unit, {total("items", "n_items")}, {total("bytes", "total_bytes")}, total_bytes / 1048576 AS space_mb
    FROM unnest(['IN_ROW', 'ROW_OVERFLOW', 'LOB']) AS units(unit) LEFT JOIN (
        SELECT 'IN_ROW' AS unit, 1 AS items, base_bytes AS bytes FROM {row_placement_sql(relation, fixed=fixed_bytes)}
        UNION ALL
        SELECT if(position = 4, 'LOB', 'ROW_OVERFLOW'), 1, value_bytes
        FROM {value_placement_sql(relation, fixed=fixed_bytes)} WHERE moved
    ) USING (unit)
    GROUP BY unit)"""


_NOTES_SQL = "SELECT id AS c_custkey, c1 AS c_name, '' AS c_address, c2 AS c_comment, NULL::BLOB AS c_companylogo"

SPACE_REPORT_BY_NAME_SQL = f"""
    SELECT unnest(['before', 'after']) AS stage, 'customers' AS table_name, * FROM {_units("stored_customers", 45)}
    UNION ALL SELECT 'before', 'notes', * FROM {_units(f"({_NOTES_SQL} FROM wide_notes LIMIT 0)", 4)}
    UNION ALL SELECT 'after', 'notes', * FROM {_units(f"({_NOTES_SQL} FROM wide_notes)", 4)}"""
