"""DuckDB reference query for the only layout job whose result does not depend on file boundaries."""

from stowage.plans.common_sql import LOGO

COVERING_COPY = f"""
    SELECT c_custkey, c_nationkey, row_number() OVER (ORDER BY c_nationkey, c_custkey) AS row_no, {LOGO}
    FROM stored_customers"""
