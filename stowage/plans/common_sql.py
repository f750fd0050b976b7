"""DuckDB SQL fragments for rules shared by several jobs."""

SMALL_COLUMNS = (
    "c_custkey, c_mktsegment, c_nationkey, c_name, c_address, c_phone, c_acctbal"
)
DIGESTS = "sha256(c_comment) AS comment_sha256, sha256(c_companylogo) AS logo_sha256"
LOGO = "octet_length(c_companylogo) AS logo_bytes, sha256(c_companylogo) AS logo_sha256"
TEXT_BYTES = "coalesce(strlen(c_name), 0) + coalesce(strlen(c_address), 0) + coalesce(strlen(c_comment), 0)"
PLACEHOLDER = r"'\x00'::BLOB"
CUTOVER = "TIMESTAMP '2025-03-04 12:00:00'"

IS_VALID_INTAKE = """(
    c_custkey IS NOT NULL AND c_nationkey IS NOT NULL
    AND coalesce(strlen(c_mktsegment), 0) <= 10 AND coalesce(strlen(c_name), 0) <= 256
    AND coalesce(strlen(c_address), 0) <= 40 AND coalesce(strlen(c_phone), 0) <= 15
    AND coalesce(strlen(c_comment), 0) <= 8000)"""

INTAKE_RECORDS = f"""(
    SELECT DISTINCT * REPLACE (if(logo_omitted, {PLACEHOLDER}, c_companylogo) AS c_companylogo)
    FROM customer_intake)"""


def value_placement_sql(
    rows: str,
    key: str = "c_custkey",
    fixed: int = 45,
    logo: str = "octet_length(c_companylogo)",
    force: bool = False,
    budget: int = 8060,
) -> str:
    """Build SQL for four rows per customer with ``value_bytes`` and ``moved``, using a longest-first running sum.

    ``logo`` is the logo length expression, ``fixed`` the size of the fixed-width columns; ``force`` offloads all logos.
    """
    return f"""(
    WITH sized AS (
        SELECT {key}, position, ['c_name', 'c_address', 'c_comment', 'c_companylogo'][position] AS column_name,
               [strlen(c_name), strlen(c_address), strlen(c_comment), {logo}][position] AS value_bytes,
               {force} AND position = 4 AND value_bytes IS NOT NULL AS forced,
               if(forced, 24, coalesce(value_bytes, 0)) AS held
        FROM {rows}, unnest([1, 2, 3, 4]) AS positions(position)
    )
    SELECT *, forced OR {fixed} + sum(held) OVER whole_row - coalesce(sum(greatest(held - 24, 0)) OVER longer, 0)
                        > {budget} AS moved
    FROM sized
    WINDOW whole_row AS (PARTITION BY {key}),
           longer AS (PARTITION BY {key} ORDER BY held DESC, position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )"""


def row_placement_sql(
    rows: str, key: str = "c_custkey", fixed: int = 45, **options
) -> str:
    """Build SQL for each customer's storage tier and inline and offloaded bytes. See `value_placement_sql`."""
    return f"""(
    SELECT {key},
           CASE WHEN bool_or(moved AND position = 4) THEN 'LOB' WHEN bool_or(moved) THEN 'ROW_OVERFLOW'
                ELSE 'IN_ROW' END AS tier,
           ({fixed} + coalesce(sum(value_bytes), 0))::BIGINT AS row_bytes,
           ({fixed} + sum(if(moved, 24, held)))::BIGINT AS base_bytes,
           sum(if(moved, value_bytes, 0))::BIGINT AS moved_bytes,
           (count(*) FILTER (moved))::INT AS n_moved,
           max(value_bytes) FILTER (position = 4) AS logo_size
    FROM {value_placement_sql(rows, key, fixed, **options)}
    GROUP BY ALL)"""


def total(expression: str, alias: str | None = None) -> str:
    """Build SQL for a BIGINT sum that defaults to 0 when there are no values."""
    return f"coalesce(sum({expression}), 0)::BIGINT AS {alias or expression}"


def millis_between_sql(start: str, end: str) -> str:
    """Build SQL that counts the millisecond boundaries crossed between two timestamps."""
    return f"date_diff('millisecond', {start}, {end})"
