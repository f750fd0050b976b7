"""Spark catalog views that let any session query a table in plain SQL with offloaded values rehydrated.

Each published table has one permanent internal view in `VIEW_NAMESPACE` over the files of its latest version.
The view name is derived from the table path, so any writer can find and redefine it on commit.
User-facing views are static views over the internal one, so they all update atomically. The table itself
stores no view metadata. The views persist for the lifetime of the catalog.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stowage.operators.joins import PIECES_PER_PARTITION, fits_broadcast
from stowage.operators.offload import REF_TYPE, SIDE_ROW_BYTES, digest_prefix_sql
from stowage.operators.placement import IN_ROW, LOB, ROW_OVERFLOW, ref_of
from stowage.sources.location import Location
from stowage.sources.parquet import estimate_sort_tasks
from stowage.sources.snapshot import Snapshot
from stowage.spec import TableSpec, identifier

VIEW_NAMESPACE = "stowage"

# View property keys: NAMES lists an internal view's user-facing views; SOURCE points each back to the internal view.
NAMES, SOURCE = "stowage.names", "stowage.source"

# Column of the internal view that holds each row's item count and byte size per allocation unit.
UNITS_COLUMN = "_units"


def get_latest_view_name(spark: SparkSession, path: str) -> str:
    """Return the name of the internal view over the latest version of the table at ``path``, once published."""
    return f"{VIEW_NAMESPACE}.table_{hashlib.sha256(Location(spark, path).uri().encode()).hexdigest()[:24]}"


def publish(snapshot: Snapshot, name: str, columns: Sequence[str]) -> None:
    """Create view ``name`` over ``columns`` of the table's latest version. Only views created here can be replaced."""
    spark = snapshot.spark
    latest_view = get_latest_view_name(snapshot.spark, snapshot.path)
    name = ".".join(
        map(identifier, [spark.catalog.currentDatabase(), *name.split(".")][-2:])
    )
    query = f"SELECT {', '.join(f'`{snapshot.spec[column].name}`' for column in columns)} FROM {latest_view}"
    if spark.catalog.tableExists(name) and SOURCE not in _get_view_properties(
        spark, name
    ):
        raise ValueError(f"{name} is taken by another table or view")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {VIEW_NAMESPACE}")
    define(spark, latest_view, _snapshot_read_sql(snapshot))
    view_names = " ".join(
        sorted({name, *_get_view_properties(spark, latest_view).get(NAMES, "").split()})
    )
    spark.sql(
        f"ALTER VIEW {latest_view} SET TBLPROPERTIES ('{NAMES}' = '{view_names}')"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{SOURCE}' = '{latest_view}') AS {query}"
    )


def follow(snapshot: Snapshot) -> None:
    """Point the table's views, if any, at ``snapshot``. Creating or dropping a table drops its user-facing views."""
    spark = snapshot.spark
    latest_view = get_latest_view_name(snapshot.spark, snapshot.path)
    if not spark.catalog.tableExists(latest_view):
        return
    if snapshot.version.operation in ("create", "drop"):
        for name in _get_view_properties(spark, latest_view).get(NAMES, "").split():
            if (
                spark.catalog.tableExists(name)
                and _get_view_properties(spark, name).get(SOURCE) == latest_view
            ):
                spark.sql(f"DROP VIEW {name}")
    define(spark, latest_view, _snapshot_read_sql(snapshot))


def define(spark: SparkSession, view: str, query: str) -> None:
    """Create or alter a view. Replacing it instead would briefly make it unavailable to readers."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_view_properties(spark: SparkSession, view: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect())


def _snapshot_read_sql(snapshot: Snapshot) -> str:
    """Build the SQL equivalent of `Snapshot.read`, with `UNITS_COLUMN` added.

    Each side table is grouped by its join key. This proves to the optimizer that the join adds no rows, so it
    eliminates the join and the scan from queries that do not use the column. The largest column by bytes is
    joined last, so its values are shuffled only once.
    """
    spec, hints, joins = snapshot.spec, [], []
    column_exprs = {name: f"base.`{name}`" for name in spec.stored_names}
    for name in sorted(
        snapshot.side_folders, key=lambda name: snapshot.version.side_size(name)[1]
    ):
        column_hints, column_joins = _side_join_sql(snapshot, name)
        hints.append(column_hints)
        joins.append(column_joins)
        column_exprs[
            name
        ] = f"""
            CASE WHEN base.{ref_of(name)} IS NULL THEN base.`{name}`
                 WHEN side_{name}.address IS NOT NULL THEN CAST(side_{name}.value AS {spec[name].stored_type})
                 ELSE raise_error('the side table of {name} lacks the value ' || base.{ref_of(name)}.sha256) END"""
    computed_exprs = (
        f"CAST({f.computed} AS {f.stored_type}) AS `{f.name}`"
        for f in spec.fields
        if f.computed
    )
    return f"""
        SELECT {", ".join(["*", *computed_exprs])} FROM (
            SELECT {f"/*+ {', '.join(hints)} */" if hints else ""}
                   {", ".join(f"{expr} AS `{name}`" for name, expr in column_exprs.items())}, {_units(spec)} AS {UNITS_COLUMN}
            FROM {_base_rows_sql(snapshot)} {" ".join(joins)})"""


def _side_join_sql(snapshot: Snapshot, name: str) -> tuple[str, str]:
    """Build the hints and joins that rehydrate one column, using a broadcast or salted join like `lookup_join`.

    A side table too large to broadcast is also joined on its partition, which is derived from the reference.
    This enables dynamic partition pruning based on the rows that pass the query's filters. The join's tasks
    are sized from the recorded lengths of the table's values, and the values are sorted only in those tasks.
    """
    root = Location(snapshot.spark, snapshot.side_path).uri()
    ref = f"base.{ref_of(name)}"
    folders = [
        folder.relative_path
        for folder in snapshot.version.values
        if folder.column == name
    ]
    source_sql = f"{_parquet_source_sql(root, folders)} WITH ('basePath' = {quote_literal(root)})"
    values_sql = f"(SELECT concat_ws('/', write_id, prefix) AS part, stored_in || sha256 AS address, value FROM {source_sql})"
    join_key = f"coalesce({ref}.stored_in || {ref}.sha256, '')"
    n_values, value_bytes = snapshot.version.side_size(name)
    if fits_broadcast(n_values * SIDE_ROW_BYTES + value_bytes):
        side_sql = f"(SELECT address, any_value(value) AS value FROM {values_sql} GROUP BY address)"
        return (
            f"BROADCAST(side_{name})",
            f"LEFT JOIN {side_sql} side_{name} ON side_{name}.address = {join_key}",
        )

    n_shuffle_partitions = int(snapshot.spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        n_shuffle_partitions,
        estimate_sort_tasks(
            sum(
                snapshot.version.side_size(column)[1]
                for column in snapshot.side_folders
            )
        ),
    )
    max_salts = PIECES_PER_PARTITION * n_tasks
    hot_keys_sql = f"""(
        SELECT {join_key} AS address, ceil(count(*) * {max_salts} / (SELECT count(*) FROM {_base_rows_sql(snapshot)})) AS n_salts
        FROM {_base_rows_sql(snapshot)} GROUP BY 1 HAVING n_salts > 1)"""
    side_sql = f"""(
        SELECT part, address, salt, any_value(value) AS value
        FROM (SELECT /*+ REPARTITION({n_tasks}, part, address, salt) */
                     part, address, value, explode(sequence(0L, coalesce(n_salts, 1) - 1)) AS salt
              FROM (SELECT /*+ BROADCAST(hot) */ * FROM {values_sql} LEFT JOIN {hot_keys_sql} hot USING (address)))
        GROUP BY part, address, salt)"""
    prefix = digest_prefix_sql(f"{ref}.sha256", snapshot.spec.placement.prefix_bits)
    joins = f"""
        LEFT JOIN {hot_keys_sql} hot_{name} ON hot_{name}.address = {join_key}
        LEFT JOIN {side_sql} side_{name} ON side_{name}.part = concat_ws('/', {ref}.stored_in, {prefix})
            AND side_{name}.address = {join_key}
            AND side_{name}.salt = pmod(base._lot, coalesce(hot_{name}.n_salts, 1))"""
    return f"BROADCAST(hot_{name}), MERGE(side_{name})", joins


def _base_rows_sql(snapshot: Snapshot) -> str:
    """Build the ``base`` relation. ``_lot`` is a per-row hash used for salting, deterministic across task retries."""
    types = {field.name: field.stored_type for field in snapshot.spec.stored}
    types |= {ref_of(field.name): REF_TYPE for field in snapshot.spec.movable}

    def build_select(source_columns: Sequence[str], suffix: str) -> str:
        column_exprs = (
            f"CAST({f'`{name}`' if name in source_columns else 'NULL'} AS {types[name]}) AS `{name}`"
            for name in types
        )
        return f"SELECT {', '.join(column_exprs)}, {suffix}"

    row_hash = "xxhash64(_metadata.file_name, _metadata.row_index) AS _lot"
    managed_paths = [part for part in snapshot.version.parts if ":" not in part]
    attached_paths = [
        part.rpartition("/") for part in snapshot.version.parts if ":" in part
    ]
    scans = [
        build_select(
            snapshot.spec.stored_names,
            f"{row_hash} FROM {_parquet_source_sql(root, [name])}",
        )
        for root, _, name in attached_paths
    ]
    if managed_paths:
        scans.append(
            build_select(
                list(types),
                f"{row_hash} FROM {_parquet_source_sql(snapshot.uri, managed_paths)}",
            )
        )
    return f"({' UNION ALL '.join(scans) or build_select([], '0L AS _lot WHERE false')}) base"


def _parquet_source_sql(root: str, paths: Sequence[str]) -> str:
    return "parquet.`" + f"{root}/{{{','.join(paths)}}}".replace("`", "``") + "`"


def _units(spec: TableSpec) -> str:
    """Build a SQL struct of a row's item count and byte size per allocation unit, without reading side tables."""

    def build_offload_stats(large: bool) -> tuple[str, str]:
        refs = [
            f"base.{ref_of(field.name)}"
            for field in spec.movable
            if field.large == large
        ]
        counts = (f"int({ref} IS NOT NULL)" for ref in refs)
        lengths = (f"zeroifnull({ref}.bytes)" for ref in refs)
        return " + ".join(["0L", *counts]), " + ".join(["0L", *lengths])

    overflow = build_offload_stats(large=False)
    lob = build_offload_stats(large=True)
    inline_sizes = [
        f"{spec.fixed_bytes}L",
        *(f"zeroifnull(octet_length(base.`{field.name}`))" for field in spec.variable),
    ]
    in_row = "1L", " + ".join(
        [*inline_sizes, f"{spec.placement.ref_bytes} * ({overflow[0]} + {lob[0]})"]
    )
    units = {IN_ROW: in_row, ROW_OVERFLOW: overflow, LOB: lob}
    struct_fields = (
        f"struct({n_items} AS n_items, {size} AS bytes) AS {unit}"
        for unit, (n_items, size) in units.items()
    )
    return f"struct({', '.join(struct_fields)})"
