"""Load jobs that report where payloads are stored and the resulting storage and read costs."""

import hashlib
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stowage.functions import byte_length, format_millis
from stowage.model import (
    INTAKE,
    KEY,
    LARGE_PAYLOAD,
    LOGO,
    LOGO_FIELD,
    MASTER,
    MASTER_WITH_LOGO,
    NATION,
    PAYLOAD_SOURCES,
    RUN_LOG,
    SCHEMAS,
    SMALL_PAYLOAD,
)
from stowage.operators.constraints import rename_by_position, require_unique_key
from stowage.operators.copies import build_covering_copy
from stowage.operators.joins import lookup_join
from stowage.operators.placement import (
    footprint,
    place,
    ref_of,
    size_column_name,
    total_width,
)
from stowage.operators.updates import (
    append_with_identity,
    insert_values,
    exclude_already_loaded,
    filter_by_subquery,
    lookup_payload,
)
from stowage.scratch import new_scratch_path
from stowage.sources.catalog import CatalogTable, Namespace
from stowage.sources.snapshot import Snapshot
from stowage.sources.table import Table
from stowage.sources.versions import IdempotencyKey
from stowage.spec import (
    OFFLOAD_FORCED,
    INLINE,
    OFFLOAD_LARGE_ONLY,
    Field,
    Identity,
    TableSpec,
)

# Incremental loads process records from before this timestamp in their first run.
CUTOVER = "2025-03-04 12:00:00"

# Scheduled load names in execution order. The last is a rerun of the previous load.
SCHEDULED_LOADS = ("inline, small logo", "initial fill", "initial fill")

TIMING_SCHEMA = (
    "location string, payload_id bigint, step string, n_rows bigint, logo_bytes bigint, table_bytes bigint,"
    " seconds double"
)


def load_with_payload(
    spark: SparkSession,
    data_dir: str,
    name: str = "large logo",
    row_count: int = 0,
    small_picture: bool = False,
    recreate: bool = False,
    home: str = "",
) -> DataFrame:
    """Load customers with a logo (the large one by default) and return the target table's rows.

    The target table and run log persist in ``home`` for later runs, and can be queried as ``customers``
    and ``load_runs`` in its `loader_namespace`. See `Loader.run` for the other arguments.
    """
    customers = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    namespace = loader_namespace(spark, home or new_scratch_path(spark, "loader"))
    loader = Loader(namespace, customers, lookup)
    run_log_df = loader.run(name, row_count, small_picture, recreate)
    if home:
        namespace.publish()
    snapshot = loader.target.snapshot()
    run_log_df.write.parquet(
        f"{snapshot.path}/reports/run_log/version={snapshot.version.number}"
    )
    return snapshot.read([*MASTER.names, LOGO], {LOGO: byte_length}).withColumnRenamed(
        LOGO, "logo_bytes"
    )


def lasting_loader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same table twice to show that truncating preserves its placement policy and recreating resets it."""
    home = new_scratch_path(spark, "loader")
    loader_namespace(spark, home).versioned_table(
        "customers", MASTER_WITH_LOGO.but(placement=OFFLOAD_FORCED)
    )

    def load_and_summarize(name: str, recreate: bool) -> DataFrame:
        load_with_payload(
            spark, data_dir, name, small_picture=True, recreate=recreate, home=home
        )
        namespace = loader_namespace(spark, home)
        n_logged = namespace.catalog_table("load_runs", RUN_LOG).read().count()
        snapshot = namespace.versioned_table("customers", MASTER_WITH_LOGO).snapshot()
        return place(snapshot.base, snapshot.spec).select(
            F.lit(name).alias("name"),
            F.lit(n_logged).cast("bigint").alias("n_logged"),
            F.count("*").alias("n_rows"),
            F.count(ref_of(LOGO)).alias("n_logos_apart"),
            F.zeroifnull(F.sum("base_bytes")).alias("base_bytes"),
        )

    truncate_report_df = load_and_summarize("kept", recreate=False)
    return truncate_report_df.unionByName(load_and_summarize("rebuilt", recreate=True))


def logged_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the target table three times, appending to the existing run log, and return the log."""
    customers = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    previous_runs = spark.read.schema(SCHEMAS["load_runs"]).parquet(
        f"{data_dir}/load_runs.parquet"
    )
    with Namespace.temporary(spark, "reloads") as namespace:
        loader = Loader(namespace, customers, lookup)
        loader.log.append(previous_runs, check_key=False)
        loader.run("first", small_picture=True, recreate=True)
        loader.run("second", row_count=1000)
        loader.run("third", small_picture=True)
        is_finished = (F.col("end_date") >= F.col("start_date")).eqNullSafe(True)
        return loader.log.read().select(
            "id", "name", "num_of_rows", "rows_written", is_finished.alias("finished")
        )


def default_placement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customers with the small logo, then the large one; report each load's size and bytes read by tier."""
    reports = []
    for payload_id, snapshot in _load_each_logo(
        spark, data_dir, separate_location=False
    ).items():
        with_logo_df = snapshot.fetch(
            place(snapshot.base, snapshot.spec), [LOGO], {LOGO: byte_length}
        )
        footprint_df = footprint(with_logo_df, logo_bytes=F.zeroifnull(F.sum(LOGO)))
        reports.append(
            footprint_df.join(
                _bytes_read_per_tier(snapshot, MASTER.names), "tier"
            ).select(
                F.lit(payload_id).cast("bigint").alias("payload_id"),
                "tier",
                "n_rows",
                "base_bytes",
                "moved_bytes",
                "logo_bytes",
                F.col("bytes_read").alias("narrow_read_bytes"),
            )
        )
    return reports[0].unionByName(reports[1])


def separate_location_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customers with each logo into a table with a separate offload location; report storage usage.

    A report of the bytes read with and without the logo is written alongside the table.
    """
    usage_reports, read_reports = [], []
    for payload_id, snapshot in _load_each_logo(
        spark, data_dir, separate_location=True
    ).items():
        payload_id_col = F.lit(payload_id).cast("bigint").alias("payload_id")
        usage_reports.append(location_usage(snapshot).select(payload_id_col, "*"))
        with_logo_df = _bytes_read_per_tier(snapshot, MASTER_WITH_LOGO.names).toDF(
            "tier", "with_logo"
        )
        without_logo_df = _bytes_read_per_tier(snapshot, MASTER.names).toDF(
            "tier", "without_logo"
        )
        read_reports.append(
            with_logo_df.join(without_logo_df, "tier").select(payload_id_col, "*")
        )
    read_reports[0].unionByName(read_reports[1]).write.parquet(
        f"{snapshot.path}/reports/bytes_read"
    )
    return usage_reports[0].unionByName(usage_reports[1])


def covering_copy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers with offloaded logos, build a covering copy by nation with the logo, and report both sizes."""
    customers = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    home = new_scratch_path(spark, "covering_copy")
    table = Table.create(
        spark,
        f"{home}/customers",
        MASTER_WITH_LOGO.but(placement=OFFLOAD_LARGE_ONLY),
        f"{home}/values",
    )
    snapshot = append_with_logo(table, customers, lookup, SMALL_PAYLOAD)
    usage_df = location_usage(snapshot)
    usage_df.write.parquet(f"{table.path}/reports/usage_before_copy")
    covering_copy = build_covering_copy(
        snapshot, f"{home}/by_nation", by=[NATION], include=[LOGO]
    )
    return (
        spark.read.schema(usage_df.schema)
        .parquet(f"{table.path}/reports/usage_before_copy")
        .select(F.lit(1).alias("copy_id"), "*")
        .unionByName(
            location_usage(covering_copy.snapshot()).withColumn("copy_id", F.lit(2))
        )
    )


def layout_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark a load, scans with and without the logo, and a point lookup for each logo and storage location.

    Reads materialize full rows, including the entire logo when selected. ``n_rows`` is the number of rows
    written or read, ``logo_bytes`` the logo bytes read, and ``table_bytes`` the table's size on disk.
    """
    customers = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    max_key = customers.agg(F.max(KEY)).first()[0]
    timings = []
    for location, payload_id in product(
        ("default", "separate"), (SMALL_PAYLOAD, LARGE_PAYLOAD)
    ):
        home = new_scratch_path(spark, "timings")
        side_path = f"{home}/values" if location == "separate" else None
        table = Table.create(spark, f"{home}/customers", MASTER_WITH_LOGO, side_path)
        start = time.perf_counter()
        snapshot = append_with_logo(table, customers, lookup, payload_id)
        seconds = time.perf_counter() - start
        table_bytes = snapshot.n_stored_bytes
        step_metrics = [
            ("load", snapshot.version.n_written, None, table_bytes, seconds)
        ]

        readers = {
            "scan_with_logo": snapshot.read,
            "scan_without_logo": partial(snapshot.read, MASTER.names),
            "point_read": partial(snapshot.find, max_key),
        }
        for step, read in readers.items():
            start = time.perf_counter()
            observation = Observation()
            df = read()
            logo_bytes = F.sum(byte_length(LOGO) if LOGO in df.columns else F.lit(0))
            df = df.observe(
                observation,
                F.count("*").alias("n_rows"),
                logo_bytes.alias("logo_bytes"),
            )
            df.write.format("noop").mode("append").save()
            seconds = time.perf_counter() - start
            step_metrics.append(
                (
                    step,
                    observation.get["n_rows"],
                    observation.get["logo_bytes"],
                    table_bytes,
                    seconds,
                )
            )
        timings += [(location, payload_id, *metrics) for metrics in step_metrics]
    report = F.array(
        *(
            F.struct(*map(F.lit, timing)).cast(f"struct<{TIMING_SCHEMA}>")
            for timing in timings
        )
    )
    return spark.tvf.inline(report).withColumn(
        "rows_per_second", F.col("n_rows") / F.col("seconds")
    )


def top_n_load(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Load the ``n`` customers with the lowest keys into a new table and return them with row numbers."""
    customers = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    top_df = (
        customers.orderBy(KEY)
        .limit(n)
        .withColumn("row_no", F.row_number().over(Window.orderBy(KEY)))
    )
    spec = MASTER.but(order=(), placement=INLINE).with_fields(Field("row_no", "bigint"))
    return (
        Table.create(spark, new_scratch_path(spark, "first_customers"), spec)
        .append(top_df, check_key=False)
        .read()
    )


def assign_identity(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER
) -> DataFrame:
    """Append all events to a table in two batches, continuing its identity sequence across them."""
    events = spark.read.schema("event_id bigint, ts timestamp_ntz").parquet(
        f"{data_dir}/trace_events.parquet"
    )
    spec = (
        TableSpec.like(events)
        .with_fields(Field("id", "bigint"))
        .but(key=("id",), identity=Identity("id"))
    )
    table = Table.create(spark, new_scratch_path(spark, "numbered_events"), spec)
    is_before_cutover = F.col("ts") < F.lit(cutover).cast("timestamp_ntz")
    for batch_filter in (is_before_cutover, ~is_before_cutover):
        append_with_identity(
            table, events.filter(batch_filter).distinct(), order=["ts", "event_id"]
        )
    return table.read()


def guarded_batch_load(
    spark: SparkSession, data_dir: str, cutover: str = CUTOVER
) -> DataFrame:
    """Run an idempotent batch load three times to show that each batch is appended exactly once.

    The first run receives the batches that started arriving before ``cutover``; the others receive all batches.
    """
    intake = spark.read.schema(INTAKE.ddl).parquet(
        f"{data_dir}/customer_intake.parquet"
    )
    spec = INTAKE.with_fields(Field("loaded_in", "int")).but(key=("intake_id",))
    table = Table.create(spark, new_scratch_path(spark, "batches"), spec)
    early_ids = (
        intake.filter(F.col("received_at") < F.lit(cutover).cast("timestamp_ntz"))
        .select("batch_id")
        .distinct()
    )
    early_batches = lookup_join(intake, early_ids, ["batch_id"], "left_semi")
    for run_no, source_df in enumerate((early_batches, intake, intake), start=1):
        new_rows = exclude_already_loaded(
            source_df, table, guard="batch_id"
        ).dropDuplicates(["intake_id"])
        table.append(new_rows.withColumn("loaded_in", F.lit(run_no)), check_key=False)
    return (
        table.read()
        .groupBy("batch_id", "loaded_in")
        .agg(
            F.count("*").alias("n_rows"),
            F.zeroifnull(F.sum(F.octet_length(LOGO))).alias("logo_bytes"),
        )
    )


def load_unless_logged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt three scheduled loads, skipping any whose name already has a completed run in the run log."""
    customers = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    previous_runs = spark.read.schema(SCHEMAS["load_runs"]).parquet(
        f"{data_dir}/load_runs.parquet"
    )
    home = new_scratch_path(spark, "scheduled_load")
    target = Table.create(
        spark,
        f"{home}/customers",
        MASTER_WITH_LOGO.but(key=(), order=(), placement=INLINE),
    )
    log = Table.create(spark, f"{home}/load_runs", RUN_LOG)
    log.append(previous_runs, check_key=False)

    logo_df = lookup.filter(F.col("id") == SMALL_PAYLOAD).select(PAYLOAD_SOURCES[LOGO])
    source_df = customers.filter(logo_df.exists()).withColumn(
        "picture", logo_df.scalar()
    )
    reports = []
    for attempt_no, name in enumerate(SCHEDULED_LOADS, start=1):
        has_run = append_if_not_logged(target, log, name, source_df)
        report = target.read([LOGO]).agg(
            F.lit(attempt_no).alias("attempt_no"),
            F.lit(name).alias("name"),
            F.lit(not has_run).alias("skipped"),
            F.count("*").alias("n_rows"),
            F.zeroifnull(F.sum(byte_length(LOGO))).alias("logo_bytes"),
        )
        reports.append(
            report.withColumn("n_logged", log.read(["id"]).agg(F.count("*")).scalar())
        )
    return reduce(DataFrame.union, reports)


def append_if_not_logged(target: Table, log: Table, name: str, df: DataFrame) -> bool:
    """Append ``df`` to ``target`` by position and log the run, unless ``log`` has a completed run named ``name``.

    Both writes evaluate that condition in their own query plans. Returns whether the load ran. If an attempt fails
    between the writes, the retry detects the committed append and only logs the run, with null ``rows_written``.
    """
    log_snapshot = log.snapshot()
    before = target.snapshot()
    idempotency_key = IdempotencyKey(f"load {name}", 1)
    should_run = (
        ~log_snapshot.read()
        .filter((F.col("name") == name) & (F.col("end_date") >= F.col("start_date")))
        .exists()
    )
    start = _utc_now()
    after = target.append(
        filter_by_subquery(rename_by_position(df, before.spec), should_run),
        step=idempotency_key,
        based_on=before,
    )
    n_rows = (
        after.version.n_written if after.version.number > before.version.number else 0
    )
    run = {
        "id": log_snapshot.read(["id"]).agg(F.zeroifnull(F.max("id")) + 1).scalar(),
        "name": name,
        "num_of_rows": n_rows,
        "start_date": str(start),
        "end_date": str(max(start, _utc_now())),
        "rows_written": None if before.version.includes(idempotency_key) else n_rows,
    }
    entry = (
        log.spark.range(1, numPartitions=1)
        .filter(should_run)
        .select(*(F.lit(v).alias(k) for k, v in run.items()))
    )
    return (
        log.append(entry, check_key=False, based_on=log_snapshot).version.number
        > log_snapshot.version.number
    )


class Loader:
    """Loads customers from ``source``, described by ``source_spec``, into the ``target`` table and logs each run.

    The namespace's run log is append-only and is created if it does not exist.
    """

    def __init__(
        self,
        namespace: Namespace,
        source: DataFrame,
        lookup: DataFrame,
        source_spec: TableSpec = MASTER,
        target: str = "customers",
    ):
        self._namespace = namespace
        self._source = source
        self._lookup = lookup
        self._target = target
        self._spec = source_spec.with_fields(LOGO_FIELD)
        self.log = namespace.catalog_table("load_runs", RUN_LOG)

    @property
    def target(self) -> Table:
        return self._namespace.versioned_table(self._target, self._spec)

    def run(
        self,
        name: str,
        row_count: int = 0,
        small_picture: bool = False,
        recreate: bool = False,
    ) -> DataFrame:
        """Truncate the target, load customers with keys 1 to ``row_count``, and return the run log ordered by id.

        A ``row_count`` of 0 uses the source row count. Keys outside the range are never loaded,
        even if the range has gaps. ``recreate`` rebuilds the target from the source spec
        plus a logo column. Otherwise the target is truncated and keeps its existing spec.
        """
        row_count = row_count or self._source.count()
        target = self._namespace.versioned_table(
            self._target, self._spec, recreate=bool(recreate)
        )
        target.truncate()
        customers = self._source.filter(F.col(KEY).between(1, row_count))
        payload_id = SMALL_PAYLOAD if small_picture else LARGE_PAYLOAD
        _run_and_log_load(
            self.log,
            name,
            row_count,
            partial(append_with_logo, target, customers, self._lookup, payload_id),
        )
        return (
            self.log.read()
            .withColumn("diff_text", format_millis("diff_ms"))
            .orderBy("id")
        )


def loader_namespace(spark: SparkSession, home: str) -> Namespace:
    """Return the namespace for ``customers`` and ``load_runs`` in ``home``, named from a hash of that path."""
    return Namespace(
        spark,
        f"loader_{hashlib.sha256(home.rstrip('/').encode()).hexdigest()[:16]}",
        home,
    )


def append_with_logo(
    table: Table,
    customers: DataFrame,
    lookup: DataFrame,
    payload_id: int,
    check_key: bool = True,
) -> Snapshot:
    """Append ``customers`` with logo ``payload_id`` from ``lookup``, or append no rows if that id is missing.

    A logo too large to store inline in any row is stored once and referenced by every row.
    """
    payload = lookup_payload(
        lookup, payload_id, PAYLOAD_SOURCES[LOGO], table.spec, LOGO
    )
    customers = customers.filter(F.lit(payload.found))
    return table.append(
        customers, fill=payload.cells, shared=payload.shared, check_key=check_key
    )


def location_usage(table: Snapshot) -> DataFrame:
    """Return counts and total bytes in two rows: one for base rows and one for offloaded values."""
    totals = {
        "base": (F.count("*"), F.sum("base_bytes")),
        "side": (F.sum("n_moved"), F.sum("moved_bytes")),
    }
    locations = [
        F.struct(F.lit(location), *map(F.zeroifnull, agg_exprs))
        for location, agg_exprs in totals.items()
    ]
    return (
        place(table.base, table.spec)
        .agg(F.array(*locations).alias("locations"))
        .select(F.inline("locations").alias("location", "n_rows", "total_bytes"))
    )


def _utc_now() -> datetime:
    """Return the driver's current UTC time. Spark's ``current_timestamp`` is constant within a query."""
    return datetime.now(UTC).replace(tzinfo=None)


def _run_and_log_load(
    log: CatalogTable, name: str, n_requested: int, load_fn: Callable[[], Snapshot]
) -> Snapshot:
    """Call ``load_fn`` to populate an empty table and record the run in ``log``."""
    start = _utc_now()
    snapshot = load_fn()
    run = {
        "name": name,
        "num_of_rows": n_requested,
        "start_date": start,
        "end_date": _utc_now(),
        "rows_written": snapshot.version.n_written,
    }
    insert_values(log, run)
    return snapshot


def _load_each_logo(
    spark: SparkSession, data_dir: str, separate_location: bool
) -> dict[int, Snapshot]:
    """Run a logged load of all customers for each logo and return the table snapshots keyed by payload id.

    Between loads, the table is truncated if it has a separate offload location and recreated otherwise.
    Source key uniqueness is validated once for both loads.
    """
    customers = spark.read.schema(MASTER.ddl).parquet(
        f"{data_dir}/source_customers.parquet"
    )
    lookup = spark.read.schema(SCHEMAS["blob_data"]).parquet(
        f"{data_dir}/blob_data.parquet"
    )
    n_customers = require_unique_key(customers, MASTER.key)
    snapshots = {}
    with Namespace.temporary(spark, "placement") as namespace:
        log = namespace.catalog_table("load_runs", RUN_LOG)
        side_path = (
            (namespace.root / "large_values").path if separate_location else None
        )
        for payload_id, run_name in (
            (SMALL_PAYLOAD, "small logo"),
            (LARGE_PAYLOAD, "large logo"),
        ):
            recreate = payload_id == SMALL_PAYLOAD or not separate_location
            table = namespace.versioned_table(
                "customers", MASTER_WITH_LOGO, recreate=recreate, side_path=side_path
            )
            if not recreate:
                table.truncate()
            load_fn = partial(
                append_with_logo, table, customers, lookup, payload_id, check_key=False
            )
            snapshots[payload_id] = _run_and_log_load(
                log, run_name, n_customers, load_fn
            )
    return snapshots


def _bytes_read_per_tier(table: Snapshot, columns: Sequence[str]) -> DataFrame:
    """Read ``columns``, including offloaded values, and return the total bytes read per storage tier."""
    fields = [table.spec[name] for name in columns]
    length_fns = {
        field.name: byte_length for field in fields if field in table.spec.variable
    }
    return (
        table.fetch(place(table.base, table.spec), list(length_fns), length_fns)
        .select(
            "tier", *(F.col(name).alias(size_column_name(name)) for name in length_fns)
        )
        .groupBy("tier")
        .agg(F.sum(total_width(fields)).alias("bytes_read"))
    )
