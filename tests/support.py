"""Shared test helpers."""

import json
import math
import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from stowage import Table, TableSpec
from stowage.model import CUSTOMERS, SCHEMAS
from stowage.operators import joins
from stowage.scratch import new_scratch_path


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_customer_table(
    spark: SparkSession, data_dir: str, spec: TableSpec = CUSTOMERS
) -> Table:
    """Create a table from ``stored_customers``, with a separate location for offloaded values."""
    root_dir = new_scratch_path(spark, "test")
    table = Table.create(spark, f"{root_dir}/customers", spec, f"{root_dir}/values")
    table.append(read_input(spark, data_dir, "stored_customers"), check_key=False)
    return table


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows([tuple(row) for row in df.collect()])


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(sql)
        return result.columns, _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_duckdb_query(data_dir, sql)
    actual = collect_sorted_rows(df)
    assert df.columns == columns
    assert len(actual) == len(expected)
    assert [
        (a, b) for a, b in zip(actual, expected) if not all(map(_values_match, a, b))
    ] == []


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the files read, after pruning, by scans that include ``column``."""

    def count_files(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numFiles").value() * (
                column in node.requiredSchema().fieldNames()
            )
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            return count_files(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        return sum(
            count_files(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_files(df._jdf.queryExecution().executedPlan())


def largest_partition_share(df: DataFrame) -> float:
    partition_counts_df = (
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` and ``shuffled`` in the block, populated on exit from a temporary event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    event_log_conf = context.getConf().set("spark.eventLog.compress", "false")
    event_log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir),
            event_log_conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield counts
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "block").read_text().splitlines():
            if '"SparkListenerTaskEnd"' in line and (
                metrics := json.loads(line).get("Task Metrics")
            ):
                counts["read"] += metrics["Input Metrics"]["Records Read"]
                counts["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cluster_conditions(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs by disabling partition coalescing and broadcast joins, and use a time zone with DST."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, conf_overrides), patch.object(
        joins, "BROADCAST_LIMIT_BYTES", 0
    ):
        yield


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ],
    )


def _values_match(a: object, b: object) -> bool:
    return a == b or (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, abs_tol=1e-6)
    )
