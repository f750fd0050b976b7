"""Jobs that analyze the load run log (``id``, ``name``, ``num_of_rows``, ``start_date`` and ``end_date``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import format_millis, millis_between
from stowage.model import LOAD_DATABASE, SCHEMAS
from stowage.operators.joins import lookup_join
from stowage.operators.ordering import look_back, number_rows
from stowage.plans.traces import PAGE_SPLIT, PAGE_WRITE, is_database_event


def load_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs numbered by id, with durations in milliseconds and as text (both null for unfinished runs)."""
    runs = spark.read.schema(SCHEMAS["load_runs"]).parquet(
        f"{data_dir}/load_runs.parquet"
    )
    return (
        number_rows(runs, ["id"])
        .select("id", "row_no", "name", "num_of_rows", "start_date", "end_date")
        .withColumn("diff_ms", millis_between("start_date", "end_date"))
        .withColumn("diff_text", format_millis("diff_ms"))
    )


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load variants by duration and rows per second.

    Spark's built-in median collects all of a group's values in a single task. To avoid that, rank
    the durations across tasks and average the one or two middle values.
    """
    runs = spark.read.schema(SCHEMAS["load_runs"]).parquet(
        f"{data_dir}/load_runs.parquet"
    )
    duration_counts = (
        _with_variant_and_duration(runs)
        .groupBy("variant", "timed_ms")
        .agg(
            F.count("*").alias("runs"),
            F.count("timed_ms").alias("timed"),
            F.sum("num_of_rows").alias("n_rows"),
        )
    )
    n_timed = F.col("timed")
    n_shorter = F.col("shorter")
    ranked = look_back(
        duration_counts, ["variant"], ["timed_ms"], sums={"shorter": n_timed}
    )
    totals = ranked.groupBy("variant").agg(F.sum(n_timed).alias("all_timed"))
    is_median_rank = F.col("all_timed").between(
        2 * n_shorter, 2 * (n_shorter + n_timed)
    )
    return (
        lookup_join(ranked, totals, ["variant"])
        .groupBy("variant")
        .agg(
            F.sum("runs").alias("n_runs"),
            F.sum(n_timed).alias("n_timed"),
            F.sum(F.when(n_timed > 0, F.col("n_rows")).otherwise(0)).alias(
                "total_rows"
            ),
            F.zeroifnull(F.sum(n_timed * F.col("timed_ms"))).alias("total_ms"),
            F.avg(F.when(is_median_rank, F.col("timed_ms"))).alias("median_ms"),
        )
        .withColumn(
            "rows_per_second", F.try_divide(1000.0 * F.col("total_rows"), "total_ms")
        )
    )


def load_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on row count per variant, and return each run with the slope and predicted duration.

    Both are null for a variant whose timed runs have fewer than two distinct row counts.
    """
    runs = _with_variant_and_duration(
        spark.read.schema(SCHEMAS["load_runs"]).parquet(f"{data_dir}/load_runs.parquet")
    )
    slope = F.when(
        F.min("num_of_rows") < F.max("num_of_rows"),
        F.regr_slope("timed_ms", "num_of_rows"),
    )
    variant_models = (
        runs.filter(F.isnotnull("timed_ms"))
        .groupBy("variant")
        .agg(
            F.count("*").alias("n_train"),
            slope.alias("ms_per_row"),
            F.avg("num_of_rows").alias("mean_rows"),
            F.avg("timed_ms").alias("mean_ms"),
        )
    )
    return lookup_join(runs, variant_models, ["variant"], "left").select(
        "id",
        "variant",
        F.zeroifnull("n_train").alias("n_train"),
        "actual_ms",
        "ms_per_row",
        (
            F.col("mean_ms")
            + F.col("ms_per_row") * (F.col("num_of_rows") - F.col("mean_rows"))
        ).alias("expected_ms"),
    )


def _with_variant_and_duration(runs: DataFrame) -> DataFrame:
    """Return each run with its duration and ``variant`` (the lowercased, right-trimmed name).

    ``timed_ms`` holds only valid durations: it is null if the run is unfinished or ends before it starts.
    """
    duration_ms = millis_between("start_date", "end_date")
    return runs.select(
        "id",
        F.lower(F.rtrim("name")).alias("variant"),
        "num_of_rows",
        duration_ms.alias("actual_ms"),
        F.when(duration_ms >= 0, duration_ms).alias("timed_ms"),
    )


def load_run_trace_activity(
    spark: SparkSession, data_dir: str, database: str = LOAD_DATABASE
) -> DataFrame:
    """Count page writes and page splits in each finished run's ``[start_date, end_date)`` interval.

    Runs can overlap, so a range join would match each event to many runs. Instead, compute cumulative
    event counts over a single timeline and subtract the count at each run's start from the count at its end.
    """
    runs = spark.read.schema(SCHEMAS["load_runs"]).parquet(
        f"{data_dir}/load_runs.parquet"
    )
    events = spark.read.schema(SCHEMAS["trace_events"]).parquet(
        f"{data_dir}/trace_events.parquet"
    )
    is_split = F.col("event_name") == PAGE_SPLIT
    event_counts = (
        events.filter(is_database_event(database, PAGE_WRITE, PAGE_SPLIT))
        .select("event_id", "ts", "event_name")
        .distinct()
        .groupBy("ts")
        .agg(
            F.count_if(~is_split).alias("writes"), F.count_if(is_split).alias("splits")
        )
    )
    start = F.struct(F.col("start_date").alias("ts"), F.lit(-1).alias("sign"))
    end = F.struct(
        F.greatest("start_date", "end_date").alias("ts"), F.lit(1).alias("sign")
    )
    run_boundaries = runs.filter(F.isnotnull("end_date")).select(
        "id", "name", F.inline(F.array(start, end))
    )
    # Run boundaries sort before events with the same timestamp.
    cumulative_counts = look_back(
        event_counts.unionByName(run_boundaries, allowMissingColumns=True),
        keys=[],
        order=["ts", F.asc_nulls_last("id")],
        sums={"n_writes": F.col("writes"), "n_splits": F.col("splits")},
    )
    return (
        cumulative_counts.filter(F.isnotnull("id"))
        .groupBy("id", "name")
        .agg(
            *(
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in ("n_writes", "n_splits")
            )
        )
    )
