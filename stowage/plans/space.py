"""Jobs that report value placement, storage footprint, and the effect of alternative layouts.

Sizes are the logical, uncompressed bytes of the values.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import byte_length
from stowage.model import (
    COMMENT,
    CUSTOMERS,
    KEY,
    LOGO,
    MASTER,
    NATION,
    NOTES,
    SCHEMAS,
    SMALL_COLUMNS,
)
from stowage.operators.constraints import column_default
from stowage.operators.copies import covering_spec
from stowage.operators.ordering import look_back, top_per_group
from stowage.operators.placement import (
    TIERS,
    place,
    compute_placement_from_sizes,
    size_column_name,
    max_tier,
    total_width,
    with_offload_flags,
    with_sizes,
)
from stowage.operators.placement import footprint as totals_per_tier
from stowage.sources.catalog import SPACE_REPORT, Namespace
from stowage.spec import (
    OFFLOAD_FORCED,
    OFFLOAD_OVERSIZED,
    ROW_BUDGET,
    Field,
    Placement,
    TableSpec,
    identifier,
)

SPACE_COLUMNS = ("tier", "n_rows", "base_bytes", "moved_bytes", "payload_bytes")
CANDIDATE_BUDGETS = (512, 2048, ROW_BUDGET, 32_768)
PERCENTILES = (25, 50, 75, 90, 99)
MEGABYTE = 1 << 20


def row_width(
    spark: SparkSession, data_dir: str, budget: int = ROW_BUDGET
) -> DataFrame:
    """Compare each note's width in bytes with the row budget. A row exactly at the budget still fits."""
    notes = spark.read.schema(SCHEMAS["wide_notes"]).parquet(
        f"{data_dir}/wide_notes.parquet"
    )
    width = total_width(NOTES.stored)
    return with_sizes(notes, NOTES).select(
        "id",
        width.alias("row_bytes"),
        (width > budget).alias("over_budget"),
        (budget - width).alias("spare_bytes"),
    )


def classify_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's variable-width values by storage tier: in-row, row overflow or LOB."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    tier_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(size_column_name(field.name)).alias("value_bytes"),
            max_tier([field]).alias("tier"),
        )
        for field in CUSTOMERS.variable
    ]
    return with_offload_flags(with_sizes(customers, CUSTOMERS), CUSTOMERS).select(
        KEY, F.inline(F.array(*tier_structs))
    )


def footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and byte totals per nation and storage tier."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    return (
        totals_per_tier(place(customers, CUSTOMERS), [NATION])
        .select(NATION, *SPACE_COLUMNS)
        .withColumn("space_mb", (F.col("base_bytes") + F.col("moved_bytes")) / MEGABYTE)
    )


def footprint_all_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL table function ``customer_footprint``, then call it for one copy and for all copies.

    Copy 1 is the customer table. Copy 2 is its by-nation covering copy, which includes the logo.
    """
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    by_nation_spec = covering_spec(CUSTOMERS, [NATION], [LOGO])
    copies = {
        1: (customers, CUSTOMERS),
        2: (customers.select(*by_nation_spec.names), by_nation_spec),
    }
    register_footprint_function("customer_footprint", copies)
    return spark.sql("""SELECT 'one' AS report_call, * FROM customer_footprint(1)
           UNION ALL
           SELECT 'all' AS report_call, * FROM customer_footprint(NULL)""").select(
        "report_call", "copy_id", *SPACE_COLUMNS
    )


def register_footprint_function(
    name: str, copies: Mapping[int, tuple[DataFrame, TableSpec]]
) -> None:
    """Register a SQL table function ``name(copy_id)`` that returns the footprint of a table's copies.

    A null ``copy_id`` selects all copies. Only the selected copies are read.
    """
    name = identifier(name)
    reports = [
        totals_per_tier(place(rows, spec)).select(F.lit(copy_id).alias("copy_id"), "*")
        for copy_id, (rows, spec) in copies.items()
    ]
    reduce(DataFrame.unionByName, reports).createOrReplaceTempView(f"{name}_by_copy")
    reports[0].sparkSession.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted INT DEFAULT NULL) RETURNS TABLE
            RETURN SELECT * FROM {name}_by_copy WHERE wanted IS NULL OR copy_id = wanted"""
    )


def space_report_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two tables with different schemas and query their size from another session before and after a load.

    That session uses only SQL. The namespace, including its tables and ``space_report``, remains in the catalog.
    """
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    notes = spark.read.schema(SCHEMAS["wide_notes"]).parquet(
        f"{data_dir}/wide_notes.parquet"
    )
    namespace = Namespace.temporary(spark, "space")
    other_session = spark.newSession()
    namespace.versioned_table("customers", CUSTOMERS).append(customers, check_key=False)
    notes_table = namespace.versioned_table(
        "notes", NOTES.with_fields(Field("id", "bigint", nullable=False, width=4))
    )
    namespace.publish()
    other_session.sql(f"USE {namespace.name}")

    def write_space_report(stage: str) -> None:
        queries = (
            f"SELECT * FROM {SPACE_REPORT}('{name}')" for name in ("Customers", "notes")
        )
        other_session.sql(" UNION ALL ".join(queries)).write.parquet(
            f"{namespace.root.path}/reports/stage={stage}"
        )

    write_space_report("before")
    notes_table.append(notes, check_key=False)
    write_space_report("after")
    reports = spark.read.parquet(f"{namespace.root.path}/reports")
    return reports.select(
        "stage", "table_name", "unit", "n_items", "total_bytes", "space_mb"
    )


def projection_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of a full scan with and without the large columns, in bytes and as a fraction of the total."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    projections = {
        "all": CUSTOMERS.names,
        "no_logo": MASTER.names,
        "no_large": SMALL_COLUMNS,
        "key_only": [KEY],
    }
    totals = [
        F.zeroifnull(F.sum(total_width([CUSTOMERS[name] for name in columns]))).alias(
            label
        )
        for label, columns in projections.items()
    ]
    return (
        with_sizes(customers, CUSTOMERS)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(total_width(CUSTOMERS.stored)).alias("whole"),
            *totals,
        )
        .unpivot(["n_rows", "whole"], list(projections), "projection", "logical_bytes")
        .select(
            "projection",
            "n_rows",
            "logical_bytes",
            F.try_divide("logical_bytes", "whole").alias("share"),
        )
    )


def placement_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare base and side table sizes under three placement policies.

    The policies offload oversized values only, every logo as well, or every logo with placeholders for nulls.
    """
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    policies = {
        "oversized": OFFLOAD_OVERSIZED,
        "forced": OFFLOAD_FORCED,
        "placeholder": OFFLOAD_FORCED,
    }
    footprints = compare_policies(
        customers, CUSTOMERS, policies, fill_nulls=["placeholder"]
    )
    return footprints.select(
        "policy",
        "tier",
        "n_rows",
        "n_moved",
        "base_bytes",
        "max_base_bytes",
        "moved_bytes",
    )


def row_budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare base and side table sizes across candidate row budgets to help choose one."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    footprints = compare_policies(
        customers, CUSTOMERS, {f"budget_{n}": Placement(n) for n in CANDIDATE_BUDGETS}
    )
    budget = F.substring_index("policy", "_", -1).cast("int")
    return footprints.select(
        budget.alias("budget"), "tier", "n_rows", "n_moved", "base_bytes", "moved_bytes"
    )


def compare_policies(
    rows: DataFrame,
    spec: TableSpec,
    policies: Mapping[str, Placement],
    fill_nulls: Collection[str] = (),
) -> DataFrame:
    """Compute the footprint of ``rows`` under each placement policy in a single pass.

    For the policies listed in ``fill_nulls``, nulls are first replaced with the column default.
    """
    sizes = with_sizes(rows, spec).select(
        *(
            F.col(size_column_name(field.name)).alias(field.name)
            for field in spec.variable
        )
    )
    metrics = F.struct(
        "tier", "base_bytes", "moved_bytes", "n_moved", "large_bytes", "n_large"
    )
    for policy_name, placement in policies.items():
        lengths = {
            size_column_name(field.name): F.col(field.name) for field in spec.variable
        }
        if policy_name in fill_nulls:
            lengths = {
                size_column_name(f.name): F.coalesce(
                    f.name, byte_length(column_default(f))
                )
                for f in spec.variable
            }
        row_placements = compute_placement_from_sizes(
            sizes.withColumns(lengths), spec.but(placement=placement)
        )
        sizes = row_placements.select(
            *sizes.columns, metrics.alias(identifier(policy_name))
        )
    policy_metrics = sizes.unpivot([], list(policies), "policy", "outcome").select(
        "policy", "outcome.*"
    )
    return totals_per_tier(policy_metrics, ["policy"])


def widest_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` widest customer rows per nation and each row's widest column, breaking ties by lowest key."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    lengths = {
        field.name: F.zeroifnull(size_column_name(field.name))
        for field in CUSTOMERS.variable
    }
    max_length = F.greatest(*lengths.values())
    row_widths = with_sizes(customers, CUSTOMERS).select(
        NATION,
        KEY,
        total_width(CUSTOMERS.stored).alias("row_bytes"),
        F.coalesce(
            *(F.when(length == max_length, name) for name, length in lengths.items())
        ).alias("widest_column"),
        max_length.alias("widest_bytes"),
    )
    top_rows = top_per_group(row_widths, [NATION], [F.desc("row_bytes"), KEY], n)
    return top_rows.select(
        NATION, "rank_no", KEY, "row_bytes", "widest_column", "widest_bytes"
    )


def approx_value_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size percentiles for comments and logos to help choose a row budget and chunk size."""
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    return compute_size_quantiles(customers, [COMMENT, LOGO], PERCENTILES)


def compute_size_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute byte-length percentiles for the non-null values in ``columns``.

    Lengths have low cardinality, so an exact histogram is cheaper than a quantile sketch. Counts are aggregated
    by length and their running total is computed across partitions, so no task processes an entire column.
    """
    size_counts = (
        rows.select(*(byte_length(name).alias(name) for name in columns))
        .unpivot([], list(columns), "column_name", "size_bytes")
        .filter(F.isnotnull("size_bytes"))
        .groupBy("column_name", "size_bytes")
        .count()
    )
    ranked = look_back(
        size_counts, ["column_name"], ["size_bytes"], sums={"n_shorter": F.col("count")}
    )
    totals = ranked.groupBy("column_name").agg(F.sum("count").alias("n_values"))
    target_rank = F.greatest(
        F.ceil(F.col("percentile") * F.col("n_values") / 100), F.lit(1)
    )
    return (
        ranked.join(F.broadcast(totals), "column_name")
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(
            target_rank.between(
                F.col("n_shorter") + 1, F.col("n_shorter") + F.col("count")
            )
        )
        .select("column_name", "percentile", "n_values", "size_bytes")
    )


def sampled_footprint(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate the row count per tier from a sample of about 1 / ``one_in`` of the customers.

    Rows are sampled by key hash, so the sample is independent of row size and file layout.
    """
    customers = spark.read.schema(CUSTOMERS.ddl).parquet(
        f"{data_dir}/stored_customers.parquet"
    )
    sample = customers.filter(F.pmod(F.xxhash64(KEY), F.lit(one_in)) == 0)
    return (
        place(sample, CUSTOMERS)
        .agg(*(F.count_if(F.col("tier") == tier).alias(tier) for tier in TIERS))
        .unpivot([], list(TIERS), "tier", "n_sampled")
        .withColumn("approx_rows", F.col("n_sampled") * one_in)
    )
