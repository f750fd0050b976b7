"""Order-dependent operators that stay parallel on skewed data.

A plain window processes each group in a single task, or the whole table if it has no partition key.
These operators range-partition on both the group and sort keys, so a large group spans as many
partitions as it needs. Each partition is processed independently, then adjusted by the carry-over from
preceding partitions. There is one carry-over row per shuffle partition, so they are safe to broadcast.

Hierarchies defined by parent links rather than a sort key are resolved by `climb`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stowage.operators.joins import fits_broadcast, lookup_join
from stowage.scratch import materialize, new_scratch_path

Order = Sequence[Column | str]

# Size of one node in the pointer-jumping lookup table: three integers and a row header.
LINK_BYTES = 32


def number_rows(
    rows: DataFrame,
    order: Order,
    output_col: str = "row_no",
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Assign gapless row numbers by ``order``. The output partitions follow the same order."""
    # Range boundaries are sampled, so both uses below must read the same materialized partitions.
    partitioned_df = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_count = F.sum("n_rows").over(Window.orderBy("_slice")) - F.col("n_rows")
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.count("*").alias("n_rows"), F.min("_position").alias("first_position"))
        .select("_slice", (preceding_count - F.col("first_position")).alias("_offset"))
    )
    row_number = start + step * (F.col("_position") + F.col("_offset"))
    return partitioned_df.join(F.broadcast(offsets_df), "_slice").select(
        *rows.columns, row_number.alias(output_col)
    )


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the strictly preceding rows of each group, sorted by ``order``.

    Each entry in ``sums`` adds a column with the running total of its expression, starting at 0.
    Each entry in ``latest`` adds a column with the previous non-null value; reverse the order to
    get the next value instead. ``order`` must break any ties that affect the result.
    """
    sums, latest = sums or {}, latest or {}

    def running_agg(name: str, expr: Column) -> Column:
        return F.sum(expr) if name in sums else F.last(expr, ignorenulls=True)

    def combine(name: str, earlier: Column, later: Column) -> Column:
        return (
            F.zeroifnull(earlier) + F.zeroifnull(later)
            if name in sums
            else F.coalesce(later, earlier)
        )

    exprs = {**sums, **latest}
    partition_window = Window.partitionBy("_slice").orderBy(*keys, *order)
    preceding_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order)
        .withColumn("_slice", F.spark_partition_id())
        # The windows require partitioning by _slice. Hashing the ID would put several ranges in one task.
        .repartitionById(n_partitions, "_slice")
        .select(
            "*",
            F.lag("_slice").over(partition_window).isNull().alias("_opens"),
            F.lead("_slice").over(partition_window).isNull().alias("_closes"),
            *(
                running_agg(name, expr).over(preceding_window).alias(name)
                for name, expr in exprs.items()
            ),
        )
    )

    # Only a partition's last group can continue into the next partition, where it is the first group.
    group_key = F.struct(F.lit(0), *keys)
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    partials = {
        name: F.when(F.col("_closes"), combine(name, F.col(name), expr))
        for name, expr in exprs.items()
    }
    carry = F.struct(
        *(
            running_agg(name, expr).over(carry_window).alias(name)
            for name, expr in partials.items()
        )
    )
    carry_df = (
        partitioned_df.filter(F.col("_opens") | F.col("_closes"))
        .select(
            "_opens",
            F.col("_slice").alias("_into"),
            group_key.alias("_group"),
            carry.alias("_carry"),
        )
        .filter(F.col("_opens"))
        .drop("_opens")
    )
    join_condition = (F.col("_slice") == F.col("_into")) & (
        group_key == F.col("_group")
    )
    joined_df = partitioned_df.join(F.broadcast(carry_df), join_condition, "left")
    return joined_df.select(
        *rows.columns,
        *(
            combine(name, F.col(f"_carry.{name}"), F.col(name)).alias(name)
            for name in exprs
        ),
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order``, with their rank.

    If ``n`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only ``n``
    rows per group in each task before the shuffle, so a skewed group adds no extra cost.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts highest on ``order_cols``."""
    return top_per_group(
        rows, keys, [F.desc(name) for name in order_cols], 1, "_rank"
    ).drop("_rank")


def climb(edges_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Find each node's root. ``edges_df`` must be acyclic, with one row per integer ``node`` giving its ``parent``.

    Returns ``node``, ``root`` and ``depth``, the number of edges between them. If ``weight`` names a
    column of ``edges_df``, also returns ``total``: the node's weight plus that of all its descendants.

    Uses pointer jumping: each iteration multiplies the distance a pointer spans. An iteration writes
    only the nodes that were still active and the subtotals they propagate to their ancestors.
    """
    spark = edges_df.sparkSession
    scratch_dir = new_scratch_path(edges_df.sparkSession, "climb")
    weights = [F.col(weight).cast("bigint").alias("total")] if weight else []
    step_df = edges_df.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        *weights,
    )
    depth = F.col("depth")
    stride = 1
    resolved_df = step_df.limit(0)
    n_active = n_bytes = None
    while True:
        # Invariant: ``root`` is the ancestor ``stride`` levels up, or the actual root if closer, and
        # ``total`` covers descendants fewer than ``stride`` levels down. A row with a null root is
        # a subtotal for a node resolved in an earlier iteration.
        stats = Observation()
        observed_df = step_df.observe(
            stats,
            F.count("*").alias("all"),
            F.count(F.when(depth == stride, 1)).alias("climbing"),
        )
        # Unlike a checkpoint, writing a table also resets the size estimate, which each self-join squares.
        observed_df.write.parquet(f"{scratch_dir}/{stride}")
        step_df = spark.read.schema(step_df.schema).parquet(f"{scratch_dir}/{stride}")
        resolved_df = resolved_df.unionByName(step_df.filter(~depth.eqNullSafe(stride)))
        active_df = step_df.filter(depth == stride)
        if not stats.get["climbing"]:
            return (
                _merge_totals(resolved_df).filter(F.col("root").isNotNull())
                if weight
                else resolved_df
            )
        if stats.get["climbing"] == n_active:
            raise ValueError(
                "no node reached its root in a whole pass, so the parent links form a cycle"
            )
        n_bytes = n_bytes or stats.get["all"] * LINK_BYTES
        # Extra jumps reuse the same broadcast, so they add no stages.
        n_jumps = 3 if fits_broadcast(n_bytes) else 1
        step_df = _jump_pointers(
            active_df,
            resolved_df.filter(depth.isNotNull()).unionByName(active_df),
            stride,
            n_jumps,
            n_bytes,
        )
        stride = (n_jumps + 1) * stride
        n_active = stats.get["climbing"]


def _jump_pointers(
    active_df: DataFrame, nodes_df: DataFrame, stride: int, n_jumps: int, n_bytes: int
) -> DataFrame:
    """Advance each active node ``n_jumps`` times by following its current ancestor's pointer."""
    ancestors_df = nodes_df.select("node", "root", "depth").toDF(
        "root", "next_root", "further"
    )

    # ``passed`` collects the node and its ancestors at distances that are multiples of ``stride``.
    paths_df = active_df.withColumn("passed", F.array("node"))
    for jump in range(1, n_jumps + 1):
        visited = F.when(
            F.col("depth") == jump * stride, F.array_append("passed", F.col("root"))
        )
        paths_df = (
            lookup_join(paths_df, ancestors_df, ["root"], "left", n_bytes=n_bytes)
            .withColumns(
                {
                    "root": F.coalesce("next_root", "root"),
                    "depth": F.col("depth") + F.zeroifnull("further"),
                    "passed": visited.otherwise(F.col("passed")),
                }
            )
            .drop("next_root", "further")
        )
    if "total" not in active_df.columns:
        return paths_df.drop("passed")

    # Keep each active node's own row and propagate its total to the visited ancestors.
    subtotals_df = paths_df.select(
        F.posexplode("passed").alias("place", "node"), "root", "depth", "total"
    )
    own_row_cols = {
        name: F.when(F.col("place") == 0, F.col(name)) for name in ("root", "depth")
    }
    return _merge_totals(subtotals_df.withColumns(own_row_cols))


def _merge_totals(nodes_df: DataFrame) -> DataFrame:
    merged_df = nodes_df.groupBy("node").agg(
        F.max("root"), F.max("depth"), F.sum("total")
    )
    return merged_df.toDF("node", "root", "depth", "total")
