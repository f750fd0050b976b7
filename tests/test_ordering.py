"""Test distributed row numbering and running aggregates against windows, and hierarchies against a naive traversal."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stowage.operators.ordering import climb, look_back, number_rows, top_per_group
from tests.support import (
    create_df,
    largest_partition_share,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return 4000 rows, more than half of them in group 7, with long runs of nulls in ``mark``."""
    return spark.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 5 < 3 THEN 7 WHEN id % 5 = 3 THEN pmod(hash(id), 50) END AS grp",
        "pmod(hash(id, 1), 100) AS ts",
        "nullif(id % 4, 0) AS amount",
        "if(id % 997 = 0, id, NULL) AS mark",
    )


def test_number_rows_matches_row_number_without_partition_skew(skewed):
    order_by = ["grp", F.desc("ts"), "id"]
    numbered_df = number_rows(skewed, order_by, start=10, step=2)
    expected_df = skewed.withColumn(
        "row_no", 8 + 2 * F.row_number().over(Window.orderBy(*order_by))
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        tuple(row) for row in expected_df.collect()
    ]
    assert largest_partition_share(numbered_df) < 0.2


@pytest.mark.parametrize("keys", [["grp"], []], ids=["groups", "whole table"])
@pytest.mark.parametrize("direction", [F.asc, F.desc], ids=["ascending", "descending"])
def test_look_back_matches_window_and_splits_skewed_group(skewed, keys, direction):
    order_by = [direction("ts"), direction("id")]
    actual_df = look_back(
        skewed,
        keys,
        order_by,
        sums={"total": F.col("amount")},
        latest={"last_mark": F.col("mark")},
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        F.zeroifnull(F.sum("amount").over(window)),
        F.last("mark", True).over(window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert largest_partition_share(actual_df) < 0.2


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert ", 3, Partial" in get_physical_plan(
        top_per_group(skewed, ["grp"], ["id"], 3)
    )


def test_climb_matches_naive_ancestor_traversal(spark, like_a_cluster):
    rng = random.Random(2)
    parents = {node: node - 1 for node in range(1, 65)}
    parents |= {
        node: rng.choice([0, 30, rng.randrange(100, node)]) for node in range(101, 400)
    }
    totals = dict.fromkeys([0, 100, *parents], 0)
    root_and_depth = {}
    for node in parents:
        path = [node]
        while path[-1] in parents:
            path.append(parents[path[-1]])
        root_and_depth[node] = (path[-1], len(path) - 1)
        for ancestor in path:
            totals[ancestor] += node

    edges_df = create_df(
        spark,
        "node bigint, parent bigint, size int",
        [(node, parent, node) for node, parent in parents.items()],
    )
    actual_df = climb(edges_df, weight="size").select("node", "root", "depth", "total")
    assert collect_sorted_rows(actual_df) == [
        (node, *root_and_depth[node], totals[node]) for node in parents
    ]


def test_climb_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        climb(create_df(spark, "node int, parent int", [(1, 2), (2, 3), (3, 1)]))
