"""Test closed-form placement against a reference implementation that offloads one value at a time."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowage import Field, Placement, TableSpec
from stowage.model import CUSTOMERS, NOTES
from stowage.operators.placement import (
    moves,
    place,
    compute_placement_from_sizes,
    size_column_name,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

VARIABLE_WIDTH_COLUMNS = [field.name for field in CUSTOMERS.variable]

lengths = (
    st.none()
    | st.sampled_from([0, 1, 16, 24, 25, 4000, 4007, 4008, 8000, 8015, 8016])
    | st.integers(0, 2**31)
)
policies = st.builds(
    Placement,
    st.sampled_from([None, 100, 8060]),
    st.booleans(),
    st.sampled_from([16, 24]),
)


def compute_expected_placement(sizes, policy):
    offloaded = {3} if policy.large_apart and sizes[3] is not None else set()

    def compute_row_width():
        return 45 + sum(
            policy.ref_bytes if i in offloaded else size or 0
            for i, size in enumerate(sizes)
        )

    while policy.budget is not None and compute_row_width() > policy.budget:
        candidates = [
            i
            for i, size in enumerate(sizes)
            if i not in offloaded and (size or 0) > policy.ref_bytes
        ]
        if not candidates:
            break
        offloaded.add(max(candidates, key=lambda i: sizes[i]))
    tier = "LOB" if 3 in offloaded else "ROW_OVERFLOW" if offloaded else "IN_ROW"
    return (
        *(i in offloaded for i in range(4)),
        compute_row_width(),
        sum(sizes[i] for i in offloaded),
        tier,
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(lengths, lengths, lengths, lengths), min_size=30, max_size=60),
    policies,
)
def test_placement_matches_greedy_largest_first_offloading(spark, rows, policy):
    sizes_df = create_df(
        spark,
        ", ".join(
            f"{size_column_name(name)} bigint" for name in VARIABLE_WIDTH_COLUMNS
        ),
        rows,
    )
    placement_df = compute_placement_from_sizes(
        sizes_df, CUSTOMERS.but(placement=policy)
    )
    actual = placement_df.select(
        *map(moves, VARIABLE_WIDTH_COLUMNS), "base_bytes", "moved_bytes", "tier"
    ).collect()
    assert [tuple(row) for row in actual] == [
        compute_expected_placement(sizes, policy) for sizes in rows
    ]


@pytest.mark.parametrize(
    ("title", "note", "width", "tier"),
    [
        pytest.param("A" * 200, "B" * 5460, 5664, "IN_ROW", id="fits"),
        pytest.param("A" * 100, "B" * 8000, 8104, "ROW_OVERFLOW", id="overflows"),
        pytest.param("A" * 56, "B" * 8000, 8060, "IN_ROW", id="at the budget"),
        pytest.param("A" * 57, "B" * 8000, 8061, "ROW_OVERFLOW", id="one over"),
        pytest.param(
            "A" * 57, "ä" * 4000, 8061, "ROW_OVERFLOW", id="bytes, not characters"
        ),
    ],
)
def test_row_width_determines_tier(spark, title, note, width, tier):
    placement_df = place(create_df(spark, NOTES.ddl, [(1, title, note)]), NOTES)
    assert collect_sorted_rows(placement_df.select("row_bytes", "tier")) == [
        (width, tier)
    ]


def test_key_is_never_offloaded_and_oversized_row_is_retained(spark):
    spec = TableSpec(
        (Field("k", "varchar(500)"), Field("v", "binary")),
        key=("k",),
        placement=Placement(budget=100),
    )
    placement_df = place(create_df(spark, spec.ddl, [("k" * 200, b"v" * 50)]), spec)
    assert collect_sorted_rows(
        placement_df.select("base_bytes", "moved_bytes", "tier")
    ) == [(224, 50, "LOB")]


def test_column_colliding_with_output_name_is_measured_then_overwritten(spark):
    spec = TableSpec((Field("tier", "varchar(500)"),), placement=Placement(budget=100))
    placement_df = place(create_df(spark, spec.ddl, [("gold" * 50,)]), spec)
    assert collect_sorted_rows(placement_df.select("row_bytes", "tier")) == [
        (200, "ROW_OVERFLOW")
    ]


def test_placement_runs_in_single_codegen_stage(spark, sample_dir):
    plan = get_physical_plan(
        place(spark.read.parquet(f"{sample_dir}/stored_customers.parquet"), CUSTOMERS)
    )
    assert "Exchange" not in plan
    assert all("*(1)" in line or "FileScan" in line for line in plan.splitlines())
