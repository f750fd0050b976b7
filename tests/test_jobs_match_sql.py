"""Compare each job that has a reference SQL query against that query on sample, edge-case and empty tables."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from stowage.cli import discover_jobs
from tests.datasets import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, cluster_conditions, get_physical_plan

JOBS = discover_jobs()
SQL = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)

SINGLE_PAYLOAD_JOBS = [
    "load_with_payload",
    "lasting_loader",
    "separate_location_load",
    "covering_copy_load",
    "comment_update_in_row",
    "placeholder_offload_update",
]


def check(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, SQL[name])


@contextmanager
def checking(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Check the test class's selected jobs concurrently, since each mostly waits on query planning."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(check, spark, name, data_dir) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


def reject_forbidden_plans(target_cls: type, action: str):
    """Patch an action to fail if its plan contains a Cartesian product, nested loop join or scalar Python UDF."""
    original_action = getattr(target_cls, action)

    def check_plan_and_run(instance, *args, **kwargs):
        plan = get_physical_plan(
            instance._df if isinstance(instance, DataFrameWriter) else instance
        )
        assert [node for node in FORBIDDEN_PLAN_NODES if node in plan] == []
        return original_action(instance, *args, **kwargs)

    return patch.object(target_cls, action, check_plan_and_run)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, sample_dir):
        with (
            reject_forbidden_plans(DataFrame, "checkpoint"),
            reject_forbidden_plans(DataFrame, "collect"),
            reject_forbidden_plans(DataFrameWriter, "parquet"),
            checking(request, spark, sample_dir) as futures,
        ):
            yield futures

    @pytest.mark.parametrize("name", SQL)
    def test_matches_sql_without_cross_joins_or_python_udfs(self, checks, name):
        checks[name].result()


class TestOnAwkwardTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        with (
            cluster_conditions(spark),
            checking(request, spark, awkward_dir) as futures,
        ):
            yield futures

    @pytest.mark.parametrize("name", SQL)
    def test_matches_sql_with_broadcast_joins_disabled(self, checks, name):
        checks[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, empty_dir):
        with checking(request, spark, empty_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", SQL)
    def test_matches_sql(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize("name", SINGLE_PAYLOAD_JOBS)
@pytest.mark.parametrize(
    "lookup",
    [[(3, b"x", "x")], [(1, None, None), (2, None, None)]],
    ids=["absent", "null"],
)
def test_matches_sql_with_missing_or_null_payload(spark, tmp_path, lookup, name):
    tables = {
        "source_customers": make_edge_case_tables()["source_customers"],
        "blob_data": lookup,
    }
    check(spark, name, write_tables(tmp_path, tables))
