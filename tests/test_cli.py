from pathlib import Path

import pytest

from stowage.cli import discover_jobs, main
from stowage.model import MASTER_WITH_LOGO
from stowage.plans.loads import loader_namespace
from tests.support import collect_sorted_rows

README = (Path(__file__).parent.parent / "README.md").read_text()


def test_job_accepts_cli_options_and_writes_output(spark, awkward_dir, tmp_path):
    main(["top_n_load", awkward_dir, "--n", "3", "--output", str(tmp_path / "result")])
    assert sorted(
        row.c_custkey for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ) == [-2, -1, 0]


def test_loader_runs_share_run_log_and_target_is_queryable_from_sql(
    spark, awkward_dir, tmp_path
):
    loader_args = ["load_with_payload", awkward_dir, "--home", str(tmp_path)]
    main([*loader_args, "--name", "first", "--row-count", "5"])
    main(
        [
            *loader_args,
            "--name",
            "second",
            "--row-count",
            "2",
            "--small-picture",
            "--recreate",
        ]
    )
    namespace = loader_namespace(spark, str(tmp_path))
    run_log_df = spark.sql(
        f"SELECT id, name, rows_written FROM {namespace.name}.load_runs"
    )
    assert collect_sorted_rows(run_log_df) == [(1, "first", 5), (2, "second", 2)]
    namespace.versioned_table("customers", MASTER_WITH_LOGO).expose("loaded")
    assert collect_sorted_rows(
        spark.sql("SELECT c_custkey, length(c_companylogo) FROM loaded")
    ) == [(1, 4582), (2, 4582)]
    namespace.teardown()
    assert not spark.catalog.tableExists("loaded")


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in README
    ] == []


def test_readme_table_example_runs(spark, tmp_path):
    example = (
        README.split("## Use it on your own tables")[1]
        .split("```python")[1]
        .split("```")[0]
    )
    exec_globals = {"spark": spark, "folder": str(tmp_path)}
    exec(example, exec_globals)
    assert exec_globals["after"].find(77).first().scan == b"x" * 200 * 77
