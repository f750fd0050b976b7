"""Tests for the helpers shared by the deduplication jobs."""

from contextlib import ExitStack

from stowage.llm.repeats import (
    SHUFFLE_CLEANUP_CONF,
    early_shuffle_cleanup,
    deduplicate_by_id,
)
from tests.support import create_df, collect_sorted_rows


def test_deduplicate_by_id_breaks_text_ties_by_remaining_columns(spark):
    rows = [
        (1, "same", "a"),
        (1, "same", "c"),
        (1, "same", "b"),
        (1, "less", "z"),
        (None, "x", "x"),
    ]
    for input_rows in (rows, rows[::-1]):
        documents = create_df(
            spark, "doc_id int, text string, source string", input_rows
        )
        assert collect_sorted_rows(deduplicate_by_id(documents)) == [(1, "same", "c")]


def test_restores_shuffle_cleanup_conf_after_last_overlapping_job(spark):
    first_job, second_job = ExitStack(), ExitStack()
    for job in (first_job, second_job):
        job.enter_context(early_shuffle_cleanup(spark))
    first_job.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    second_job.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
