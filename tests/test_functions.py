import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from stowage import functions
from stowage.model import RUN_LOG
from stowage.plans.traces import is_database_event
from tests.support import create_df


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def test_durations_count_millisecond_boundaries_regardless_of_session_time_zone(
    spark, like_a_cluster
):
    intervals = [
        (datetime(2025, 1, 1, microsecond=900), datetime(2025, 1, 1, microsecond=1100)),
        (
            datetime(2025, 1, 1, microsecond=1100),
            datetime(2025, 1, 1, microsecond=1999),
        ),
        (datetime(1969, 12, 31, 23, 59, 59, 999_900), datetime(1970, 1, 1)),
        (datetime(2025, 3, 9, 3, 30), datetime(2025, 3, 9, 2, 30)),
        (datetime(2025, 1, 1), None),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, schema, intervals, functions.millis_between("a", "b")) == [
        1,
        0,
        1,
        -3_600_000,
        None,
    ]
    run_schema = "start_date timestamp_ntz, end_date timestamp_ntz"
    run_log_millis = evaluate(
        spark, run_schema, intervals, F.expr(RUN_LOG["diff_ms"].computed)
    )
    assert run_log_millis == [1, 0, 1, -3_600_000, None]
    micros = functions.micros_between(F.col("a"), F.col("b"))
    assert evaluate(spark, schema, intervals, micros) == [
        200,
        899,
        100,
        -3_600_000_000,
        None,
    ]


def test_format_millis_uses_dot_as_thousands_separator(spark):
    durations = [(0,), (999,), (1_234_567,), (-1200,), (None,)]
    formatted = evaluate(spark, "n bigint", durations, functions.format_millis("n"))
    assert formatted == ["0 ms", "999 ms", "1.234.567 ms", "-1.200 ms", None]


def test_database_name_match_is_case_insensitive_without_trimming_or_wildcards(spark):
    events = [("e", name) for name in ("A.b_C", "a.b_c ", "axbxc", "ä", None)]
    matches = evaluate(
        spark,
        "event_name string, database_name string",
        events,
        is_database_event("a.B_c", "e"),
    )
    assert matches == [True, False, False, False, None]


def test_null_empty_and_placeholder_values_are_distinct(spark):
    logos = [(None,), (b"",), (b"\0",), (b"\0\0",)]
    states = evaluate(spark, "v binary", logos, functions.value_state(F.col("v")))
    assert states == ["null", "empty", "placeholder", "value"]
    expected = [
        (None, None),
        *((len(logo), hashlib.sha256(logo).hexdigest()) for (logo,) in logos[1:]),
    ]
    assert evaluate(spark, "v binary", logos, functions.fingerprint("v")) == expected
