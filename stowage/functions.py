"""Column expressions for large values and for timestamps without a time zone.

Text is always treated as UTF-8 bytes, and no result depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one-byte value that reserves a reference for a logo that has not been supplied yet.
PLACEHOLDER = b"\0"

EPOCH = "1970-01-01"


def byte_length(value: Column | str) -> Column:
    """Return the length in bytes, as a bigint so that sums of lengths cannot overflow."""
    return F.octet_length(value).cast("bigint")


def fingerprint(value: Column | str) -> Column:
    """Return a ``struct<bytes, sha256>`` to shuffle and compare instead of the value. Null input gives null fields."""
    return F.struct(
        byte_length(value).alias("bytes"), F.sha2(value, 256).alias("sha256")
    )


def value_state(value: Column) -> Column:
    """Classify a value as ``null``, ``empty``, ``placeholder`` or ``value``."""
    return (
        F.when(value.isNull(), "null")
        .when(F.octet_length(value) == 0, "empty")
        .when(value == F.lit(PLACEHOLDER), "placeholder")
        .otherwise("value")
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.make_dt_interval(secs=F.lit(1e-6)))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, interpreting the timestamp as UTC."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours in a DST gap of the session time zone."""
    micros_past_hour = F.pmod(epoch_micros(timestamp), F.lit(3_600_000_000))
    return timestamp - micros_past_hour * F.make_dt_interval(secs=F.lit(1e-6))


def millis_between(start: str, end: str) -> Column:
    """Count the millisecond boundaries crossed between two columns: 0.0009 s to 0.0011 s gives 1."""
    start_us, end_us = (
        us - F.pmod(us, F.lit(1000))
        for us in map(epoch_micros, (F.col(start), F.col(end)))
    )
    return F.call_function("div", end_us - start_us, F.lit(1000))


def format_millis(millis: Column | str) -> Column:
    """Format a duration with dots as thousands separators, such as ``1.234.567 ms``."""
    return F.concat(F.translate(F.format_number(millis, 0), ",", "."), F.lit(" ms"))
