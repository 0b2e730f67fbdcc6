"""Timestamp expressions.

All of them assume a UTC session (see ``farebox.session.prepare_session``): trip
times are wall-clock values kept as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text times are accepted only in this layout, with an optional fraction.
TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"


def parse_strict_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.fraction]' text; anything else is null.

    Other layouts, surrounding spaces, 'NaT' and impossible calendar times
    (2025-02-30, 24:00:00) give null instead of failing the job.
    """
    return F.when(
        text.rlike(TEXT_TIME_PATTERN), F.try_to_timestamp(text, F.lit(TEXT_TIME_FORMAT))
    )


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (signed, bigint).

    10:00:59 to 10:01:01 gives 1; 10:00:05 to 10:00:50 gives 0.
    """
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", start), F.date_trunc("minute", end)
    ).cast("bigint")


def year_month_key(ts: Column) -> Column:
    """Calendar month of a timestamp as an int such as 202504."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def timestamp_text(ts: Column) -> Column:
    """A timestamp written as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
