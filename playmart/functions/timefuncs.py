"""Time functions on epoch milliseconds and zoneless UTC timestamps.

All of them are built-in Spark expressions over ``timestamp_ntz``, so they stay
inside whole-stage code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a zoneless UTC timestamp, keeping the milliseconds.

    ``timestamp_millis`` would follow the session zone; adding milliseconds to a
    zoneless epoch does not. Negative values land before 1970.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal from a naive ``datetime``, whatever the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def week_monday(day: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(day, F.weekday(day))


def calendar_parts(start_time: Column | str) -> list[Column]:
    """The six derived columns of a time row.

    week is the ISO 8601 week paired with the calendar year (so 2018-12-31 is
    week 1 of 2018), and weekday counts Monday as 0 to Sunday as 6.
    """
    t = F.col(start_time) if isinstance(start_time, str) else start_time
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        F.weekday(t).alias("weekday"),
    ]


# The same results in DuckDB SQL over the raw log: one row per distinct event time.
EPOCH_MS_TO_TIMESTAMP_SQL = "SELECT DISTINCT ts, epoch_ms(ts) AS start_time FROM listen_log WHERE ts IS NOT NULL"
CALENDAR_PARTS_SQL = """
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS start_time FROM listen_log WHERE ts IS NOT NULL)"""
